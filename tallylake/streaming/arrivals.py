"""Streaming jobs that register arriving files and load them into Bronze."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.text import batch_id_of
from tallylake.jobs.bronze import load_files, load_from_stage
from tallylake.operators.merge import filter_new_keys, prefilter_by_keys
from tallylake.plans.documents import get_file_notifications
from tallylake.runtime.scratch import materialized
from tallylake.sources.declaration import Source
from tallylake.sources.stage import Stage
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec
from tallylake.streaming import runner
from tallylake.streaming.summaries import KeyedSummary

FILE_REGISTER = KeyedSummary(
    key="relative_path",
    facts=TableSpec(
        "raw",
        "file_uploads",
        "relative_path string, changed_at timestamp_ntz",
        key="relative_path",
    ),
    summary=TableSpec(
        "raw",
        "arrived_files",
        "relative_path string, batch_id string, first_seen_at timestamp_ntz, uploads bigint",
        period="trunc(cast(first_seen_at as date), 'week')",
        key="relative_path",
    ),
    summarize=lambda uploads: uploads.groupBy("relative_path").agg(
        batch_id_of(col("relative_path")).alias("batch_id"),
        F.min("changed_at").alias("first_seen_at"),
        count_distinct("changed_at").alias("uploads"),
    ),
)


def register_files(
    lake: Lake, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per file in the stage's change feed. Overwrites count as uploads; redelivered events do not."""
    return FILE_REGISTER.start(lake, get_file_notifications(changes), every)


def load_files_from_change_feed(
    lake: Lake,
    source: Source,
    changes: DataFrame,
    read_stage: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Load the files reported by the change feed. ``read_stage`` returns the stage's current files on each call."""

    def process_batch(batch_df: DataFrame, _epoch: runner.Epoch) -> None:
        with materialized(batch_df.select("relative_path").distinct()) as paths:
            load_files(
                lake,
                source,
                prefilter_by_keys(read_stage(), paths).join(
                    paths, "relative_path", "left_semi"
                ),
            )

    return runner.start(
        lake,
        f"announced_{source.entity}",
        get_file_notifications(changes),
        process_batch,
        every,
    )


def load_files_from_folder(
    lake: Lake, source: Source, folder: str, every: str | None = None
) -> StreamingQuery:
    """Load new files under ``folder``, for stages without a change feed. Files must be written atomically.

    A file overwritten in place by another tool is not detected as new; replay its batch to load it.
    """
    stage = Stage(lake.spark, folder)

    def process_batch(batch_df: DataFrame, _epoch: runner.Epoch) -> None:
        new_empty_files = filter_new_keys(
            stage.empty_files(), lake.table(source.bad_files).read(), "relative_path"
        )
        load_from_stage(lake, source, stage, batch_df.unionByName(new_empty_files))

    return runner.start(
        lake, f"dropped_{source.entity}", stage.stream(), process_batch, every
    )
