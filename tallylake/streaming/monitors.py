"""Streaming jobs that monitor ingestion for batch timeouts and Bronze data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.plans import control
from tallylake.plans.monitoring import LOAD_COUNT_COLUMNS, load_windows
from tallylake.runtime.scratch import materialized
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec
from tallylake.streaming import runner
from tallylake.streaming.summaries import KeyedSummary

BATCH_OUTCOMES = KeyedSummary(
    key="batch_id",
    facts=TableSpec(
        "orch",
        "batch_calls",
        "batch_id string, call_kind string, status string, called_at timestamp_ntz, call_no bigint",
        key="batch_id",
    ),
    summary=TableSpec(
        "orch",
        "batch_outcomes",
        "batch_id string, registered_at timestamp_ntz, outcome string, decided_at timestamp_ntz",
        period="trunc(cast(registered_at as date), 'week')",
        key="batch_id",
    ),
    summarize=control.batch_outcomes,
)
LOAD_WINDOWS = TableSpec(
    "orch",
    "load_windows",
    "window_start timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in LOAD_COUNT_COLUMNS),
    period="trunc(cast(window_start as date), 'month')",
)


def monitor_batches(
    lake: Lake, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each registered batch's outcome, which is ``timed_out`` until a call made by the deadline resolves it."""
    return BATCH_OUTCOMES.start(lake, control.lifecycle_calls(calls), every)


def monitor_loads(
    lake: Lake, bronze: runner.StreamSource, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate a Bronze stream into row counts per five-minute window."""
    table = lake.table(LOAD_WINDOWS)
    sum_exprs = [F.sum(name).alias(name) for name in LOAD_COUNT_COLUMNS]

    def process_batch(batch_df: DataFrame, epoch: runner.Epoch) -> None:
        with materialized(load_windows(batch_df)) as counts:

            def merge_counts(existing_df: DataFrame) -> DataFrame:
                return (
                    existing_df.unionByName(counts)
                    .groupBy("window_start")
                    .agg(*sum_exprs)
                )

            runner.apply_once(
                table,
                epoch,
                lambda metadata: table.rewrite(
                    counts.select("window_start"), merge_counts, metadata
                ),
            )

    return runner.start(lake, LOAD_WINDOWS.name, bronze, process_batch, every)
