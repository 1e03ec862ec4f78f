"""Helpers for starting checkpointed streams and writing each micro-batch exactly once."""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.runtime.files import Folder
from tallylake.runtime.scratch import tidy
from tallylake.storage.lake import Lake
from tallylake.storage.table import CommitMetadata, Table

# A streaming DataFrame, or an existing append-only table whose rows are streamed as they are committed.
StreamSource = DataFrame | Table


class Epoch(NamedTuple):
    """Identifies a micro-batch by its checkpoint's query ID and its batch ID, which starts at 0 for each checkpoint."""

    stream: str
    number: int


class CheckpointMismatchError(RuntimeError):
    """A table was written under a different checkpoint, so it is unknown which rows were already processed."""


def start(
    lake: Lake,
    name: str,
    feed: StreamSource,
    process_batch: Callable[[DataFrame, Epoch], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch of ``feed``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If None, the query processes all available
    data and stops. The checkpoint is stored in the lake under ``name``, alongside the tables it tracks.
    """
    is_table = isinstance(feed, Table)
    checkpoint = Folder(lake.spark, lake.path("orch", f"streams/{name}"))

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        epoch = Epoch(json.loads(checkpoint.read_text("metadata"))["id"], batch_id)
        with tidy():
            process_batch(
                (
                    feed.read_appended(row.version for row in batch_df.collect())
                    if is_table
                    else batch_df
                ),
                epoch,
            )

    stream = feed.stream_versions() if is_table else feed
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint.path).start()


def apply_once(
    table: Table, epoch: Epoch, write_batch: Callable[[CommitMetadata], None]
) -> None:
    """Call ``write_batch`` unless this micro-batch is already committed to ``table``, as can happen after a restart.

    ``write_batch`` must commit the metadata it receives atomically with its rows. Raises
    ``CheckpointMismatchError`` if the stream's checkpoint was reset and the table was not.
    """
    metadata = table.head().notes
    if metadata.get("stream", epoch.stream) != epoch.stream:
        raise CheckpointMismatchError(
            f"{table.folder.path} belongs to another checkpoint; restore that or start both anew"
        )
    if metadata.get("epoch", -1) < epoch.number:
        write_batch({"stream": epoch.stream, "epoch": epoch.number})
