"""Streaming updates from Bronze to Silver and Gold that handle out-of-order record versions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallylake.jobs.models import update_revenue_incrementally
from tallylake.operators.merge import upsert_latest
from tallylake.plans import silver
from tallylake.runtime.scratch import materialized, tidy
from tallylake.sources.declaration import Source
from tallylake.storage.lake import Lake
from tallylake.storage.table import Table
from tallylake.streaming import runner
from tallylake.tickets import TICKETS


def get_streaming_silver_table(lake: Lake, source: Source) -> Table:
    """Return the streaming Silver table, which retains Bronze's version-ordering columns to rank later arrivals."""
    bronze_schema = lake.table(source.bronze).schema
    order_cols = (
        bronze_schema[name]
        for name in source.version_order
        if name not in source.silver_columns
    )
    schema = source.silver.schema + "".join(
        f", {column.name} {column.dataType.simpleString()}" for column in order_cols
    )
    return lake.table(
        replace(source.silver, name=f"live_{source.entity}", schema=schema)
    )


def get_streaming_quarantine_table(lake: Lake, source: Source) -> Table:
    """Return the quarantine table for rows rejected by the Silver stream."""
    return lake.table(replace(source.rejects, name=f"rejected_live_{source.entity}"))


def start_silver_stream(
    lake: Lake, source: Source, bronze: runner.StreamSource, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each non-null key into the streaming Silver table."""
    return runner.start(
        lake,
        f"live_{source.entity}",
        bronze,
        partial(_merge_micro_batch, lake, source),
        every,
    )


def start_revenue_stream(
    lake: Lake, bronze: runner.StreamSource, every: str | None = None
) -> StreamingQuery:
    """Stream tickets into Silver and update the running revenue table after each micro-batch.

    The checkpoint is shared with ``start_silver_stream``, so revenue first catches up on rows that stream has merged.
    """
    with tidy():
        update_revenue_incrementally(lake, get_streaming_silver_table(lake, TICKETS))

    def process_batch(batch_df: DataFrame, epoch: runner.Epoch) -> None:
        _merge_micro_batch(lake, TICKETS, batch_df, epoch)
        update_revenue_incrementally(lake, get_streaming_silver_table(lake, TICKETS))

    return runner.start(lake, f"live_{TICKETS.entity}", bronze, process_batch, every)


def _merge_micro_batch(
    lake: Lake, source: Source, bronze: DataFrame, epoch: runner.Epoch
) -> None:
    table = get_streaming_silver_table(lake, source)
    quarantine = get_streaming_quarantine_table(lake, source)
    key = source.key
    with materialized(silver.triage(bronze, source)) as validated_df:
        is_rejected = col("reason").isNotNull()
        runner.apply_once(
            quarantine,
            epoch,
            lambda metadata: quarantine.append(
                validated_df.filter(is_rejected), metadata
            ),
        )
        # Upserting the latest version is idempotent, so it is safe to replay.
        updates = validated_df.filter(~is_rejected & col(key).isNotNull()).select(
            *table.schema.names
        )
        table.rewrite(
            updates.select(key),
            lambda df: upsert_latest(df, updates, key, source.version_order),
        )
