"""Ingest other ticket platforms concurrently and build a Gold layer with events deduplicated across platforms."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tallylake.jobs.exports import combine_platforms
from tallylake.jobs.ingest import stage_batches
from tallylake.operators.merge import union_by_name
from tallylake.plans import control, identity, platforms
from tallylake.runtime.scratch import materialize, tidy
from tallylake.runtime.threads import run_concurrently
from tallylake.sources.datasets import SCHEMAS
from tallylake.sources.declaration import INTEGER, Field, Source
from tallylake.storage.lake import Lake
from tallylake.storage.table import Table, TableSpec
from tallylake.tickets import TICKETS

# Fallback source for platforms with no declared format. Their records get no ticket ID, but their listings link events.
UNDECLARED = "undeclared"

_KEY_AND_TIME = (Field("delivery_no", INTEGER), Field("sold_at"))

SOURCES = {
    name: Source(
        name,
        f"{name}_deliveries",
        key="delivery_no",
        time="sold_at",
        fields=_KEY_AND_TIME,
    )
    for name in (*platforms.PLATFORMS, UNDECLARED)
}
UNIFIED_EVENTS = TableSpec(
    "gold",
    "dim_unified_events",
    "group_id string, source_platforms array<string>, listings bigint",
)
UNIFIED_REVENUE = TableSpec(
    "gold",
    "fact_unified_revenue",
    "revenue_date date, group_id string, category string, source_platforms array<string>, "
    "total_tickets bigint, total_revenue decimal(20,2), avg_ticket_price decimal(21,2)",
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class PlatformNotLanded(RuntimeError):
    """Raised when a platform's batch is incomplete in Bronze, so the unified totals would omit its sales."""


def unify_platforms(lake: Lake, deliveries: DataFrame) -> Table:
    """Load every platform's ``deliveries``, then rebuild the unified Silver and Gold tables. Returns the revenue table.

    A failed platform does not block the others from loading, but Gold is built only if all succeed.
    Bronze deduplicates on the delivery number, so an interrupted run is safe to retry.
    """
    platform = col("platform")
    source_name = when(platform.isin(*platforms.PLATFORMS), platform).otherwise(
        UNDECLARED
    )
    revenue = lake.table(UNIFIED_REVENUE)
    with tidy():
        load_tasks = (
            partial(
                _land_platform,
                lake,
                SOURCES[name],
                deliveries.filter(source_name == name),
            )
            for name in SOURCES
        )
        run_concurrently(lake.spark, *load_tasks)
        tickets = lake.table(TICKETS.silver).read()
        landed = materialize(read_landed_deliveries(lake))
        combined, groups = run_concurrently(
            lake.spark,
            lambda: combine_platforms(lake, tickets, landed).read(),
            lambda: materialize(identity.identity_groups(tickets, landed)),
        )
        lake.table(UNIFIED_EVENTS).replace(platforms.unified_events(groups))
        revenue.replace(platforms.unified_revenue(combined, groups))
    return revenue


def read_landed_deliveries(lake: Lake) -> DataFrame:
    """Read all platforms' Bronze records and parse them back into the source schema."""
    records = union_by_name(
        lake.table(source.bronze).read() for source in SOURCES.values()
    )
    return records.select(
        inline(array(from_json("record", SCHEMAS["platform_tickets"], _JSON_OPTIONS)))
    )


def _land_platform(lake: Lake, source: Source, deliveries: DataFrame) -> None:
    # A plain literal would be constant-folded into the join with the batch counts, leaving it without a join key.
    batch_id = explode(array(lit(f"{source.name}-{uuid.uuid4().hex}"))).alias(
        "batch_id"
    )
    record = to_json(struct("*"), _JSON_OPTIONS).alias("record")
    delivery = stage_batches(lake, source, deliveries.select(batch_id, record))
    if failed := delivery.land().filter(col("status") != control.COMPLETE).first():
        raise PlatformNotLanded(
            f"Batch {failed.batch_id} failed: {failed.error_message}"
        )
