"""Change history and point-in-time revenue derived from ticket versions in Bronze."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallylake.functions.numbers import total
from tallylake.functions.times import truncate_to_date, seconds_between
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.skew import find_hot_keys
from tallylake.operators.timeline import (
    max_before,
    min_after,
    sum_before,
    with_skew_aware_running_aggregates,
)
from tallylake.plans.gold import sold_tickets
from tallylake.plans.silver import valid_versions
from tallylake.tickets import TICKETS

# A redelivered ticket creates a new version only if one of these columns changes.
TRACKED_COLUMNS = (
    "event_id",
    "category",
    "price",
    "ticket_status",
    "purchase_timestamp",
)


def version_history(bronze: DataFrame) -> DataFrame:
    """Build each ticket's SCD Type 2 history, with version numbers and validity intervals based on load time."""
    return _detect_versions(bronze).select(
        "ticket_id",
        (zeroifnull("earlier_versions") + 1).alias("version_no"),
        *TRACKED_COLUMNS,
        col("loaded_at").alias("valid_from"),
        col("next.loaded_at").alias("valid_to"),
    )


def status_moves(bronze: DataFrame) -> DataFrame:
    """Return the transition count, distinct ticket count and mean hours to transition for each status pair."""
    from_status = col("ticket_status")
    to_status = col("next.ticket_status")
    transitions = _detect_versions(bronze).filter(
        col("next").isNotNull() & ~from_status.eqNullSafe(to_status)
    )
    total_seconds = F.sum(
        seconds_between(col("loaded_at"), col("next.loaded_at"))
    ).cast("double")
    return transitions.groupBy(
        from_status.alias("from_status"), to_status.alias("to_status")
    ).agg(
        count("*").alias("moves"),
        count_distinct("ticket_id").alias("tickets"),
        (total_seconds / count("*") / 3600).alias("mean_hours"),
    )


def revenue_at_closes(bronze: DataFrame, close_dates: Sequence[date]) -> DataFrame:
    """Compute daily revenue as of 00:00 on each of ``close_dates`` in a single pass over Bronze.

    Tickets are deduplicated to one version per close: the latest loaded since the previous close.
    That version remains current until a later close supersedes it with a newer one.
    """
    sorted_closes = sorted(set(close_dates))
    load_date = truncate_to_date(col("loaded_at"))
    first_close = coalesce(
        *(when(load_date < close_date, close_date) for close_date in sorted_closes)
    )
    before_cutoff = bronze.filter(load_date < sorted_closes[-1]).withColumn(
        "first_close", first_close
    )
    versions = valid_versions(before_cutoff, TICKETS.narrowed("ticket_status"))
    effective_versions = latest_per_key(
        versions, ["ticket_id", "first_close"], TICKETS.version_order
    ).withColumn(
        "replaced_at",
        lead("first_close").over(
            Window.partitionBy("ticket_id").orderBy("first_close")
        ),
    )
    interval_totals = (
        sold_tickets(effective_versions)
        .groupBy("revenue_date", "first_close", "replaced_at")
        .agg(count("*").alias("tickets"), F.sum("price").alias("revenue"))
    )
    return (
        interval_totals.withColumn("as_of", explode(lit(sorted_closes)))
        .filter("as_of >= first_close AND (replaced_at IS NULL OR as_of < replaced_at)")
        .groupBy("as_of", "revenue_date")
        .agg(
            F.sum("tickets").alias("total_tickets"),
            total("revenue").alias("total_revenue"),
        )
    )


def _detect_versions(bronze: DataFrame) -> DataFrame:
    """Return each version's first row, with its ``earlier_versions`` count and the ``next`` load time and status."""
    timestamped = bronze.filter(col("loaded_at").isNotNull())
    hot_keys = find_hot_keys(timestamped, TICKETS.record_key())
    keyed = valid_versions(timestamped, TICKETS.narrowed(*TRACKED_COLUMNS)).filter(
        col("ticket_id").isNotNull()
    )
    deduplicated = latest_per_key(
        keyed, ["ticket_id", "loaded_at"], TICKETS.version_order
    )
    state = struct(*TRACKED_COLUMNS).alias("state")
    with_previous = with_skew_aware_running_aggregates(
        deduplicated.select("ticket_id", "loaded_at", *TRACKED_COLUMNS),
        "ticket_id",
        "loaded_at",
        hot_keys,
        previous=max_before(struct("loaded_at", state)),
    )
    return with_skew_aware_running_aggregates(
        with_previous.filter(~state.eqNullSafe(col("previous.state"))).drop("previous"),
        "ticket_id",
        "loaded_at",
        hot_keys,
        earlier_versions=sum_before(lit(1)),
        next=min_after(struct("loaded_at", "ticket_status")),
    )
