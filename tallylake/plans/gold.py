"""Gold models built from Silver tickets: the event dimension and daily revenue."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallylake.functions.numbers import mean_to_cents, total
from tallylake.functions.times import truncate_to_date, moment
from tallylake.operators.grouping import aggregate
from tallylake.operators.merge import union_by_name
from tallylake.operators.numbering import number_rows
from tallylake.tickets import UNSOLD_STATUSES

EVENT_LABEL_COLUMNS = ("event_id", "event_name", "venue")
REVENUE_GRAIN = ("revenue_date", "event_id", "event_name", "category")


def is_sold() -> Column:
    """Return whether a ticket is sold: its status is non-null and neither cancelled nor refunded."""
    return col("ticket_status").isNotNull() & ~col("ticket_status").isin(
        *UNSOLD_STATUSES
    )


def sold_tickets(tickets: DataFrame) -> DataFrame:
    """Filter to sold tickets and add the purchase date as ``revenue_date``."""
    return tickets.filter(is_sold()).withColumn(
        "revenue_date", truncate_to_date(col("purchase_timestamp"))
    )


def event_dimension(tickets: DataFrame, created_at: datetime) -> DataFrame:
    """Return distinct (event ID, name, venue) rows with a gapless surrogate ``event_key`` in that sort order."""
    labels = (
        tickets.filter(col("event_id").isNotNull())
        .select(*EVENT_LABEL_COLUMNS)
        .distinct()
    )
    numbered = number_rows(
        labels, [asc_nulls_last(name) for name in EVENT_LABEL_COLUMNS], "event_key"
    )
    return numbered.select(
        "event_key", *EVENT_LABEL_COLUMNS, moment(created_at).alias("created_at")
    )


def current_events(tickets: DataFrame) -> DataFrame:
    """Return one row per event with the name and venue of its latest purchase, preferring those that have both."""
    labels = (
        tickets.filter(col("event_id").isNotNull())
        .groupBy(*EVENT_LABEL_COLUMNS)
        .agg(
            F.min("purchase_timestamp").alias("first"),
            F.max("purchase_timestamp").alias("last"),
        )
    )
    name = col("event_name")
    venue = col("venue")
    last_purchase = col("last")
    age = moment(datetime.max) - last_purchase
    sort_key = struct(
        name.isNull() | venue.isNull(),
        age.isNull(),
        age,
        name.isNull(),
        name,
        venue.isNull(),
        venue,
    )
    events = labels.groupBy("event_id").agg(
        F.min(sort_key).alias("best"),
        count("*").alias("label_count"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
    )
    return events.select(
        "event_id",
        "best.event_name",
        "best.venue",
        "label_count",
        "first_purchase",
        "last_purchase",
    )


def daily_revenue(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket count, revenue and average price by purchase date, event and category."""
    return revenue_from_deltas(revenue_deltas(tickets)).drop("priced_tickets")


def revenue_deltas(tickets: DataFrame, sign: int = 1) -> DataFrame:
    """Return one revenue delta per sold ticket. A ``sign`` of -1 produces retractions."""
    return sold_tickets(tickets).select(
        *REVENUE_GRAIN,
        lit(sign).alias("total_tickets"),
        (col("price") * sign).alias("total_revenue"),
        when(col("price").isNotNull(), sign).otherwise(0).alias("priced_tickets"),
    )


def sum_revenue_deltas(deltas: DataFrame) -> DataFrame:
    """Sum revenue deltas into one row per group."""
    return aggregate(
        deltas,
        REVENUE_GRAIN,
        F.sum("total_tickets").alias("total_tickets"),
        total("total_revenue").alias("total_revenue"),
        F.sum("priced_tickets").alias("priced_tickets"),
    )


def revenue_from_deltas(deltas: DataFrame) -> DataFrame:
    """Build revenue rows from deltas, which may include existing revenue rows. Drop groups without tickets."""
    revenue = col("total_revenue")
    priced_tickets = col("priced_tickets")
    groups = sum_revenue_deltas(deltas).filter(col("total_tickets") > 0)
    return groups.select(
        *REVENUE_GRAIN,
        "total_tickets",
        when(priced_tickets > 0, revenue).alias("total_revenue"),
        mean_to_cents(revenue, priced_tickets).alias("avg_ticket_price"),
        priced_tickets,
    )


def revenue_adjustments(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the net delta for each group that changes when ``added`` tickets replace ``removed`` tickets."""
    net_deltas = sum_revenue_deltas(
        union_by_name([revenue_deltas(added), revenue_deltas(removed, sign=-1)])
    )
    return net_deltas.filter(
        "total_tickets != 0 OR priced_tickets != 0 OR total_revenue != 0"
    )


def restated_revenue(
    before: DataFrame, after: DataFrame, reported_until: datetime | None
) -> DataFrame:
    """Return groups whose ticket count or revenue differs between snapshots, through the ``reported_until`` date."""
    snapshots = (
        revenue.filter(
            col("revenue_date") <= truncate_to_date(moment(reported_until))
        ).select(
            *REVENUE_GRAIN,
            col("total_tickets").alias(f"tickets_{side}"),
            col("total_revenue").alias(side),
        )
        for side, revenue in {"before": before, "after": after}.items()
    )
    comparison = (
        union_by_name(snapshots)
        .groupBy(*REVENUE_GRAIN)
        .agg(
            zeroifnull(F.sum("tickets_before")).alias("tickets_before"),
            zeroifnull(F.sum("tickets_after")).alias("tickets_after"),
            total("before").alias("revenue_before"),
            total("after").alias("revenue_after"),
        )
    )
    return comparison.filter(
        "tickets_before != tickets_after OR revenue_before IS DISTINCT FROM revenue_after"
    )
