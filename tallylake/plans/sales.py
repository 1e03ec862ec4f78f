"""Sales reports over Silver tickets.

Tickets are pre-aggregated by day or week, so window functions never run over individual tickets.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    date_add,
    desc,
    grouping_id,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallylake.functions.numbers import (
    TOTAL_TYPE,
    band,
    mean_to_cents,
    total,
    sum_or_zero,
)
from tallylake.functions.times import truncate_to_week
from tallylake.operators.dedupe import top_n_per_key
from tallylake.operators.skew import lookup_join
from tallylake.plans.gold import current_events, sold_tickets
from tallylake.runtime.scratch import checkpoint
from tallylake.tickets import UNSOLD_STATUSES, STATUSES


def daily_event_sales(tickets: DataFrame) -> DataFrame:
    """Aggregate sold tickets and revenue by event and purchase date, excluding rows where either is null."""
    return (
        sold_tickets(tickets)
        .filter("event_id IS NOT NULL AND purchase_timestamp IS NOT NULL")
        .groupBy("event_id", "revenue_date")
        .agg(
            count("*").alias("total_tickets"),
            sum_or_zero("price").alias("total_revenue"),
        )
    )


def sales_by_price_band(tickets: DataFrame) -> DataFrame:
    """Aggregate sold tickets and revenue by event and price band."""
    return (
        sold_tickets(tickets)
        .groupBy("event_id", band(col("price")).alias("revenue_bucket"))
        .agg(count("*").alias("total_tickets"), total("price").alias("total_revenue"))
    )


def weekly_category_sales(tickets: DataFrame) -> DataFrame:
    """Return weekly sales per category, with the previous calendar week's revenue and the week-over-week change."""
    weekly_sales = (
        sold_tickets(tickets)
        .filter(col("purchase_timestamp").isNotNull())
        .groupBy(
            truncate_to_week(col("purchase_timestamp")).alias("week_start"), "category"
        )
        .agg(
            count("*").alias("total_tickets"),
            sum_or_zero("price").alias("total_revenue"),
            mean_to_cents(F.sum("price"), count("price")).alias("avg_ticket_price"),
        )
    )
    previous_week_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = weekly_sales.withColumn(
        "previous_revenue", F.max("total_revenue").over(previous_week_window)
    )
    return with_previous.withColumn(
        "revenue_change",
        (col("total_revenue") - col("previous_revenue")).cast(TOTAL_TYPE),
    )


def venue_rollup(tickets: DataFrame) -> DataFrame:
    """Roll up sales by current venue, event and category. ``depth`` is the number of columns a row is grouped by."""
    sales = (
        sold_tickets(tickets)
        .groupBy("event_id", "category")
        .agg(count("*").alias("tickets"), F.sum("price").alias("revenue"))
    )
    levels = ("venue", "event_id", "category")
    rolled_up = (
        lookup_join(
            sales, current_events(tickets).select("event_id", "venue"), "event_id"
        )
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("tickets").alias("total_tickets"),
            total("revenue").alias("total_revenue"),
        )
    )
    return rolled_up.filter("total_tickets > 0").select(
        "depth", *levels, "total_tickets", "total_revenue"
    )


def sales_curves(tickets: DataFrame) -> DataFrame:
    """Return daily sales per event, with trailing seven-day revenue and cumulative totals."""
    event_window = Window.partitionBy("event_id").orderBy(unix_date("revenue_date"))
    cumulative_window = event_window.rangeBetween(Window.unboundedPreceding, 0)
    return daily_event_sales(tickets).withColumns(
        {
            "trailing_revenue": F.sum("total_revenue")
            .over(event_window.rangeBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "cumulative_tickets": F.sum("total_tickets").over(cumulative_window),
            "cumulative_revenue": F.sum("total_revenue")
            .over(cumulative_window)
            .cast(TOTAL_TYPE),
        }
    )


def top_events_by_revenue(tickets: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` events by revenue for each day, with their share of that day's total revenue."""
    daily_sales = checkpoint(daily_event_sales(tickets))
    top_events = top_n_per_key(
        daily_sales, ["revenue_date"], [desc("total_revenue"), "event_id"], n, "rank_no"
    )
    daily_totals = daily_sales.groupBy("revenue_date").agg(
        F.sum("total_revenue").cast("double").alias("day_revenue")
    )
    share = try_divide(col("total_revenue").cast("double"), "day_revenue").alias(
        "revenue_share"
    )
    return top_events.join(daily_totals, "revenue_date").select(
        "revenue_date", "rank_no", "event_id", "total_tickets", "total_revenue", share
    )


def status_mix(tickets: DataFrame) -> DataFrame:
    """Return ticket counts by status, pending and lost revenue, and the loss rate for each event."""
    status = col("ticket_status")
    price = col("price")
    is_lost = status.isin(*UNSOLD_STATUSES)
    return tickets.groupBy("event_id").agg(
        *(count_if(status == name).alias(f"{name}_tickets") for name in STATUSES),
        count_if(status.isNull() | ~status.isin(*STATUSES)).alias("other_tickets"),
        sum_or_zero(when(status == "pending", price)).alias("pending_revenue"),
        sum_or_zero(when(is_lost, price)).alias("lost_revenue"),
        (count_if(is_lost) / count("*")).alias("loss_rate"),
    )


def revenue_drops(tickets: DataFrame, threshold: Decimal = Decimal("0.4")) -> DataFrame:
    """Return the days on which an event's revenue fell week over week by at least the fraction ``threshold``.

    Each day with revenue is compared with the day one week later, so drops to zero sales are also detected.
    """
    next_week_window = (
        Window.partitionBy("event_id")
        .orderBy(unix_date("revenue_date"))
        .rangeBetween(7, 7)
    )
    daily_sales = checkpoint(daily_event_sales(tickets))
    week_over_week = daily_sales.select(
        "event_id",
        date_add("revenue_date", 7).alias("revenue_date"),
        zeroifnull(F.max("total_revenue").over(next_week_window))
        .cast(TOTAL_TYPE)
        .alias("total_revenue"),
        col("total_revenue").alias("previous_revenue"),
    )
    max_date = daily_sales.agg(F.max("revenue_date")).scalar()
    current = col("total_revenue")
    previous = col("previous_revenue")
    drops = week_over_week.filter(
        (previous > 0)
        & (current <= previous * lit(1 - threshold))
        & (col("revenue_date") <= max_date)
    )
    return drops.withColumn("lost_revenue", (previous - current).cast(TOTAL_TYPE))
