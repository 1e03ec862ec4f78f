"""Sales reports over Silver. A ticket counts as sold unless it is cancelled, refunded or has no status."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import sales
from tallylake.queries import sql_parts as sql
from tallylake.queries.gold import DIM_EVENTS_CURRENT_SQL
from tallylake.sources.datasets import read

_DAILY_EVENT_REVENUE = f"""(
    SELECT event_id, purchase_timestamp::DATE AS revenue_date, count(*) AS total_tickets,
        {sql.total("coalesce(sum(price), 0)")} AS total_revenue
    FROM fact_tickets WHERE {sql.IS_SOLD} AND event_id IS NOT NULL AND purchase_timestamp IS NOT NULL GROUP BY 1, 2)"""


def price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each event's tickets and revenue by price band: small, medium, large or enterprise."""
    return sales.sales_by_price_band(read(spark, data_dir, "fact_tickets"))


PRICE_BUCKETS_SQL = f"""
SELECT event_id, {sql.revenue_band("price")} AS revenue_bucket, count(*) AS total_tickets,
    {sql.total("sum(price)")} AS total_revenue
FROM fact_tickets WHERE {sql.IS_SOLD} GROUP BY 1, 2
"""


def weekly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales per ticket category with the week-over-week revenue change."""
    return sales.weekly_category_sales(read(spark, data_dir, "fact_tickets"))


WEEKLY_CATEGORY_REVENUE_SQL = f"""
WITH weeks AS (
    SELECT date_trunc('week', purchase_timestamp)::DATE AS week_start, category, count(*) AS total_tickets,
        {sql.total("coalesce(sum(price), 0)")} AS total_revenue, {sql.mean_price()} AS avg_ticket_price
    FROM fact_tickets WHERE {sql.IS_SOLD} AND purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT w.*, p.total_revenue AS previous_revenue, {sql.total("w.total_revenue - p.total_revenue")} AS revenue_change
FROM weeks w LEFT JOIN weeks p ON p.category IS NOT DISTINCT FROM w.category AND p.week_start = w.week_start - 7
"""


def venue_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by venue, event and category. A relocated event is counted once, at its current venue."""
    return sales.venue_rollup(read(spark, data_dir, "fact_tickets"))


VENUE_REVENUE_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(venue, event_id, category)))::INT AS depth, venue, event_id, category,
    sum(total_tickets)::BIGINT AS total_tickets, {sql.total("sum(total_revenue)")} AS total_revenue
FROM {sql.revenue()} LEFT JOIN ({DIM_EVENTS_CURRENT_SQL}) USING (event_id)
GROUP BY ROLLUP (venue, event_id, category) HAVING count(*) > 0
"""


def event_sales_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, trailing 7-day and cumulative sales for each event."""
    return sales.sales_curves(read(spark, data_dir, "fact_tickets"))


EVENT_SALES_CURVE_SQL = f"""
SELECT d.*, {sql.total("sum(e.total_revenue) FILTER (e.revenue_date >= d.revenue_date - 6)")} AS trailing_revenue,
    sum(e.total_tickets)::BIGINT AS cumulative_tickets, {sql.total("sum(e.total_revenue)")} AS cumulative_revenue
FROM {_DAILY_EVENT_REVENUE} d JOIN {_DAILY_EVENT_REVENUE} e ON e.event_id = d.event_id AND e.revenue_date <= d.revenue_date
GROUP BY 1, 2, 3, 4
"""


def top_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten events by revenue, with their share of that day's total."""
    return sales.top_events_by_revenue(read(spark, data_dir, "fact_tickets"))


TOP_EVENTS_BY_DAY_SQL = f"""
SELECT revenue_date,
    (row_number() OVER (PARTITION BY revenue_date ORDER BY total_revenue DESC, event_id))::INT AS rank_no,
    event_id, total_tickets, total_revenue,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY revenue_date), 0) AS revenue_share
FROM {_DAILY_EVENT_REVENUE} QUALIFY rank_no <= 10
"""


def event_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ticket counts by status, with its lost and pending revenue."""
    return sales.status_mix(read(spark, data_dir, "fact_tickets"))


EVENT_STATUS_MIX_SQL = f"""
SELECT event_id, count(*) FILTER (ticket_status = 'confirmed') AS confirmed_tickets,
    count(*) FILTER (ticket_status = 'pending') AS pending_tickets,
    count(*) FILTER (ticket_status = 'cancelled') AS cancelled_tickets,
    count(*) FILTER (ticket_status = 'refunded') AS refunded_tickets,
    count(*) - confirmed_tickets - pending_tickets - cancelled_tickets - refunded_tickets AS other_tickets,
    {sql.total("coalesce(sum(price) FILTER (ticket_status = 'pending'), 0)")} AS pending_revenue,
    {sql.total(f"coalesce(sum(price) FILTER (NOT ({sql.IS_SOLD})), 0)")} AS lost_revenue,
    (cancelled_tickets + refunded_tickets) / count(*) AS loss_rate
FROM fact_tickets GROUP BY 1
"""


def revenue_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an event's revenue fell by 40% or more from the same day of the previous week."""
    return sales.revenue_drops(read(spark, data_dir, "fact_tickets"))


REVENUE_DROP_ALERTS_SQL = f"""
WITH days AS {_DAILY_EVENT_REVENUE},
pairs AS (
    SELECT p.event_id, p.revenue_date + 7 AS revenue_date, {sql.total("coalesce(d.total_revenue, 0)")} AS total_revenue,
        p.total_revenue AS previous_revenue
    FROM days p LEFT JOIN days d ON d.event_id = p.event_id AND d.revenue_date = p.revenue_date + 7)
SELECT *, {sql.total("previous_revenue - total_revenue")} AS lost_revenue FROM pairs
WHERE previous_revenue > 0 AND total_revenue * 10 <= previous_revenue * 6
    AND revenue_date <= (SELECT max(revenue_date) FROM days)
"""
