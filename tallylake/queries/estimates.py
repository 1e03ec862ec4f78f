"""Approximate aggregates and predictions from Silver. The SQL computes exact results to test the estimates against."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.functions.times import moment
from tallylake.jobs import risk
from tallylake.plans import audience, forecast
from tallylake.plans.risk import with_outcome
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read
from tallylake.storage.lake import Lake

TRAINING_CUTOFF = datetime(2025, 4, 14)


def approx_event_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct attendees per event and week, per event and overall."""
    return audience.estimate_distinct_attendees(read(spark, data_dir, "fact_tickets"))


EXACT_EVENT_ATTENDEES_SQL = """
SELECT ['event_week', 'event', 'all'][bit_count(grouping(event_id, week_start)) + 1] AS grain, event_id, week_start,
    count(*) AS row_count, count(DISTINCT attendee_email_hash) AS attendees
FROM (SELECT *, date_trunc('week', purchase_timestamp)::DATE AS week_start FROM fact_tickets)
WHERE event_id IS NOT NULL AND week_start IS NOT NULL AND attendee_email_hash IS NOT NULL
GROUP BY ROLLUP (event_id, week_start) HAVING count(*) > 0
"""


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of purchase-to-load lag per load date, to show how late the data arrives."""
    return audience.load_lag_quantiles(read(spark, data_dir, "fact_tickets"))


SORTED_LOAD_LAGS_SQL = """
SELECT loaded_at::DATE AS load_date,
    list_sort(list(floor((epoch_us(loaded_at) - epoch_us(purchase_timestamp)) * 0.000001)::BIGINT)) AS lags
FROM fact_tickets WHERE loaded_at IS NOT NULL AND purchase_timestamp IS NOT NULL GROUP BY 1
"""


def frequent_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendee hashes that appear on at least 0.1% of all tickets, such as resellers and shared addresses."""
    return audience.find_frequent_attendees(read(spark, data_dir, "fact_tickets"))


FREQUENT_ATTENDEES_SQL = """
SELECT attendee_email_hash, count(*) AS estimated_tickets,
    (SELECT count(attendee_email_hash) FROM fact_tickets) AS all_tickets
FROM fact_tickets WHERE attendee_email_hash IS NOT NULL GROUP BY 1
HAVING count(*) * 1000 >= (SELECT count(attendee_email_hash) FROM fact_tickets)
"""


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a cancellation risk model on tickets purchased before ``cutoff``, then score the later ones."""
    lake = open_lake(spark, data_dir, lake)
    tickets = read(spark, data_dir, "fact_tickets")
    is_before_cutoff = col("purchase_timestamp") < moment(cutoff)
    risk.train(lake, tickets.filter(is_before_cutoff))
    scored = with_outcome(risk.score(lake, tickets.filter(~is_before_cutoff)))
    return scored.select(
        "ticket_id", "category", "purchase_timestamp", "was_lost", "risk"
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend and day-of-week seasonality to each category's daily revenue, and forecast the next seven days."""
    return forecast.forecast_revenue(read(spark, data_dir, "fact_tickets"))
