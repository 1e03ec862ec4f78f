"""Ticket change history and point-in-time revenue, derived from the record versions in Bronze."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import history
from tallylake.queries import sql_parts as sql
from tallylake.sources.datasets import read

WEEKLY_AS_OF_DATES = tuple(
    date(2025, 5, 5) + timedelta(weeks=week) for week in range(6)
)


def ticket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's SCD Type 2 history, with a validity range per version. Unchanged resends are ignored."""
    return history.version_history(read(spark, data_dir, "raw_tickets"))


TICKET_VERSION_HISTORY_SQL = f"""
SELECT ticket_id, row_number() OVER timeline AS version_no, event_id, category, price, ticket_status,
    purchase_timestamp, loaded_at AS valid_from, lead(loaded_at) OVER timeline AS valid_to
FROM (
    SELECT *, (event_id, category, price, ticket_status, purchase_timestamp) AS state
    FROM {sql.select_latest_rows(per="ticket_id, loaded_at")} WHERE ticket_id IS NOT NULL AND loaded_at IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticket_id ORDER BY loaded_at))
WINDOW timeline AS (PARTITION BY ticket_id ORDER BY loaded_at)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket status transitions and compute the mean time between the two versions' Bronze loads."""
    return history.status_moves(read(spark, data_dir, "raw_tickets"))


STATUS_TRANSITIONS_SQL = f"""
WITH versions AS ({TICKET_VERSION_HISTORY_SQL})
SELECT a.ticket_status AS from_status, b.ticket_status AS to_status, count(*) AS moves,
    count(DISTINCT a.ticket_id) AS tickets, avg(epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 3.6e9 AS mean_hours
FROM versions a JOIN versions b ON b.ticket_id = a.ticket_id AND b.version_no = a.version_no + 1
WHERE a.ticket_status IS DISTINCT FROM b.ticket_status GROUP BY 1, 2
"""


def revenue_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = WEEKLY_AS_OF_DATES
) -> DataFrame:
    """Return a point-in-time snapshot of daily revenue per as-of date. Later loads never change earlier snapshots."""
    return history.revenue_at_closes(read(spark, data_dir, "raw_tickets"), as_of_dates)


REVENUE_AS_OF_SQL = " UNION ALL ".join(
    f"""SELECT DATE '{as_of}' AS as_of, purchase_timestamp::DATE AS revenue_date, count(*) AS total_tickets,
        {sql.total("sum(price)")} AS total_revenue
    FROM {sql.select_latest_rows(f"(FROM raw_tickets WHERE loaded_at < TIMESTAMP '{as_of}')")} WHERE {sql.IS_SOLD} GROUP BY 2"""
    for as_of in WEEKLY_AS_OF_DATES
)
