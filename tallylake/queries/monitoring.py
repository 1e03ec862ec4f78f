"""Ingest monitoring queries: batch health, freshness, anomaly detection and source schema drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import anomalies, monitoring
from tallylake.queries import sql_parts as sql
from tallylake.queries.quality import UNACCEPTED_SQL
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read, stream
from tallylake.storage.lake import Lake
from tallylake.streaming import monitors
from tallylake.tickets import TICKETS

FRESHNESS_CHECK_TIME = datetime(2025, 6, 9)


def batch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, failed, open and slow batches per entity and day, with expected and loaded record totals."""
    return monitoring.daily_batch_health(read(spark, data_dir, "batch_audit"))


BATCH_HEALTH_DAILY_SQL = """
WITH batches AS (
    SELECT min(created_at) AS created, min(entity_name) AS entity_name,
        max(record_count_expected) AS expected, max(record_count_loaded) AS loaded,
        CASE WHEN bool_or(status = 'FAILED') THEN 'failed' WHEN bool_or(status = 'BRONZE_COMPLETE') THEN 'complete'
            ELSE 'open' END AS state,
        min(updated_at) FILTER (status = 'BRONZE_COMPLETE') AS completed
    FROM batch_audit GROUP BY batch_id)
SELECT created::DATE AS batch_date, entity_name, count(*) FILTER (state = 'complete') AS complete_batches,
    count(*) FILTER (state = 'failed') AS failed_batches, count(*) FILTER (state = 'open') AS open_batches,
    count(*) FILTER (state = 'complete' AND completed > created + INTERVAL 600 SECOND) AS slow_batches,
    coalesce(sum(expected), 0)::BIGINT AS records_expected, coalesce(sum(loaded), 0)::BIGINT AS records_loaded
FROM batches GROUP BY 1, 2
"""


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Return the time since each entity's last Bronze load and its longest gap between consecutive loads."""
    return monitoring.freshness(
        read(spark, data_dir, "raw_tickets"), read(spark, data_dir, "batch_audit"), now
    )


SOURCE_FRESHNESS_SQL = f"""
WITH loads AS (
    SELECT DISTINCT entity_name, loaded_at FROM raw_tickets
    LEFT JOIN (SELECT batch_id, min(entity_name) AS entity_name FROM batch_audit GROUP BY 1) USING (batch_id)
    WHERE loaded_at IS NOT NULL)
SELECT entity_name, count(*) AS loads, max(loaded_at) AS last_loaded_at,
    floor((epoch_us(TIMESTAMP '{FRESHNESS_CHECK_TIME}') - epoch_us(max(loaded_at))) * 0.000001)::BIGINT AS age_seconds,
    max(gap) // 1000000 AS longest_gap_seconds
FROM (
    SELECT *, epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER (PARTITION BY entity_name ORDER BY loaded_at)) AS gap
    FROM loads)
GROUP BY 1
"""


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous batch sizes and arrival gaps against each entity's baseline by hour and weekday."""
    return anomalies.detect_batch_anomalies(read(spark, data_dir, "batch_audit"))


def partner_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``batch_volume_anomalies`` checks to the many partner feeds, each of which has its own schedule."""
    return anomalies.detect_batch_anomalies(read(spark, data_dir, "partner_batches"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Bronze's JSON fields and types to detect new, renamed and retyped fields and when they first appeared."""
    return monitoring.profile_json_fields(read(spark, data_dir, "raw_tickets"), TICKETS)


SCHEMA_DRIFT_SQL = f"""
WITH members AS (
    SELECT batch_id, loaded_at, m.key AS member_name,
        CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type
    FROM (FROM raw_tickets WHERE json_type({sql.as_json("ticket_data")}) = 'OBJECT'), json_each(ticket_data) m)
SELECT member_name, json_type, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    (json_type = 'number' AND member_name = 'price')
        OR (json_type = 'string' AND member_name IN ('ticket_id', 'event_id', 'event_name', 'venue', 'category',
            'currency', 'status', 'purchase_timestamp', 'attendee_email_hash')) AS is_expected
FROM members GROUP BY 1, 2
"""


def purchase_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert purchase times to UTC and flag those whose revenue date would change if Silver applied the UTC offset."""
    return monitoring.purchase_times_in_utc(read(spark, data_dir, "raw_tickets"))


PURCHASE_INSTANTS_SQL = f"""
SELECT batch_id, ticket_id, given_text, {sql.parse_utc_timestamp("given_text")} AS utc_time,
    replace(strftime(utc_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS utc_text,
    strftime(utc_time, '%Y-%m-%d') <> given_text[:10] AS moves_day
FROM (
    SELECT batch_id, {sql.member("ticket_data", "ticket_id")} AS ticket_id,
        {sql.member("ticket_data", "purchase_timestamp")} AS given_text
    FROM raw_tickets WHERE json_type({sql.as_json("ticket_data")}, '$.purchase_timestamp') = 'VARCHAR')
"""


def stream_load_monitor(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count incoming Bronze rows, rejected rows and data quality violations in five-minute windows of load time."""
    lake = open_lake(spark, data_dir, lake)
    monitors.monitor_loads(
        lake, stream(spark, data_dir, "raw_tickets")
    ).awaitTermination()
    return lake.table(monitors.LOAD_WINDOWS).read()


STREAM_LOAD_MONITOR_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, loaded_at) AS window_start, count(*) AS bronze_rows,
    count(reason) AS rejected_rows,
    count(*) FILTER (reason IS NULL AND (ticket_id IS NULL OR event_id IS NULL)) AS null_key_rows,
    count(*) FILTER (reason IS NULL AND ({" OR ".join(UNACCEPTED_SQL.values())})) AS unaccepted_rows
FROM {sql.validate_bronze("raw_tickets")} WHERE loaded_at IS NOT NULL GROUP BY 1
"""
