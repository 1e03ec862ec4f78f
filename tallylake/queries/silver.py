"""Bronze-to-Silver queries: type casting, quarantine, full refresh, incremental loads and streaming."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.silver import backfill_by_week, rebuild_quarantine, refresh_silver
from tallylake.plans import silver
from tallylake.queries import sql_parts as sql
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read, stream
from tallylake.storage.lake import Lake
from tallylake.streaming import layers
from tallylake.tickets import TICKETS


def typed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid, keyed Bronze records into typed ticket columns, keeping all versions."""
    return silver.valid_versions(read(spark, data_dir, "raw_tickets"), TICKETS).select(
        *TICKETS.silver_columns
    )


TYPED_TICKETS_SQL = f"SELECT {sql.SILVER_COLUMNS} FROM {sql.select_valid_rows()}"


def bronze_rejects(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine Bronze rows that fail Silver validation and return them with their rejection reasons."""
    return rebuild_quarantine(
        open_lake(spark, data_dir, lake, TICKETS.bronze), TICKETS
    ).read()


BRONZE_REJECTS_SQL = f"""
SELECT batch_id, ticket_data, source_file, loaded_at, reason FROM {sql.validate_bronze("raw_tickets")} WHERE reason IS NOT NULL
"""


def silver_full_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild Silver from all of Bronze with each ticket's latest version. ``strict`` fails on a malformed record."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze)
    return refresh_silver(lake, TICKETS, full_refresh=True, strict=strict).read()


SILVER_FULL_REFRESH_SQL = f"SELECT {sql.SILVER_COLUMNS} FROM {sql.select_latest_rows()}"


def silver_incremental(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the Bronze rows loaded since the last run into the stored Silver table, and return that table."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze)
    return refresh_silver(
        lake, TICKETS, start_from=read(spark, data_dir, "fact_tickets")
    ).read()


SILVER_INCREMENTAL_SQL = f"SELECT * FROM {sql.MERGED_SILVER}"


def silver_weekly_increments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill Silver from Bronze one load week at a time, logging each run's insert and update counts."""
    return backfill_by_week(
        open_lake(spark, data_dir, lake), TICKETS, read(spark, data_dir, "raw_tickets")
    ).read()


_WEEKLY_BRONZE = """(
    SELECT *, date_trunc('week', loaded_at)::DATE AS week_start FROM raw_tickets WHERE loaded_at IS NOT NULL)"""

SILVER_WEEKLY_INCREMENTS_SQL = f"""
WITH deltas AS (
    SELECT week_start, ticket_id IS NULL OR week_start = min(week_start) OVER (PARTITION BY ticket_id) AS is_new
    FROM {sql.select_latest_rows(_WEEKLY_BRONZE, per="week_start, ticket_id")}),
runs AS (
    SELECT week_start, bronze_rows, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated
    FROM (SELECT week_start, count(*) AS bronze_rows FROM {_WEEKLY_BRONZE} GROUP BY 1)
    LEFT JOIN deltas USING (week_start) GROUP BY 1, 2)
SELECT *, (sum(inserted) OVER (ORDER BY week_start))::BIGINT AS silver_rows FROM runs
"""


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert a stream of Bronze rows into Silver. An older version never overwrites a newer one."""
    lake = open_lake(spark, data_dir, lake)
    layers.start_silver_stream(
        lake, TICKETS, stream(spark, data_dir, "raw_tickets")
    ).awaitTermination()
    return (
        layers.get_streaming_silver_table(lake, TICKETS)
        .read()
        .select(*TICKETS.silver_columns)
    )


STREAM_SILVER_UPSERT_SQL = f"{SILVER_FULL_REFRESH_SQL} WHERE ticket_id IS NOT NULL"
