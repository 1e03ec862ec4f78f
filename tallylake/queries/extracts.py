"""Extract queries for the vendor's ticket table: watermarks, extract windows, pagination and backfill."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.jobs.ingest import get_stage
from tallylake.plans import documents, extracts, silver
from tallylake.queries import sql_parts as sql
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read
from tallylake.sources.stage import assign_unordered_positions
from tallylake.storage.lake import Lake
from tallylake.tickets import TICKETS

# Default run times for the next extract and the backfill, in source system time.
EXTRACT_RUN_TIME = datetime(2025, 6, 12)
BACKFILL_RUN_TIME = datetime(2025, 6, 16)

_RECORD_COLUMNS = ", ".join(field.member for field in TICKETS.fields)


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's watermark and the mode of its next extract: incremental, backfill or invalid."""
    entities = extracts.distinct_entities(
        read(spark, data_dir, "source_tickets"), TICKETS
    )
    return extracts.with_extract_modes(entities, read(spark, data_dir, "watermarks"))


WATERMARK_LOOKUP_SQL = f"SELECT * FROM {sql.WATERMARK_MODES}"


def extract_window(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_RUN_TIME
) -> DataFrame:
    """Return the next extract: tickets after each entity's watermark, or from the last seven days if it has none."""
    tickets = read(spark, data_dir, "source_tickets")
    watermarks = read(spark, data_dir, "watermarks")
    return extracts.extract_window(tickets, watermarks, TICKETS, clock)


_LOWER_BOUNDS_SQL = f"""(
    SELECT entity_name, extract_mode = 'backfill' AS is_backfill,
        coalesce(since_utc, TIMESTAMP '{EXTRACT_RUN_TIME}' - INTERVAL 7 DAY) AS watermark_used
    FROM {sql.WATERMARK_MODES} WHERE extract_mode <> 'invalid')"""

EXTRACT_WINDOW_SQL = f"""
SELECT entity_name, is_backfill, {_RECORD_COLUMNS}
FROM source_tickets JOIN {_LOWER_BOUNDS_SQL} USING (entity_name)
WHERE purchase_timestamp > watermark_used AND purchase_timestamp <= TIMESTAMP '{EXTRACT_RUN_TIME}'
"""


def extract_summary(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACT_RUN_TIME
) -> DataFrame:
    """Return the lower bound, row count and page count of each entity's next extract without running it."""
    tickets = read(spark, data_dir, "source_tickets")
    watermarks = read(spark, data_dir, "watermarks")
    return extracts.extract_summary(tickets, watermarks, TICKETS, clock)


EXTRACT_SUMMARY_SQL = f"""
SELECT *, greatest(1, ceil(total / per_page))::BIGINT AS total_pages, total > per_page AS has_more
FROM (
    SELECT entity_name, watermark_used, coalesce(n, 0) AS total, if(is_backfill, 500, 100) AS per_page
    FROM {_LOWER_BOUNDS_SQL}
    LEFT JOIN (SELECT entity_name, count(*) AS n FROM ({EXTRACT_WINDOW_SQL}) GROUP BY 1) USING (entity_name))
"""


def ordered_pages(
    spark: SparkSession,
    data_dir: str,
    per_page: int = extracts.PAGE_SIZE,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate each entity's tickets in stable purchase order for export. Return all pages, or only ``page_no``."""
    tickets = read(spark, data_dir, "source_tickets").select(
        "entity_name", "ticket_id", "purchase_timestamp"
    )
    paginated = extracts.paginate(tickets, TICKETS, per_page)
    if page_no is not None:
        paginated = paginated.filter(col("page_no") == page_no)
    return paginated.select(
        "entity_name", "page_no", "position_no", "ticket_id", "purchase_timestamp"
    )


ORDERED_PAGES_SQL = """
SELECT entity_name, n // 100 + 1 AS page_no, (n % 100 + 1)::INT AS position_no, ticket_id, purchase_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_name ORDER BY purchase_timestamp, ticket_id NULLS LAST) - 1 AS n
    FROM source_tickets WHERE purchase_timestamp IS NOT NULL)
"""


def backfill_to_stage(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    clock: datetime = BACKFILL_RUN_TIME,
    batch_id: str = "000001",
) -> DataFrame:
    """Stage the last seven days of all entities as one batch, and return the tickets as read back from its files."""
    stage = get_stage(open_lake(spark, data_dir, lake), TICKETS)
    tickets = extracts.backfill_window(
        read(spark, data_dir, "source_tickets"), TICKETS, clock
    )
    batch_columns = {"batch_id": lit(batch_id), "record_count": lit(tickets.count())}
    stage.upload(
        assign_unordered_positions(
            tickets.select(TICKETS.record_text()).withColumns(batch_columns)
        )
    )
    records = documents.flatten(stage.files([batch_id]), TICKETS.record_column)
    source_columns = (col(field.column).alias(field.member) for field in TICKETS.fields)
    return silver.parse_records(records, TICKETS).select("batch_id", *source_columns)


BACKFILL_TO_STAGE_SQL = f"""
SELECT '000001' AS batch_id, {_RECORD_COLUMNS} FROM source_tickets
WHERE purchase_timestamp > TIMESTAMP '{BACKFILL_RUN_TIME}' - INTERVAL 7 DAY
    AND purchase_timestamp <= TIMESTAMP '{BACKFILL_RUN_TIME}'
"""
