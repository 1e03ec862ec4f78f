"""Lake initialization and end-to-end ingest cycles for a source table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallylake.jobs import setup
from tallylake.jobs.control import AUDIT, WATERMARKS
from tallylake.jobs.ingest import ingest_table
from tallylake.jobs.schedule import run_schedule
from tallylake.jobs.silver import refresh_silver
from tallylake.operators.merge import union_by_name
from tallylake.operators.skew import lookup_join
from tallylake.plans.reconciliation import count_known_and_new_ids
from tallylake.queries import sql_parts as sql
from tallylake.queries.extracts import EXTRACT_RUN_TIME
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read
from tallylake.sources.declaration import INTEGER, TIME, Field, Source
from tallylake.storage.lake import Lake
from tallylake.tickets import FACT_REVENUE, TICKETS

RESTART_RUN_TIMES = (EXTRACT_RUN_TIME, datetime(2025, 6, 14), datetime(2025, 6, 16))

CLICKSTREAM = Source(
    name="web_analytics",
    entity="clicks",
    key="event_id",
    time="ts",
    fields=(
        Field("event_id", INTEGER),
        Field("ts", TIME),
        Field("user_id", INTEGER),
        Field("event_type"),
    ),
    version_order=("ts", "user_id", "event_type"),
)
CLICKSTREAM_RUN_TIMES = (datetime(2024, 1, 8), datetime(2024, 2, 1))


def layer_setup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Create the layers, load the existing tables into them, and return the row count of each table, read by name."""
    lake = open_lake(spark, data_dir, lake)
    setup.initialize_lake(lake, data_dir)
    return setup.summarize_state_tables(lake)


LAYER_SETUP_SQL = """
SELECT 'bronze' AS layer, 'raw_tickets' AS table_name, count(*) AS row_count, max(loaded_at) AS newest_at
FROM raw_tickets
UNION ALL SELECT 'silver', 'fact_tickets', count(*), max(loaded_at) FROM fact_tickets
UNION ALL SELECT 'orch', 'batch_audit', count(*), max(updated_at) FROM batch_audit
UNION ALL SELECT 'orch', 'watermarks', count(*), max(updated_at) FROM watermarks
"""


def ingest_cycle(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_time: datetime = EXTRACT_RUN_TIME,
) -> DataFrame:
    """Run one incremental ingest for every entity, and report its status, record counts and new watermark."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze, AUDIT, WATERMARKS)
    return ingest_table(
        lake, TICKETS, read(spark, data_dir, "source_tickets"), run_time
    )


def _cycle_sql(cycle_no: int, run_time: datetime, advance: bool = True) -> str:
    """Build the CTEs for one ingest cycle from the previous cycle's ``marks`` (watermarks) and ``ids`` CTEs."""
    advance_condition = f"{advance} AND record_count_expected > 0"
    return f""",
extract_{cycle_no} AS (
    SELECT entity_name, ticket_id,
        ticket_id IS NULL OR (entity_name = min(entity_name) OVER (PARTITION BY ticket_id)
            AND NOT EXISTS (SELECT 1 FROM ids_{cycle_no - 1} i WHERE i.ticket_id = s.ticket_id)) AS lands
    FROM source_tickets s JOIN marks_{cycle_no - 1} USING (entity_name)
    WHERE extract_mode <> 'invalid' AND purchase_timestamp <= TIMESTAMP '{run_time}'
        AND purchase_timestamp > coalesce(since_utc, TIMESTAMP '{run_time}' - INTERVAL 7 DAY)),
ids_{cycle_no} AS (SELECT ticket_id FROM ids_{cycle_no - 1} UNION SELECT ticket_id FROM extract_{cycle_no}),
marks_{cycle_no} AS (
    SELECT entity_name, extract_mode, count(lands) AS record_count_expected,
        count(*) FILTER (lands) AS record_count_loaded,
        if({advance_condition}, '{run_time.isoformat()}+00:00', m.last_watermark) AS last_watermark,
        if({advance_condition}, TIMESTAMP '{run_time}', m.since_utc) AS since_utc
    FROM (SELECT entity_name, extract_mode, last_watermark, since_utc FROM marks_{cycle_no - 1}) m
    LEFT JOIN extract_{cycle_no} USING (entity_name)
    GROUP BY entity_name, extract_mode, m.last_watermark, m.since_utc)"""


_INITIAL_STATE_CTE = f"WITH marks_0 AS {sql.WATERMARK_MODES}, ids_0 AS {sql.BRONZE_IDS}"
_STATUS_SQL = """CASE WHEN extract_mode = 'invalid' THEN 'FAILED' WHEN record_count_expected = 0 THEN 'SKIPPED'
    ELSE 'BRONZE_COMPLETE' END"""
_CYCLE_RESULT_COLUMNS = "record_count_expected, record_count_loaded, last_watermark"

INGEST_CYCLE_SQL = f"""{_INITIAL_STATE_CTE}{_cycle_sql(1, EXTRACT_RUN_TIME)}
SELECT entity_name, {_STATUS_SQL} AS status, {_CYCLE_RESULT_COLUMNS} FROM marks_1
"""


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_time: datetime = EXTRACT_RUN_TIME,
    must_pass: bool = False,
) -> DataFrame:
    """Run the scheduled pipeline once: ingest, refresh Silver and Gold, and run the data quality checks.

    Return one row per entity with its ingest result, how many loaded IDs were new or already in Silver,
    the Silver row count, the Gold ticket count, and whether a failed check has ``blocked`` downstream jobs.
    If ``must_pass`` is set, raise when a check fails.
    """
    lake = open_lake(
        spark, data_dir, lake, TICKETS.bronze, TICKETS.silver, AUDIT, WATERMARKS
    )
    bronze = lake.table(TICKETS.bronze)
    silver = lake.table(TICKETS.silver)
    version_before = bronze.head().version
    silver_before = silver.read()
    run = run_schedule(lake, read(spark, data_dir, "source_tickets"), run_time)
    if must_pass:
        run.checks.require_passed()

    batch_counts = count_known_and_new_ids(
        bronze.read(without=version_before), silver_before
    )
    entity_counts = batch_counts.join(lake.table(AUDIT).read(), "batch_id").select(
        "entity_name", "known", "new"
    )
    gold_ticket_count = (
        lake.table(FACT_REVENUE).read().agg(zeroifnull(F.sum("total_tickets")))
    )
    return run.ingest.join(entity_counts, "entity_name", "left").select(
        "entity_name",
        "status",
        "record_count_loaded",
        "last_watermark",
        zeroifnull("known").alias("tickets_known"),
        zeroifnull("new").alias("tickets_new"),
        silver.read().agg(count("*")).scalar().alias("silver_rows"),
        gold_ticket_count.scalar().alias("gold_tickets"),
        lit(not run.checks.passed).alias("blocked"),
    )


# Excludes gold_tickets and blocked, which depend on which record reaches Silver when several share an ID.
SCHEDULED_RUN_COUNTS_SQL = f"""{_INITIAL_STATE_CTE}{_cycle_sql(1, EXTRACT_RUN_TIME)},
landed AS (
    SELECT DISTINCT entity_name, ticket_id, ticket_id IN (SELECT ticket_id FROM fact_tickets) IS TRUE AS known
    FROM extract_1 WHERE lands),
delta AS (SELECT ticket_id FROM landed UNION SELECT ticket_id FROM {sql.select_valid_rows(sql.PENDING_BRONZE)})
SELECT entity_name, {_STATUS_SQL} AS status, record_count_loaded, last_watermark,
    count(ticket_id) FILTER (known) AS tickets_known, count(ticket_id) FILTER (NOT known) AS tickets_new,
    (SELECT count(*) FROM delta) + (SELECT count(*) FROM fact_tickets ANTI JOIN delta USING (ticket_id)) AS silver_rows
FROM marks_1 LEFT JOIN landed USING (entity_name) GROUP BY 1, 2, 3, 4
"""


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_times: Sequence[datetime] = RESTART_RUN_TIMES,
    interrupted_cycle: int = 2,
) -> DataFrame:
    """Simulate failure recovery by interrupting one cycle between its Bronze write and its watermark update.

    The next cycle re-extracts the same rows, and its loaded counts show that no ticket ID is loaded twice.
    """
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze, AUDIT, WATERMARKS)
    tickets = read(spark, data_dir, "source_tickets")
    reports = []
    for cycle_no, run_time in enumerate(run_times, start=1):
        report = ingest_table(
            lake, TICKETS, tickets, run_time, advance=cycle_no != interrupted_cycle
        )
        reports.append(
            report.select(lit(cycle_no).alias("cycle_no"), "*").drop("status")
        )
    return union_by_name(reports)


INGEST_RESTART_SQL = f"""{_INITIAL_STATE_CTE}
{"".join(_cycle_sql(n, run_time, advance=n != 2) for n, run_time in enumerate(RESTART_RUN_TIMES, start=1))}
{" UNION ALL ".join(f"SELECT {n} AS cycle_no, entity_name, {_CYCLE_RESULT_COLUMNS} FROM marks_{n}" for n in (1, 2, 3))}
"""


def new_source_by_config(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_times: Sequence[datetime] = CLICKSTREAM_RUN_TIMES,
) -> DataFrame:
    """Ingest a config-defined clickstream with the same jobs as tickets, and return Silver rows with cycle numbers."""
    lake = open_lake(spark, data_dir, lake)
    clicks = read(spark, data_dir, "events")
    for cycle_no, run_time in enumerate(run_times, start=1):
        ingest_table(lake, CLICKSTREAM, clicks, run_time, run_id=str(cycle_no))
        refresh_silver(lake, CLICKSTREAM)
    clickstream_batches = (
        lake.table(AUDIT).read().filter(col("source_name") == CLICKSTREAM.name)
    )
    batch_cycles = clickstream_batches.select(
        "batch_id", col("run_id").try_cast("int").alias("cycle_no")
    )
    return lookup_join(
        lake.table(CLICKSTREAM.silver).read(), batch_cycles, "batch_id"
    ).drop("batch_id", "loaded_at")


NEW_SOURCE_BY_CONFIG_SQL = """
WITH first_cycle AS (SELECT * FROM events WHERE ts > TIMESTAMP '2024-01-01' AND ts <= TIMESTAMP '2024-01-08'),
second_cycle AS (
    SELECT * FROM events ANTI JOIN first_cycle USING (event_id)
    WHERE ts > if(EXISTS (FROM first_cycle), TIMESTAMP '2024-01-08', TIMESTAMP '2024-01-25')
        AND ts <= TIMESTAMP '2024-02-01')
SELECT event_id, ts, user_id, event_type, cycle_no
FROM (SELECT *, 1 AS cycle_no FROM first_cycle UNION ALL SELECT *, 2 FROM second_cycle)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ts DESC, user_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1
"""
