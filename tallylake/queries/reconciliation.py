"""Reconciliation queries across the source, stage, batch audit, Bronze and Silver."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.merge import high_water_mark
from tallylake.plans import reconciliation
from tallylake.queries import sql_parts as sql
from tallylake.sources.datasets import read
from tallylake.tickets import TICKETS


def batch_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per batch and report batches whose audit count is missing or does not match."""
    return reconciliation.find_count_mismatches(
        read(spark, data_dir, "raw_tickets"), read(spark, data_dir, "batch_audit")
    )


BATCH_COUNT_MISMATCHES_SQL = """
SELECT b.batch_id, bronze_rows, count(a.batch_id) AS audit_rows, max(record_count_loaded) AS audited_count,
    CASE WHEN audit_rows = 0 THEN 'unregistered' WHEN audited_count IS NULL THEN 'no_count'
        ELSE 'miscounted' END AS finding
FROM (SELECT batch_id, count(*) AS bronze_rows FROM raw_tickets GROUP BY 1) b
LEFT JOIN batch_audit a ON a.batch_id = b.batch_id
GROUP BY 1, 2 HAVING audited_count IS DISTINCT FROM bronze_rows
"""


def stage_audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan batches that can never complete because they lack an audit entry, a file notification or a file."""
    tables = (
        read(spark, data_dir, name)
        for name in ("stage_files", "stage_changes", "batch_audit")
    )
    return reconciliation.find_orphan_batches(*tables)


STAGE_AUDIT_ORPHANS_SQL = f"""
WITH staged AS (
    SELECT {sql.extract_batch_id("relative_path")} AS batch_id, count(*) AS files,
        bool_and(relative_path IN (SELECT relative_path FROM stage_changes WHERE file_action = 'INSERT')) AS announced
    FROM stage_files GROUP BY 1)
SELECT batch_id, 'unregistered' AS finding, files FROM staged ANTI JOIN batch_audit USING (batch_id)
UNION ALL SELECT batch_id, 'unannounced', files FROM staged WHERE NOT announced
UNION ALL SELECT batch_id, 'no_file', 0 FROM batch_audit ANTI JOIN staged USING (batch_id)
    GROUP BY 1 HAVING count(*) FILTER (status IN ('BRONZE_COMPLETE', 'FAILED')) = 0
"""


def ticket_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every Silver row back to its source, run and staged file."""
    return reconciliation.lineage(
        read(spark, data_dir, "fact_tickets"), read(spark, data_dir, "batch_audit")
    )


TICKET_LINEAGE_SQL = """
WITH first_rows AS (
    SELECT * FROM batch_audit
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY created_at NULLS LAST, run_id NULLS LAST,
        source_name NULLS LAST, entity_name NULLS LAST, stage_path NULLS LAST) = 1)
SELECT ticket_id, t.batch_id, loaded_at, a.batch_id IS NOT NULL AS registered,
    run_id, source_name, entity_name, stage_path
FROM fact_tickets t LEFT JOIN first_rows a ON a.batch_id = t.batch_id
"""


def bronze_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze batches that the next incremental Silver run will read."""
    watermark = high_water_mark(read(spark, data_dir, "fact_tickets"), "loaded_at")
    return reconciliation.backlog(read(spark, data_dir, "raw_tickets"), watermark)


BRONZE_BACKLOG_SQL = f"""
SELECT batch_id, count(*) AS pending_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    {sql.SILVER_WATERMARK} AS high_water_mark
FROM {sql.PENDING_BRONZE} GROUP BY 1
"""


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next merge's change feed: inserted, updated and unchanged tickets, with the changed columns."""
    bronze = read(spark, data_dir, "raw_tickets")
    tickets = read(spark, data_dir, "fact_tickets")
    return reconciliation.change_feed(
        bronze, tickets, high_water_mark(tickets, "loaded_at")
    )


_COMPARED_COLUMNS = sorted(
    set(TICKETS.silver_columns) - {"ticket_id", "batch_id", "loaded_at"}
)

SILVER_CHANGE_FEED_SQL = f"""
SELECT ticket_id, batch_id,
    CASE WHEN replaced_rows = 0 THEN 'insert' WHEN changed_columns = '' THEN 'unchanged'
        ELSE 'update' END AS change_type,
    replaced_rows, changed_columns
FROM (
    SELECT d.ticket_id, d.batch_id, count(t.ticket_id) AS replaced_rows,
        if(replaced_rows = 0, '', concat_ws(',',
            {", ".join(f"if(bool_or(d.{name} IS DISTINCT FROM t.{name}), '{name}', NULL)" for name in _COMPARED_COLUMNS)}
        )) AS changed_columns
    FROM {sql.select_latest_rows(sql.PENDING_BRONZE)} d LEFT JOIN fact_tickets t ON t.ticket_id = d.ticket_id
    WHERE d.ticket_id IS NOT NULL GROUP BY 1, 2)
"""


def silver_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that incremental runs will miss because their Bronze rows are at or before Silver's watermark."""
    bronze = read(spark, data_dir, "raw_tickets")
    tickets = read(spark, data_dir, "fact_tickets")
    return reconciliation.find_missed_tickets(
        bronze, tickets, high_water_mark(tickets, "loaded_at")
    )


SILVER_MISSED_ROWS_SQL = f"""
SELECT b.ticket_id,
    CASE WHEN s.ticket_id IS NULL THEN 'absent'
        WHEN loaded_at > coalesce(silver_loaded_at, '-infinity') THEN 'stale' END AS finding,
    batch_id, loaded_at, silver_loaded_at
FROM {sql.select_latest_rows()} b
LEFT JOIN (SELECT ticket_id, max(loaded_at) AS silver_loaded_at FROM fact_tickets GROUP BY 1) s
    ON s.ticket_id = b.ticket_id
WHERE b.ticket_id IS NOT NULL AND coalesce(loaded_at, '-infinity') <= {sql.SILVER_WATERMARK} AND finding IS NOT NULL
"""


def discarded_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged refunds and price corrections that the insert-only Bronze merge would discard."""
    return reconciliation.find_discarded_updates(
        read(spark, data_dir, "stage_files"), read(spark, data_dir, "raw_tickets")
    )


DISCARDED_UPDATES_SQL = f"""
SELECT s.source_file, record_no, ticket_id, k.ticket_status AS kept_status, s.ticket_status AS new_status,
    k.price AS kept_price, s.price AS new_price
FROM {sql.select_valid_rows(sql.STAGED_RECORDS)} s JOIN {sql.select_latest_rows()} k USING (ticket_id)
WHERE kept_status IS DISTINCT FROM new_status OR kept_price IS DISTINCT FROM new_price
"""


def unextracted_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backdated tickets at or before the watermark that are missing from Bronze and will never be extracted."""
    tables = (
        read(spark, data_dir, name)
        for name in ("source_tickets", "watermarks", "raw_tickets")
    )
    return reconciliation.find_unextracted_tickets(*tables)


UNEXTRACTED_TICKETS_SQL = f"""
SELECT entity_name, ticket_id, event_id, price, purchase_timestamp, since_utc
FROM source_tickets JOIN {sql.WATERMARK_MODES} USING (entity_name) ANTI JOIN {sql.BRONZE_IDS} USING (ticket_id)
WHERE ticket_id IS NOT NULL AND purchase_timestamp <= since_utc
"""


def reused_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket IDs that the source reused for different sales, which deduplication would silently merge."""
    return reconciliation.find_reused_ids(read(spark, data_dir, "raw_tickets"))


REUSED_TICKET_IDS_SQL = f"""
SELECT ticket_id, count(DISTINCT event_id) AS event_count, count(DISTINCT attendee_email_hash) AS attendee_count,
    count(*) AS record_count, count(DISTINCT batch_id) AS batch_count,
    first(batch_id ORDER BY loaded_at NULLS LAST, batch_id) AS first_batch_id
FROM {sql.select_valid_rows()} WHERE ticket_id IS NOT NULL GROUP BY 1 HAVING event_count > 1 OR attendee_count > 1
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze to Gold by row outcome: rejected, superseded, excluded by status or counted."""
    return reconciliation.count_row_outcomes(read(spark, data_dir, "raw_tickets"))


LAYER_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT batch_id, price,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN row_number() OVER (PARTITION BY reason, ticket_id
                ORDER BY loaded_at DESC NULLS LAST, batch_id DESC, ticket_data DESC) > 1 THEN 'superseded'
            WHEN {sql.IS_SOLD} THEN 'counted' ELSE 'excluded' END AS fate
    FROM {sql.validate_bronze("raw_tickets")})
SELECT batch_id, count(*) AS bronze_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows, count(*) FILTER (fate = 'excluded') AS excluded_rows,
    count(*) FILTER (fate = 'counted') AS counted_rows,
    {sql.total("coalesce(sum(price) FILTER (fate = 'counted'), 0)")} AS counted_revenue
FROM fates GROUP BY 1
"""
