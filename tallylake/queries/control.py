"""Control table queries: apply logged calls to the batch audit and watermark tables, and report batch status."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.control import (
    AUDIT,
    WATERMARKS,
    advance_watermarks,
    register_batches,
    update_batches,
)
from tallylake.plans import control
from tallylake.queries.workspace import open_lake
from tallylake.runtime.scratch import materialized
from tallylake.sources.datasets import read, stream
from tallylake.storage.lake import Lake
from tallylake.streaming import monitors


def watermark_advance(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply the latest logged advance call for each entity and return the watermark table."""
    lake = open_lake(spark, data_dir, lake, WATERMARKS)
    with materialized(
        control.latest_bookmark_advances(read(spark, data_dir, "control_calls"))
    ) as advances:
        advance_watermarks(lake, advances)
    return lake.table(WATERMARKS).read()


WATERMARK_ADVANCE_SQL = """
WITH moved AS (
    SELECT entity_name, new_watermark AS last_watermark, batch_id AS last_batch_id, called_at AS updated_at
    FROM control_calls WHERE call_kind = 'advance' AND entity_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_name ORDER BY called_at DESC, call_no DESC) = 1)
SELECT * FROM moved UNION ALL SELECT * FROM watermarks ANTI JOIN moved USING (entity_name)
"""


def batch_register(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply the logged register calls and return the audit table. Retried calls do not create duplicate rows."""
    lake = open_lake(spark, data_dir, lake, AUDIT)
    with materialized(
        control.first_registrations(read(spark, data_dir, "control_calls"))
    ) as registrations:
        register_batches(lake, registrations)
    return lake.table(AUDIT).read()


BATCH_REGISTER_SQL = """
SELECT * FROM batch_audit
UNION ALL
SELECT batch_id, source_name, entity_name, stage_path, run_id, 'UPLOADED', record_count, NULL,
    called_at, called_at, NULL
FROM control_calls ANTI JOIN batch_audit USING (batch_id)
WHERE call_kind = 'register' AND batch_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY called_at, call_no) = 1
"""


def batch_status_update(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply the logged update calls and return the audit table.

    A null record count preserves the existing count, but a null error message clears the existing error.
    """
    lake = open_lake(spark, data_dir, lake, AUDIT)
    with materialized(
        control.latest_batch_updates(read(spark, data_dir, "control_calls"))
    ) as updates:
        update_batches(lake, updates)
    return lake.table(AUDIT).read()


BATCH_STATUS_UPDATE_SQL = """
WITH updates AS (
    SELECT batch_id, last(status ORDER BY called_at, call_no) AS status, max(called_at) AS called_at,
        last(error_message ORDER BY called_at, call_no) AS error_message,
        last(record_count ORDER BY called_at, call_no) FILTER (record_count IS NOT NULL) AS record_count
    FROM control_calls WHERE call_kind = 'update' GROUP BY 1)
SELECT a.* REPLACE (
    if(u.batch_id IS NULL, a.status, u.status) AS status,
    coalesce(u.record_count, a.record_count_loaded) AS record_count_loaded,
    coalesce(u.called_at, a.updated_at) AS updated_at,
    if(u.batch_id IS NULL, a.error_message, u.error_message) AS error_message)
FROM batch_audit a LEFT JOIN updates u ON u.batch_id = a.batch_id
"""


def batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze readiness (ready, failed or waiting) of every audited or newly registered batch."""
    registered_batches = control.filter_calls_by_kind(
        read(spark, data_dir, "control_calls"), "register", "batch_id"
    )
    return control.readiness(read(spark, data_dir, "batch_audit"), registered_batches)


BATCH_READINESS_SQL = """
SELECT batch_id,
    CASE WHEN bool_or(status = 'FAILED') THEN 'failed' WHEN bool_or(status = 'BRONZE_COMPLETE') THEN 'ready'
        ELSE 'waiting' END AS readiness,
    max(error_message) FILTER (status = 'FAILED') AS error_message
FROM (SELECT batch_id FROM batch_audit UNION SELECT batch_id FROM control_calls WHERE call_kind = 'register')
LEFT JOIN batch_audit USING (batch_id)
WHERE batch_id IS NOT NULL GROUP BY 1
"""


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit rows, numbered newest first, with their status and expected and loaded record counts."""
    return control.audit_trail(read(spark, data_dir, "batch_audit"))


AUDIT_TRAIL_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, batch_id, status NULLS LAST,
        record_count_expected NULLS LAST, record_count_loaded NULLS LAST) AS line_no,
    batch_id, status, record_count_expected, record_count_loaded, created_at
FROM batch_audit
"""


def stream_batch_timeouts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Monitor the control call stream and return each registered batch's outcome: ready, failed or timed out."""
    lake = open_lake(spark, data_dir, lake)
    monitors.monitor_batches(
        lake, stream(spark, data_dir, "control_calls")
    ).awaitTermination()
    return lake.table(monitors.BATCH_OUTCOMES.summary).read()


STREAM_BATCH_TIMEOUTS_SQL = """
WITH registered AS (
    SELECT batch_id, min(called_at) AS registered_at FROM control_calls
    WHERE call_kind = 'register' AND batch_id IS NOT NULL GROUP BY 1)
SELECT r.batch_id, registered_at,
    CASE status WHEN 'BRONZE_COMPLETE' THEN 'ready' WHEN 'FAILED' THEN 'failed' ELSE 'timed_out' END AS outcome,
    called_at AS decided_at
FROM registered r
LEFT JOIN control_calls c ON c.batch_id = r.batch_id AND call_kind = 'update'
    AND status IN ('BRONZE_COMPLETE', 'FAILED')
    AND called_at BETWEEN registered_at AND registered_at + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY r.batch_id ORDER BY called_at, call_no) = 1
"""
