"""Stage-to-Bronze queries: file validation, loading, load auditing and batch replay."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from tallylake.jobs import bronze, seen_keys
from tallylake.jobs.control import AUDIT
from tallylake.plans import control, documents
from tallylake.plans.silver import with_record_key
from tallylake.queries import sql_parts as sql
from tallylake.queries.workspace import open_lake
from tallylake.runtime.scratch import materialize
from tallylake.sources.datasets import read, stream
from tallylake.storage.lake import Lake
from tallylake.streaming import arrivals
from tallylake.tickets import TICKETS

_SELECTED_FIELDS = ("ticket_id", "event_id", "event_name", "status")


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their batch, full path, size and upload time."""
    return documents.list_files(read(spark, data_dir, "stage_files"))


STAGE_LISTING_SQL = f"""
SELECT relative_path, {sql.extract_batch_id("relative_path")} AS batch_id, string_split(relative_path, '/')[-1] AS file_name,
    '@landing/' || relative_path AS stage_path, strlen(file_text) AS size_bytes, last_modified
FROM stage_files
"""


def stage_file_validation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate every staged file before loading and quarantine the invalid ones."""
    validated_files = materialize(
        documents.validate_files(read(spark, data_dir, "stage_files"))
    )
    bronze.quarantine_files(open_lake(spark, data_dir, lake), TICKETS, validated_files)
    return validated_files.select("relative_path", "verdict", "record_count")


STAGE_FILE_VALIDATION_SQL = f"SELECT relative_path, verdict, len(records) AS record_count FROM {sql.VALIDATED_FILES}"


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staged JSON documents into one row per record, with its source file and batch ID."""
    records = documents.flatten(read(spark, data_dir, "stage_files"))
    return documents.extract_json_fields(records, *_SELECTED_FIELDS)


FLATTEN_ENVELOPES_SQL = f"""
SELECT source_file, record_no, batch_id,
    {", ".join(f"{sql.member('ticket_data', name)} AS {name}" for name in _SELECTED_FIELDS)}
FROM {sql.STAGED_RECORDS}
"""


def bronze_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load staged files into Bronze, taking each ticket ID from its earliest file, and return the inserted rows."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze)
    table = lake.table(TICKETS.bronze)
    version_before = table.head().version
    bronze.land_files(lake, TICKETS, read(spark, data_dir, "stage_files"))
    ticket_id = TICKETS.record_key().alias("ticket_id")
    return table.read(without=version_before).select(
        "source_file", "record_no", "batch_id", ticket_id
    )


def _landed_records_sql(file_filter: str = "true") -> str:
    return f"""(
    SELECT source_file, record_no, batch_id, ticket_id
    FROM (SELECT *, {sql.member("ticket_data", "ticket_id")} AS ticket_id FROM {sql.STAGED_RECORDS} WHERE {file_filter}) s
    ANTI JOIN {sql.BRONZE_IDS} USING (ticket_id)
    WHERE ticket_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM raw_tickets r WHERE r.source_file = s.source_file)
    QUALIFY ticket_id IS NULL OR rank() OVER (PARTITION BY ticket_id ORDER BY last_modified, source_file) = 1)"""


BRONZE_LOAD_SQL = f"SELECT * FROM {_landed_records_sql()}"


def bronze_load_audit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load staged files and record each batch's status (complete or failed) and Bronze row count in the audit table."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze, AUDIT)
    load_results = bronze.load_files(
        lake, TICKETS, read(spark, data_dir, "stage_files")
    )
    return load_results.join(
        control.audited_counts(lake.table(AUDIT).read()), "batch_id", "left"
    ).select(
        "batch_id",
        "status",
        "files",
        "record_count_expected",
        col("record_count").alias("record_count_loaded"),
        zeroifnull("audit_rows").alias("audit_rows"),
        "error_message",
    )


_LOADED_BATCHES_SQL = f"""(
    SELECT b.*, coalesce(stored, 0) AS rows_before, coalesce(stored, 0) + coalesce(added, 0) AS rows_after
    FROM (
        SELECT batch_id, count(*) AS files, coalesce(sum(len(records)), 0)::BIGINT AS records_staged,
            min(relative_path || ': ' || verdict) FILTER (verdict <> 'ok') AS error_message
        FROM {sql.VALIDATED_FILES} GROUP BY 1) b
    LEFT JOIN (SELECT batch_id, count(*) AS stored FROM raw_tickets GROUP BY 1) USING (batch_id)
    LEFT JOIN (SELECT batch_id, count(*) AS added FROM {_landed_records_sql()} GROUP BY 1) USING (batch_id))"""

BRONZE_LOAD_AUDIT_SQL = f"""
SELECT b.batch_id, if(b.error_message IS NULL, 'BRONZE_COMPLETE', 'FAILED') AS status, files,
    max(record_count_expected) AS record_count_expected, rows_after AS record_count_loaded,
    count(a.batch_id) AS audit_rows, b.error_message
FROM {_LOADED_BATCHES_SQL} b LEFT JOIN batch_audit a ON a.batch_id = b.batch_id
GROUP BY b.batch_id, files, rows_after, b.error_message
"""


def batch_replay(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load and replay all staged files, and return Bronze row counts per batch to show that replay is idempotent."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze)
    table = lake.table(TICKETS.bronze)
    files = read(spark, data_dir, "stage_files")
    snapshots = {"rows_before": table.read()}
    bronze.land_files(lake, TICKETS, files)
    snapshots["rows_after_load"] = table.read()
    counts = control.with_row_counts(
        bronze.replay_batches(lake, TICKETS, files), **snapshots
    )
    return counts.select(
        "batch_id",
        "records_staged",
        *snapshots,
        col("record_count").alias("rows_after_replay"),
    )


BATCH_REPLAY_SQL = f"""
SELECT batch_id, records_staged, rows_before, rows_after AS rows_after_load, rows_after AS rows_after_replay
FROM {_LOADED_BATCHES_SQL}
"""


def stream_bronze_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stream files from the stage's change feed into Bronze and return the newly inserted ticket IDs."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze, AUDIT)
    changes = stream(spark, data_dir, "stage_changes")
    read_files = partial(read, spark, data_dir, "stage_files")
    arrivals.load_files_from_change_feed(
        lake, TICKETS, changes, read_files
    ).awaitTermination()
    inserted_rows = lake.table(TICKETS.bronze).read(without=1)
    return (
        with_record_key(inserted_rows, TICKETS)
        .filter(col("record_key").isNotNull())
        .groupBy(col("record_key").alias("ticket_id"), "source_file", "batch_id")
        .agg(count("*").alias("rows_landed"))
    )


STREAM_BRONZE_LOAD_SQL = f"""
SELECT ticket_id, source_file, batch_id, count(*) AS rows_landed
FROM {_landed_records_sql("source_file IN (SELECT relative_path FROM stage_changes WHERE file_action = 'INSERT')")}
WHERE ticket_id IS NOT NULL GROUP BY ALL
"""


def stream_new_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Consume the stage's change feed and return the file registry, with one row per uploaded file."""
    lake = open_lake(spark, data_dir, lake)
    arrivals.register_files(
        lake, stream(spark, data_dir, "stage_changes")
    ).awaitTermination()
    return lake.table(arrivals.FILE_REGISTER.summary).read()


STREAM_NEW_FILES_SQL = f"""
SELECT relative_path, {sql.extract_batch_id("relative_path")} AS batch_id, min(changed_at) AS first_seen_at,
    count(DISTINCT changed_at) AS uploads
FROM stage_changes WHERE file_action = 'INSERT' GROUP BY 1
"""


def approx_seen_keys(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check staged ticket IDs against a stored Bloom filter of Bronze IDs. IDs not flagged ``maybe_seen`` are new."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze)
    seen_keys.update_bloom_filters(lake, TICKETS)
    ids = documents.extract_json_fields(
        documents.flatten(read(spark, data_dir, "stage_files")), "ticket_id"
    )
    staged_counts = (
        ids.dropna(subset=["ticket_id"])
        .groupBy("ticket_id")
        .agg(count("*").alias("staged_records"))
    )
    return seen_keys.flag_maybe_seen(lake, TICKETS, staged_counts)


EXACT_SEEN_KEYS_SQL = f"""
SELECT ticket_id, count(*) AS staged_records, coalesce(ticket_id IN (FROM {sql.BRONZE_IDS}), false) AS seen
FROM ({FLATTEN_ENVELOPES_SQL}) WHERE ticket_id IS NOT NULL GROUP BY 1
"""
