"""Readers for the pipeline's existing tables at ``<folder>/<name>.parquet``, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.runtime.files import escape_glob

_TICKET_BASE_SCHEMA = "ticket_id string, event_id string, event_name string, venue string, category string, price decimal(10,2)"

SCHEMAS = {
    "raw_tickets": "batch_id string, ticket_data string, source_file string, loaded_at timestamp_ntz",
    "fact_tickets": (
        f"{_TICKET_BASE_SCHEMA}, currency string, ticket_status string, purchase_timestamp timestamp_ntz, "
        "attendee_email_hash string, batch_id string, loaded_at timestamp_ntz"
    ),
    "source_tickets": (
        f"{_TICKET_BASE_SCHEMA}, currency string, status string, purchase_timestamp timestamp_ntz, "
        "attendee_email_hash string, entity_name string"
    ),
    "api_responses": (
        "request_no bigint, run_id string, entity_name string, since string, per_page int, page_no int, "
        "requested_at timestamp_ntz, http_status int, retry_after int, response_body string"
    ),
    "stage_files": "relative_path string, last_modified timestamp_ntz, file_text string",
    "stage_changes": "relative_path string, file_action string, changed_at timestamp_ntz",
    "batch_audit": (
        "batch_id string, source_name string, entity_name string, stage_path string, run_id string, status string, "
        "record_count_expected bigint, record_count_loaded bigint, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, error_message string"
    ),
    "control_calls": (
        "call_no bigint, called_at timestamp_ntz, call_kind string, batch_id string, source_name string, "
        "entity_name string, stage_path string, run_id string, record_count bigint, status string, "
        "error_message string, new_watermark string"
    ),
    "watermarks": "entity_name string, last_watermark string, last_batch_id string, updated_at timestamp_ntz",
    "vendor_records": "row_no bigint, record_id bigint, amount string, created_at string",
    "platform_tickets": (
        "delivery_no bigint, platform string, ticket_no bigint, listing_id string, title string, place string, "
        "tier string, amount string, status string, sold_at string, buyer_email string, loaded_at timestamp_ntz"
    ),
    "partner_batches": (
        "entry_no bigint, batch_id string, entity_name string, record_count_expected bigint, created_at timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named dataset, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(get_dataset_path(folder, name))
    )


def stream(
    spark: SparkSession, folder: str, name: str, micro_batch_bytes: int = 1 << 40
) -> DataFrame:
    """Read the named dataset as a stream that picks up new files.

    A backlog is split into micro-batches of ``micro_batch_bytes``, so a failure reprocesses only one of them.
    """
    # The file source treats a plain path as a directory; a glob also supports single-file datasets.
    pattern = f"{escape_glob(folder.rstrip('/'))}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", micro_batch_bytes)
        .parquet(pattern)
    )


def get_dataset_path(folder: str, name: str) -> str:
    """Return the path of the named dataset."""
    return f"{folder.rstrip('/')}/{name}.parquet"
