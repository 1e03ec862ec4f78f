"""Update the batch audit and watermark tables. Every call handles any number of batches or entities at once."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.merge import union_by_name
from tallylake.plans import control
from tallylake.runtime.sizing import coalesce_if_tiny
from tallylake.sources.datasets import SCHEMAS
from tallylake.storage.lake import Lake
from tallylake.storage.table import CURRENT_UTC_TIME, TableSpec

AUDIT = TableSpec(
    "orch",
    "batch_audit",
    SCHEMAS["batch_audit"],
    required=("batch_id",),
    defaults={
        "status": f"'{control.PENDING}'",
        **dict.fromkeys(
            ("source_name", "entity_name", "stage_path", "run_id", "error_message"),
            "NULL",
        ),
        **dict.fromkeys(("record_count_expected", "record_count_loaded"), "NULL"),
        "created_at": CURRENT_UTC_TIME,
        "updated_at": CURRENT_UTC_TIME,
    },
    period="trunc(cast(created_at as date), 'week')",
    key="batch_id",
)
WATERMARKS = TableSpec(
    "orch",
    "watermarks",
    SCHEMAS["watermarks"],
    required=("entity_name",),
    defaults={"updated_at": CURRENT_UTC_TIME},
)

# Tables support one writer at a time, and concurrently ingested sources share the audit table.
_audit_lock = Lock()


def register_batches(lake: Lake, registrations_df: DataFrame) -> None:
    """Insert an UPLOADED audit row for each batch that is not yet registered.

    ``registrations_df``: one row per batch with batch_id, source_name, entity_name, stage_path, run_id,
    record_count and called_at.
    """
    audit = lake.table(AUDIT)
    with _audit_lock:
        audit.append(control.new_audit_rows(audit.read(), registrations_df))


def update_batches(lake: Lake, updates_df: DataFrame) -> None:
    """Update batch statuses in the audit table. Unknown batches are ignored.

    ``updates_df``: one row per batch with batch_id, status, record_count, error_message and called_at.
    It is evaluated twice, so it should be cheap to compute or materialized.
    """
    with _audit_lock:
        lake.table(AUDIT).rewrite(
            updates_df.select("batch_id"),
            lambda df: control.apply_updates(df, updates_df),
        )


def advance_watermarks(lake: Lake, updates_df: DataFrame) -> None:
    """Upsert the watermark for each entity.

    ``updates_df``: one row per entity with entity_name, new_watermark, batch_id and called_at.
    """
    table = lake.table(WATERMARKS)
    versions_df = union_by_name(
        [
            table.read(),
            control.bookmark_rows(updates_df).withColumn("is_new", lit(True)),
        ]
    )
    table.replace(
        latest_per_key(coalesce_if_tiny(versions_df), ["entity_name"], ["is_new"])
    )
