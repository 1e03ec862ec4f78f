"""Ingestion control tables (batch audit and bookmarks) and the calls that update them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from tallylake.functions.times import seconds_between
from tallylake.operators.dedupe import first_per_key, latest_per_key
from tallylake.operators.merge import filter_new_keys, prefilter_by_keys, union_by_name
from tallylake.operators.numbering import number_rows
from tallylake.operators.skew import lookup_join

# Batch statuses in the audit table.
PENDING = "PENDING"
UPLOADED = "UPLOADED"
COMPLETE = "BRONZE_COMPLETE"
FAILED = "FAILED"

# Maximum time for a registered batch to be loaded into Bronze.
LOAD_TIMEOUT_SECONDS = 600

_CALL_ORDER = ("called_at", "call_no")


def filter_calls_by_kind(calls_df: DataFrame, kind: str, key: str) -> DataFrame:
    """Return the calls of the given ``kind`` with a non-null ``key``."""
    return calls_df.filter((col("call_kind") == kind) & col(key).isNotNull())


def first_registrations(calls_df: DataFrame) -> DataFrame:
    """Return the first register call for each batch."""
    return first_per_key(
        filter_calls_by_kind(calls_df, "register", "batch_id"),
        ["batch_id"],
        _CALL_ORDER,
    )


def latest_batch_updates(calls_df: DataFrame) -> DataFrame:
    """Return the latest update call for each batch, with the latest non-null record count."""
    non_null_count = when(
        col("record_count").isNotNull(), struct(*_CALL_ORDER, "record_count")
    )
    latest_df = (
        filter_calls_by_kind(calls_df, "update", "batch_id")
        .groupBy("batch_id")
        .agg(
            F.max(struct(*_CALL_ORDER, "status", "error_message")).alias("last"),
            F.max(non_null_count).alias("counted"),
        )
    )
    return latest_df.select(
        "batch_id",
        "last.status",
        "last.error_message",
        "last.called_at",
        "counted.record_count",
    )


def latest_bookmark_advances(calls_df: DataFrame) -> DataFrame:
    """Return the latest advance call for each entity."""
    return latest_per_key(
        filter_calls_by_kind(calls_df, "advance", "entity_name"),
        ["entity_name"],
        _CALL_ORDER,
    )


def new_audit_rows(audit_df: DataFrame, registrations_df: DataFrame) -> DataFrame:
    """Build audit rows for the batches in ``registrations_df`` (one row per batch) that are not yet in ``audit_df``."""
    return filter_new_keys(registrations_df, audit_df, "batch_id").select(
        "batch_id",
        "source_name",
        "entity_name",
        "stage_path",
        "run_id",
        lit(UPLOADED).alias("status"),
        col("record_count").alias("record_count_expected"),
        col("called_at").alias("created_at"),
        col("called_at").alias("updated_at"),
    )


def apply_updates(audit_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply updates (one per batch) to the audit rows. A null count keeps the old count; a null error clears the old error."""
    update_structs_df = updates_df.select(
        "batch_id",
        struct("status", "error_message", "called_at", "record_count").alias("call"),
    )
    call = col("call")
    column_mapping = {
        "status": "status",
        "error_message": "error_message",
        "updated_at": "called_at",
    }
    updated_columns = {
        target: when(call.isNull(), col(target)).otherwise(call[source])
        for target, source in column_mapping.items()
    }
    updated_columns["record_count_loaded"] = coalesce(
        call["record_count"], "record_count_loaded"
    )
    return (
        lookup_join(audit_df, update_structs_df, "batch_id")
        .withColumns(updated_columns)
        .select(*audit_df.columns)
    )


def bookmark_rows(advances_df: DataFrame) -> DataFrame:
    """Convert advance calls to bookmark rows. Watermark strings are not parsed, and a bookmark may move backward."""
    return advances_df.select(
        "entity_name",
        col("new_watermark").alias("last_watermark"),
        col("batch_id").alias("last_batch_id"),
        col("called_at").alias("updated_at"),
    )


def readiness(audit_df: DataFrame, awaited_df: DataFrame) -> DataFrame:
    """Classify each audited or awaited batch as ``failed`` (with its error message), ``ready`` or ``waiting``."""
    is_failed = col("status") == FAILED
    is_complete = col("status") == COMPLETE
    statuses_df = union_by_name(
        [
            audit_df.select("batch_id", "status", "error_message"),
            awaited_df.select("batch_id"),
        ]
    )
    return statuses_df.groupBy("batch_id").agg(
        when(bool_or(is_failed), "failed")
        .when(bool_or(is_complete), "ready")
        .otherwise("waiting")
        .alias("readiness"),
        F.max(when(is_failed, col("error_message"))).alias("error_message"),
    )


def audited_counts(audit_df: DataFrame) -> DataFrame:
    """Return the number of ``audit_rows`` and the maximum expected and loaded record counts per batch."""
    return audit_df.groupBy("batch_id").agg(
        count("*").alias("audit_rows"),
        F.max("record_count_expected").alias("record_count_expected"),
        F.max("record_count_loaded").alias("audited_count"),
    )


def with_row_counts(batches: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a column per table to ``batches`` (one row per batch) with that table's row count for the batch."""
    result_df = batches
    for name, table_df in tables.items():
        counts_df = (
            prefilter_by_keys(table_df, batches.select("batch_id"))
            .groupBy("batch_id")
            .agg(count("*").alias(name))
        )
        result_df = result_df.join(counts_df, "batch_id", "left")
    return result_df.fillna(0, list(tables))


def audit_trail(audit_df: DataFrame) -> DataFrame:
    """Return the audit rows numbered newest first, with their status and record counts."""
    detail_columns = [
        "batch_id",
        "status",
        "record_count_expected",
        "record_count_loaded",
    ]
    order_by = [desc_nulls_last("created_at"), *map(asc_nulls_last, detail_columns)]
    return number_rows(
        audit_df.select(*detail_columns, "created_at"), order_by, "line_no"
    ).select("line_no", *detail_columns, "created_at")


def lifecycle_calls(calls_df: DataFrame) -> DataFrame:
    """Return the register calls and terminal status updates, the only calls that ``batch_outcomes`` needs."""
    is_terminal_update = (col("call_kind") == "update") & col("status").isin(
        COMPLETE, FAILED
    )
    lifecycle_df = calls_df.filter(
        col("batch_id").isNotNull()
        & ((col("call_kind") == "register") | is_terminal_update)
    )
    return lifecycle_df.select("batch_id", "call_kind", "status", *_CALL_ORDER)


def batch_outcomes(lifecycle_df: DataFrame) -> DataFrame:
    """Classify each registered batch as ``ready`` or ``failed`` within the load timeout, or else as ``timed_out``."""
    registrations_df = filter_calls_by_kind(lifecycle_df, "register", "batch_id")
    registered_df = registrations_df.groupBy("batch_id").agg(
        F.min("called_at").alias("registered_at")
    )
    updates_df = lookup_join(
        filter_calls_by_kind(lifecycle_df, "update", "batch_id"),
        registered_df,
        "batch_id",
        "inner",
    )
    within_timeout = seconds_between(col("registered_at"), col("called_at")).between(
        0, LOAD_TIMEOUT_SECONDS
    )
    first_updates_df = first_per_key(
        updates_df.filter(within_timeout).drop("registered_at"),
        ["batch_id"],
        _CALL_ORDER,
    )
    outcome = when(col("status") == COMPLETE, "ready").when(
        col("status") == FAILED, "failed"
    )
    return registered_df.join(first_updates_df, "batch_id", "left").select(
        "batch_id",
        "registered_at",
        outcome.otherwise("timed_out").alias("outcome"),
        col("called_at").alias("decided_at"),
    )
