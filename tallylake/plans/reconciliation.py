"""Cross-layer reconciliation checks for missing, duplicate and unprocessed records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tallylake.functions.numbers import sum_or_zero
from tallylake.functions.text import batch_id_of
from tallylake.functions.times import moment
from tallylake.operators.dedupe import first_per_key, latest_per_key
from tallylake.operators.merge import (
    prefilter_by_keys,
    filter_after_watermark,
    union_by_name,
)
from tallylake.operators.skew import lookup_join
from tallylake.plans import control, documents, extracts, silver
from tallylake.plans.gold import is_sold
from tallylake.runtime.scratch import materialize
from tallylake.tickets import TICKETS


def find_count_mismatches(bronze: DataFrame, audit: DataFrame) -> DataFrame:
    """Return Bronze batches whose audit entry is missing or has a null or mismatched row count."""
    bronze_counts = bronze.groupBy("batch_id").agg(count("*").alias("bronze_rows"))
    joined = bronze_counts.join(
        control.audited_counts(audit), "batch_id", "left"
    ).fillna({"audit_rows": 0})
    audited_count = col("audited_count")
    finding = when(col("audit_rows") == 0, "unregistered").when(
        audited_count.isNull(), "no_count"
    )
    return joined.filter(~audited_count.eqNullSafe(col("bronze_rows"))).select(
        "batch_id",
        "bronze_rows",
        "audit_rows",
        audited_count,
        finding.otherwise("miscounted").alias("finding"),
    )


def find_orphan_batches(
    files: DataFrame, changes: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return batches that cannot complete.

    They have no audit entry (``unregistered``), lack a file notification (``unannounced``),
    or are still open with no staged file (``no_file``).
    """
    notifications = (
        documents.get_file_notifications(changes)
        .select("relative_path", lit(True).alias("announced"))
        .distinct()
    )
    staged = (
        files.join(notifications, "relative_path", "left")
        .groupBy(batch_id_of(col("relative_path")).alias("batch_id"))
        .agg(count("*").alias("files"), count("announced").alias("announced_files"))
    )
    is_closed = count_if(col("status").isin(control.COMPLETE, control.FAILED)) > 0
    batches = staged.join(
        audit.groupBy("batch_id").agg(is_closed.alias("closed")), "batch_id", "full"
    )
    findings = array(
        when(col("closed").isNull(), "unregistered"),
        when(col("announced_files") < col("files"), "unannounced"),
        when(col("files").isNull() & ~col("closed"), "no_file"),
    )
    finding = explode(array_compact(findings)).alias("finding")
    return batches.select("batch_id", finding, "files").fillna({"files": 0})


def lineage(tickets: DataFrame, audit: DataFrame) -> DataFrame:
    """Join each Silver row to the run, source, entity and file of its batch's earliest audit entry."""
    lineage_cols = ["run_id", "source_name", "entity_name", "stage_path"]
    first_entries = first_per_key(audit, ["batch_id"], ["created_at", *lineage_cols])
    joined = lookup_join(
        tickets,
        first_entries.select("batch_id", lit(True).alias("registered"), *lineage_cols),
        "batch_id",
    )
    return joined.select(
        "ticket_id", "batch_id", "loaded_at", "registered", *lineage_cols
    ).fillna({"registered": False})


def backlog(bronze: DataFrame, watermark: datetime | None) -> DataFrame:
    """Summarize the Bronze rows loaded after the Silver ``watermark``, per batch."""
    by_batch = filter_after_watermark(bronze, "loaded_at", watermark).groupBy(
        "batch_id"
    )
    return by_batch.agg(
        count("*").alias("pending_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        moment(watermark).alias("high_water_mark"),
    )


def change_feed(
    bronze: DataFrame, tickets: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Preview the merge of Bronze rows after ``watermark``, classifying each ticket as insert, update or unchanged."""
    compare_cols = sorted(
        field.column for field in TICKETS.fields if field.column != TICKETS.key
    )
    pending = silver.latest_versions(
        filter_after_watermark(bronze, "loaded_at", watermark), TICKETS
    )
    delta = materialize(pending.filter(col("ticket_id").isNotNull()))
    matched = lookup_join(
        tickets,
        delta.select("ticket_id", struct(*compare_cols).alias("new")),
        "ticket_id",
        "inner",
    )
    diff_exprs = (
        when(bool_or(~col(name).eqNullSafe(col("new")[name])), name)
        for name in compare_cols
    )
    diffs = matched.groupBy("ticket_id").agg(
        count("*").alias("replaced_rows"),
        concat_ws(",", *diff_exprs).alias("changed_columns"),
    )
    changed_cols = col("changed_columns")
    change_type = (
        when(changed_cols.isNull(), "insert")
        .when(changed_cols == "", "unchanged")
        .otherwise("update")
    )
    feed = delta.join(diffs, "ticket_id", "left")
    return feed.select(
        "ticket_id",
        "batch_id",
        change_type.alias("change_type"),
        "replaced_rows",
        changed_cols,
    ).fillna({"replaced_rows": 0, "changed_columns": ""})


def find_missed_tickets(
    bronze: DataFrame, tickets: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return tickets whose latest Bronze version is not after ``watermark`` but is ``absent`` or ``stale`` in Silver."""
    loaded_at = col("loaded_at")
    silver_loaded_at = col("silver_loaded_at")
    versions = silver.valid_versions(bronze, TICKETS.narrowed()).filter(
        col("ticket_id").isNotNull()
    )
    latest = latest_per_key(versions, ["ticket_id"], ["loaded_at", "batch_id"])
    expected = latest.filter(
        coalesce(loaded_at, moment(watermark)) <= moment(watermark)
    )
    existing = tickets.groupBy("ticket_id").agg(
        F.max(loaded_at).alias("silver_loaded_at"), lit(True).alias("stored")
    )
    is_newer = coalesce(loaded_at > silver_loaded_at, loaded_at.isNotNull())
    finding = (
        when(col("stored").isNull(), "absent").when(is_newer, "stale").alias("finding")
    )
    return (
        expected.join(existing, "ticket_id", "left")
        .select("ticket_id", finding, "batch_id", loaded_at, silver_loaded_at)
        .filter(col("finding").isNotNull())
    )


def find_discarded_updates(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return staged records whose status or price differs from the existing version in Bronze."""
    source = TICKETS.narrowed("ticket_status")

    def build_compare_cols(prefix: str) -> list[Column | str]:
        return [
            "ticket_id",
            col("ticket_status").alias(f"{prefix}_status"),
            col("price").alias(f"{prefix}_price"),
        ]

    records = silver.valid_versions(
        documents.flatten(files, source.record_column), source
    )
    staged = materialize(
        records.select("source_file", "record_no", *build_compare_cols("new"))
    )
    candidates = prefilter_by_keys(
        silver.with_record_key(bronze, source),
        staged.select(col("ticket_id").alias("record_key")),
    )
    existing = materialize(
        silver.latest_versions(candidates, source).select(*build_compare_cols("kept"))
    )
    return (
        lookup_join(staged, existing, "ticket_id", "inner")
        .filter(
            "new_status IS DISTINCT FROM kept_status OR new_price IS DISTINCT FROM kept_price"
        )
        .select(
            "source_file",
            "record_no",
            "ticket_id",
            "kept_status",
            "new_status",
            "kept_price",
            "new_price",
        )
    )


def find_unextracted_tickets(
    source_rows: DataFrame, bookmarks: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return source tickets that are behind their entity's bookmark but missing from Bronze."""
    expected = extracts.filter_behind_bookmark(source_rows, bookmarks, TICKETS).filter(
        col("ticket_id").isNotNull()
    )
    bronze_ids = (
        silver.with_record_key(bronze, TICKETS)
        .select(col("record_key").alias("ticket_id"))
        .distinct()
    )
    missing = lookup_join(expected, materialize(bronze_ids), "ticket_id", "left_anti")
    return missing.select(
        "entity_name",
        "ticket_id",
        "event_id",
        "price",
        "purchase_timestamp",
        "since_utc",
    )


def count_known_and_new_ids(bronze: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count the distinct IDs in each Bronze batch that already exist in ``tickets`` (``known``) or are ``new``."""
    ids = silver.with_record_key(bronze, TICKETS).select(
        "batch_id", col("record_key").alias("ticket_id")
    )
    ids = materialize(ids.dropna().distinct())
    existing = (
        prefilter_by_keys(tickets, ids.select("ticket_id"))
        .select("ticket_id", lit(True).alias("stored"))
        .distinct()
    )
    counts = count("stored").alias("known"), count_if(col("stored").isNull()).alias(
        "new"
    )
    return ids.join(existing, "ticket_id", "left").groupBy("batch_id").agg(*counts)


def find_reused_ids(bronze: DataFrame) -> DataFrame:
    """Return ticket IDs associated with more than one event or attendee."""
    versions = silver.valid_versions(
        bronze, TICKETS.narrowed("event_id", "attendee_email_hash")
    )
    load_order = struct(col("loaded_at").isNull(), "loaded_at", "batch_id")
    id_stats = (
        versions.filter(col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            count_distinct("event_id").alias("event_count"),
            count_distinct("attendee_email_hash").alias("attendee_count"),
            count("*").alias("record_count"),
            count_distinct("batch_id").alias("batch_count"),
            F.min(load_order)["batch_id"].alias("first_batch_id"),
        )
    )
    return id_stats.filter("event_count > 1 OR attendee_count > 1")


def count_row_outcomes(bronze: DataFrame) -> DataFrame:
    """Count the Bronze rows per batch that are rejected, superseded, excluded by status or included in Gold."""
    bronze_counts = bronze.groupBy("batch_id").agg(count("*").alias("rows"))
    sold = when(col("reason").isNull(), is_sold()).alias("sold")
    triaged = silver.triage(bronze, TICKETS.narrowed("ticket_status")).select(
        "batch_id", "reason", "price", sold
    )
    by_batch = union_by_name([bronze_counts, triaged]).groupBy("batch_id")
    return by_batch.agg(
        F.sum("rows").alias("bronze_rows"),
        count("reason").alias("rejected_rows"),
        (F.sum("rows") - count("reason") - count("sold")).alias("superseded_rows"),
        count_if(~col("sold")).alias("excluded_rows"),
        count_if("sold").alias("counted_rows"),
        sum_or_zero(when(col("sold"), col("price"))).alias("counted_revenue"),
    )
