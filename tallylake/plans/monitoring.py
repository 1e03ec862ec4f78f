"""Ingestion monitoring: batch health, data freshness and profiling of Bronze records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_variant_get,
    when,
    zeroifnull,
)

from tallylake.functions.binding import with_columns_no_pushdown
from tallylake.functions.json_text import json_type, parse_object, parse_value
from tallylake.functions.times import (
    truncate_to_date,
    iso_text,
    moment,
    seconds_between,
    utc_instant,
    wall_clock,
    whole_seconds_between,
    window_start,
)
from tallylake.operators.checks import (
    AcceptedValues,
    NotNull,
    fails_any,
    filter_checks_by_type,
)
from tallylake.operators.skew import lookup_join
from tallylake.operators.timeline import max_before, with_running_aggregates
from tallylake.plans.control import COMPLETE, FAILED, LOAD_TIMEOUT_SECONDS
from tallylake.plans.silver import parse_records
from tallylake.runtime.sizing import spread
from tallylake.sources.declaration import Source
from tallylake.tickets import CHECKS, TICKETS

LOAD_WINDOW_SECONDS = 300
LOAD_COUNT_COLUMNS = (
    "bronze_rows",
    "rejected_rows",
    "null_key_rows",
    "unaccepted_rows",
)


def daily_batch_health(audit: DataFrame) -> DataFrame:
    """Count complete, failed, open and slow batches and their records per day and entity, deduplicated by batch."""
    status = col("status")
    batches = audit.groupBy("batch_id").agg(
        F.min("created_at").alias("created_at"),
        F.min("entity_name").alias("entity_name"),
        F.max("record_count_expected").alias("expected"),
        F.max("record_count_loaded").alias("loaded"),
        when(bool_or(status == FAILED), FAILED)
        .when(bool_or(status == COMPLETE), COMPLETE)
        .alias("closed_as"),
        F.min(when(status == COMPLETE, col("updated_at"))).alias("completed_at"),
    )
    final_status = col("closed_as")
    is_slow = (
        seconds_between(col("created_at"), col("completed_at")) > LOAD_TIMEOUT_SECONDS
    )
    return batches.groupBy(
        truncate_to_date(col("created_at")).alias("batch_date"), "entity_name"
    ).agg(
        count_if(final_status == COMPLETE).alias("complete_batches"),
        count_if(final_status == FAILED).alias("failed_batches"),
        count_if(final_status.isNull()).alias("open_batches"),
        count_if((final_status == COMPLETE) & is_slow).alias("slow_batches"),
        zeroifnull(F.sum("expected")).alias("records_expected"),
        zeroifnull(F.sum("loaded")).alias("records_loaded"),
    )


def freshness(bronze: DataFrame, audit: DataFrame, now: datetime) -> DataFrame:
    """Return each entity's load count, time since its last load and longest gap between consecutive loads."""
    batch_entities = audit.groupBy("batch_id").agg(
        F.min("entity_name").alias("entity_name")
    )
    batch_loads = (
        bronze.select("batch_id", "loaded_at")
        .filter(col("loaded_at").isNotNull())
        .distinct()
    )
    loads = (
        lookup_join(batch_loads, batch_entities, "batch_id")
        .select("entity_name", "loaded_at")
        .distinct()
    )
    with_previous = with_running_aggregates(
        loads, "entity_name", "loaded_at", previous=max_before(col("loaded_at"))
    )
    return with_previous.groupBy("entity_name").agg(
        count("*").alias("loads"),
        F.max("loaded_at").alias("last_loaded_at"),
        whole_seconds_between(F.max("loaded_at"), moment(now)).alias("age_seconds"),
        F.max(whole_seconds_between(col("previous"), col("loaded_at"))).alias(
            "longest_gap_seconds"
        ),
    )


def profile_json_fields(bronze: DataFrame, source: Source) -> DataFrame:
    """Profile Bronze by top-level field and JSON type: counts, first and last load, and whether it is declared."""
    json_fields = try_variant_get(
        parse_value(col(source.record_column)), "$", "map<string, variant>"
    )
    field_entry = explode(json_fields).alias("member_name", "value")
    exploded = spread(bronze, source.record_column).select(
        "batch_id", "loaded_at", field_entry
    )
    profile = exploded.groupBy(
        "member_name", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("batch_id").alias("batches"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    expected_fields = [
        array(lit(field.member), lit(field.kind.json_type)) for field in source.fields
    ]
    return profile.withColumn(
        "is_expected", array("member_name", "json_type").isin(expected_fields)
    )


def purchase_times_in_utc(bronze: DataFrame) -> DataFrame:
    """Convert string purchase timestamps to UTC and flag those whose UTC date differs from the local date."""
    json_fields = parse_object(
        col(TICKETS.record_column),
        {"ticket_id": "string", "purchase_timestamp": "variant"},
    )
    raw_timestamp = col("members.purchase_timestamp")
    string_timestamps = (
        with_columns_no_pushdown(
            spread(bronze, TICKETS.record_column), members=json_fields
        )
        .filter(json_type(raw_timestamp) == "string")
        .select(
            "batch_id",
            "members.ticket_id",
            raw_timestamp.cast("string").alias("given_text"),
        )
    )
    utc_time = col("utc_time")
    return string_timestamps.withColumn(
        "utc_time", utc_instant(col("given_text"))
    ).withColumns(
        {
            "utc_text": iso_text(utc_time),
            "moves_day": truncate_to_date(utc_time)
            != truncate_to_date(wall_clock(col("given_text"))),
        }
    )


def load_windows(bronze: DataFrame) -> DataFrame:
    """Count Bronze rows, rejects and valid rows that would fail Silver's row checks per five-minute load window."""
    checks = CHECKS[TICKETS.silver.name]
    timestamped = bronze.filter(col("loaded_at").isNotNull())
    parsed = parse_records(
        timestamped, TICKETS.narrowed(*(check.column for check in checks))
    )
    is_valid = col("reason").isNull()
    return parsed.groupBy(
        window_start(col("loaded_at"), LOAD_WINDOW_SECONDS).alias("window_start")
    ).agg(
        count("*").alias("bronze_rows"),
        count("reason").alias("rejected_rows"),
        count_if(is_valid & fails_any(filter_checks_by_type(checks, NotNull))).alias(
            "null_key_rows"
        ),
        count_if(
            is_valid & fails_any(filter_checks_by_type(checks, AcceptedValues))
        ).alias("unaccepted_rows"),
    )
