"""API extraction reports: errors and retry delays, pagination drift, and source time coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallylake.functions.times import truncate_to_date, utc_instant
from tallylake.operators.timeline import max_before, min_after, with_running_aggregates
from tallylake.plans import documents, pages
from tallylake.sources.page_requests import (
    BACKOFF_BASE,
    FIRST_SERVER_ERROR,
    MAX_ATTEMPTS,
    OK,
    RATE_LIMITED,
)


def retry_report(requests_df: DataFrame) -> DataFrame:
    """Return request counts by response type and the retry policy's total wait in seconds, per entity and day."""
    grain = ["entity_name", "request_date"]
    status = col("http_status")
    attempt = col("attempt")
    log_df = pages.distinct_requests(requests_df).withColumn(
        "request_date", truncate_to_date(col("requested_at"))
    )
    response_counts_df = log_df.groupBy(*grain).agg(
        count("*").alias("requests"),
        count_if(status == OK).alias("succeeded"),
        count_if(status == RATE_LIMITED).alias("rate_limited"),
        count_if(status >= FIRST_SERVER_ERROR).alias("server_errors"),
        count_if(status.isNull()).alias("unanswered"),
        count_if((status != OK) & ~pages.is_transient(status)).alias("other_errors"),
    )
    backoff = F.pow(lit(BACKOFF_BASE), attempt).cast("bigint")
    retry_delay = when(status == RATE_LIMITED, coalesce("retry_after", backoff))
    retry_delay = retry_delay.when(
        pages.is_transient(status) & (attempt < MAX_ATTEMPTS), backoff
    )
    delays_df = (
        pages.allowed_attempts(log_df)
        .groupBy(*grain)
        .agg(F.sum(retry_delay).alias("wait_seconds"))
    )
    return response_counts_df.join(delays_df, grain, "left").fillna({"wait_seconds": 0})


def detect_page_drift(request_log: pages.ParsedRequestLog) -> DataFrame:
    """Count records, distinct IDs and IDs on multiple pages per staged run, and flag mismatches with reported totals."""
    ids_df = documents.extract_json_fields(request_log.records(), "ticket_id").filter(
        col("ticket_id").isNotNull()
    )
    id_counts_df = (
        ids_df.groupBy("run_id", "ticket_id")
        .agg((F.min("page_no") < F.max("page_no")).alias("moved"))
        .groupBy("run_id")
        .agg(
            count("*").alias("distinct_ids"),
            count_if("moved").alias("ids_on_several_pages"),
        )
    )
    runs_df = (
        request_log.staged_runs()
        .join(id_counts_df, "run_id", "left")
        .fillna(0, ["distinct_ids", "ids_on_several_pages"])
    )
    record_count = col("record_count")
    has_drift = ~(
        record_count.eqNullSafe(col("first_total"))
        & record_count.eqNullSafe(col("last_total"))
    )
    return runs_df.select(
        "run_id",
        record_count,
        "distinct_ids",
        "ids_on_several_pages",
        "first_total",
        "last_total",
        has_drift.alias("drifted"),
    )


def coverage(runs_df: DataFrame) -> DataFrame:
    """Merge the watermark intervals of staged runs into contiguous ranges of source time per entity."""
    start, end = col("start"), col("end")
    intervals_df = (
        runs_df.withColumns(
            {
                "start": utc_instant(col("watermark_used")),
                "end": utc_instant(col("new_watermark")),
            }
        )
        .filter((col("outcome") == pages.STAGED) & (end > start))
        .groupBy("entity_name", "start")
        .agg(F.max(end).alias("end"), count("*").alias("runs"))
    )
    with_max_end_df = with_running_aggregates(
        intervals_df, "entity_name", "start", reach=max_before(end)
    )
    range_start = when(col("reach").isNull() | (start > col("reach")), start)
    with_range_starts_df = with_running_aggregates(
        with_max_end_df,
        "entity_name",
        "start",
        opened=max_before(range_start),
        next_opening=min_after(range_start),
    )
    return with_range_starts_df.groupBy(
        "entity_name", coalesce(range_start, "opened").alias("covered_from")
    ).agg(
        F.max(end).alias("covered_to"),
        F.sum("runs").alias("runs"),
        F.max("next_opening").alias("next_covered_from"),
    )
