"""Parse a log of paginated requests into runs and records.

A run is read from page 1 until a response marks the last page. Any missing or invalid page in that
range fails the whole run, because a partial extract must not advance the bookmark.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallylake.functions.binding import with_columns_no_pushdown
from tallylake.functions.json_text import (
    extract_raw_elements,
    is_json_true,
    json_integer,
    parse_object,
)
from tallylake.functions.text import pseudonym
from tallylake.operators.dedupe import top_n_per_key
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialize
from tallylake.sources.page_requests import (
    FIRST_SERVER_ERROR,
    MAX_ATTEMPTS,
    OK,
    RATE_LIMITED,
)

STAGED = "staged"
EMPTY = "empty"
FAILED = "failed"

# Response body schema. Variants preserve the JSON type, so "3" is not coerced to a number or "true" to a boolean.
PAGE_BODY_FIELDS = {
    "data": "array<string>",
    "meta": "struct<total: variant, total_pages: variant, has_more: variant, "
    "watermark_used: string, current_server_time: string>",
}


@dataclass(frozen=True)
class ParsedRequestLog:
    """Pages and run outcomes parsed from a request log.

    Attributes:
        pages: One row per valid page, with its ``data`` and response metadata.
        runs: One row per run: ``outcome``, ``pages_read``, ``record_count``, ``entity_name``,
            ``watermark_used``, ``first_total`` and ``last_total``. Staged runs also have a
            ``new_watermark`` and ``batch_id``. Batch IDs sort in run start order.
    """

    pages: DataFrame
    runs: DataFrame

    def staged_runs(self) -> DataFrame:
        """Return the completed runs with at least one record."""
        return self.runs.filter(col("outcome") == STAGED)

    def records(self) -> DataFrame:
        """Return each raw JSON ``record`` from staged runs, with its run_id, batch_id, page_no and record_no."""
        staged_pages = _filter_read_pages(
            self.pages, self.staged_runs().select("run_id", "batch_id", "pages_read")
        )
        return staged_pages.select(
            "run_id",
            "batch_id",
            "page_no",
            posexplode("data").alias("record_no", "record"),
        )


def parse_request_log(
    requests: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> ParsedRequestLog:
    """Extract valid pages and run outcomes from a request log. Each response body is parsed once."""
    pages = materialize(valid_pages(requests, max_attempts))
    return ParsedRequestLog(pages, materialize(_run_outcomes(requests, pages)))


def parse_runs(requests: DataFrame) -> DataFrame:
    """Return only the ``runs`` of ``parse_request_log``, without materializing the records."""
    return materialize(
        _run_outcomes(requests, materialize(valid_pages(requests).drop("data")))
    )


def is_transient(status: Column) -> Column:
    """Return whether a request with this HTTP status is retryable."""
    return status.isNull() | (status == RATE_LIMITED) | (status >= FIRST_SERVER_ERROR)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Drop response bodies and deduplicate the request log."""
    return requests.drop("response_body").distinct()


def allowed_attempts(
    requests: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each page's requests within the retry limit, with their ``attempt`` number."""
    return top_n_per_key(
        requests, ["run_id", "page_no"], ["request_no"], max_attempts, "attempt"
    )


def valid_pages(requests: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the pages whose first non-retryable response succeeded with a well-formed body."""
    status = col("http_status")
    body = col("response_body")
    meta = col("page.meta")
    deduplicated = distinct_requests(
        requests.select("request_no", "run_id", "page_no", "http_status")
    )
    attempts = allowed_attempts(deduplicated, max_attempts)
    terminal_attempts = (
        attempts.filter(~is_transient(status))
        .groupBy("run_id", "page_no")
        .agg(F.min("request_no").alias("no"))
    )
    ok_responses = requests.filter(
        (status == OK) & (col("page_no") >= 1)
    ).dropDuplicates(["request_no"])
    accepted_responses = ok_responses.join(
        terminal_attempts.select(col("no").alias("request_no")), "request_no"
    )
    parsed = with_columns_no_pushdown(
        accepted_responses, page=parse_object(body, PAGE_BODY_FIELDS)
    )
    total_pages = json_integer(meta["total_pages"])
    return parsed.filter(col("page.data").isNotNull() & total_pages.isNotNull()).select(
        "run_id",
        "page_no",
        "entity_name",
        "since",
        "per_page",
        array_size("page.data").alias("records"),
        json_integer(meta["total"]).alias("total"),
        total_pages.alias("total_pages"),
        (is_json_true(meta["has_more"]) & (col("page_no") < total_pages)).alias(
            "continues"
        ),
        meta["watermark_used"].alias("watermark_used"),
        meta["current_server_time"].alias("server_time"),
        extract_raw_elements(body, "data", array_size("page.data")).alias("data"),
    )


def pending_pages(requests: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the pages that incomplete runs have yet to request: run_id, entity_name, since, per_page and page_no.

    Later pages of a backfill reuse the lower bound reported by its first page. Otherwise the
    bound would drift with the source's clock and shift records across page boundaries.
    """
    pages = materialize(valid_pages(requests, max_attempts).drop("data"))
    last_requested = requests.groupBy("run_id").agg(
        F.max("page_no").alias("pages_read")
    )
    incomplete_runs = (
        _run_progress(pages)
        .join(last_requested, ["run_id", "pages_read"])
        .filter(~col("complete"))
    )
    last_pages = pages.join(
        incomplete_runs.withColumnRenamed("pages_read", "page_no"),
        ["run_id", "page_no"],
    )
    return last_pages.select(
        "run_id",
        "entity_name",
        coalesce("since", "watermark_used").alias("since"),
        "per_page",
        explode(sequence(col("page_no") + 1, col("total_pages").cast("int"))).alias(
            "page_no"
        ),
    )


def _run_progress(pages: DataFrame) -> DataFrame:
    """Return ``pages_read`` and a ``complete`` flag for each run with at least one valid page.

    Each page emits three candidates: itself, the next page and page 1. Pagination stops at the lowest
    candidate that is missing or marked as the last page. Two aggregations find it, which avoids
    shuffling all pages of a long run to a single task.
    """
    page_no = col("page_no").cast("bigint")
    has_next = col("continues")
    pairs = [(page_no, has_next), (page_no + 1, lit(None)), (lit(1), lit(None))]
    candidates = array(
        *(
            struct(number.alias("page_no"), flag.alias("continues"))
            for number, flag in pairs
        )
    )
    candidate_pages = pages.select("run_id", inline(candidates))
    is_complete = has_next.isNotNull()
    return (
        candidate_pages.groupBy("run_id", "page_no")
        .agg(F.max(has_next).alias("continues"))
        .filter(~has_next.eqNullSafe(True))
        .groupBy("run_id")
        .agg(
            F.min(when(is_complete, page_no).otherwise(page_no - 1)).alias(
                "pages_read"
            ),
            min_by(is_complete, page_no).alias("complete"),
        )
    )


def _filter_read_pages(pages: DataFrame, progress: DataFrame) -> DataFrame:
    return lookup_join(pages, progress, "run_id", "inner").filter(
        col("page_no") <= col("pages_read")
    )


def _run_outcomes(requests: DataFrame, pages: DataFrame) -> DataFrame:
    def get_page_value(page_no: Column | int, column: str) -> Column:
        return F.max(when(col("page_no") == page_no, col(column)))

    pages_by_run = _filter_read_pages(pages, _run_progress(pages)).groupBy(
        "run_id", "pages_read", "complete"
    )
    totals = pages_by_run.agg(
        F.sum("records").alias("records"),
        get_page_value(1, "entity_name").alias("entity_name"),
        get_page_value(1, "watermark_used").alias("watermark_used"),
        get_page_value(1, "total").alias("first_total"),
        get_page_value(col("pages_read"), "total").alias("last_total"),
        get_page_value(col("pages_read"), "server_time").alias("server_time"),
    )
    runs = (
        requests.groupBy("run_id")
        .agg(F.min("request_no").alias("began"))
        .join(totals, "run_id", "left")
    )
    is_staged = col("complete") & (col("records") > 0)
    # Flip the sign bit so that the hex string of any bigint sorts in numeric order.
    batch_id = format_string(
        "%016x-%s", col("began").bitwiseXOR(-(1 << 63)), pseudonym(col("run_id"))
    )
    return runs.select(
        "run_id",
        when(is_staged, STAGED)
        .when(col("complete"), EMPTY)
        .otherwise(FAILED)
        .alias("outcome"),
        zeroifnull("pages_read").alias("pages_read"),
        when(is_staged, col("records")).otherwise(0).alias("record_count"),
        when(is_staged, col("server_time")).alias("new_watermark"),
        when(is_staged, batch_id).alias("batch_id"),
        "entity_name",
        "watermark_used",
        "first_total",
        "last_total",
    )
