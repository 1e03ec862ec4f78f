"""Queries over recorded responses from the paginated API: records, extraction runs and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.ingest import stage_runs
from tallylake.jobs.models import run_flow
from tallylake.plans import api_reports, documents, pages
from tallylake.queries import sql_parts as sql
from tallylake.queries.workspace import open_lake
from tallylake.sources.api import read_api
from tallylake.sources.datasets import get_dataset_path
from tallylake.storage.lake import Lake
from tallylake.tickets import API_TICKETS, FACT_REVENUE

_RUNS_CTE = f"""
WITH RECURSIVE
requests AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY request_no) AS attempt
    FROM (SELECT DISTINCT * FROM api_responses)),
deciding AS (
    SELECT *, {sql.as_json("response_body")} AS body FROM requests
    WHERE attempt <= 3 AND http_status <> 429 AND http_status < 500
    QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY request_no) = 1),
intact AS (
    SELECT run_id, page_no, entity_name, json_extract(body, '$.data[*]') AS records,
        body ->> '$.meta.watermark_used' AS watermark_used, body ->> '$.meta.current_server_time' AS server_time,
        if(json_type(body, '$.meta.total') LIKE '%BIGINT', try_cast(body ->> '$.meta.total' AS BIGINT), NULL) AS total,
        coalesce((body -> '$.meta.has_more')::VARCHAR = 'true', false)
            AND page_no < try_cast(body ->> '$.meta.total_pages' AS BIGINT) AS continues
    FROM deciding
    WHERE http_status = 200 AND json_type(body, '$.data') = 'ARRAY'
        AND json_type(body, '$.meta.total_pages') LIKE '%BIGINT'),
walk AS (
    SELECT run_id, page_no, continues FROM intact WHERE page_no = 1
    UNION ALL
    SELECT i.run_id, i.page_no, i.continues
    FROM walk w JOIN intact i ON i.run_id = w.run_id AND i.page_no = w.page_no + 1 WHERE w.continues),
pages AS (SELECT * FROM intact SEMI JOIN walk USING (run_id, page_no)),
runs AS (
    SELECT run_id, began,
        CASE WHEN coalesce(bool_and(continues), true) THEN 'failed'
            WHEN sum(len(records)) = 0 THEN 'empty' ELSE 'staged' END AS outcome,
        count(page_no) AS pages_read, if(outcome = 'staged', sum(len(records)), 0)::BIGINT AS record_count,
        if(outcome = 'staged', last(server_time ORDER BY page_no), NULL) AS new_watermark,
        first(entity_name ORDER BY page_no) AS entity, first(watermark_used ORDER BY page_no) AS first_watermark,
        first(total ORDER BY page_no) AS first_total, last(total ORDER BY page_no) AS last_total
    FROM (SELECT run_id, min(request_no) AS began FROM requests GROUP BY 1) LEFT JOIN pages USING (run_id)
    GROUP BY 1, 2),
page_records AS (
    SELECT *, {sql.member("ticket_data", "ticket_id")} AS record_key
    FROM (
        SELECT run_id, began, page_no, unnest(range(len(records)))::INT AS record_no,
            unnest(records)::VARCHAR AS ticket_data
        FROM pages JOIN runs USING (run_id) WHERE outcome = 'staged'))
"""


def api_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per API record from every run that completed pagination."""
    fields = ("ticket_id", "event_id", "status", "purchase_timestamp")
    return documents.extract_json_fields(
        _load_request_log(spark, data_dir).records().drop("batch_id"), *fields
    )


API_PAGE_RECORDS_SQL = f"""{_RUNS_CTE}
SELECT run_id, page_no, record_no, record_key AS ticket_id, {sql.member("ticket_data", "event_id")} AS event_id,
    {sql.member("ticket_data", "status")} AS status,
    {sql.member("ticket_data", "purchase_timestamp")} AS purchase_timestamp
FROM page_records
"""


def api_extract_to_stage(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Stage and register every complete run as a batch, and report each run as staged, empty or failed."""
    request_log = _load_request_log(spark, data_dir)
    stage_runs(open_lake(spark, data_dir, lake), API_TICKETS, request_log)
    return request_log.runs.select(
        "run_id", "outcome", "pages_read", "record_count", "new_watermark", "batch_id"
    )


API_EXTRACT_TO_STAGE_SQL = f"""{_RUNS_CTE}
SELECT run_id, outcome, pages_read, record_count, new_watermark,
    if(outcome = 'staged', printf('%016x-%s', (began::HUGEINT + {1 << 63})::UBIGINT, sha256(run_id)[:16]), NULL)
        AS batch_id
FROM runs
"""


def api_to_gold(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from API pages to validated Gold tables, and return the revenue table."""
    lake = open_lake(spark, data_dir, lake)
    run_flow(lake, _read_requests(spark, data_dir))
    return lake.table(FACT_REVENUE).read()


API_TO_GOLD_SQL = f"""{_RUNS_CTE},
landed AS (SELECT * FROM page_records QUALIFY record_key IS NULL OR began = min(began) OVER (PARTITION BY record_key)),
silver AS (
    SELECT * FROM {sql.select_valid_rows("landed")}
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY began DESC, page_no DESC, record_no DESC) = 1)
SELECT * FROM {sql.revenue("silver")}
"""


def api_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API errors and total retry backoff time per entity and day."""
    return api_reports.retry_report(_read_requests(spark, data_dir))


API_RETRY_REPORT_SQL = f"""{_RUNS_CTE}
SELECT entity_name, requested_at::DATE AS request_date, count(*) AS requests,
    count(*) FILTER (http_status = 200) AS succeeded, count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status >= 500) AS server_errors, count(*) FILTER (http_status IS NULL) AS unanswered,
    count(*) FILTER (http_status NOT IN (200, 429) AND http_status < 500) AS other_errors,
    sum(CASE WHEN http_status = 429 AND attempt <= 3 THEN coalesce(retry_after, 1 << attempt)
        WHEN coalesce(http_status, 500) >= 500 AND attempt <= 2 THEN 1 << attempt ELSE 0 END)::BIGINT AS wait_seconds
FROM requests GROUP BY 1, 2
"""


def page_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose pages shifted during pagination, causing duplicate or skipped records."""
    return api_reports.detect_page_drift(_load_request_log(spark, data_dir))


PAGE_DRIFT_CHECK_SQL = f"""{_RUNS_CTE},
ids AS (
    SELECT run_id, record_key, count(DISTINCT page_no) AS on_pages FROM page_records
    WHERE record_key IS NOT NULL GROUP BY 1, 2)
SELECT run_id, record_count, count(record_key) AS distinct_ids, count(*) FILTER (on_pages > 1) AS ids_on_several_pages,
    first_total, last_total, NOT coalesce(first_total = record_count AND last_total = record_count, false) AS drifted
FROM runs LEFT JOIN ids USING (run_id) WHERE outcome = 'staged' GROUP BY ALL
"""


def extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each entity's successful extraction windows into contiguous intervals to identify coverage gaps."""
    return api_reports.coverage(pages.parse_runs(_read_requests(spark, data_dir)))


EXTRACT_COVERAGE_SQL = f"""{_RUNS_CTE},
windows AS (
    SELECT entity AS entity_name, run_id, {sql.parse_utc_timestamp("first_watermark")} AS starts,
        {sql.parse_utc_timestamp("new_watermark")} AS ends
    FROM runs WHERE outcome = 'staged' AND ends > starts),
opened AS (
    SELECT *, coalesce(starts > max(ends) OVER (
        PARTITION BY entity_name ORDER BY starts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM windows),
spans AS (
    SELECT entity_name, min(starts) AS covered_from, max(ends) AS covered_to, count(*) AS runs
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY entity_name ORDER BY starts, run_id) AS span FROM opened)
    GROUP BY entity_name, span)
SELECT *, lead(covered_from) OVER (PARTITION BY entity_name ORDER BY covered_from) AS next_covered_from FROM spans
"""


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_api(spark, get_dataset_path(data_dir, "api_responses"))


def _load_request_log(spark: SparkSession, data_dir: str) -> pages.ParsedRequestLog:
    return pages.parse_request_log(_read_requests(spark, data_dir))
