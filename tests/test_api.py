"""The API reader against an in-process stand-in for the vendor. The token and the address are made up for the tests."""

import io
import json
from collections import defaultdict
from dataclasses import replace
from email.message import Message
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, unquote, urlsplit

import pytest

from tallylake.jobs import ingest, models
from tallylake.jobs.control import AUDIT, WATERMARKS
from tallylake.jobs.schedule import run_schedule
from tallylake.plans import documents, pages
from tallylake.queries import api as queries
from tallylake.sources import api
from tallylake.sources.datasets import get_dataset_path
from tallylake.sources.page_requests import PageResponse, Endpoint, http_get
from tallylake.tickets import DIM_EVENTS, TICKETS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    get_test_data_dir,
    record,
    stopped_before_commit,
    values,
)

ADDRESS = "https://vendor.invalid/v1/{entity}"
TOKEN = "made-up-token"
LOOK_BACK = "2025-06-01T00:00:00+00:00"
NOW = "2025-06-08T00:00:00+00:00"


def vendor(url, headers, _timeout) -> PageResponse:
    """Serve 1,200 tickets per feed. ``growing`` gains 700 after its first page, and page 2 of ``flaky`` returns 503."""
    entity = urlsplit(url).path.rsplit("/", 1)[1]
    query = dict(parse_qsl(urlsplit(url).query))
    page = int(query["page"])
    size = int(query["per_page"])
    since = query.get("since")
    if headers.get("Authorization") != f"Bearer {TOKEN}":
        return PageResponse(401, None, "Unauthorized")
    if (entity, page) == ("flaky", 2) or (page > 1 and since is None):
        return PageResponse(503, None, "Unavailable")
    total = 0 if since == NOW else 1900 if entity == "growing" and page > 1 else 1200
    meta = {
        "total": total,
        "total_pages": max(1, -(-total // size)),
        "has_more": page * size < total,
    }
    meta |= {"watermark_used": since or LOOK_BACK, "current_server_time": NOW}
    data = ", ".join(
        record(f"{entity}-{number}")
        for number in range(total)[(page - 1) * size : page * size]
    )
    return PageResponse(200, None, f'{{"data": [{data}], "meta": {json.dumps(meta)}}}')


def make_endpoint(token=TOKEN) -> Endpoint:
    return Endpoint(ADDRESS, token, get=vendor, sleep=lambda _seconds: None)


@pytest.mark.parametrize(
    ("answers", "attempts", "waits"),
    [
        ([PageResponse(200)], 1, []),
        ([PageResponse(429, 30), PageResponse(200)], 2, [30]),
        ([PageResponse(429), PageResponse(429, 0), PageResponse(200)], 3, [2]),
        ([PageResponse(), PageResponse(503), PageResponse(200)], 3, [2, 4]),
        ([PageResponse(500)] * 4, 3, [2, 4]),
        ([PageResponse(429)] * 4, 3, [2, 4, 8]),
        ([PageResponse(401), PageResponse(200)], 1, []),
    ],
)
def test_retry_policy(answers, attempts, waits):
    delays = []
    endpoint = Endpoint(ADDRESS, get=Mock(side_effect=answers), sleep=delays.append)
    assert list(endpoint.attempts("tickets", None, 100, 1)) == answers[:attempts]
    assert delays == waits


def test_max_attempts_backoff_and_page_size_are_configurable(lake):
    delays, failures = [], [PageResponse(503)] * 4
    endpoint = replace(
        make_endpoint(), max_attempts=5, backoff_base=3, backfill_page_size=600
    )
    unreachable_endpoint = replace(
        endpoint, get=Mock(return_value=PageResponse()), sleep=delays.append
    )
    assert len(list(unreachable_endpoint.attempts("tickets", None, 100, 1))) == 5
    assert delays == [3, 9, 27, 81]
    recovering_endpoint = replace(
        endpoint, get=lambda *request: failures.pop() if failures else vendor(*request)
    )
    run = run_schedule(lake, recovering_endpoint, entities=["steady"])
    assert_rows(
        run.ingest.select("outcome", "pages_read", "record_count"),
        [("staged", 2, 1200)],
    )
    assert run.checks.passed and lake.table(TICKETS.silver).read().count() == 1200


def test_request_includes_watermark_page_and_token():
    mock_get = Mock(return_value=PageResponse(200))
    endpoint = Endpoint(ADDRESS, TOKEN, timeout=5, get=mock_get)
    list(endpoint.attempts("a/b", NOW, 100, 3))
    url = "https://vendor.invalid/v1/a%2Fb?page=3&per_page=100&since=2025-06-08T00%3A00%3A00%2B00%3A00"
    mock_get.assert_called_once_with(url, {"Authorization": f"Bearer {TOKEN}"}, 5)
    assert TOKEN not in repr(endpoint)


def test_http_get_converts_errors_to_responses(monkeypatch):
    headers = Message()
    headers["Retry-After"] = "7"
    failures = [
        HTTPError(ADDRESS, 429, "", headers, io.BytesIO(b"slow down")),
        URLError("refused"),
        TimeoutError(),
    ]
    monkeypatch.setattr("urllib.request.urlopen", Mock(side_effect=failures))
    assert [http_get(ADDRESS, {}, 1) for _ in failures] == [
        PageResponse(429, 7, "slow down"),
        PageResponse(),
        PageResponse(),
    ]


def test_live_ingest_reads_all_pages_and_advances_watermarks_only_for_complete_feeds(
    lake,
):
    requests = ingest.pull_api(lake, make_endpoint(), ["steady", "growing", "flaky"])
    runs = ingest.ingest_requests(lake, TICKETS, requests)
    assert_rows(
        runs.select("entity_name", "outcome", "pages_read", "record_count"),
        [
            ("steady", "staged", 3, 1200),
            ("growing", "staged", 4, 1900),
            ("flaky", "failed", 1, 0),
        ],
    )
    watermarks = lake.table(WATERMARKS).read()
    assert_rows(
        watermarks.select("entity_name", "last_watermark"),
        [("steady", NOW), ("growing", NOW)],
    )
    assert lake.table(TICKETS.bronze).read().count() == 3100

    incremental_requests = ingest.pull_api(lake, make_endpoint(), ["steady"])
    assert_rows(
        incremental_requests.select("since", "per_page", "page_no"), [(NOW, 100, 1)]
    )
    request_log = lake.table(ingest.REQUEST_LOG).read()
    assert_rows(
        request_log.groupBy("entity_name").count(),
        [("steady", 3 + 1), ("growing", 4), ("flaky", 1 + 3 + 1)],
    )
    assert values(request_log, "request_no") == list(range(1, 14))


def test_live_reader_reproduces_recorded_outcomes_from_replayed_responses(spark):
    recorded_df = api.read_api(
        spark, get_dataset_path(get_test_data_dir("sf0.01"), "api_responses")
    )
    responses = defaultdict(list)
    for row in recorded_df.distinct().orderBy("request_no").collect():
        responses[row.run_id, row.page_no].append(
            PageResponse(row.http_status, row.retry_after, row.response_body)
        )

    def replay_response(url, _headers, _timeout):
        parts = urlsplit(url)
        remaining = responses[
            unquote(parts.path.rsplit("/", 1)[1]),
            int(dict(parse_qsl(parts.query))["page"]),
        ]
        return remaining.pop(0) if remaining else PageResponse()

    extracts = recorded_df.selectExpr(
        "run_id", "run_id AS entity_name", "since", "per_page"
    ).dropDuplicates(["run_id"])
    live_df = api.fetch_all_pages(
        Endpoint(ADDRESS, get=replay_response, sleep=lambda _seconds: None), extracts
    )
    outcome_cols = ["run_id", "outcome", "pages_read", "record_count", "new_watermark"]
    assert_rows(
        pages.parse_runs(live_df).select(outcome_cols),
        pages.parse_runs(recorded_df).select(outcome_cols),
    )


def test_read_api_passes_token_watermark_and_page_size_to_http_endpoint(
    spark, monkeypatch
):
    monkeypatch.setattr(api, "Endpoint", partial(Endpoint, get=vendor))
    requests = api.read_api(
        spark, ADDRESS, TOKEN, since=NOW, page_size=25, entity="steady"
    )
    assert_rows(
        requests.select("entity_name", "since", "per_page", "http_status"),
        [("steady", NOW, 25, 200)],
    )


def test_invalid_token_fails_run_without_retry(lake):
    requests = ingest.pull_api(lake, make_endpoint(token="wrong"), ["steady"])
    assert values(requests, "http_status") == [401]
    assert values(pages.parse_request_log(requests).runs, "outcome") == ["failed"]


def test_pull_api_raises_on_invalid_watermark(spark, lake):
    lake.table(WATERMARKS).append(
        make_df(
            spark, "watermarks", [{"entity_name": "steady", "last_watermark": "junk"}]
        )
    )
    with pytest.raises(ingest.InvalidBookmark, match="steady"):
        ingest.pull_api(lake, make_endpoint(), ["steady"])


def test_read_api_filters_recorded_log_to_matching_runs(spark, awkward_tables):
    log_path = get_dataset_path(awkward_tables, "api_responses")
    assert set(
        values(api.read_api(spark, log_path, entity="web", page_size=5), "entity_name")
    ) == {"web"}
    assert api.read_api(spark, log_path, since=NOW).isEmpty()


def test_staging_is_idempotent_and_skips_incomplete_runs(spark, lake, awkward_tables):
    for _ in range(2):
        runs = queries.api_extract_to_stage(spark, awkward_tables, lake)
    assert set(values(runs, "outcome")) == {"staged", "empty", "failed"}
    staged_runs = runs.filter("outcome = 'staged'")
    staged_counts = (
        documents.flatten(ingest.get_stage(lake, TICKETS).files())
        .groupBy("batch_id")
        .count()
    )
    assert_rows(staged_counts, staged_runs.select("batch_id", "record_count"))
    audit = lake.table(AUDIT).read()
    expected_audit = staged_runs.selectExpr("run_id", "'UPLOADED'", "record_count")
    assert_rows(
        audit.select("run_id", "status", "record_count_expected"), expected_audit
    )
    for batch in audit.collect():
        files = Path(batch.stage_path.removeprefix("file:")).iterdir()
        assert (
            sum(len(json.loads(file.read_text())["data"]) for file in files)
            == batch.record_count_expected
        )


def test_api_to_gold_recovers_from_crash_at_every_step(spark, lake, awkward_tables):
    for table in (
        "batch_audit",
        "raw_tickets",
        "batch_audit",
        "watermarks",
        "fact_tickets",
        "fact_revenue",
    ):
        with stopped_before_commit(table):
            queries.api_to_gold(spark, awkward_tables, lake)
    assert_matches_sql(
        queries.api_to_gold(spark, awkward_tables, lake),
        queries.API_TO_GOLD_SQL,
        awkward_tables,
    )
    assert set(values(lake.table(AUDIT).read(), "status")) == {"BRONZE_COMPLETE"}
    assert values(lake.table(WATERMARKS).read(), "entity_name") == ["Web", "web"]
    assert (
        lake.table(TICKETS.bronze)
        .read()
        .groupBy("source_file", "record_no")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert lake.table(models.CHECK_REPORT).read().count() == 15
    assert (
        not lake.table(DIM_EVENTS).read().isEmpty()
        and not lake.table(TICKETS.rejects).read().isEmpty()
    )
