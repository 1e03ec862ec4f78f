"""Test audit, monitoring and reconciliation reports against hand-calculated expected rows."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tallylake.queries import api, control, extracts, monitoring, reconciliation
from tests.support import assert_rows, parse_timestamp, document, write_tables

MARK = parse_timestamp("2025-06-01")
LATER = parse_timestamp("2025-06-08")
LATEST = parse_timestamp("2025-06-08 01:00:00.9")
SLOW_COMPLETION_TIME = parse_timestamp("2025-06-08 00:10:00.000001")
WATERMARK = parse_timestamp("2025-06-10 22:00")


def page(page_no, total_pages, total_records, ticket_ids, watermark_day, server_day):
    meta = {
        "total": total_records,
        "total_pages": total_pages,
        "has_more": page_no < total_pages,
    }
    meta |= {
        "watermark_used": f"2025-06-{watermark_day:02}",
        "current_server_time": f"2025-06-{server_day:02}T02:00:00+02:00",
    }
    return json.dumps(
        {"data": [{"ticket_id": ticket_id} for ticket_id in ticket_ids], "meta": meta}
    )


API_RESPONSES = [
    ("r1", 1, 429, 7, None),
    ("r1", 1, 503, None, None),
    ("r1", 1, 200, None, page(1, 2, 3, ["A", "B"], 1, 2)),
    ("r1", 2, 200, None, page(2, 2, 4, ["B", None], 1, 3)),
    ("r2", 1, 200, None, page(1, 1, 1, ["C"], 3, 4)),
    *[("r3", 1, None, None, None)] * 3,
    ("r3", 1, 200, None, page(1, 1, 1, ["D"], 4, 5)),
    ("r4", 1, 200, None, page(1, 1, 1, ["E"], 5, 6)),
    ("r5", 1, 404, None, None),
]
TABLES = {
    "batch_audit": [
        (
            "a",
            "api",
            "web",
            "p1",
            "r1",
            "BRONZE_COMPLETE",
            4,
            2,
            LATER,
            SLOW_COMPLETION_TIME,
            None,
        ),
        ("b", "api", "web", "p2", "r2", "BRONZE_COMPLETE", 3, 3, LATER, LATER, "old"),
        ("b", "api", "app", "p3", "r3", "FAILED", 5, None, LATEST, LATEST, "cut"),
        ("c", "api", "web", "p4", "r4", None, None, None, None, None, None),
    ],
    "control_calls": [
        {"call_no": 1, "called_at": LATER, "call_kind": "register", "batch_id": "new"},
        {
            "call_no": 2,
            "called_at": LATER,
            "call_kind": "update",
            "batch_id": "unknown",
        },
    ],
    "raw_tickets": [
        (
            "a",
            '{"ticket_id": "T1", "price": 10, "status": "confirmed", "event_id": "E1"}',
            "f",
            LATER,
        ),
        ("a", '{"ticket_id": "T2", "price": "5", "status": "confirmed"}', "f", LATER),
        ("a", "[]", "f", LATEST),
        (
            "b",
            '{"ticket_id": "T1", "price": 12, "status": "refunded", "event_id": "E2"}',
            "f",
            LATEST,
        ),
        ("b", '{"ticket_id": "T3"}', "f", LATEST),
        ("b", '{"ticket_id": "T3"}', "f", LATEST),
        ("old", '{"ticket_id": "T4"}', "f", MARK),
        ("old", '{"ticket_id": "T5"}', "f", None),
    ],
    "fact_tickets": [
        {
            "ticket_id": "T1",
            "event_id": "E2",
            "price": 10,
            "batch_id": "b",
            "loaded_at": MARK,
        },
        {"ticket_id": "T3", "batch_id": "x"},
        {"ticket_id": "T4", "batch_id": "x"},
    ],
    "stage_files": [
        (
            "batch_id=a/1",
            LATER,
            document('{"ticket_id": "T3"}', '{"ticket_id": "T2", "price": 5.005}'),
        ),
        ("batch_id=a/2", LATER, ""),
        ("loose", LATER, document()),
    ],
    "stage_changes": [
        ("batch_id=a/1", "INSERT", LATER),
        ("batch_id=a/2", "DELETE", LATER),
        ("loose", "INSERT", LATER),
    ],
    "watermarks": [
        ("web", "2025-06-11T00:00:00+02:00", None, None),
        ("idle", "", None, None),
        ("broken", "soon", None, None),
    ],
    "source_tickets": [
        {"entity_name": entity, "ticket_id": ticket_id, "purchase_timestamp": sold_at}
        for entity, ticket_id, sold_at in [
            ("web", "T1", WATERMARK),
            ("web", "t1", WATERMARK),
            *[("web", "T8", parse_timestamp("2025-06-12"))] * 101,
            ("web", "T9", parse_timestamp("2025-06-12 00:00:00.000001")),
            ("app", "T6", parse_timestamp("2025-06-05")),
            ("app", "T7", parse_timestamp("2025-06-06")),
            ("broken", "T7", parse_timestamp("2025-06-06")),
        ]
    ],
    "api_responses": [
        (index, run, "web", None, 2, page_no, LATER, *response)
        for index, (run, page_no, *response) in enumerate(API_RESPONSES)
    ],
}

EXPECTED = {
    control.batch_readiness: [
        ("a", "ready", None),
        ("b", "failed", "cut"),
        ("c", "waiting", None),
        ("new", "waiting", None),
    ],
    control.audit_trail: [
        (1, "b", "FAILED", 5, None, LATEST),
        (2, "a", "BRONZE_COMPLETE", 4, 2, LATER),
        (3, "b", "BRONZE_COMPLETE", 3, 3, LATER),
        (4, "c", None, None, None, None),
    ],
    extracts.extract_summary: [
        ("web", WATERMARK, 101, 100, 2, True),
        ("app", parse_timestamp("2025-06-05"), 1, 500, 1, False),
        ("idle", parse_timestamp("2025-06-05"), 0, 500, 1, False),
    ],
    monitoring.source_freshness: [
        ("web", 2, LATEST, 23 * 3600 - 1, 3600),
        ("app", 1, LATEST, 23 * 3600 - 1, None),
        (None, 1, MARK, 8 * 86_400, None),
    ],
    monitoring.batch_health_daily: [
        (date(2025, 6, 8), "web", 1, 0, 0, 1, 4, 2),
        (date(2025, 6, 8), "app", 0, 1, 0, 0, 5, 3),
        (None, "web", 0, 0, 1, 0, 0, 0),
    ],
    monitoring.schema_drift: [
        ("ticket_id", "string", 7, 3, MARK, LATEST, True),
        ("price", "number", 2, 2, LATER, LATEST, True),
        ("price", "string", 1, 1, LATER, LATER, False),
        ("status", "string", 3, 2, LATER, LATEST, True),
        ("event_id", "string", 2, 2, LATER, LATEST, True),
    ],
    api.api_retry_report: [("web", date(2025, 6, 8), 11, 5, 1, 1, 3, 1, 7 + 4 + 2 + 4)],
    api.page_drift_check: [
        ("r1", 4, 2, 1, 3, 4, True),
        ("r2", 1, 1, 0, 1, 1, False),
        ("r4", 1, 1, 0, 1, 1, False),
    ],
    api.extract_coverage: [
        (
            "web",
            parse_timestamp("2025-06-01"),
            parse_timestamp("2025-06-04"),
            2,
            parse_timestamp("2025-06-05"),
        ),
        ("web", parse_timestamp("2025-06-05"), parse_timestamp("2025-06-06"), 1, None),
    ],
    reconciliation.batch_count_mismatches: [
        ("a", 3, 1, 2, "miscounted"),
        ("old", 2, 0, None, "unregistered"),
    ],
    reconciliation.stage_audit_orphans: [
        ("", "unregistered", 1),
        ("a", "unannounced", 2),
        ("c", "no_file", 0),
    ],
    reconciliation.ticket_lineage: [
        ("T1", "b", MARK, True, "r2", "api", "web", "p2"),
        *(
            (ticket_id, "x", None, False, None, None, None, None)
            for ticket_id in ("T3", "T4")
        ),
    ],
    reconciliation.bronze_backlog: [
        ("a", 3, LATER, LATEST, MARK),
        ("b", 3, LATEST, LATEST, MARK),
    ],
    reconciliation.silver_change_feed: [
        ("T1", "b", "update", 1, "price,ticket_status"),
        ("T2", "a", "insert", 0, ""),
        ("T3", "b", "unchanged", 1, ""),
    ],
    reconciliation.silver_missed_rows: [
        ("T4", "stale", "old", MARK, None),
        ("T5", "absent", "old", None, None),
    ],
    reconciliation.discarded_updates: [
        ("batch_id=a/1", 1, "T2", "confirmed", None, 5, Decimal("5.01"))
    ],
    reconciliation.unextracted_tickets: [
        ("web", "t1", None, None, WATERMARK, WATERMARK)
    ],
    reconciliation.reused_ticket_ids: [("T1", 2, 0, 2, 2, "a")],
    reconciliation.layer_reconciliation: [
        ("a", 3, 1, 1, 0, 1, 5),
        ("b", 3, 0, 1, 2, 0, 0),
        ("old", 2, 0, 0, 2, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("operations"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_returns_expected_rows(spark, data_dir, query):
    assert_rows(query(spark, data_dir), EXPECTED[query])
