"""Sales, history, platform and vendor reports against rows worked out by hand. The email is made up for the tests."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tallylake.jobs.exports import REJECTED_PLATFORM_TICKETS
from tallylake.queries import history, platforms, sales, vendor
from tests.support import assert_rows, parse_timestamp, record, write_tables

JUNE_2, JUNE_3, JUNE_9, JUNE_10 = (date(2025, 6, day) for day in (2, 3, 9, 10))
EMAIL = "jo@example.org"
EMAIL_HASH = hashlib.sha256(EMAIL.encode()).hexdigest()[:16]
SOLD_AT = parse_timestamp("2025-06-02 09:00")
LOADED_AT = parse_timestamp("2025-06-11")

TICKET_COLUMNS = (
    "event_id",
    "event_name",
    "venue",
    "category",
    "price",
    "ticket_status",
    "purchase_timestamp",
)
TICKETS = [
    ("E1", "Alpha", "Hall", "VIP", 50, "confirmed", parse_timestamp("2025-06-02")),
    (
        "E1",
        "Alpha",
        "Hall",
        "VIP",
        50,
        "pending",
        parse_timestamp("2025-06-02 23:59:59.999999"),
    ),
    ("E1", "Alpha", "Hall", "VIP", 30, "refunded", parse_timestamp("2025-06-02")),
    ("E1", "Alpha", "Barn", "VIP", 60, "confirmed", parse_timestamp("2025-06-09")),
    ("E2", "Beta", "Barn", "VIP", 300, "confirmed", parse_timestamp("2025-06-02")),
    ("E2", "Beta", "Barn", "VIP", None, "Cancelled", parse_timestamp("2025-06-03")),
    ("E2", "Beta", "Barn", "VIP", 70, None, parse_timestamp("2025-06-03")),
    (None, None, "Hall", None, 1001, "confirmed", parse_timestamp("2025-06-10")),
]
TICKET_VERSIONS = [
    ("a", record("T1", status="pending"), "f", parse_timestamp("2025-05-25")),
    (
        "a",
        record("T1", status="pending", venue="Barn"),
        "f",
        parse_timestamp("2025-05-25 06:00"),
    ),
    ("a", record("T1", status="cancelled"), "f", parse_timestamp("2025-05-25 12:00")),
    ("b", record("T1", price=12), "f", parse_timestamp("2025-05-25 12:00")),
    (
        "c",
        record("T1", price=12, status="refunded"),
        "f",
        parse_timestamp("2025-06-02"),
    ),
    ("c", record("T2"), "f", None),
]
PLATFORM_TICKETS = [
    (
        1,
        "quorvix",
        7,
        "q1",
        " ALPHA",
        "hall",
        "VIP",
        "1250",
        "CONFIRMED",
        "1748854800000",
        EMAIL,
        LOADED_AT,
    ),
    (
        2,
        "quorvix",
        7,
        "q1",
        " ALPHA",
        "hall",
        "VIP",
        "1250",
        "REFUNDED",
        "1748854800000",
        EMAIL,
        LOADED_AT,
    ),
    (
        3,
        "zelpano",
        1234567,
        "z1",
        "Alpha",
        "Hall",
        "VIP",
        "20.5",
        "Confirmed",
        "02/06/2025 09:00:00",
        None,
        LOADED_AT,
    ),
    (
        4,
        "zelpano",
        8,
        "z1",
        "Alpha",
        "Hall",
        "VIP",
        "1.234",
        "Confirmed",
        "31/06/2025 09:00:00",
        EMAIL,
        LOADED_AT,
    ),
]
PAYMENTS = [
    (1, 1, "$5", "06/09/2025"),
    (2, 1, "5", "2025-06-09"),
    (3, None, " 2e2 ", "2025-06-09T01:00:00+02:00"),
    (4, None, " ", "02/30/2025"),
    (5, 2, None, None),
]

QUORVIX = (
    "quorvix",
    "QVX-20250602-000007",
    "q1",
    " ALPHA",
    "hall",
    "VIP",
    Decimal("12.50"),
)
ZELPANO = (
    "zelpano",
    "ZLP-20250602-1234567",
    "z1",
    "Alpha",
    "Hall",
    "VIP",
    Decimal("20.50"),
)

EXPECTED = {
    sales.price_buckets: [
        ("E1", "small", 2, 100),
        ("E1", "medium", 1, 60),
        ("E2", "large", 1, 300),
        ("E2", None, 1, None),
        (None, "enterprise", 1, 1001),
    ],
    sales.weekly_category_revenue: [
        (JUNE_2, "VIP", 4, 400, Decimal("133.33"), None, None),
        (JUNE_9, "VIP", 1, 60, 60, 400, -340),
        (JUNE_9, None, 1, 1001, 1001, None, None),
    ],
    sales.venue_revenue_rollup: [
        (3, "Barn", "E1", "VIP", 3, 160),
        (3, "Barn", "E2", "VIP", 2, 300),
        (2, "Barn", "E1", None, 3, 160),
        (2, "Barn", "E2", None, 2, 300),
        (1, "Barn", None, None, 5, 460),
        *((depth, None, None, None, 1, 1001) for depth in (3, 2, 1)),
        (0, None, None, None, 6, 1461),
    ],
    sales.event_sales_curve: [
        ("E1", JUNE_2, 2, 100, 100, 2, 100),
        ("E1", JUNE_9, 1, 60, 60, 3, 160),
        ("E2", JUNE_2, 1, 300, 300, 1, 300),
        ("E2", JUNE_3, 1, 0, 300, 2, 300),
    ],
    sales.top_events_by_day: [
        (JUNE_2, 1, "E2", 1, 300, 0.75),
        (JUNE_2, 2, "E1", 2, 100, 0.25),
        (JUNE_3, 1, "E2", 1, 0, None),
        (JUNE_9, 1, "E1", 1, 60, 1.0),
    ],
    sales.event_status_mix: [
        ("E1", 2, 1, 0, 1, 0, 50, 30, 0.25),
        ("E2", 1, 0, 0, 0, 2, 0, 0, 0.0),
        (None, 1, 0, 0, 0, 0, 0, 0, 0.0),
    ],
    sales.revenue_drop_alerts: [
        ("E1", JUNE_9, 60, 100, 40),
        ("E2", JUNE_9, 0, 300, 300),
    ],
    history.ticket_version_history: [
        (
            "T1",
            1,
            "E1",
            "VIP",
            10,
            "pending",
            SOLD_AT,
            parse_timestamp("2025-05-25"),
            parse_timestamp("2025-05-25 12:00"),
        ),
        (
            "T1",
            2,
            "E1",
            "VIP",
            12,
            "confirmed",
            SOLD_AT,
            parse_timestamp("2025-05-25 12:00"),
            parse_timestamp("2025-06-02"),
        ),
        (
            "T1",
            3,
            "E1",
            "VIP",
            12,
            "refunded",
            SOLD_AT,
            parse_timestamp("2025-06-02"),
            None,
        ),
    ],
    history.status_transitions: [
        ("pending", "confirmed", 1, 1, 12.0),
        ("confirmed", "refunded", 1, 1, 180.0),
    ],
    history.revenue_as_of: [
        (date(2025, 5, 26), JUNE_2, 1, 12),
        (JUNE_2, JUNE_2, 1, 12),
    ],
    platforms.pseudonymize_buyers: [
        (1, "quorvix", EMAIL_HASH, True),
        (2, "quorvix", EMAIL_HASH, True),
        (3, "zelpano", None, False),
        (4, "zelpano", EMAIL_HASH, True),
    ],
    platforms.normalize_platform_tickets: [
        (1, *QUORVIX, "confirmed", SOLD_AT),
        (2, *QUORVIX, "refunded", SOLD_AT),
        (3, *ZELPANO, "confirmed", SOLD_AT),
        (4, "zelpano", None, "z1", "Alpha", "Hall", "VIP", None, "confirmed", None),
    ],
    platforms.cross_platform_events: [
        ("alpha", "hall", ["primary", "quorvix", "zelpano"], 3, 3, Decimal("120.50")),
        ("alpha", "barn", ["primary"], 1, 1, 60),
        ("beta", "barn", ["primary"], 1, 2, 300),
    ],
    platforms.platforms_to_gold: [
        (
            JUNE_2,
            "primary:E1",
            "VIP",
            ["primary", "zelpano"],
            3,
            Decimal("120.50"),
            Decimal("40.17"),
        ),
        (JUNE_9, "primary:E1", "VIP", ["primary"], 1, 60, 60),
        (JUNE_2, "primary:E2", "VIP", ["primary"], 1, 300, 300),
        (JUNE_3, "primary:E2", "VIP", ["primary"], 1, None, None),
        (JUNE_10, None, None, ["primary"], 1, 1001, 1001),
    ],
    vendor.vendor_records_load: [
        (1, 1, None, parse_timestamp("2025-06-09"), None),
        (3, None, 200.0, parse_timestamp("2025-06-08 23:00"), "medium"),
        (5, 2, None, None, None),
    ],
    vendor.vendor_cast_report: [
        ("amount", "rejected", 1, 1, 1),
        ("amount", "cast", 2, 2, 2),
        ("amount", "blank", 1, 1, 4),
        ("amount", "missing", 1, 0, 5),
        ("created_at", "cast", 3, 3, 1),
        ("created_at", "rejected", 1, 1, 4),
        ("created_at", "missing", 1, 0, 5),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    common_fields = {"batch_id": "b", "attendee_email_hash": EMAIL_HASH}
    tickets = [
        dict(zip(TICKET_COLUMNS, row, strict=True)) | common_fields for row in TICKETS
    ]
    tables = {
        "fact_tickets": tickets,
        "raw_tickets": TICKET_VERSIONS,
        "platform_tickets": PLATFORM_TICKETS,
    }
    return write_tables(
        tmp_path_factory.mktemp("sales"), tables | {"vendor_records": PAYMENTS}
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_returns_expected_rows(spark, data_dir, query):
    assert_rows(query(spark, data_dir), EXPECTED[query])


def test_keeps_latest_delivery_and_quarantines_null_ids_without_raw_email(
    spark, lake, data_dir
):
    assert_rows(
        platforms.multi_source_tickets(spark, data_dir, lake).filter(
            "platform != 'primary'"
        ),
        [
            (*QUORVIX, "USD", "refunded", SOLD_AT, EMAIL_HASH),
            (*ZELPANO, "USD", "confirmed", SOLD_AT, None),
        ],
    )
    [rejected] = lake.table(REJECTED_PLATFORM_TICKETS).read().collect()
    assert (rejected.delivery_no, rejected.sold_at, rejected.attendee_email_hash) == (
        4,
        "31/06/2025 09:00:00",
        EMAIL_HASH,
    )
    assert EMAIL not in rejected
