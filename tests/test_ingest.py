"""Tests for ingestion from a source table, covering its output and crash recovery."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tallylake.jobs.control import AUDIT, WATERMARKS
from tallylake.jobs.ingest import ingest_table
from tallylake.jobs.silver import refresh_silver
from tallylake.queries.extracts import ordered_pages
from tallylake.sources.declaration import MONEY, TIME, Field, Source
from tallylake.sources.stage import Stage
from tallylake.tickets import TICKETS
from tests.support import (
    assert_rows,
    parse_timestamp,
    make_df,
    stopped_before_commit,
    values,
    write_tables,
)

NOON = parse_timestamp("2025-06-12 12:00")
EVENING = parse_timestamp("2025-06-12 18:00")


@pytest.fixture
def vendor_table(spark):
    sales = [
        ("T1", parse_timestamp("2025-06-12 09:00")),
        ("T2", NOON),
        ("T3", parse_timestamp("2025-06-12 12:00:00.000001")),
    ]
    rows = [
        {"entity_name": "web", "ticket_id": key, "purchase_timestamp": time}
        for key, time in sales
    ]
    return make_df(spark, "source_tickets", rows)


def get_bronze_ids(lake):
    return values(
        lake.table(TICKETS.bronze).read().select(TICKETS.record_key().alias("id")), "id"
    )


def test_watermark_advances_to_run_time_and_empty_extract_writes_nothing(
    lake, vendor_table
):
    report = ingest_table(lake, TICKETS, vendor_table, NOON)
    assert_rows(report, [("web", "BRONZE_COMPLETE", 2, 2, "2025-06-12T12:00:00+00:00")])
    report = ingest_table(lake, TICKETS, vendor_table, EVENING)
    assert_rows(report, [("web", "BRONZE_COMPLETE", 1, 1, "2025-06-12T18:00:00+00:00")])

    files_before = set(Path(lake.root).rglob("*"))
    report = ingest_table(lake, TICKETS, vendor_table, parse_timestamp("2025-06-13"))
    assert_rows(report, [("web", "SKIPPED", 0, 0, "2025-06-12T18:00:00+00:00")])
    assert set(Path(lake.root).rglob("*")) == files_before
    assert get_bronze_ids(lake) == ["T1", "T2", "T3"]


def test_crash_does_not_advance_watermark_or_duplicate_tickets(lake, vendor_table):
    crash_points = [
        ("batch_audit", 1),
        ("raw_tickets", 1),
        ("batch_audit", 2),
        ("landed_tickets", 1),
        ("watermarks", 1),
    ]
    for table, occurrence in crash_points:
        with stopped_before_commit(table, occurrence):
            ingest_table(lake, TICKETS, vendor_table, NOON)
        assert not lake.table(WATERMARKS).exists()
    report = ingest_table(lake, TICKETS, vendor_table, EVENING)
    assert_rows(report, [("web", "BRONZE_COMPLETE", 3, 1, "2025-06-12T18:00:00+00:00")])
    assert get_bronze_ids(lake) == ["T1", "T2", "T3"]
    assert (
        values(lake.table(AUDIT).read(), "status")
        == ["BRONZE_COMPLETE"] * 2 + ["UPLOADED"] * 3
    )


def test_batch_with_missing_staged_records_fails_without_advancing_watermark(
    lake, vendor_table, monkeypatch
):
    upload = Stage.upload
    monkeypatch.setattr(
        Stage,
        "upload",
        lambda stage, records: upload(stage, records.filter("record LIKE '%\"T1\"%'")),
    )
    assert_rows(
        ingest_table(lake, TICKETS, vendor_table, NOON), [("web", "FAILED", 2, 1, None)]
    )
    assert values(lake.table(AUDIT).read(), "error_message") == [
        "the stage holds 1 of 2 records"
    ]


def test_custom_source_with_zoned_timestamps_loads_to_silver_in_utc_partitioned_by_day(
    spark, lake
):
    fields = (
        Field("order no"),
        Field("placed_at", TIME),
        Field("sum", MONEY, rename="total"),
    )
    orders = Source(
        "shop", "orders", key="order no", time="placed_at", fields=fields, period="day"
    )
    rows = [
        ("A", parse_timestamp("2025-06-05 13:00"), Decimal("1.50")),
        ("B", NOON, None),
    ]
    source_df = make_df(
        spark,
        "`order no` string, placed_at timestamp_ntz, sum decimal(9,2)",
        [*rows, ("C", EVENING, None)],
    )
    ingest_table(
        lake,
        orders,
        source_df.withColumn("placed_at", expr("timestamp(placed_at || 'Z')")),
        NOON,
    )
    silver = refresh_silver(lake, orders)
    assert_rows(silver.read().select("order no", "placed_at", "total"), rows)
    assert [name.rpartition("=")[2] for name in silver.head().folders] == [
        "2025-06-05",
        "2025-06-12",
    ]


def test_ordered_pages_returns_only_requested_page(spark, tmp_path):
    rows = [
        {"entity_name": "web", "ticket_id": key, "purchase_timestamp": NOON}
        for key in "EDCBA"
    ]
    data_dir = write_tables(tmp_path, {"source_tickets": rows})
    pages = [
        values(ordered_pages(spark, data_dir, per_page=2, page_no=page), "ticket_id")
        for page in (2, 3, 4)
    ]
    assert pages == [["C", "D"], ["E"], []]


def test_source_must_declare_key_and_time_fields():
    with pytest.raises(ValueError, match="placed_at"):
        Source(
            "shop",
            "orders",
            key="order_id",
            time="placed_at",
            fields=(Field("order_id"),),
        )
