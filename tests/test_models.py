"""Tests for persisted Silver and Gold tables: incremental loads, quarantine, reruns and data quality checks."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallylake.functions.times import utc_now
from tallylake.jobs import models, setup
from tallylake.jobs.bronze import land_files
from tallylake.jobs.silver import UnreadableRecord, refresh_silver
from tallylake.operators.checks import ChecksFailed
from tallylake.queries import gold, quality
from tallylake.queries import silver as queries
from tallylake.tickets import DIM_EVENTS, FACT_REVENUE, RUNNING_REVENUE, TICKETS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    document,
    make_df,
    record,
    stopped_before_commit,
    values,
)


@pytest.fixture
def load(spark, lake):
    def append_to_bronze(loaded_at, *records):
        lake.table(TICKETS.bronze).append(
            make_df(
                spark,
                "raw_tickets",
                [
                    ("b", payload, "f", parse_timestamp(loaded_at))
                    for payload in records
                ],
            )
        )

    return append_to_bronze


def test_pipeline_end_to_end_from_files_to_checks(spark, lake):
    beta_event = {"event_id": "E2", "event_name": "Beta", "category": "Standard"}
    first_batch = document(
        record("T1", price=100),
        record("T2", price=100.01, status="pending"),
        record("T3", status="cancelled", category="Economy"),
        '{"price": "no key"}',
    )
    second_batch = document(
        record("T1", price=80, status="refunded"),
        record(
            "T4",
            **beta_event,
            price=1.005,
            purchase_timestamp="2025-06-01T23:30:00-05:00",
        ),
        record("T5", **beta_event, price=None, purchase_timestamp="2025-06-01"),
        record("T6", status=None),
        record("T7", event_name="Alpha II", price=120),
    )
    for batch_id, file_text in enumerate([first_batch, second_batch, second_batch]):
        land_files(
            lake,
            TICKETS,
            make_df(
                spark,
                "stage_files",
                [
                    (
                        f"batch_id={batch_id}/t.json",
                        parse_timestamp("2025-06-03"),
                        file_text,
                    )
                ],
            ),
        )
        models.run_models(lake, strict=True)

    assert_rows(
        lake.table(FACT_REVENUE).read(),
        [
            (
                date(2025, 6, 1),
                "E2",
                "Beta",
                "Standard",
                2,
                Decimal("1.01"),
                Decimal("1.01"),
            ),
            (
                date(2025, 6, 2),
                "E1",
                "Alpha",
                "VIP",
                2,
                Decimal("200.01"),
                Decimal("100.01"),
            ),
            (
                date(2025, 6, 2),
                "E1",
                "Alpha II",
                "VIP",
                1,
                Decimal("120.00"),
                Decimal("120.00"),
            ),
        ],
    )
    dim_events_df = lake.table(DIM_EVENTS).read()
    assert_rows(
        dim_events_df.select("event_key", "event_name"),
        [(1, "Alpha"), (2, "Alpha II"), (3, "Beta")],
    )
    result = models.run_checks(lake)
    assert result.failed == (
        "dim_events.event_id unique: 1",
        "fact_tickets.category accepted_values: 1",
    )
    with pytest.raises(ChecksFailed):
        result.require_passed()


def test_incremental_rerun_is_idempotent_after_any_interruption(
    spark, lake, awkward_tables
):
    setup.copy_in(lake, awkward_tables, TICKETS.silver)
    for table_name in ("rejected_tickets", "fact_tickets"):
        with stopped_before_commit(table_name):
            queries.silver_incremental(spark, awkward_tables, lake)
    quarantined_rows = lake.table(TICKETS.rejects).read().collect()
    for _ in range(2):
        merged_df = queries.silver_incremental(spark, awkward_tables, lake)
        assert_matches_sql(merged_df, queries.SILVER_INCREMENTAL_SQL, awkward_tables)
    assert {"bad_price", "bad_timestamp"} <= {row.reason for row in quarantined_rows}
    assert_rows(lake.table(TICKETS.rejects).read(), quarantined_rows)


@pytest.mark.parametrize("full_refresh", [False, True])
def test_silver_commits_only_after_rejects_are_committed(lake, load, full_refresh):
    load("2025-06-01", record("T1"))
    silver_table = refresh_silver(lake, TICKETS)
    load("2025-06-02", record("T2"), record("T3", price="free"))
    with stopped_before_commit("rejected_tickets"):
        refresh_silver(lake, TICKETS, full_refresh)
    assert values(silver_table.read(), "ticket_id") == ["T1"]
    assert values(refresh_silver(lake, TICKETS, full_refresh).read(), "ticket_id") == [
        "T1",
        "T2",
    ]
    assert values(lake.table(TICKETS.rejects).read(), "reason") == ["bad_price"]


def test_refresh_picks_up_new_load_when_silver_watermark_is_in_the_future(spark, lake):
    future_row = {
        "ticket_id": "T1",
        "batch_id": "b",
        "loaded_at": utc_now() + timedelta(hours=9),
    }
    lake.table(TICKETS.silver).replace(make_df(spark, "fact_tickets", [future_row]))
    land_files(
        lake,
        TICKETS,
        make_df(
            spark,
            "stage_files",
            [("t.json", parse_timestamp("2025-06-03"), document(record("T2")))],
        ),
    )
    assert values(refresh_silver(lake, TICKETS).read(), "ticket_id") == ["T1", "T2"]


def test_bronze_compaction_does_not_cause_reprocessing(lake, load):
    load("2025-06-02", record("T1"), record(None))
    load("2025-06-03", record("T2", price="junk"))
    refresh_silver(lake, TICKETS)
    for table in lake.tables():
        table.compact()
    assert values(refresh_silver(lake, TICKETS).read(), "ticket_id") == ["T1", None]
    assert values(lake.table(TICKETS.rejects).read(), "reason") == ["bad_price"]


def test_empty_silver_loads_all_rows_and_full_refresh_overwrites_existing_rows(
    spark, lake, load
):
    silver_table = lake.table(TICKETS.silver)
    silver_table.replace(make_df(spark, "fact_tickets", []))
    load("2025-06-02", record("T1"))
    assert values(refresh_silver(lake, TICKETS).read(), "ticket_id") == ["T1"]
    silver_table.append(
        make_df(spark, "fact_tickets", [{"ticket_id": "stray", "batch_id": "b"}])
    )
    assert values(
        refresh_silver(lake, TICKETS, full_refresh=True).read(), "ticket_id"
    ) == ["T1"]


def test_strict_run_fails_before_any_write_and_skips_gold(lake, load):
    load("2025-06-02", record("T1"), record("T2", purchase_timestamp="soon"))
    with pytest.raises(UnreadableRecord, match="bad_timestamp"):
        models.run_models(lake, strict=True)
    assert not any(
        lake.table(spec).exists()
        for spec in (TICKETS.silver, TICKETS.rejects, DIM_EVENTS, FACT_REVENUE)
    )


def test_layers_can_be_run_one_at_a_time(lake, load):
    load("2025-06-02", record("T1"))
    models.run_models(lake, ["silver"])
    assert not lake.table(FACT_REVENUE).exists()
    load("2025-06-03", record("T2"))
    start_time = utc_now()
    models.run_models(lake, ["gold"])
    assert values(lake.table(FACT_REVENUE).read(), "total_tickets") == [1]
    assert start_time <= lake.table(DIM_EVENTS).read().first().created_at <= utc_now()
    assert models.run_checks(lake).passed
    with pytest.raises(ValueError, match="platinum"):
        models.run_models(lake, ["platinum"])


@pytest.mark.parametrize(
    "query", [quality.contract_report, quality.tested_full_refresh]
)
def test_must_pass_raises_on_failed_checks(spark, awkward_tables, empty_tables, query):
    assert set(values(query(spark, empty_tables, must_pass=True), "failures")) == {0}
    with pytest.raises(ChecksFailed, match="fact_tickets.currency accepted_values"):
        query(spark, awkward_tables, must_pass=True)


def test_adjusted_revenue_matches_full_rebuild(spark, lake, awkward_tables):
    assert (
        not gold.late_arrival_restatement(spark, awkward_tables, lake)
        .filter("tickets_after = 0")
        .isEmpty()
    )
    assert_matches_sql(
        lake.table(RUNNING_REVENUE).read().drop("priced_tickets"),
        gold.MODEL_RUN_SQL,
        awkward_tables,
    )


def test_restatement_report_is_complete_after_any_interruption(
    spark, lake, awkward_tables
):
    for table_name in ("fact_tickets", "running_revenue", "restated_revenue"):
        setup.attach(lake, awkward_tables, TICKETS.silver)
        with stopped_before_commit(table_name):
            gold.late_arrival_restatement(spark, awkward_tables, lake)
    for _ in range(2):
        report_df = gold.late_arrival_restatement(spark, awkward_tables, lake)
        assert_matches_sql(report_df, gold.LATE_ARRIVAL_RESTATEMENT_SQL, awkward_tables)


def test_weekly_import_resumes_after_interruption(spark, lake, awkward_tables):
    for table_name, occurrence in [
        ("fact_tickets", 2),
        ("imported_tickets", 2),
        ("raw_tickets", 1),
    ]:
        with stopped_before_commit(table_name, occurrence):
            queries.silver_weekly_increments(spark, awkward_tables, lake)
    log_df = queries.silver_weekly_increments(spark, awkward_tables, lake)
    assert_matches_sql(log_df, queries.SILVER_WEEKLY_INCREMENTS_SQL, awkward_tables)
    assert lake.table(TICKETS.bronze).read().count() == sum(
        values(log_df, "bronze_rows")
    )
