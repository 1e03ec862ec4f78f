"""End-to-end tests for scheduled runs, publishing and the multi-platform pipeline, including crash recovery."""

from unittest.mock import patch

import pytest

from tallylake.jobs import platforms
from tallylake.jobs.control import AUDIT
from tallylake.jobs.schedule import run_schedule
from tallylake.operators.checks import ChecksFailed
from tallylake.queries import gold, ingest
from tallylake.queries import platforms as platform_queries
from tallylake.sources.datasets import read
from tallylake.sources.stage import Stage
from tallylake.storage.catalog import publish
from tallylake.storage.lake import Lake
from tallylake.tickets import FACT_REVENUE, TICKETS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    make_df,
    stopped_before_commit,
    values,
)


@pytest.fixture
def vendor_table(spark):
    sale = {
        "entity_name": "web",
        "event_id": "E1",
        "event_name": "Alpha",
        "price": 10,
        "status": "confirmed",
    }
    rows = [
        sale
        | {
            "ticket_id": "T1",
            "category": "VIP",
            "purchase_timestamp": parse_timestamp("2025-06-11"),
        },
        sale
        | {
            "ticket_id": "T2",
            "category": "Early Bird",
            "purchase_timestamp": parse_timestamp("2025-06-13"),
        },
    ]
    return make_df(spark, "source_tickets", rows)


def test_scheduled_run_reports_loaded_row_counts(
    spark, lake, awkward_tables, empty_tables
):
    report_df = ingest.scheduled_run(spark, awkward_tables, lake)
    assert_matches_sql(
        report_df.drop("gold_tickets", "blocked"),
        ingest.SCHEDULED_RUN_COUNTS_SQL,
        awkward_tables,
    )
    sold_count = (
        lake.table(TICKETS.silver)
        .read()
        .filter("ticket_status NOT IN ('cancelled', 'refunded')")
        .count()
    )
    assert_rows(
        report_df.select("gold_tickets", "blocked").distinct(), [(sold_count, True)]
    )
    assert ingest.scheduled_run(spark, empty_tables, must_pass=True).collect() == []


def test_loaded_tickets_reach_gold_after_crash_and_failed_checks_block_publishing(
    spark, lake, vendor_table
):
    with stopped_before_commit("fact_tickets"):
        run_schedule(lake, vendor_table, parse_timestamp("2025-06-12"))
    rerun = run_schedule(
        lake, vendor_table, parse_timestamp("2025-06-12"), publish=True
    )
    assert values(rerun.ingest, "status") == ["SKIPPED"] and rerun.checks.passed
    with pytest.raises(ChecksFailed, match="category"):
        run_schedule(
            lake, vendor_table, parse_timestamp("2025-06-14"), publish=True
        ).checks.require_passed()
    assert (
        lake.table(FACT_REVENUE).read().count(),
        spark.table("gold.fact_revenue").count(),
    ) == (2, 1)


def test_last_fully_published_version_is_visible_across_sessions(
    spark, tmp_path, awkward_tables
):
    lake = Lake(spark, str(tmp_path / "my lake {1}"))
    reader_session = spark.newSession()
    assert_matches_sql(
        gold.publish_layers(spark, awkward_tables, lake),
        gold.PUBLISH_LAYERS_SQL,
        awkward_tables,
    )
    with stopped_before_commit("fact_revenue"):
        gold.publish_layers(spark, awkward_tables, lake)
    assert_matches_sql(
        reader_session.sql("SELECT * FROM gold.fact_revenue"),
        gold.MODEL_RUN_SQL,
        awkward_tables,
    )
    assert_matches_sql(
        gold.publish_layers(spark, awkward_tables, lake),
        gold.PUBLISH_LAYERS_SQL,
        awkward_tables,
    )
    assert_rows(
        reader_session.table("silver.fact_tickets"), lake.table(TICKETS.silver).read()
    )


def test_attached_table_with_appended_rows_can_be_published(
    spark, lake, awkward_tables
):
    table = lake.table(TICKETS.silver)
    table.attach(f"{awkward_tables}/fact_tickets.parquet")
    table.append(
        make_df(spark, "fact_tickets", [{"ticket_id": "new", "batch_id": "b"}])
    )
    assert_rows(spark.table(publish(table)), table.read())


def test_gold_requires_all_platforms_loaded_and_rerun_is_idempotent(
    spark, lake, awkward_tables
):
    deliveries_df = read(spark, awkward_tables, "platform_tickets")
    original_upload = Stage.upload
    with stopped_before_commit("raw_quorvix_deliveries"):
        platform_queries.platforms_to_gold(spark, awkward_tables, lake)
    assert_rows(
        platforms.read_landed_deliveries(lake),
        deliveries_df.filter("platform != 'quorvix'"),
    )
    with patch.object(
        Stage, "upload", lambda stage, records: original_upload(stage, records.limit(3))
    ):
        with pytest.raises(platforms.PlatformNotLanded):
            platform_queries.platforms_to_gold(spark, awkward_tables, lake)
    assert not lake.table(platforms.UNIFIED_REVENUE).exists()

    revenue_df = platform_queries.platforms_to_gold(spark, awkward_tables, lake)
    assert_matches_sql(
        revenue_df, platform_queries.PLATFORMS_TO_GOLD_SQL, awkward_tables
    )
    assert_rows(platforms.read_landed_deliveries(lake), deliveries_df)
    assert set(values(lake.table(AUDIT).read(), "source_name")) == set(
        platforms.SOURCES
    )
    group_ids = values(lake.table(platforms.UNIFIED_EVENTS).read(), "group_id")
    assert len(group_ids) == len(set(group_ids)) and set(
        values(revenue_df, "group_id")
    ) <= {*group_ids, None}
