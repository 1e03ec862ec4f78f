"""Tests for the physical plan properties that determine whether a query scales to large data."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallylake.operators.merge import filter_new_keys
from tallylake.plans import gold, silver
from tallylake.queries import extracts, reconciliation
from tallylake.runtime.sizing import spread
from tallylake.sources.datasets import read
from tallylake.tickets import TICKETS
from tests.support import get_executed_plan, get_test_data_dir, settings


@pytest.fixture
def table(spark):
    return lambda name: read(spark, get_test_data_dir("sf0.001"), name)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize("build", [silver.triage, silver.latest_versions])
def test_silver_parses_once_and_partially_deduplicates_before_single_shuffle(
    table, build
):
    plan = get_executed_plan(build(table("raw_tickets"), TICKETS))
    plan_without_decimal_fallback = re.sub(
        r"Infinity\) THEN from_json.* ELSE lambda", "", plan, count=1
    )
    assert (
        plan_without_decimal_fallback.count("from_json") == 1
        and plan.count("Exchange") == 1
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan.split("Exchange")[1])


def test_revenue_prunes_columns_and_shuffles_only_partial_sums(table):
    plan = get_executed_plan(gold.daily_revenue(table("fact_tickets")))
    required_columns = {
        "event_id",
        "event_name",
        "category",
        "price",
        "ticket_status",
        "purchase_timestamp",
    }
    assert get_scanned_columns(plan) == [required_columns]
    assert plan.count("Exchange") == 1 and "partial_sum" in plan.split("Exchange")[1]
    assert "PushedFilters: [IsNotNull(ticket_status), Not(In(ticket_status" in plan


def test_extract_pushes_down_both_bounds_and_avoids_shuffle(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            extracts.extract_window(spark, get_test_data_dir("sf0.001"))
        )
    assert (
        "GreaterThan(purchase_timestamp" in plan
        and "LessThanOrEqual(purchase_timestamp" in plan
    )
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query", [reconciliation.batch_count_mismatches, reconciliation.bronze_backlog]
)
def test_bronze_counts_do_not_scan_payload_column(spark, query):
    assert not any(
        "ticket_data" in scan
        for scan in get_scanned_columns(
            get_executed_plan(query(spark, get_test_data_dir("sf0.001")))
        )
    )


def test_small_batch_keys_are_pushed_down_to_target_scan(spark, table):
    batch_df = spark.range(3).select(col("id").cast("string").alias("ticket_id"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(
            filter_new_keys(batch_df, table("fact_tickets"), "ticket_id")
        )
    assert re.search(r"PushedFilters: \[.*In\(ticket_id, \[0,1,2\]", plan)


def test_larger_batch_filters_target_keys_before_shuffle(spark, table):
    batch_df = spark.range(3000).select(col("id").cast("string").alias("ticket_id"))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_executed_plan(
            filter_new_keys(batch_df, table("fact_tickets"), "ticket_id")
        )
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi",
        plan.split("FileScan")[0].split("Exchange hashpartitioning")[-1],
    )


@pytest.mark.parametrize("threshold", ["spark.sql", "spark.sql.adaptive"])
def test_target_keys_are_deduplicated_before_shuffle(spark, table, threshold):
    batch_df = table("source_tickets").select("ticket_id").distinct()
    with settings(spark, {f"{threshold}.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            filter_new_keys(batch_df, table("fact_tickets"), "ticket_id")
        )
    shuffle_inputs = re.findall(r"- Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all("Aggregate" in node for node in shuffle_inputs)


@pytest.mark.parametrize(
    ("row_group_size", "shuffled"), [(40_000, True), (1_000, False)]
)
def test_input_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, row_group_size, shuffled
):
    rng = random.Random(0)
    path = str(tmp_path / "20 MB.parquet")
    pq.write_table(
        pa.table({"blob": [rng.randbytes(500) for _ in range(40_000)]}),
        path,
        row_group_size,
    )
    df = spark.read.parquet(path)
    assert (spread(df, "blob") is not df) == shuffled


def test_tiny_and_huge_inputs_are_not_repartitioned(spark):
    assert all(spread(df, "id") is df for df in (spark.range(10), spark.range(10**12)))
