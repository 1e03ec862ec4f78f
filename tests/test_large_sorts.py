"""Deduplicating a large Bronze table: task count must scale with row count so that task size stays bounded."""

import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from tallylake.plans import silver as plans
from tallylake.queries import gold, ingest, quality, silver
from tallylake.runtime.scratch import materialize
from tallylake.runtime.sizing import (
    BYTES_PER_TASK_SETTING,
    estimate_size_bytes,
    get_shuffle_partitions,
    tasks_filled,
)
from tallylake.sources.datasets import read
from tallylake.streaming import layers
from tallylake.tickets import TICKETS
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    get_executed_plan,
    make_df,
    record,
    settings,
    values,
    write_tables,
)


def make_bronze_df(spark, records):
    return materialize(
        make_df(
            spark,
            "raw_tickets",
            [("b", payload, "f", parse_timestamp("2025-06-02")) for payload in records],
        )
    )


def override_bytes_per_task(spark, size_bytes: int):
    return settings(
        spark, {**LARGE_INPUT_SETTINGS, BYTES_PER_TASK_SETTING: str(size_bytes)}
    )


@contextmanager
def sorting_in_small_tasks(spark, data_dir):
    """Assert that the block repartitions Bronze based on its size, with no sort before the shuffle."""
    original_triage, captured_plans = plans.triage, []

    def triage_spy(bronze_df, source):
        triaged_df = original_triage(bronze_df, source)
        captured_plans.append(
            triaged_df._jdf.queryExecution().executedPlan().toString()
        )
        return triaged_df

    size_bytes = (Path(data_dir) / "raw_tickets.parquet").stat().st_size
    with override_bytes_per_task(spark, size_bytes // 7), patch.object(
        plans, "triage", triage_spy
    ):
        yield
    [plan] = captured_plans
    *_, num_partitions, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(ticket_id.*, (\d+)\)", plan
    )
    assert (
        int(num_partitions) > get_shuffle_partitions(spark.range(1))
        and "Sort [" not in pre_shuffle_plan
    )


def test_triage_bounds_partition_size_as_input_grows(spark):
    small_df, large_df = (
        make_bronze_df(spark, (record(f"T{i}") for i in range(num_rows)))
        for num_rows in (2000, 8000)
    )
    with override_bytes_per_task(spark, estimate_size_bytes(large_df) // 19):
        partition_size_dfs = [
            plans.triage(df, TICKETS).groupBy(spark_partition_id()).count()
            for df in (small_df, large_df)
        ]
        small_sizes, large_sizes = (values(df, "count") for df in partition_size_dfs)
    assert (sum(small_sizes), sum(large_sizes)) == (2000, 8000) and max(
        *small_sizes, *large_sizes
    ) < 600


@pytest.mark.parametrize("hot", ["T0", None])
def test_triage_salts_hot_key_and_parses_once(spark, hot):
    # The malformed records are synthetic test data.
    rejects = [record(hot, price="free"), "{}", "not JSON"] * 5
    versions = [record(hot, price=i % 50) for i in range(300)]
    bronze_df = make_bronze_df(
        spark, [*versions, *rejects, *(record(f"U{i}") for i in range(300))]
    )
    expected = plans.triage(bronze_df, TICKETS).collect()
    with override_bytes_per_task(spark, estimate_size_bytes(bronze_df) // 7):
        triaged_df = plans.triage(bronze_df, TICKETS)
        assert re.search(
            r"ReusedExchange .*hashpartitioning\(ticket_id.*_salt",
            get_executed_plan(triaged_df),
        )
        assert_rows(triaged_df, expected)
    assert len(expected) == 1 + len(rejects) + 300


def test_unknown_input_size_falls_back_to_session_partitioning(spark):
    assert tasks_filled(spark.sparkContext.parallelize([(1,)]).toDF("id int")) == 0


def test_scheduled_run_sorts_in_small_tasks(spark, awkward_tables):
    # When several landed records share an ID, which one reaches Gold is unspecified.
    expected = (
        ingest.scheduled_run(spark, awkward_tables).drop("gold_tickets").collect()
    )
    with sorting_in_small_tasks(spark, awkward_tables):
        assert_rows(
            ingest.scheduled_run(spark, awkward_tables).drop("gold_tickets"), expected
        )


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (silver, "silver_full_refresh"),
        (quality, "tested_full_refresh"),
        (silver, "silver_incremental"),
        (gold, "stream_revenue"),
        (silver, "stream_silver_upsert"),
        (gold, "publish_layers"),
        (gold, "late_arrival_restatement"),
        (gold, "model_run"),
    ],
)
def test_query_matches_sql_when_sorting_in_small_tasks(
    spark, awkward_tables, module, name
):
    query = getattr(module, name)
    statement = getattr(module, f"{name.upper()}_SQL")
    with sorting_in_small_tasks(spark, awkward_tables):
        assert_matches_sql(query(spark, awkward_tables), statement, awkward_tables)


@pytest.fixture
def busy_week(tmp_path):
    """Write 4,000 Bronze tickets purchased in the same week, with an older Silver version of every second ticket."""
    bronze_rows = [
        ("new", record(f"T{i}"), "f", parse_timestamp("2025-06-03"))
        for i in range(4000)
    ]
    old_fields = {
        "batch_id": "old",
        "purchase_timestamp": parse_timestamp("2025-06-02"),
        "loaded_at": parse_timestamp("2025-06-02"),
    }
    silver_rows = [{"ticket_id": f"T{i}", **old_fields} for i in range(0, 4000, 2)]
    return write_tables(
        tmp_path, {"raw_tickets": bronze_rows, "fact_tickets": silver_rows}
    )


def assert_written_in_small_tasks(table):
    # All rows fall in the same period, so each task writes one file.
    rows_per_file = values(table.read().groupBy("_metadata.file_path").count(), "count")
    assert sum(rows_per_file) == 4000 and max(rows_per_file) < 1000


def test_full_refresh_sorts_skewed_week_in_small_tasks(spark, lake, busy_week):
    with override_bytes_per_task(spark, 8000):
        result_df = silver.silver_full_refresh(spark, busy_week, lake)
    assert_matches_sql(result_df, silver.SILVER_FULL_REFRESH_SQL, busy_week)
    assert_written_in_small_tasks(lake.table(TICKETS.silver))


def test_rows_with_null_key_and_period_are_written_in_small_tasks(spark, lake):
    df = spark.range(0, 4000, numPartitions=16).selectExpr("'b' AS batch_id")
    with override_bytes_per_task(spark, 2000):
        lake.table(TICKETS.silver).append(
            df.unionByName(make_df(spark, "fact_tickets", []), True)
        )
    assert_written_in_small_tasks(lake.table(TICKETS.silver))


def test_large_micro_batch_sorts_skewed_week_in_small_tasks(spark, lake, busy_week):
    with override_bytes_per_task(spark, 8000):
        result_df = gold.stream_revenue(spark, busy_week, lake)
    assert_matches_sql(result_df, gold.STREAM_REVENUE_SQL, busy_week)
    assert_written_in_small_tasks(layers.get_streaming_silver_table(lake, TICKETS))


@pytest.mark.parametrize("attached", [True, False])
def test_large_merge_sorts_skewed_week_in_small_tasks(spark, lake, busy_week, attached):
    if not attached:
        lake.table(TICKETS.silver).replace(read(spark, busy_week, "fact_tickets"))
    with override_bytes_per_task(spark, 8000):
        result_df = gold.model_run(spark, busy_week, lake)
    assert_matches_sql(result_df, gold.MODEL_RUN_SQL, busy_week)
    assert_written_in_small_tasks(lake.table(TICKETS.silver))
