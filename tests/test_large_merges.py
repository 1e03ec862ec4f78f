"""Merging into a large table: unchanged rows must not be shuffled."""

import pytest
from pyspark.sql.functions import concat, expr, format_string, sha2, spark_partition_id

from tallylake.operators import bloom, merge
from tallylake.operators.skew import HOT_KEY_ROWS_CONF
from tallylake.queries import silver
from tallylake.runtime.scratch import materialize
from tallylake.runtime.sizing import BYTES_PER_TASK_SETTING, estimate_size_bytes
from tallylake.storage.table import ROWS_PER_FILE_SETTING, TableSpec
from tallylake.streaming import layers
from tallylake.tickets import TICKETS
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    make_df,
    record,
    settings,
    values,
)

SALES = TableSpec(
    "silver", "sales", "id string, day date, note string", period="day", key="id"
)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {**LARGE_INPUT_SETTINGS, BYTES_PER_TASK_SETTING: "4000"}):
        yield


def measure_shuffle_bytes(spark, action) -> int:
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = int(sc.dagScheduler().nextStageId())
    action()
    sc.listenerBus().waitUntilEmpty()
    stages = map(
        sc.statusStore().lastStageAttempt,
        range(first_stage_id, int(sc.dagScheduler().nextStageId())),
    )
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_upsert_touching_every_file_shuffles_mostly_keys(spark, lake):
    note_col = concat(*(sha2(format_string(f"%d-{i}", "id"), 512) for i in range(8)))
    target_df = spark.range(5000).select(
        expr("string(id) AS id"),
        expr("date'2025-06-02' + int(id % 3) AS day"),
        note_col.alias("note"),
    )
    table = lake.table(SALES)
    table.replace(
        target_df.union(
            make_df(
                spark, SALES.schema, [(None, None, "no key"), ("100", None, "repeated")]
            )
        )
    )
    before_df = table.read()
    updates_df = make_df(
        spark,
        SALES.schema,
        [(key, None, "new") for key in [None, *map(str, range(0, 5500, 100))]],
    )
    assert (
        measure_shuffle_bytes(spark, lambda: table.upsert(updates_df, "id"))
        < 5000 * 1024 / 10
    )
    assert_rows(
        table.read(), before_df.join(updates_df, "id", "left_anti").union(updates_df)
    )


@pytest.mark.parametrize("blocks", [1, 100])
def test_bloom_split_preserves_rows_and_matches_even_over_capacity(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(bloom, "_BROADCAST_BLOCKS", blocks)
    df = make_df(spark, "key bigint", [(key,) for key in [None, 7, *range(1000)]])
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(
        df, spark.range(100).toDF("key")
    )
    assert {None, *range(100)} <= set(
        values(candidates_df, "key")
    ) and not unmatched_df.isEmpty()
    assert_rows(candidates_df.union(unmatched_df), df)


def test_large_streaming_upsert_keeps_latest_version(spark, lake):
    bronze_table = lake.table(TICKETS.bronze)
    for batch in (
        [(ticket_num, "02") for ticket_num in range(300)],
        [(1, "01"), (2, "03"), (300, "01")],
    ):
        rows = [
            (day, record(f"T{ticket_num}"), "f", parse_timestamp(f"2025-06-{day}"))
            for ticket_num, day in batch
        ]
        bronze_table.append(make_df(spark, "raw_tickets", rows))
        layers.start_silver_stream(lake, TICKETS, bronze_table).awaitTermination()
    expected = {f"T{ticket_num}": "02" for ticket_num in range(300)} | {
        "T2": "03",
        "T300": "01",
    }
    assert_rows(
        layers.get_streaming_silver_table(lake, TICKETS)
        .read()
        .select("ticket_id", "batch_id"),
        expected.items(),
    )


def test_large_weekly_import_log_matches_sql(spark, lake, awkward_tables):
    log_df = silver.silver_weekly_increments(spark, awkward_tables, lake)
    assert_matches_sql(log_df, silver.SILVER_WEEKLY_INCREMENTS_SQL, awkward_tables)


def make_sales_df(spark, num_rows: int, note: str):
    return spark.range(num_rows).selectExpr(
        "sha2(string(id), 256) AS id", "date'2025-06-02' AS day", f"'{note}' AS note"
    )


def test_upsert_sorts_unchanged_rows_from_many_files_in_small_tasks(spark, lake):
    table = lake.table(SALES)
    with settings(spark, {ROWS_PER_FILE_SETTING: "500"}):
        table.replace(make_sales_df(spark, 12_000, "old"))
    with settings(
        spark, {BYTES_PER_TASK_SETTING: str(estimate_size_bytes(table.read()) // 23)}
    ):
        table.upsert(make_sales_df(spark, 240, "new"), "id")
    # All rows fall in the same period, so each task writes one file.
    assert (
        max(values(table.read().groupBy("_metadata.file_path").count(), "count"))
        <= 1000
    )
    assert_rows(
        table.read(),
        make_sales_df(spark, 240, "new").union(
            make_sales_df(spark, 12_000, "old").offset(240)
        ),
    )


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


@pytest.mark.parametrize("copies", [0, 200])
def test_file_lookup_bounds_partition_size_for_many_keys(spark, lake, copies):
    table = lake.table(SALES)
    keys_df = materialize(make_sales_df(spark, 8000, "new").select("id"))
    table.replace(
        make_sales_df(spark, 9000, "old").union(
            make_sales_df(spark, 1, "copy").join(spark.range(copies).select())
        )
    )
    with settings(
        spark,
        {
            BYTES_PER_TASK_SETTING: str(estimate_size_bytes(keys_df) // 15),
            HOT_KEY_ROWS_CONF: "100",
        },
    ):
        partition_sizes = count_rows_per_partition(
            table._locate(keys_df, table.head().folders)
        )
    assert sum(partition_sizes) == 8000 + copies and max(partition_sizes) < 800


def test_upsert_bounds_partition_size_when_dropping_replaced_rows(spark):
    target_df = materialize(make_sales_df(spark, 12_000, "old"))
    updates_df = materialize(make_sales_df(spark, 4000, "new"))
    with settings(
        spark, {BYTES_PER_TASK_SETTING: str(estimate_size_bytes(target_df) // 15)}
    ):
        partition_sizes = count_rows_per_partition(
            merge.upsert(target_df, updates_df, "id").filter("note = 'old'")
        )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 800


def test_upsert_latest_bounds_partition_size_for_many_updates(spark):
    target_df = materialize(make_sales_df(spark, 1000, "second"))
    updates_df = materialize(make_sales_df(spark, 9000, "first"))
    with settings(
        spark, {BYTES_PER_TASK_SETTING: str(estimate_size_bytes(updates_df) // 19)}
    ):
        merged_df = merge.upsert_latest(target_df, updates_df, "id", ["note"])
        assert max(count_rows_per_partition(merged_df)) < 800
        assert_rows(
            merged_df.groupBy("note").count(), [("first", 8000), ("second", 1000)]
        )
