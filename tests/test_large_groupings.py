"""Large aggregations: task count must scale with the number of groups so that task size stays bounded."""

import pytest
from pyspark.sql.functions import col

from tallylake.operators.checks import Unique
from tallylake.plans import gold
from tallylake.runtime.sizing import BYTES_PER_TASK_SETTING
from tests.support import LARGE_INPUT_SETTINGS, assert_rows, settings


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Target 500 rows per task, given that spark.range is estimated at 8 bytes per row."""
    with settings(spark, {**LARGE_INPUT_SETTINGS, BYTES_PER_TASK_SETTING: "4000"}):
        yield


def get_max_partition_rows(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def count_shuffled_rows(df) -> int:
    sc = df.sparkSession.sparkContext._jsc.sc()
    first_stage_id = int(sc.dagScheduler().nextStageId())
    df.collect()
    sc.listenerBus().waitUntilEmpty()
    stages = map(
        sc.statusStore().lastStageAttempt,
        range(first_stage_id, int(sc.dagScheduler().nextStageId())),
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.mark.parametrize("count", [2000, 8000])
def test_unique_check_bounds_partition_size(spark, count):
    duplicates_df = Unique("id").repeated_values(
        spark.range(2 * count).select((col("id") % count).alias("id"))
    )
    assert_rows(duplicates_df, [(str(i), 2) for i in range(count)])
    assert get_max_partition_rows(duplicates_df) < 350


def test_unique_check_aggregates_hot_key_before_shuffle(spark):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 2000 THEN id % 1999 WHEN id >= 2100 THEN -1 END AS id"
    )
    duplicates_df = Unique("id").repeated_values(df)
    assert count_shuffled_rows(duplicates_df) < 2100
    assert_rows(duplicates_df, [("0", 2), ("-1", 7900)])


def test_unique_check_aggregates_low_cardinality_column_before_shuffle(spark):
    duplicates_df = Unique("id").repeated_values(
        spark.range(10_000).selectExpr("id % 100 AS id")
    )
    assert count_shuffled_rows(duplicates_df) <= 400
    assert_rows(duplicates_df, [(str(i), 100) for i in range(100)])


@pytest.mark.parametrize("without_event", [2, 3000])
def test_revenue_adjustments_bound_partition_size_for_many_groups(spark, without_event):
    def make_tickets_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "IF(id < 8000, string(id), NULL) AS event_id",
            "string(NULL) AS event_name",
            "'VIP' AS category",
            "CAST(10 AS decimal(10,2)) AS price",
            "'confirmed' AS ticket_status",
            "timestamp_ntz'2025-06-02' AS purchase_timestamp",
        )

    adjustments_df = gold.revenue_adjustments(
        make_tickets_df(8000 + without_event), make_tickets_df(1000)
    )
    expected = [
        (None, without_event, 10 * without_event),
        *((str(i), 1, 10) for i in range(1000, 8000)),
    ]
    assert_rows(
        adjustments_df.select("event_id", "total_tickets", "total_revenue"), expected
    )
    assert get_max_partition_rows(adjustments_df) < 600
