"""Tests for the generic operators against plain Python reference results on heavily skewed data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    spark_partition_id,
)

from tallylake.operators import bloom, checks, merge, timeline
from tallylake.operators.components import connected_components
from tallylake.operators.dedupe import first_per_key, latest_per_key
from tallylake.operators.numbering import number_rows, number_rows_within
from tallylake.operators.skew import find_hot_keys, lookup_join
from tallylake.operators.spelling import match_titles
from tests.support import (
    assert_rows,
    parse_timestamp,
    get_executed_plan,
    make_df,
    values,
)


def get_max_partition_rows(df) -> int:
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows are duplicates with key 0 and a tenth have a null key."""
    return spark.range(0, 1000, 1, 20).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id END AS key"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 3).selectExpr("id AS key", "-id AS found")
    assert_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, skewed):
    joined_df = lookup_join(skewed, spark.range(1000).toDF("key"), "key").withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) > 1


def test_lookup_join_with_small_table_avoids_shuffle(spark, skewed):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(skewed, spark.range(9).toDF("key"), "key")
    )


def test_hot_key_count_is_bounded_by_partition_count(spark):
    assert find_hot_keys(spark.range(100_000), col("id") % 1000) is None
    hot_keys_df = find_hot_keys(spark.range(2_000_000), col("id") % 50)
    assert hot_keys_df.count() == 8 and sum(values(hot_keys_df, "pieces")) <= 12


def test_first_and_latest_per_key_sort_nulls_last(spark):
    df = make_df(
        spark,
        "key string, n int",
        [("a", None), ("a", 1), ("a", 2), (None, 3), (None, 4)],
    )
    assert_rows(first_per_key(df, ["key"], ["n"]), [("a", 1), (None, 3)])
    assert_rows(latest_per_key(df, ["key"], ["n"]), [("a", 2), (None, 4)])


def test_merge_operators_handle_new_existing_and_null_keys(spark):
    target_df = make_df(
        spark, "key string, n int", [("a", 5), ("b", 5), ("c", 5), (None, 5)]
    )
    updates_df = make_df(
        spark, "key string, n int", [("a", 9), ("b", 1), ("d", 1), (None, 1)]
    )
    common_rows = [("a", 9), ("c", 5), ("d", 1), (None, 1), (None, 5)]
    assert_rows(
        merge.filter_new_keys(updates_df, target_df, "key"), [("d", 1), (None, 1)]
    )
    assert_rows(merge.upsert(target_df, updates_df, "key"), [("b", 1), *common_rows])
    assert_rows(
        merge.upsert_latest(target_df, updates_df, "key", ["n"]),
        [("b", 5), *common_rows],
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_has_no_gaps_and_splits_duplicates_across_partitions(skewed):
    numbered_df = number_rows(skewed, [asc_nulls_last("key")], "n")
    assert_rows(numbered_df, zip(values(skewed, "key"), range(1, 1001), strict=True))
    assert get_max_partition_rows(numbered_df) < 400


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_restarts_in_each_group(spark):
    group = "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN 'b' END AS g"
    df = spark.range(0, 300, 1, 6).selectExpr(group, "id")
    group_counts, expected = Counter(), []
    for group, row_id in sorted(df.collect(), key=lambda row: -row.id):
        group_counts[group] += 1
        expected.append((group, row_id, group_counts[group]))
    assert_rows(number_rows_within(df, ["g"], [desc("id")], "n"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_accumulate_across_time_slices(spark):
    rng = random.Random(0)
    timestamps = [
        parse_timestamp("2025-01-01") + timedelta(seconds=offset)
        for offset in rng.sample(range(900), 150)
    ]
    keys = ["hot"] * 60 + [None] * 30 + [f"k{i}" for i in range(30)]
    rows = [
        (rng.choice(keys), timestamp, rng.choice([None, *range(9)]))
        for timestamp in timestamps
    ]

    def compute_expected_row(key, timestamp, value):
        preceding = [
            v for k, t, v in rows if k == key and t < timestamp and v is not None
        ]
        following = [
            v for k, t, v in rows if k == key and t > timestamp and v is not None
        ]
        return (
            key,
            timestamp,
            value,
            max(preceding, default=None),
            sum(preceding) if preceding else None,
            min(following, default=None),
        )

    df = make_df(spark, "k string, t timestamp_ntz, v int", rows)
    value_col = col("v")
    aggregates = {
        "top": timeline.max_before(value_col),
        "sum": timeline.sum_before(value_col),
        "low": timeline.min_after(value_col),
    }
    expected = [compute_expected_row(*row) for row in rows]
    assert_rows(timeline.with_running_aggregates(df, "k", "t", **aggregates), expected)
    assert_rows(
        timeline.with_skew_aware_running_aggregates(
            df, "k", "t", find_hot_keys(df, col("k")), **aggregates
        ),
        expected,
    )
    assert_rows(
        timeline.with_skew_aware_running_aggregates(df, "k", "t", None, **aggregates),
        expected,
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1300)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001)]
    edges_df = make_df(
        spark, "node int, neighbour int", [*chain, *star, *ring, (-1, -1)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(401)),
        set(range(1000, 1300)),
        {2000, 2001, 2002},
    ]


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "concat('T', id) AS key")
    num_blocks = 20_000 // bloom.KEYS_PER_BLOCK
    bloom_filter = bloom.build_filter(keys_df.filter("id < 20000"), "key", num_blocks)
    probed_df = bloom.probe_filters(keys_df, "key", bloom_filter, [num_blocks], "maybe")
    hits = dict(probed_df.groupBy(col("id") < 20_000).agg(count_if("maybe")).collect())
    assert hits[True] == 20_000 and hits[False] < 100


def test_titles_match_despite_typos_and_suffixes(spark):
    names = [
        "lantern night",
        "lantern night encore",
        "sessions vol. 1",
        "gala",
        "ночь фонарей",
    ]
    names += ["hamilton", "macbeth", "summer jazz festival", "rock", "x"]
    expected = {
        "lantern night": ("lantern night", 0, 0),
        "lantrn night": ("lantern night", 0, 1),
        "antern night": ("lantern night", 0, 1),
        "lantern nigh": ("lantern night", 0, 1),
        "lanternn night": ("lantern night", 0, 1),
        "lantarn night": ("lantern night", 0, 1),
        "lantren night": ("lantern night", 0, 1),
        "lantern night - official": ("lantern night", 11, 0),
        "lantern night: live": ("lantern night", 6, 0),
        "lantrn night encore (2025)": ("lantern night encore", 7, 1),
        "gala - official": ("gala", 11, 0),
        "hamiltn": ("hamilton", 0, 1),
        "macbeht": ("macbeth", 0, 1),
        "mabceth": ("macbeth", 0, 1),
        "sumer jazz festivl": ("summer jazz festival", 0, 2),
        "summer jazz festival tickets": ("summer jazz festival", 8, 0),
        "x": ("x", 0, 0),
        "ночь фонрей": ("ночь фонарей", 0, 1),
    }
    unmatched = [
        "lntrn night",
        "lantern nightfall",
        "sessions vol. 2",
        "sessions vol. 12",
        "gale",
    ]
    unmatched += ["rock climbing world championship final", "summer rock festival"]
    titles = [("hall", title) for title in [*expected, *unmatched]] + [
        ("barn", "lantern night")
    ]
    known_names_df = make_df(
        spark, "scope string, name string", [("hall", name) for name in names]
    )
    matches_df = match_titles(
        make_df(spark, "scope string, title string", titles), known_names_df
    )
    assert_rows(
        matches_df, [("hall", title, *match) for title, match in expected.items()]
    )


def test_run_suite_supports_custom_check_suites(spark):
    orders_df = make_df(
        spark,
        "id int, size string",
        [(1, "S"), (1, "s"), (1, None), (None, "XL"), (None, "S")],
    )
    suite = {
        "orders": [
            checks.Unique("id"),
            checks.NotNull("size"),
            checks.AcceptedValues("size", ("S", "s", "XL")),
        ]
    }
    expected = [
        ("id", "unique", 1, False),
        ("size", "not_null", 1, False),
        ("size", "accepted_values", 0, True),
    ]
    assert_rows(
        checks.run_suite({"orders": orders_df}, suite).report.drop("table_name"),
        expected,
    )
