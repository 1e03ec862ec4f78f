"""Aggregation of large tables with a bounded number of groups per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, xxhash64

from tallylake.operators.skew import find_oversized_keys, with_split_count
from tallylake.runtime.sizing import estimate_sort_partitions


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*agg_exprs)``, using more tasks rather than larger ones as cardinality grows.

    By default, each map task holds every group it reads, and all groups share the session's shuffle partitions.
    Large, high-cardinality inputs are therefore repartitioned according to their size first. Hot keys are still
    partially aggregated before the shuffle. A large input is scanned several times, so it should be cheap to compute.
    """
    n_partitions = estimate_sort_partitions(df)
    group_hash = xxhash64(*keys)

    def aggregate_by_keys(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*agg_exprs)

    if n_partitions is None or _groups_fit_one_task(df, group_hash, n_partitions):
        return aggregate_by_keys(df)
    if (hot_keys := find_oversized_keys(df, group_hash, n_partitions)) is None:
        return aggregate_by_keys(df.repartition(n_partitions, *keys))
    with_splits = with_split_count(
        df.withColumn("_group", group_hash), "_group", hot_keys, "_pieces"
    )
    is_hot = col("_pieces") > 1
    return aggregate_by_keys(
        with_splits.filter(~is_hot).repartition(n_partitions, *keys)
    ).unionByName(aggregate_by_keys(with_splits.filter(is_hot)))


def _groups_fit_one_task(df: DataFrame, group_hash: Column, n_partitions: int) -> bool:
    """Return whether the approximate group count is at most the average number of rows per partition."""
    return df.agg(
        approx_count_distinct(group_hash) * n_partitions <= count("*")
    ).first()[0]
