"""Deduplication and top-N selection by key.

Spark optimizes a filter on ``row_number`` into a window group limit that also runs before the shuffle,
so a hot key shuffles at most ``n`` rows from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    rank,
    row_number,
    spark_partition_id,
)

from tallylake.functions.binding import with_columns_no_pushdown
from tallylake.operators.skew import with_split_count


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by`` ascending, nulls last. Null keys form one group."""
    return top_n_per_key(
        df, keys, [asc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by`` descending, nulls last. Null keys form one group."""
    return top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def first_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the top-ranked rows per key by ``order_by``, including ties."""
    ranked = df.withColumn(
        "_rank", rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("_rank") == 1).drop("_rank")


def first_per_key_with_ties_repartitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n_partitions: int,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Repartition into ``n_partitions`` before ``first_per_key_with_ties``, for input partitions too large to sort.

    ``hot_keys`` is the result of ``find_oversized_keys`` for the first key column. These keys are salted,
    and only the top-ranked rows of each salt bucket are shuffled to a single task.
    """
    if hot_keys is None:
        return first_per_key_with_ties(
            df.repartition(n_partitions, *keys), keys, order_by
        )
    salted = with_split_count(df, keys[0], hot_keys, "_pieces").withColumn(
        "_salt", spark_partition_id() % col("_pieces")
    )
    # Block predicate pushdown so that both branches reuse the same shuffle and ``df`` is computed only once.
    repartitioned = with_columns_no_pushdown(
        salted.repartition(n_partitions, *keys, "_salt"), _split=col("_pieces") > 1
    )
    non_hot_result = first_per_key_with_ties(
        repartitioned.filter(~col("_split")), [*keys, "_salt"], order_by
    )
    return non_hot_result.unionByName(
        first_per_key_with_ties(repartitioned.filter("_split"), keys, order_by)
    ).select(*df.columns)
