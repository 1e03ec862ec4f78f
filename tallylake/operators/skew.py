"""Hot key detection and skew-aware joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tallylake.runtime.scratch import checkpoint
from tallylake.runtime.sizing import (
    fits_broadcast,
    repartition_for_join,
    get_shuffle_partitions,
)

HOT_KEY_ROWS_CONF = "spark.tallylake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: Column) -> DataFrame | None:
    """Return the hot keys (``hot_key``) and their split counts (``pieces``), or None if there are none.

    A key is hot once it has about ``spark.tallylake.hotKeyRows`` rows. With P shuffle partitions, only
    the 2P largest are returned, since any other key fills less than half a partition. The result
    therefore has at most 2P rows and 3P splits, regardless of input size.

    Keys are counted on a sample. This affects only partitioning, never query results.
    """
    num_partitions = get_shuffle_partitions(df)
    threshold, fraction = _get_sampling_params(df)
    key_counts_df = df.sample(fraction, seed=0).groupBy(key.alias("hot_key")).count()
    hot_keys_df = checkpoint(
        key_counts_df.filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .limit(2 * num_partitions)
    )
    hot_row_count = hot_keys_df.agg(F.sum("count")).first()[0]
    if hot_row_count is None:
        return None
    return hot_keys_df.select(
        "hot_key",
        ceil(col("count") * num_partitions / hot_row_count).cast("int").alias("pieces"),
    )


def find_oversized_keys(
    df: DataFrame, key: Column, num_partitions: int
) -> DataFrame | None:
    """Like ``find_hot_keys``, but return the keys that each hold more than ``1 / num_partitions`` of the rows."""
    sample_df = df.sample(_get_sampling_params(df)[1], seed=0)
    key_counts_df = sample_df.groupBy(key.alias("hot_key")).count()
    hot_keys_df = checkpoint(
        key_counts_df.filter(col("count") * num_partitions > sample_df.count())
    )
    return (
        None
        if hot_keys_df.isEmpty()
        else hot_keys_df.select("hot_key", lit(num_partitions).alias("pieces"))
    )


def with_split_count(
    df: DataFrame, key: str, hot_keys_df: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the split count of each row's key, or 1 for keys not in ``hot_keys_df``."""
    split_counts_df = hot_keys_df.select(
        col("hot_key").alias("_hot_key"), col("pieces").alias(output_column)
    )
    joined_df = df.join(
        broadcast(split_counts_df), col(key).eqNullSafe(col("_hot_key")), "left"
    )
    return joined_df.drop("_hot_key").fillna({output_column: 1})


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    min_partitions: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have at most one row per key.

    A lookup table within the broadcast threshold is broadcast, so ``df`` is not shuffled.
    Otherwise hot keys are salted and only their lookup rows are replicated.
    ``how`` is inner, left, left_semi or left_anti. Null keys never match.
    ``min_partitions`` is the minimum number of partitions for a shuffle join.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    hot_keys_df = find_hot_keys(df, col(key))
    if hot_keys_df is None:
        return df.join(repartition_for_join(lookup_df, min_partitions, key), key, how)
    # Salt by input partition ID, which also separates identical rows and is stable across task retries.
    salted_df = with_split_count(df, key, hot_keys_df, "_salt").withColumn(
        "_salt", spark_partition_id() % col("_salt")
    )
    salt_values = explode(sequence(lit(0), col("_salt") - 1))
    replicated_df = with_split_count(lookup_df, key, hot_keys_df, "_salt").withColumn(
        "_salt", salt_values
    )
    return salted_df.join(
        repartition_for_join(replicated_df, min_partitions, key, "_salt"),
        [key, "_salt"],
        how,
    ).drop("_salt")


def _get_sampling_params(df: DataFrame) -> tuple[int, float]:
    """Return the row count threshold for a hot key and the sampling fraction needed to detect one."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    return threshold, min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
