"""Consecutive row numbering without moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import checkpoint, materialize

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a 1-based bigint row number ordered by ``order_by``.

    The rows are sorted into range partitions. A row's number is its position in its partition
    plus the sizes of the preceding partitions, so only one count per partition is collected.
    """
    # Break ties on the input partition ID so that identical rows can span several range partitions.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = checkpoint(
        sorted_df.select(
            *df.columns,
            spark_partition_id().alias("_range"),
            position.alias(output_column),
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
    return partitioned_df.withColumn(
        output_column, col(output_column) + partition_offset
    ).drop("_range")


def number_rows_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Number rows as in ``number_rows``, restarting at 1 in each group. Null is a valid group value."""
    numbered_df = number_rows(df, [*group_by, *order_by], output_column).withColumn(
        "_group", struct(*group_by)
    )
    group_starts_df = materialize(
        numbered_df.groupBy("_group").agg(F.min(output_column).alias("_start"))
    )
    group_row_number = (col(output_column) - col("_start") + 1).alias(output_column)
    return lookup_join(numbered_df, group_starts_df, "_group", "inner").select(
        *df.columns, group_row_number
    )
