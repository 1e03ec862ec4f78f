"""Time-ordered running aggregates per key, for keys too large for a single task.

A key's rows are split into one-minute slices. One window aggregates within each slice, a second runs over
the per-slice totals to get the contribution of earlier or later slices, and the two results are combined.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    struct,
    when,
)

from tallylake.functions.times import window_start
from tallylake.operators.skew import with_split_count
from tallylake.runtime.scratch import checkpoint

_SLICE_SECONDS = 60


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's strictly earlier or strictly later rows; null if there are none."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, value: Column, partition_by: Column | str, time: str) -> Column:
        """Aggregate ``value`` over the preceding rows of the window partition, sorted by ``time`` in ``direction``."""
        window = (
            Window.partitionBy(partition_by)
            .orderBy(self.direction(time))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over earlier rows. A struct that starts with the timestamp yields the previous row."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over later rows. A struct that starts with the timestamp yields the next row."""
    return RunningAggregate(value, F.min, least, desc)


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over earlier rows."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right), asc
    )


def with_running_aggregates(
    rows: DataFrame, key: str, time: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates, splitting every key into time slices. Best for a few keys with many rows each.

    ``time`` must be non-null and unique within a key. Null is treated as a regular key.
    """
    return _aggregate_in_time_slices(
        rows, key, time, window_start(col(time), _SLICE_SECONDS), aggregates
    )


def with_skew_aware_running_aggregates(
    rows: DataFrame,
    key: str,
    time: str,
    hot_keys_df: DataFrame | None,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Like ``with_running_aggregates``, but for many small keys: slice only ``hot_keys_df``, from ``find_hot_keys``."""
    if hot_keys_df is None:
        return rows.withColumns(
            {name: agg.over(agg.value, key, time) for name, agg in aggregates.items()}
        )
    slice_start = when(col("_pieces") > 1, window_start(col(time), _SLICE_SECONDS))
    return _aggregate_in_time_slices(
        with_split_count(rows, key, hot_keys_df, "_pieces"),
        key,
        time,
        slice_start,
        aggregates,
    ).drop("_pieces")


def _aggregate_in_time_slices(
    rows: DataFrame,
    key: str,
    time: str,
    slice_start: Column,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    sliced_df = checkpoint(
        rows.withColumn(
            "_slice", struct(col(key).alias("key"), slice_start.alias("start"))
        )
    )
    slice_totals_df = (
        sliced_df.filter(col("_slice.start").isNotNull())
        .groupBy("_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    carryover_columns = (
        agg.over(col(name), "_slice.key", "_slice.start").alias(name)
        for name, agg in aggregates.items()
    )
    carryover_df = slice_totals_df.select(
        "_slice", struct(*carryover_columns).alias("_carried")
    )
    combined_columns = (
        agg.combine(agg.over(agg.value, "_slice", time), col("_carried")[name]).alias(
            name
        )
        for name, agg in aggregates.items()
    )
    return sliced_df.join(carryover_df, "_slice", "left").select(
        *rows.columns, *combined_columns
    )
