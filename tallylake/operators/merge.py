"""Merge and incremental load operations, implemented as joins that return the resulting rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from tallylake.functions.times import moment
from tallylake.operators.skew import lookup_join
from tallylake.runtime.sizing import (
    fits_broadcast,
    is_tiny,
    repartition_for_join,
    estimate_sort_partitions,
)

_MAX_IN_LIST_KEYS = 2000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def high_water_mark(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def filter_after_watermark(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return the rows strictly after ``watermark``, or all rows if it is None."""
    return df if watermark is None else df.filter(col(column) > moment(watermark))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` by the single-column ``keys_df``, using null-safe equality and no shuffle.

    This is only an optimization ahead of a join. A small key set becomes an IN filter that lets Parquet skip
    files and pages, and a larger one is broadcast. If it is too large to broadcast, all rows are returned.
    """
    if (in_list_filter := build_in_list_filter(keys_df)) is not None:
        return df.filter(in_list_filter)
    if not fits_broadcast(keys_df):
        return df
    return df.join(
        broadcast(keys_df.toDF("_key")),
        col(keys_df.columns[0]).eqNullSafe(col("_key")),
        "left_semi",
    )


def build_in_list_filter(keys_df: DataFrame) -> Column | None:
    """Build an IN filter from the single-column ``keys_df``. Return None for non-string keys or too many keys."""
    [(key_column, data_type)] = keys_df.dtypes
    if data_type != "string" or not is_tiny(keys_df):
        return None
    key_rows = (
        keys_df.coalesce(1).distinct() if keys_df.inputFiles() else keys_df
    ).take(_MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > _MAX_IN_LIST_KEYS:
        return None
    key_values = {row[0] for row in key_rows}
    # A single SQL string is much faster to build than one literal per key, and hex encoding avoids escaping.
    literals = ", ".join(
        f"string(X'{key.encode().hex()}')" for key in sorted(key_values - {None})
    )
    predicate = expr(f"`{key_column}` IN ({literals})") if literals else lit(False)
    return predicate | col(key_column).isNull() if None in key_values else predicate


def filter_new_keys(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Insert-only merge: return the rows of ``source_df`` (one per key) whose key is not in ``target_df``.

    A small source prefilters a large target before any shuffle. With a large source, the target keys
    are deduplicated before they are shuffled, so hot keys do not skew the join.
    """
    existing_keys_df = (
        prefilter_by_keys(target_df.select(key), source_df.select(key))
        .distinct()
        .withColumn("_taken", lit(True))
    )
    # Use an outer join: Spark may push an anti join below the aggregate, which would undo the skew protection.
    return (
        source_df.join(existing_keys_df, key, "left")
        .filter(col("_taken").isNull())
        .select(*source_df.columns)
    )


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Return ``source_df`` (one row per key) plus the unmatched rows of ``target_df``. Null keys never match."""
    return source_df.unionByName(
        lookup_join(
            target_df,
            source_df.select(key),
            key,
            "left_anti",
            estimate_sort_partitions(target_df, source_df),
        )
    )


def upsert_latest(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert out-of-order versions, replacing a target row only if the source row is greater by ``order_by``."""
    version = struct(*order_by)
    matched_df = target_df.join(
        repartition_for_join(
            source_df.select(key), estimate_sort_partitions(source_df), key
        ),
        key,
        "left_semi",
    )
    target_versions_df = matched_df.select(
        col(key).alias("_rival_key"), version.alias("_rival")
    )
    is_stale = (col(key) == col("_rival_key")) & (version <= col("_rival"))
    return upsert(
        target_df, source_df.join(target_versions_df, is_stale, "left_anti"), key
    )
