"""Exact column statistics for any flat table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tallylake.runtime.sizing import spread


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency and maximum string length.

    The table is scanned once. Counts are pre-aggregated by column and value before the shuffle.
    """
    column_names = df.columns
    is_string = lit([data_type == "string" for _, data_type in df.dtypes])[
        col("position")
    ]
    string_values = array(*(df[name].cast("string") for name in column_names))
    unpivoted_df = spread(df, column_names[0]).select(
        posexplode(string_values).alias("position", "value")
    )
    # Add one placeholder row per column, with a null count, so every column is profiled even if the table is empty.
    placeholders_df = df.sparkSession.range(0, len(column_names), 1, 1).select(
        col("id").cast("int").alias("position")
    )
    value_counts_df = (
        unpivoted_df.groupBy("position", "value")
        .count()
        .unionByName(placeholders_df, allowMissingColumns=True)
    )
    has_value = col("value").isNotNull()
    stats_df = value_counts_df.groupBy("position").agg(
        zeroifnull(F.sum("count")).alias("row_count"),
        zeroifnull(F.sum(when(~has_value, col("count")))).alias("null_count"),
        count("value").alias("distinct_count"),
        zeroifnull(F.max(when(has_value, col("count")))).alias("top_count"),
        F.max(when(is_string, length("value"))).cast("bigint").alias("max_length"),
    )
    return stats_df.select(
        lit(column_names)[col("position")].alias("column_name"), "*"
    ).drop("position")
