"""Clean and profile a vendor's untyped full export of payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    trim,
    when,
)

from tallylake.functions.numbers import band, parse_finite_double
from tallylake.functions.times import parse_month_first_timestamp, utc_instant
from tallylake.operators.dedupe import first_per_key
from tallylake.runtime.sizing import spread


def lenient_casts() -> dict[str, Column]:
    """Return casts for the export's string columns. Unparseable values become null instead of failing the load."""
    created_at = trim("created_at")
    return {
        "amount": parse_finite_double(trim("amount")),
        "created_at": coalesce(
            utc_instant(created_at), parse_month_first_timestamp(created_at)
        ),
    }


def clean_export(export: DataFrame) -> DataFrame:
    """Deduplicate to the first row per record ID, cast the columns and add the revenue bucket."""
    deduped = first_per_key(export, ["record_id"], ["row_no"])
    return deduped.withColumns(lenient_casts()).withColumn(
        "revenue_bucket", band(col("amount"))
    )


def count_cast_outcomes(export: DataFrame) -> DataFrame:
    """Count the ``missing``, ``blank``, ``cast`` and ``rejected`` values in each column being cast."""

    def build_outcome(name: str, cast_expr: Column) -> Column:
        raw = col(name)
        outcome = (
            when(raw.isNull(), "missing")
            .when(trim(raw) == "", "blank")
            .when(cast_expr.isNotNull(), "cast")
        )
        return struct(lit(name), outcome.otherwise("rejected"), raw.alias("text"))

    outcomes = array(
        *(build_outcome(name, cast_expr) for name, cast_expr in lenient_casts().items())
    )
    unpivoted = spread(export, "row_no").select(
        "row_no", inline(outcomes).alias("column_name", "outcome", "text")
    )
    return unpivoted.groupBy("column_name", "outcome").agg(
        count("*").alias("row_count"),
        count_distinct("text").alias("distinct_texts"),
        F.min("row_no").alias("first_row_no"),
    )
