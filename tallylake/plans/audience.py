"""Dashboard metrics that need one scan of a few Silver columns: distinct attendees, frequent buyers and load lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from tallylake.functions.times import (
    truncate_to_date,
    truncate_to_week,
    whole_seconds_between,
)

# 2**12 registers give a standard error of about 1.6%. Small groups are counted almost exactly.
_SKETCH_BITS = 12

# A quantile's rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000
_LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def estimate_distinct_attendees(tickets_df: DataFrame) -> DataFrame:
    """Estimate distinct attendees per event and week, per event and overall.

    Each ticket is added to one HyperLogLog sketch; the coarser grains merge those sketches.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("attendee_email_hash"), _SKETCH_BITS)
    weekly_df = (
        tickets_df.dropna(
            subset=["event_id", "purchase_timestamp", "attendee_email_hash"]
        )
        .groupBy(
            "event_id", truncate_to_week(col("purchase_timestamp")).alias("week_start")
        )
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    rollup_df = weekly_df.rollup("event_id", "week_start").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("attendees"),
    )
    grain = when(col("event_id").isNull(), "all").when(
        col("week_start").isNull(), "event"
    )
    return rollup_df.filter("row_count > 0").select(
        grain.otherwise("event_week").alias("grain"), "*"
    )


def find_frequent_attendees(
    tickets_df: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the attendees who hold at least ``1 / share_denominator`` of all tickets. The counts are exact."""
    attendees_df = tickets_df.select("attendee_email_hash").filter(
        col("attendee_email_hash").isNotNull()
    )
    counts_df = attendees_df.groupBy("attendee_email_hash").agg(
        count("*").alias("estimated_tickets")
    )
    counts_with_total_df = counts_df.withColumn(
        "all_tickets", attendees_df.agg(count("*")).scalar()
    )
    return counts_with_total_df.filter(
        col("estimated_tickets") * share_denominator >= col("all_tickets")
    )


def load_lag_quantiles(tickets_df: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the purchase-to-load lag in seconds, per load date."""
    lag = whole_seconds_between(col("purchase_timestamp"), col("loaded_at"))
    lags_df = tickets_df.dropna(subset=["loaded_at", "purchase_timestamp"]).withColumn(
        "lag", lag
    )
    quantiles = percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return lags_df.groupBy(truncate_to_date(col("loaded_at")).alias("load_date")).agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
        F.max("lag").alias("max_seconds"),
    )
