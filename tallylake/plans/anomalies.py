"""Detection of batch size outliers and arrival gaps (silences), based on each entity's weekly seasonality.

Batch sizes are compared with the baseline for their hour and weekday using a robust z-score on a
log scale, so outliers do not distort the baseline. Gaps are measured by the number of batches
expected during them, so a gap that is normal overnight can be anomalous during the evening
peak.

Every entity is scored, using only its own history. With less history, hourly estimates shrink toward
the entity's overall baseline and tolerances widen; there is no sample size cutoff.
"""

import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullif,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallylake.functions.times import EPOCH, moment, seconds_between
from tallylake.operators.skew import lookup_join
from tallylake.operators.timeline import max_before, with_running_aggregates
from tallylake.runtime.scratch import materialize

# A batch size is an outlier beyond this many robust standard deviations.
SIZE_Z_SCORE_THRESHOLD = 3.5
# Probability that an entity with regular arrivals has at least one false silence over its whole history.
SILENCE_FALSE_ALARM_PROBABILITY = 0.05

_WEEK_HOURS = 168
_HOURS_FROM_MONDAY_TO_EPOCH = 72
_STANDARD_NORMAL_MAD = 0.6745
_MIN_SPREAD = 0.1

# Priors and their weights, expressed as a number of batches.
_PRIOR_SPREAD, _PRIOR_SPREAD_BATCHES = 0.5, 2
_PRIOR_RANDOM_ARRIVALS = 10
# Lower bound on the tail scale of the gap distribution, in expected batches, even for a perfectly regular feed.
_MIN_PAUSE_SCALE = 0.25


def detect_batch_anomalies(registrations_df: DataFrame) -> DataFrame:
    """Return one row per ``large_batch``, ``small_batch`` or ``silence``, given registrations in the audit schema.

    For size outliers, ``observed`` and ``expected`` are record counts and ``score`` is the signed z-score.
    For silences, they are batch counts and ``score`` is -log10 of the gap's probability.
    An ongoing silence is measured up to the latest batch of any entity.
    """
    batches_df = materialize(
        registrations_df.groupBy("batch_id")
        .agg(
            F.min("entity_name").alias("entity_name"),
            F.min("created_at").alias("created_at"),
            F.max("record_count_expected").alias("records"),
        )
        .dropna(subset=["entity_name", "created_at"])
    )
    return _detect_size_outliers(batches_df).unionByName(
        _detect_silences(batches_df, materialize(fit_arrival_rates(batches_df)))
    )


def fit_arrival_rates(batches_df: DataFrame) -> DataFrame:
    """Estimate the arrival ``rate`` per entity and ``hour_of_week``, with the entity's batch count as ``history``.

    The rate is the mean rate times seasonal factors for the hour and the weekday. Each factor compares the observed
    batch count with the exposure time for that hour or weekday, and is 1 if there was no exposure.
    ``due_before`` sums the rates of the week's earlier hours, and ``due_per_week`` those of the whole week.
    """
    hour_of_week = col("hour_of_week")
    hour = floor(_hours_since_reference_monday())
    history_df = batches_df.groupBy("entity_name").agg(
        count("*").alias("history"),
        F.min(hour).alias("first"),
        F.max(hour).alias("last"),
    )
    observed_counts_df = batches_df.groupBy(
        "entity_name", _hour_of_week().alias("hour_of_week")
    ).count()
    week_bounds = (
        floor((bound - hour_of_week) / _WEEK_HOURS)
        for bound in (col("last"), col("first") - 1)
    )
    mean_rate = col("history") / (col("last") - col("first") + 1)
    hourly_df = (
        history_df.withColumn(
            "hour_of_week", explode(sequence(lit(0), lit(_WEEK_HOURS - 1)))
        )
        .join(observed_counts_df, ["entity_name", "hour_of_week"], "left")
        .withColumn("if_even", mean_rate * operator.sub(*week_bounds))
    )

    def seasonal_factor(time_bucket: Column) -> Column:
        bucket_window = Window.partitionBy("entity_name", time_bucket)
        return (F.sum(zeroifnull("count")).over(bucket_window) + 0.5) / (
            F.sum("if_even").over(bucket_window) + 0.5
        )

    rates_df = hourly_df.repartition("entity_name").withColumn(
        "rate",
        mean_rate
        * seasonal_factor(hour_of_week % 24)
        * seasonal_factor(floor(hour_of_week / 24)),
    )
    entity_window = Window.partitionBy("entity_name")
    return rates_df.select(
        struct("entity_name", "hour_of_week").alias("slot"),
        "history",
        "rate",
        (F.sum("rate").over(entity_window.orderBy("hour_of_week")) - col("rate")).alias(
            "due_before"
        ),
        F.sum("rate").over(entity_window).alias("due_per_week"),
    )


def _detect_size_outliers(batches_df: DataFrame) -> DataFrame:
    """Subtract the entity, hour and weekday medians from each log size in turn, then flag outlying residuals."""
    residual, n = col("left"), col("n")
    residuals_df = batches_df.filter(col("records") >= 0).withColumn(
        "left", log1p("records")
    )
    for time_bucket in (lit(0), _hour_of_week() % 24, floor(_hour_of_week() / 24)):
        residuals_df = residuals_df.withColumn(
            "cell", struct("entity_name", time_bucket.alias("time"))
        )
        # Add a zero-residual pseudo-observation to each bucket so that a lone outlier cannot become its own baseline.
        pseudo_observations_df = residuals_df.select("cell", lit(0.0)).distinct()
        lower_median = percentile_approx(residual, 0.5)
        upper_median = -percentile_approx(-residual, 0.5)
        effect = (
            when(F.abs(lower_median) < F.abs(upper_median), lower_median)
            .otherwise(upper_median)
            .alias("effect")
        )
        effects_df = materialize(
            residuals_df.select("cell", residual)
            .union(pseudo_observations_df)
            .groupBy("cell")
            .agg(effect)
        )
        residuals_df = (
            lookup_join(residuals_df, effects_df, "cell", "inner")
            .withColumn("left", residual - col("effect"))
            .drop("effect")
        )

    # Exclude zero residuals: a batch at its bucket's median carries no information about the spread.
    scaled_mad = (
        zeroifnull(percentile_approx(nullif(F.abs(residual), lit(0.0)), 0.5))
        / _STANDARD_NORMAL_MAD
    )
    spreads_df = residuals_df.groupBy("entity_name").agg(
        least(scaled_mad, 2 * percentile_approx(F.abs(residual), 0.8)).alias("spread"),
        count("*").alias("n"),
    )
    entity_spread = greatest("spread", lit(_MIN_SPREAD))
    z_score = try_divide(
        residual,
        sqrt(
            try_divide(
                n * entity_spread**2 + _PRIOR_SPREAD_BATCHES * _PRIOR_SPREAD**2, n - 1
            )
        ),
    )
    return (
        lookup_join(residuals_df, materialize(spreads_df), "entity_name", "inner")
        .filter(F.abs(z_score) > SIZE_Z_SCORE_THRESHOLD)
        .select(
            "entity_name",
            when(z_score > 0, "large_batch").otherwise("small_batch").alias("finding"),
            "batch_id",
            col("created_at").alias("started_at"),
            col("created_at").alias("ended_at"),
            col("records").alias("observed"),
            F.round(expm1(log1p("records") - residual)).alias("expected"),
            z_score.alias("score"),
        )
    )


def _detect_silences(batches_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Flag unusually long gaps, modeling those above the median as an exponential tail with a per-entity scale.

    Poisson arrivals have a scale of 1 and scheduled feeds a smaller one. Since the scale is estimated from n
    batches, the probability of an excess of x times the scale is (1 + x/n)^-n, which approaches e^-x as n grows.
    """
    latest_arrival = batches_df.agg(F.max("created_at")).scalar()
    arrivals_df = (
        batches_df.select("entity_name", "created_at")
        .union(batches_df.select("entity_name", latest_arrival))
        .distinct()
    )
    hours = _hours_since_reference_monday()
    cumulative_expected = (
        floor(hours / _WEEK_HOURS) * col("due_per_week")
        + col("due_before")
        + (hours - floor(hours)) * col("rate")
    )
    expected_df = _with_arrival_rates(arrivals_df, rates_df).select(
        "entity_name", "created_at", "history", cumulative_expected.alias("due")
    )
    lagged_df = with_running_aggregates(
        expected_df,
        "entity_name",
        "created_at",
        previous=max_before(struct("created_at", "due")),
    )
    gaps_df = materialize(
        lagged_df.withColumn("missed", col("due") - col("previous.due"))
    )

    n, missed = col("history"), col("missed")
    median, upper_quartile = (
        percentile_approx(missed, quantile) for quantile in (0.5, 0.75)
    )
    closed_gaps_df = gaps_df.filter(col("created_at") < latest_arrival)
    gap_stats_df = closed_gaps_df.groupBy("entity_name").agg(
        median.alias("median"), (upper_quartile - median).alias("halving")
    )
    entity_scale = greatest(col("halving") / math.log(2), lit(_MIN_PAUSE_SCALE))
    scale = (n * entity_scale + _PRIOR_RANDOM_ARRIVALS) / (n + _PRIOR_RANDOM_ARRIVALS)
    neg_log_probability = math.log(2) + n * log1p(
        greatest(missed - col("median"), lit(0)) / scale / n
    )
    gaps_with_stats_df = lookup_join(
        gaps_df, materialize(gap_stats_df), "entity_name", "inner"
    )
    return gaps_with_stats_df.filter(
        neg_log_probability > log(n / SILENCE_FALSE_ALARM_PROBABILITY)
    ).select(
        "entity_name",
        lit("silence").alias("finding"),
        lit(None).cast("string").alias("batch_id"),
        col("previous.created_at").alias("started_at"),
        col("created_at").alias("ended_at"),
        lit(0).cast("bigint").alias("observed"),
        missed.alias("expected"),
        (neg_log_probability / math.log(10)).alias("score"),
    )


def _with_arrival_rates(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    join_key = struct("entity_name", _hour_of_week().alias("hour_of_week"))
    return lookup_join(df.withColumn("slot", join_key), rates_df, "slot", "inner")


def _hours_since_reference_monday() -> Column:
    """Return the hours from 00:00 on the Monday before the epoch to ``created_at``."""
    return (
        seconds_between(moment(EPOCH), col("created_at")).cast("double") / 3600
        + _HOURS_FROM_MONDAY_TO_EPOCH
    )


def _hour_of_week() -> Column:
    return pmod(floor(_hours_since_reference_monday()), lit(_WEEK_HOURS)).cast("int")
