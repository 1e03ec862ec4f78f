"""Forecast next week's revenue per category using least squares with weekday intercepts and a shared slope.

Every category has the same design matrix, so the fit has a closed-form solution using two sums per weekday.
Days without sales contribute zero to those sums, so no date spine is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    unix_date,
    when,
    zeroifnull,
)

from tallylake.plans.gold import sold_tickets
from tallylake.runtime.scratch import checkpoint

MIN_HISTORY_DAYS = 14

_DAYS_PER_WEEK = 7
_HALF_CENT = 0.005


def forecast_revenue(tickets: DataFrame) -> DataFrame:
    """Forecast revenue per category for the seven days after the history. Return no rows if it is too short."""
    daily = checkpoint(
        sold_tickets(tickets)
        .dropna(subset=["category", "revenue_date"])
        .groupBy("category", unix_date("revenue_date").alias("day"))
        .agg(F.sum("price").alias("revenue"))
    )
    first_day, last_day = daily.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    history_days = last_day - first_day + 1

    # Index days from the first forecast day: historical days are negative, and weekday equals the forecast offset.
    history = daily.withColumn("day", col("day") - (last_day + 1)).filter(
        lit(history_days >= MIN_HISTORY_DAYS)
    )
    weekday = col("weekday")
    weekday_sums = (
        history.withColumn("weekday", pmod("day", lit(_DAYS_PER_WEEK)))
        .groupBy("category", "weekday")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(col("day") * col("revenue")).alias("moment"),
        )
    )
    all_weekdays = (
        history.select("category")
        .distinct()
        .withColumn("weekday", explode(lit(list(range(_DAYS_PER_WEEK)))))
    )
    weekday_stats = all_weekdays.join(weekday_sums, ["category", "weekday"], "left")

    fitted = _fitted_value(
        floor((weekday + history_days) / _DAYS_PER_WEEK).cast("double")
    )
    return weekday_stats.select(
        "category",
        date_from_unix_date(weekday + (last_day + 1)).alias("forecast_date"),
        when(fitted >= _HALF_CENT, fitted).otherwise(0.0).alias("forecast_revenue"),
    )


def _fitted_value(num_observations: Column) -> Column:
    """Compute the forecast for a row whose weekday has ``num_observations`` weekly observations in the history."""
    revenue = zeroifnull("revenue").cast("double")
    day_weighted_revenue = zeroifnull("moment").cast("double")
    days_from_mean = _DAYS_PER_WEEK * (num_observations + 1) / 2
    mean_day = col("weekday") - days_from_mean
    day_sum_of_squares = (
        _DAYS_PER_WEEK**2 * num_observations * (num_observations**2 - 1) / 12
    )
    window = Window.partitionBy("category")
    slope = F.sum(day_weighted_revenue - mean_day * revenue).over(window) / F.sum(
        day_sum_of_squares
    ).over(window)
    return revenue / num_observations + slope * days_from_mean
