"""Predict the probability that a ticket is lost, i.e. cancelled or refunded.

A logistic regression uses features available at purchase time: category, price, hour, and the historical
loss rates of the event and the buyer. Event and buyer cardinality grows with the data, so their
counts are stored in lookup tables and the model itself has a fixed size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnull,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import checkpoint
from tallylake.runtime.sizing import spread
from tallylake.tickets import UNSOLD_STATUSES

HISTORY_KEYS = ("event_id", "attendee_email_hash")

# Pseudo-count that smooths each loss rate toward the base rate, so small samples carry little weight.
_PRIOR_TICKETS = 20
_HASHED_FEATURES = 1 << 12


@dataclass(frozen=True)
class CancellationHistory:
    """The overall loss rate and, for each of ``HISTORY_KEYS``, a table of ``tickets`` and ``lost`` counts per value."""

    base_rate: float
    counts: Mapping[str, DataFrame]


def with_outcome(tickets: DataFrame) -> DataFrame:
    """Add the ``was_lost`` label, which is null for tickets that are neither confirmed nor lost."""
    status = col("ticket_status")
    return tickets.withColumn(
        "was_lost",
        when(status.isin(*UNSOLD_STATUSES), True).when(status == "confirmed", False),
    )


def base_rate(labeled: DataFrame) -> float:
    """Return the overall loss rate, with Laplace smoothing so that it is never 0 or 1."""
    return labeled.agg((count_if("was_lost") + 1) / (count("*") + 2)).first()[0]


def cancellation_counts(labeled: DataFrame, key: str) -> DataFrame:
    """Count labeled and lost tickets for each non-null ``key``."""
    by_key = labeled.dropna(subset=[key]).groupBy(key)
    return by_key.agg(count("*").alias("tickets"), count_if("was_lost").alias("lost"))


def fit(
    labeled: DataFrame, history: CancellationHistory
) -> LogisticRegressionModel | None:
    """Fit the model on the same tickets used to compute ``history``. Return None if there are no tickets."""
    label = col("was_lost").cast("int")
    # Leave-one-out encoding: exclude each ticket's own outcome from its history to avoid target leakage.
    features = _with_features(
        spread(labeled, "purchase_timestamp"),
        history,
        own_tickets=lit(1),
        own_lost=label,
    )
    training_data = checkpoint(features.select("features", label.alias("label")))
    if training_data.isEmpty():
        return None
    return LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(training_data)


def score(
    tickets: DataFrame,
    history: CancellationHistory,
    model: LogisticRegressionModel | None,
) -> DataFrame:
    """Add a ``risk`` score between 0 and 1. The ticket's own status is not used as a feature."""
    if model is None:
        return tickets.withColumn("risk", lit(history.base_rate))
    scored = model.transform(
        _with_features(tickets, history, own_tickets=lit(0), own_lost=lit(0))
    )
    return scored.select(
        *tickets.columns, vector_to_array("probability")[1].alias("risk")
    )


def _with_features(
    tickets: DataFrame,
    history: CancellationHistory,
    own_tickets: Column,
    own_lost: Column,
) -> DataFrame:
    ticket_count = zeroifnull("tickets") - own_tickets
    lost_count = zeroifnull("lost") - own_lost
    loss_rate = (lost_count + _PRIOR_TICKETS * history.base_rate) / (
        ticket_count + _PRIOR_TICKETS
    )
    df = tickets.withColumns(
        {
            "hour": hour("purchase_timestamp").cast("string"),
            "log_price": log1p(F.abs("price")),
            "unpriced": isnull("price"),
        }
    )
    for key, counts in history.counts.items():
        features = {
            f"{key}_log_odds": log(loss_rate / (1 - loss_rate)),
            f"{key}_volume": log1p(ticket_count),
        }
        df = lookup_join(df, counts, key).withColumns(features).drop("tickets", "lost")
    input_cols = [
        "category",
        *(name for name in df.columns if name not in tickets.columns),
    ]
    return FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    ).transform(df)
