"""Train and persist the cancellation risk model, and use it to score new tickets."""

import uuid
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.plans import risk
from tallylake.runtime.threads import run_concurrently
from tallylake.storage.lake import Lake
from tallylake.storage.table import Table, TableSpec

# Single-row table referencing the saved regression (null if none could be fitted) and its history table versions.
MODEL = TableSpec(
    "gold",
    "risk_model",
    "base_rate double, regression string, history_versions array<int>",
)


def train(lake: Lake, tickets: DataFrame) -> None:
    """Train on the ``tickets`` with a known outcome. The new model becomes active only after all artifacts are saved."""
    labeled_df = risk.with_outcome(tickets).dropna(subset=["was_lost"])
    history_tasks = (
        partial(_write_loss_history, lake, labeled_df, key) for key in risk.HISTORY_KEYS
    )
    base_rate, *versions = run_concurrently(
        lake.spark, partial(risk.base_rate, labeled_df), *history_tasks
    )

    model_id = None
    if regression := risk.fit(
        labeled_df, _read_loss_history(lake, base_rate, versions)
    ):
        model_id = uuid.uuid4().hex
        regression.save(_regression_path(lake, model_id))
    metadata = {
        "base_rate": lit(base_rate),
        "regression": lit(model_id),
        "history_versions": lit(versions),
    }
    lake.table(MODEL).replace(
        lake.spark.range(1, numPartitions=1).withColumns(metadata)
    )


def score(lake: Lake, tickets: DataFrame) -> DataFrame:
    """Add each ticket's ``risk`` using the saved model. Raises ``MissingTable`` if none has been trained."""
    base_rate, model_id, versions = lake.read(MODEL.layer, MODEL.name).first()
    regression = (
        LogisticRegressionModel.load(_regression_path(lake, model_id))
        if model_id
        else None
    )
    return risk.score(
        tickets, _read_loss_history(lake, base_rate, versions), regression
    )


def _write_loss_history(lake: Lake, labeled_df: DataFrame, key: str) -> int:
    table = _history_table(lake, key)
    table.replace(risk.cancellation_counts(labeled_df, key))
    return table.head().version


def _read_loss_history(
    lake: Lake, base_rate: float, versions: list[int]
) -> risk.CancellationHistory:
    key_versions = zip(risk.HISTORY_KEYS, versions, strict=True)
    return risk.CancellationHistory(
        base_rate,
        {key: _history_table(lake, key).read(version) for key, version in key_versions},
    )


def _regression_path(lake: Lake, model_id: str) -> str:
    return f"{lake.path(MODEL.layer, MODEL.name)}/regressions/{model_id}"


def _history_table(lake: Lake, key: str) -> Table:
    return lake.table(
        TableSpec(
            "gold", f"losses_by_{key}", f"{key} string, tickets bigint, lost bigint"
        )
    )
