"""Temperature sampling: flatten the token distribution across sources and sample a training order to match."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from tallylake.llm.corpus import rebalance_and_materialize, sanitized_text, words
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialized

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixResult:
    """The chosen ``exponent``, per-source ``source_tokens``, ``weight`` and ``budget``, and the sampled rows."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    total_tokens: int | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample ``total_tokens`` (default: corpus size), weighting each ``source`` by its token share raised to a power.

    The exponent is the value closest to 1 whose weights reach ``target_entropy``, expressed as a
    fraction of the entropy of uniform weights. It is increased if any source would otherwise exceed
    ``max_epochs``. Document length is ``tokens`` (default: word count) plus an end-of-document token.

    A source with n documents is hashed into about sqrt(n) blocks, which keeps tasks small even for
    the largest source. Each epoch reads the blocks in a new random order, and sampling stops before
    the first document that would exceed the source's token budget. The sample counts of any two
    documents from the same source therefore differ by at most one.

    Sampled rows keep their columns and gain ``n_tokens``, ``source_weight``, ``epoch`` and
    ``mix_position``, replacing existing columns with those names. Sorting by ``mix_position`` (0 to 1)
    interleaves the sources evenly. Null is treated as its own source, a null text or token count contributes
    only the end-of-document token, duplicate rows are separate documents, and empty input yields an empty mix.
    """
    token_count = size(words(sanitized_text())) if tokens is None else tokens
    prepared_df = documents.select(
        struct("*").alias("document"),
        struct("source").alias("origin"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        (greatest(token_count, lit(0)).cast("bigint") + 1).alias("n_tokens"),
    )
    with materialized(prepared_df.drop("document")) as token_counts_df:
        exponent, budgets_df = _compute_token_budgets(
            token_counts_df, target_entropy, max_epochs, total_tokens
        )
        schedule_df = rebalance_and_materialize(
            _build_block_schedule(_assign_blocks(token_counts_df, budgets_df), seed)
        )
    sources_df = budgets_df.select("origin.source", "source_tokens", "weight", "budget")
    return MixResult(
        exponent,
        sources_df,
        _sample_rows(_assign_blocks(prepared_df, budgets_df), schedule_df),
    )


def choose_exponent(
    source_tokens: np.ndarray,
    source_counts: np.ndarray,
    target_entropy: float,
    max_epochs: float,
    total_tokens: int,
) -> float:
    """Find the exponent by bisection, where ``source_counts[i]`` sources have ``source_tokens[i]`` tokens each.

    Both the entropy and the smallest source's epoch count decrease as the exponent goes from 0 to 1.
    """
    if total_tokens > max_epochs * (source_counts @ source_tokens):
        raise ValueError(
            f"{total_tokens} tokens cannot be drawn in {max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return source_tokens**exponent / (source_counts @ source_tokens**exponent)

    def is_exponent_too_low(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        epochs = total_tokens * (compute_weights(exponent) / source_tokens).max()
        return (
            entropy >= target_entropy * np.log(source_counts.sum())
            or epochs > max_epochs
        )

    return _bisect_boundary(is_exponent_too_low) if len(source_tokens) else 1.0


def _bisect_boundary(is_too_low: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        midpoint = (low + high) / 2
        low, high = (midpoint, high) if is_too_low(midpoint) else (low, midpoint)
    return high


def _compute_token_budgets(
    token_counts_df: DataFrame,
    target_entropy: float,
    max_epochs: float,
    total_tokens: int | None,
) -> tuple[float, DataFrame]:
    totals_df = token_counts_df.groupBy("origin").agg(
        F.sum("n_tokens").alias("source_tokens"),
        ceil(sqrt(count("*"))).alias("n_blocks"),
    )
    totals_df = rebalance_and_materialize(totals_df)
    # Safe to collect even with many sources: T tokens allow fewer than sqrt(2T) distinct totals.
    histogram = sorted(totals_df.groupBy("source_tokens").count().collect())
    source_tokens, source_counts = np.array(histogram, float).reshape(-1, 2).T
    if total_tokens is None:
        total_tokens = int(source_counts @ source_tokens)
    exponent = choose_exponent(
        source_tokens, source_counts, target_entropy, max_epochs, total_tokens
    )
    weight = try_divide(
        F.pow("source_tokens", exponent),
        lit(float(source_counts @ source_tokens**exponent)),
    )
    budgets_df = totals_df.withColumns(
        {"weight": weight, "budget": F.round(weight * total_tokens).cast("bigint")}
    )
    return exponent, budgets_df


def _assign_blocks(df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    return lookup_join(df, budgets_df, "origin").withColumn(
        "block", pmod("draw", "n_blocks")
    )


def _build_block_schedule(token_counts_df: DataFrame, seed: int) -> DataFrame:
    """Return the epochs in which each block is read, with its starting offset in the source's token stream."""
    blocks_df = token_counts_df.groupBy(
        "origin", "block", "source_tokens", "budget"
    ).agg(F.sum("n_tokens").alias("n_tokens"))
    last_epoch = expr("budget div source_tokens")
    block_epochs_df = blocks_df.withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    sort_key = xxhash64(lit(seed), "origin", "epoch", "block")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(sort_key, "block")
    offset = (
        col("epoch") * col("source_tokens")
        + F.sum("n_tokens").over(epoch_window)
        - col("n_tokens")
    )
    within_budget_df = block_epochs_df.withColumn("offset", offset).filter(
        col("offset") < col("budget")
    )
    epoch_offsets = sort_array(collect_list(struct("epoch", "offset")))
    return within_budget_df.groupBy("origin", "block").agg(
        epoch_offsets.alias("visits")
    )


def _sample_rows(df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("origin", "block").orderBy("draw", "n_tokens")
    cumulative_df = df.withColumn(
        "end",
        F.sum("n_tokens").over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    scheduled_rows_df = cumulative_df.join(schedule_df, ["origin", "block"]).select(
        "*", inline("visits")
    )
    end_offset = col("offset") + col("end")
    output_struct = (
        col("document")
        .withField("n_tokens", col("n_tokens"))
        .withField("source_weight", col("weight"))
        .withField("epoch", col("epoch"))
        .withField("mix_position", (end_offset - col("n_tokens") / 2) / col("budget"))
    )
    return (
        scheduled_rows_df.filter(end_offset <= col("budget"))
        .select(output_struct.alias("drawn"))
        .select("drawn.*")
    )
