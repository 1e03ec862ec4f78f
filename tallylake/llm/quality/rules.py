"""Document quality filtering with fixed base rules and a decision list trained on labels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from tallylake.llm.quality.decision_list import DecisionList, fit_decision_list
from tallylake.llm.quality.statistics import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    compute_text_statistics,
)
from tallylake.runtime.scratch import materialized

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_BASE_FAILED_SQL = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)

BASE_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS eight FROM placed),
twins AS (FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place - 7, place + 1)) AS covered FROM twins) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, {_BASE_FAILED_SQL} AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_samples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Fit a decision list to ``labels`` (``doc_id``, and ``quality``: 1 to keep, 0 to drop).

    Samples at most ``max_samples`` labelled documents and collects the statistics of those that pass
    the base rules as training data. Null labels and ids are ignored. If a document has several
    labels, the lowest is used. Without labels, the decision list keeps every document.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_samples)
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    # Materialize first, because predicate pushdown would duplicate every statistic expression the filter references.
    with materialized(
        compute_text_statistics(sampled_docs, "doc_id", "good")
    ) as statistics:
        eligible = (
            statistics.filter(f"NOT ({_BASE_FAILED_SQL})")
            .distinct()
            .orderBy("doc_id", *FEATURE_COLUMNS)
        )
        train_rows = eligible.limit(max_samples).collect()
    features = {
        name: np.array([row[name] for row in train_rows]) for name in FEATURE_COLUMNS
    }
    return fit_decision_list(
        features,
        np.array([row.good for row in train_rows], bool),
        min_precision,
        min_support,
    )


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``rule`` for each input row.

    A text fails the base rules if it has fewer than 20 words (including null or empty text) or more
    than 30% of its words are in repeated windows. All other texts are classified by ``rules``, and
    ``rule`` names the matching rule. Features that no rule uses are never computed. Rows are
    evaluated independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    statistics = compute_text_statistics(documents, "doc_id").withColumn(
        "base_failed", expr(_BASE_FAILED_SQL)
    )
    base_passed = ~col("base_failed")
    return statistics.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (base_passed & rules.verdict(statistics)).alias("kept"),
        when(base_passed, rules.reason(statistics)).alias("rule"),
    )
