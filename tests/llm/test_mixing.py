"""Tests for choosing the sampling exponent and sampling documents to per-source token budgets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallylake.llm.mixing import choose_exponent, mix_sources
from tallylake.llm.queries import training_mix
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows, get_test_data_dir

SIZES = np.array([9000.0, 900, 100])
ONE_EACH = np.ones(3)
SKEWED_ROWS = [
    (
        i,
        "word " * (5 + i % 11),
        None,
        "web" if i < 900 else "books" if i < 970 else None,
    )
    for i in range(1000)
]


def compute_expected_weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_meets_target_entropy():
    weights = compute_expected_weights(
        choose_exponent(SIZES, ONE_EACH, 0.8, 100, 10_000)
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(3))
    assert choose_exponent(SIZES, ONE_EACH, 0.1, 100, 10_000) == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = compute_expected_weights(choose_exponent(SIZES, ONE_EACH, 1.0, 3, 10_000))
    assert (weights * 10_000 / SIZES).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot be drawn"):
        choose_exponent(SIZES, ONE_EACH, 1.0, 3, 30_001)


def test_fills_budgets_with_even_repetition_and_interleaves_sources(spark, as_if_large):
    mix = mix_sources(documents(spark, SKEWED_ROWS), target_entropy=0.7, max_epochs=5)
    sampled_rows = mix.documents.orderBy("mix_position").collect()
    sources = mix.sources.collect()
    assert 0 < mix.exponent < 1 and sum(
        source.weight for source in sources
    ) == pytest.approx(1)
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source in sources:
        source_rows = [row for row in sampled_rows if row.source == source.source]
        assert 0 <= source.budget - sum(row.n_tokens for row in source_rows) < 16
        assert (
            abs(
                sum(row.n_tokens for row in source_rows if row.mix_position < 0.25)
                - source.budget / 4
            )
            < 16
        )
        sample_counts, full_epochs = (
            Counter(row.doc_id for row in source_rows),
            source.budget // source.source_tokens,
        )
        assert {
            sample_counts[row[0]] for row in SKEWED_ROWS if row[3] == source.source
        } == {full_epochs, full_epochs + 1}
    first_epoch_ids, second_epoch_ids = (
        [
            row.doc_id
            for row in sampled_rows
            if row.source is None and row.epoch == epoch
        ]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(n_partitions, seed):
        mix = mix_sources(
            documents(spark, SKEWED_ROWS).repartition(n_partitions), seed=seed
        )
        return sorted(mix.documents.select("doc_id", "epoch", "mix_position").collect())

    assert collect_sample(1, 0) == collect_sample(5, 0) != collect_sample(5, 1)


def test_edge_case_rows_from_single_source_are_each_sampled_once(spark):
    docs_df = documents(spark, make_edge_case_rows())
    sampled_df = mix_sources(docs_df, tokens=col("n_chars")).documents
    added_columns = ("n_tokens", "source_weight", "epoch", "mix_position")
    assert_rows(sampled_df.drop(*added_columns), docs_df.drop(*added_columns))
    assert mix_sources(documents(spark, [])).documents.collect() == []


def test_balanced_sources_in_sample_data_are_not_resampled(spark):
    assert_rows(
        training_mix(spark, get_test_data_dir("sf0.01")).select("doc_id", "epoch"),
        [(i, 0) for i in range(1000)],
    )
