"""Tests for text statistics against SQL and hand-computed values, and for decision lists on held-out rows."""

import duckdb
import numpy as np

from tallylake.llm.corpus import read
from tallylake.llm.quality.decision_list import (
    Condition,
    DecisionList,
    Rule,
    fit_decision_list,
)
from tallylake.llm.quality.rules import (
    BASE_STATISTICS_SQL,
    fit_quality_rules,
    apply_quality_rules,
)
from tallylake.llm.queries import quality_verdicts
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_executed_plan, make_df, get_test_data_dir

LABELS_SCHEMA = "doc_id bigint, quality int"
KEEP_ALL = DecisionList((), True)


def test_statistics_match_hand_computed_values(spark):
    rows = [
        (1, "é😀 <b>\x0b# $\nx\n \n \nx\nx \nx"),
        (2, "a b c d e f g h X a b c d e f g h Y"),
        (3, "z " * 9),
        (4, "z " * 8),
        (5, None),
    ]
    assert_rows(
        apply_quality_rules(documents(spark, rows), KEEP_ALL).drop(
            "base_failed", "kept", "rule"
        ),
        [
            (1, 7, 12, 4, 2, 0),
            (2, 18, 18, 0, 0, 16),
            (3, 9, 9, 0, 0, 9),
            (4, 8, 8, 0, 0, 0),
            (5, 0, 0, 0, 0, 0),
        ],
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_distinct_words(n):
        return " ".join(map(str, range(n)))

    rows = [
        (1, make_distinct_words(19)),
        (2, make_distinct_words(20)),
        (3, "z " * 9 + make_distinct_words(21)),
        (4, "z " * 9 + make_distinct_words(20)),
    ]
    result_df = apply_quality_rules(documents(spark, rows), KEEP_ALL).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows(
        result_df,
        [(1, True, False), (2, False, True), (3, False, True), (4, True, False)],
    )


def test_sample_document_statistics_match_sql_without_python_udfs_or_shuffles(spark):
    result_df = quality_verdicts(spark, get_test_data_dir("sf0.001"))
    relation = duckdb.read_parquet(f"{get_test_data_dir('sf0.001')}/documents.parquet")
    assert_rows(
        result_df.drop("kept", "rule"),
        relation.query("documents", BASE_STATISTICS_SQL).fetchall(),
    )
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Exchange")
    )


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(7)
    features = {name: rng.random(4000) for name in ("a", "b", "c", "noise")}
    is_low_quality = (features["a"] > 0.85) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    model = fit_decision_list(
        features,
        ~is_low_quality ^ (rng.random(4000) < 0.02),
        min_precision=0.8,
        min_support=10,
    )
    is_covered = np.any([rule.covers(features) for rule in model.rules], axis=0)
    assert model.default and (is_covered == is_low_quality).mean() > 0.99
    assert {
        "".join(sorted({x.feature for x in rule.conditions})) for rule in model.rules
    } == {"a", "bc"}


def test_conflicting_labels_produce_no_rules():
    assert (
        fit_decision_list(
            {"a": np.ones(10)}, np.arange(10) % 2 == 0, min_precision=0.8, min_support=1
        )
        == KEEP_ALL
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 8),), True),
            Rule((Condition("x", True, 4),), False),
        ),
        True,
    )
    features_df = make_df(spark, "x int", [(1,), (5,), (9,)])
    result_df = features_df.select(
        "x", rules.verdict(features_df), rules.reason(features_df)
    )
    assert_rows(result_df, [(1, True, None), (5, False, "x > 4"), (9, True, "x > 8")])


def test_rules_generalize_to_held_out_documents(spark):
    docs_df, labels_df = (
        read(spark, get_test_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs_df, labels_df.filter("doc_id % 3 != 0"))
    predictions = (
        apply_quality_rules(docs_df, rules)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        rules.rules
        and np.mean(
            [
                row.kept == (row.quality == 1)
                for row in predictions
                if not row.base_failed
            ]
        )
        >= 0.97
    )


def test_handles_edge_case_rows_and_labels(spark):
    clean_rows = [(seed, generate_text(seed, 40)) for seed in range(40)]
    low_quality_rows = [
        (100 + seed, generate_text(seed, 40).replace(" ", "$$ ")) for seed in range(20)
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in clean_rows + low_quality_rows[:15]
    ]
    labels += [(100, 1), (0, None), (None, 0), (-1, 0)]
    rows = clean_rows + low_quality_rows + make_edge_case_rows()
    docs_df = documents(spark, rows)
    result_df = apply_quality_rules(
        docs_df, fit_quality_rules(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    expected = [
        (doc_id, bool(text and text.strip() and "$" not in text))
        for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "kept"), expected)


def test_handles_empty_inputs(spark):
    assert (
        fit_quality_rules(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
        == KEEP_ALL
    )
    assert apply_quality_rules(documents(spark, []), KEEP_ALL).collect() == []
