"""Tests for cross-entropy difference scoring against a reference bigram model and on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tallylake.llm.corpus import read
from tallylake.llm.packed import pack, sum_by_key, unpack
from tallylake.llm.queries import cross_entropy_scores
from tallylake.llm.scoring.cross_entropy import fit_models, score_documents
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import get_test_data_dir


def tokens(text):
    return re.findall(
        rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+", (text or "").encode().lower()
    )


def bigrams(text, vocabulary):
    padded_tokens = [
        "edge",
        *(token if token in vocabulary else "unknown" for token in tokens(text)),
        "edge",
    ]
    return list(zip(padded_tokens, padded_tokens[1:], strict=False))


def find_repeated_tokens(*corpora):
    counters = (
        Counter(token for _, text in rows for token in tokens(text)) for rows in corpora
    )
    return {token for counter in counters for token, n in counter.items() if n > 1}


def kneser_ney(texts, vocabulary):
    counts = Counter(bigram for text in texts for bigram in bigrams(text, vocabulary))
    context_counts = Counter(context for context, _ in counts.elements())
    n_successors, n_predecessors = (
        Counter(bigram[position] for bigram in counts) for position in (0, 1)
    )

    def compute_surprisal(context, token):
        probability = (n_predecessors[token] + 1) / (len(counts) + len(vocabulary) + 2)
        if context_counts[context]:
            probability = (
                max(counts[context, token] - 0.75, 0)
                + 0.75 * n_successors[context] * probability
            ) / context_counts[context]
        return -math.log2(probability)

    return compute_surprisal


def assert_scores_match_reference(spark, target, corpus, **options):
    corpus_df = documents(spark, corpus)
    fold_by_text = dict(
        corpus_df.selectExpr("text", "pmod(xxhash64(coalesce(text, '')), 2)").collect()
    )
    vocabulary = find_repeated_tokens(target, corpus)
    losses = {doc_id: [] for doc_id, _ in corpus}
    for held_out_fold in (0, 1):
        models = [
            kneser_ney(
                [text for _, text in rows if fold_by_text[text] != held_out_fold],
                vocabulary,
            )
            for rows in (target, corpus)
        ]
        for doc_id, text in corpus:
            if fold_by_text[text] == held_out_fold:
                losses[doc_id] += [
                    [model(*bigram) for model in models]
                    for bigram in bigrams(text, vocabulary)
                ]

    scored_df = score_documents(
        corpus_df,
        fit_models(documents(spark, target), corpus_df, n_shards=3),
        **options,
    )
    assert len(rows := scored_df.collect()) == len(losses)
    for doc_id, n_tokens, *scores in rows:
        target_bits, background_bits = np.mean(losses[doc_id], axis=0)
        assert n_tokens == len(losses[doc_id])
        assert scores == pytest.approx(
            [target_bits, background_bits, target_bits - background_bits], abs=1e-5
        )


def test_packed_arrays_round_trip_and_sum_by_key():
    table = np.array([[5, -(1 << 63), 5], [1, 2, 1 << 40]])
    assert np.array_equal(unpack(pack(table)), table)
    assert sum_by_key([table, table]).tolist() == [[-(1 << 63), 5], [4, 2 + (2 << 40)]]


def test_scores_match_out_of_fold_reference_models(spark):
    target = [
        (seed, generate_text(seed, 80).title() + "!? it's.") for seed in range(20)
    ]
    corpus = [
        *target,
        *((seed, generate_text(seed, 80, "south")) for seed in range(20, 40)),
        *make_edge_case_rows(),
    ]
    assert_scores_match_reference(spark, target, corpus, lookups_per_task=2000)


def test_large_vocabulary_includes_every_repeated_token(spark):
    def make_numbered_words(start):
        return " ".join(f"w{number}" for number in range(start, start + 10_000))

    target = [(start, make_numbered_words(start)) for start in range(0, 75_000, 5000)]
    corpus = [
        *target,
        *(
            (start, make_numbered_words(start))
            for start in range(100_000, 120_000, 5000)
        ),
    ]
    assert (
        1 << 16
        < len(find_repeated_tokens(target))
        < len(find_repeated_tokens(target, corpus))
    )
    assert_scores_match_reference(spark, target, corpus)


def test_unseen_in_domain_texts_score_lower(spark):
    target = [(seed, generate_text(seed, 300)) for seed in range(30)]
    out_of_domain = [(seed, generate_text(seed, 300, "south")) for seed in range(90)]
    models = fit_models(
        documents(spark, target), documents(spark, target + out_of_domain)
    )
    unseen_rows = [
        (seed, generate_text(seed, 200, "north" if seed < 110 else "south"))
        for seed in range(100, 120)
    ]
    ranked_rows = (
        score_documents(documents(spark, unseen_rows), models)
        .orderBy("score")
        .collect()
    )
    assert (
        models.n_words == len(find_repeated_tokens(target, target + out_of_domain)) + 2
    )
    assert {row.doc_id for row in ranked_rows[:10]} == set(range(100, 110))


def test_handles_empty_corpora(spark):
    empty_df = documents(spark, [])
    models = fit_models(empty_df, empty_df)
    assert score_documents(empty_df, models).collect() == []
    assert score_documents(documents(spark, [(1, "a b")]), models).collect() == [
        (1, 3, 1.0, 1.0, 0.0)
    ]


def test_high_quality_sample_documents_rank_before_low_quality(spark):
    data_dir = get_test_data_dir("sf0.1")
    rows = (
        cross_entropy_scores(spark, data_dir)
        .join(read(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    high_quality_scores, low_quality_scores = (
        np.array([row.score for row in rows if row.quality == quality])
        for quality in (1, 0)
    )
    assert (
        len(rows) == 10_000
        and (high_quality_scores[:, None] < low_quality_scores).mean() > 0.9
    )
