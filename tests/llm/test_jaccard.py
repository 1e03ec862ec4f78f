"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.corpus import read
from tallylake.llm.jaccard.incidence import ngram_sets, overlap_counts
from tallylake.llm.jaccard.join import deduplicate_by_cluster, cluster_similar_documents
from tallylake.llm.queries import near_duplicate_classes
from tests.llm.corpora import documents, mutate_text, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_test_data_dir


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(1, len(words) - n + 1))
        if words
    }


def cluster_brute_force(rows, n, threshold_percent):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component[doc_id])
        for doc_id in shingle_sets
    ]


def ids(clusters_df):
    return clusters_df.select("document.doc_id", "n_shingles", "first.doc_id")


def test_sparse_overlap_counts_match_set_intersections():
    base_text = generate_text(0, 20_000)
    texts = [
        base_text,
        mutate_text(base_text, 1, 300),
        base_text[40_000:],
        "A b\tC",
        "a B c",
        "É b c",
        "é b c",
        "a b",
        "",
        "ab c",
        "b a c",
    ]
    shingle_sets = [shingles(text, 3) for text in texts]
    counts = overlap_counts(list(ngram_sets(pa.array(texts), 3)))
    assert [len(codes) for codes in ngram_sets(pa.array(texts), 3)] == list(
        map(len, shingle_sets)
    )
    assert all(
        counts[a, b] == len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(texts)), 2)
    )
    assert np.array_equal(counts, counts.T)


def test_handles_duplicates_transitive_matches_boilerplate_and_exact_threshold(
    spark, as_if_large
):
    base_text = generate_text(1, 200)
    excluded_base_text = generate_text(2, 120)
    footer = generate_text(3, 150)
    numbers = list(map(str, range(103)))
    edit_chain = [generate_text(4, 200)]
    for seed in range(30):
        edit_chain.append(mutate_text(edit_chain[-1], seed, 3))
    texts = [
        *(
            " ".join(numbers),
            " ".join(numbers[:88]),
            " ".join(numbers[16:]),
            "one two",
            "One  TWO",
            "one",
        ),
        *(mutate_text(base_text, seed, seed % 7) for seed in range(120)),
        *(mutate_text(excluded_base_text, seed, 2) for seed in range(60)),
        *(f"{generate_text(seed, 5 + seed % 30)} {footer}" for seed in range(10, 70)),
        *edit_chain,
    ]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    clusters_df = cluster_similar_documents(
        documents(spark, rows), n=4, threshold=0.85, block_ngrams=3000
    )
    assert_rows(ids(clusters_df), cluster_brute_force(rows, 4, 85))


@pytest.mark.parametrize(("n", "percent"), [(1, 70), (2, 40)])
def test_matches_brute_force_on_random_texts_with_small_vocabulary(spark, n, percent):
    rng = random.Random(n)
    vocabulary = "abcdefghijklmnopqrst"[: 20 // n]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(14))))
        for doc_id in range(250)
    ]
    clusters_df = cluster_similar_documents(
        documents(spark, rows), n, percent / 100, block_ngrams=2000
    )
    assert_rows(ids(clusters_df), cluster_brute_force(rows, n, percent))


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(904, 40)),
        (2, generate_text(903, 50)),
        (3, mutate_text(generate_text(905, 30_000), 0, 100)),
    ]
    docs_df = documents(spark, rows)
    clusters_df = cluster_similar_documents(docs_df)
    expected = [
        (-1, -1, 1),
        (-2, -2, 1),
        (-3, -3, 1),
        (-4, -4, 2),
        (-4, -4, 2),
        (-5, -5, 1),
        (-5, -5, 2),
        (2, -5, 2),
    ]
    expected += [
        (None, None, 1),
        (None, None, 2),
        (1, None, 2),
        (-6, -6, 2),
        (3, -6, 2),
    ]
    assert_rows(
        clusters_df.select("document.doc_id", "first.doc_id", "class_size"), expected
    )
    assert_rows(
        deduplicate_by_cluster(docs_df, clusters_df),
        documents(spark, list(set(make_edge_case_rows()))),
    )


def test_counts_direct_links_across_blocks_and_duplicates(spark, as_if_large):
    base_text = generate_text(1, 200)
    texts = [
        *(mutate_text(base_text, seed % 30, seed % 5) for seed in range(40)),
        generate_text(2, 50),
        "a b",
        "A  b",
        "",
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, base_text)]
    shingle_sets = [shingles(text, 5) for _, text in rows]
    n_links = [
        (
            sum(
                5 * len(left & right) >= 4 * len(left | right) for right in shingle_sets
            )
            - 1
            if left
            else 0
        )
        for left in shingle_sets
    ]
    assert len(set(n_links)) > 5
    clusters_df = cluster_similar_documents(
        documents(spark, rows), block_ngrams=3000, count_links=True
    )
    assert_rows(
        clusters_df.select("document.doc_id", "n_links"),
        zip((row[0] for row in rows), n_links, strict=True),
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_empty_input(spark, count_links):
    assert (
        cluster_similar_documents(
            documents(spark, []), count_links=count_links
        ).collect()
        == []
    )


def test_matches_brute_force_on_sample_documents(spark):
    rows = (
        read(spark, get_test_data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    clusters_df = near_duplicate_classes(spark, get_test_data_dir("sf0.01"))
    assert_rows(
        clusters_df.drop("class_size", "n_links"), cluster_brute_force(rows, 4, 85)
    )
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in rows}
    n_links = dict.fromkeys(shingle_sets, 0)
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 85 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
    assert any(n_links.values())
    assert_rows(clusters_df.select("doc_id", "n_links"), n_links.items())
