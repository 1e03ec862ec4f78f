"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.llm.corpus import read
from tallylake.llm.queries import repeated_passages
from tallylake.llm.repeats.dedup import remove_duplicate_substrings
from tallylake.llm.repeats.suffix_array import build_suffix_arrays
from tests.llm.corpora import documents, mutate_text, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_test_data_dir


def find_repeats_brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        retained_text = "".join(
            data[slice(*run.span())].decode(errors="ignore")
            for run in re.finditer(b"[^x]+", removal_mask)
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            retained_bytes,
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            retained_text,
        )
    return [results[row] for row in rows]


@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=6))
def test_suffix_arrays_are_sorted_lexicographically(sequences):
    symbols, expected = [], []
    for sequence in sequences:
        expected += [
            len(symbols) + start
            for _, start in sorted((sequence[i:], i) for i in range(len(sequence) + 1))
        ]
        symbols += [*sequence, 0]
    assert build_suffix_arrays(np.array(symbols)).tolist() == expected


def test_handles_edge_case_rows_window_boundaries_periodic_text_and_frequent_passages(
    spark, as_if_large
):
    passage = generate_text(1, 40)
    base_text = generate_text(2, 150)
    random_chars = "".join(random.Random(0).choices("abcdefgh", k=300))
    long_text = generate_text(905, 30_000)
    texts = [
        *(
            random_chars[:99],
            random_chars[:99],
            random_chars[100:200],
            f"é{random_chars[100:200]}é",
            random_chars[200:250],
            random_chars[250:],
            random_chars[200:],
        ),
        *(
            "a" * 100,
            "a" * 101,
            "ab " * 900,
            "b" * 70_000,
            long_text[60_000:70_000],
            f"{base_text} and {base_text}",
        ),
        *(
            f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 99, 30)}"
            for seed in range(10, 70)
        ),
        *(mutate_text(base_text, seed, seed % 3) for seed in range(40)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        find_repeats_brute_force(rows, 100),
    )


@pytest.mark.parametrize("crowd_bytes", [1, 5000])
def test_matches_brute_force_on_small_alphabet_with_and_without_anchor_splitting(
    spark, crowd_bytes
):
    rng = random.Random(crowd_bytes)
    rows = [
        (doc_id, "".join(rng.choices("abé", k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows), 11, crowd_bytes),
        find_repeats_brute_force(rows, 11),
    )


def test_drops_partial_utf8_characters_from_text(spark):
    rows = [(1, "Ã repeated 😀"), (2, "€Ń repeated 😁€")]
    deduplicated_row = (
        remove_duplicate_substrings(documents(spark, rows), window=8)
        .filter("doc_id = 2")
        .first()
    )
    assert deduplicated_row.kept.decode() == "€Ł€" and deduplicated_row.text == "€€"


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_documents(spark):
    rows = [
        tuple(row)
        for row in read(spark, get_test_data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, retained_bytes, spans, _ in find_repeats_brute_force(
            rows, 100
        )
    ]
    assert_rows(repeated_passages(spark, get_test_data_dir("sf0.01")), expected)
