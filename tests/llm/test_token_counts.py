"""Tests for chunked token counting against the tokenizers library's count for the full text."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm.corpus import read
from tallylake.llm.queries import token_counts
from tallylake.llm.tokens.byte_bpe import ByteLevelBpe
from tallylake.llm.tokens.counts import DEFAULT_TOKENIZER, count_tokens
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows, get_test_data_dir

TEXT_FRAGMENTS = [
    *"ab1 \n\t'.,|<>_é漢。😀 ́\x1c²",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endof",
]
adversarial_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library_ids(definition):
    reference_tokenizer = Tokenizer.from_str(definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer(definition):
    return ByteLevelBpe(definition)


@settings(deadline=None, max_examples=500)
@given(text=adversarial_texts | st.text())
def test_token_ids_match_reference_tokenizer(tokenizer, library_ids, text):
    assert tokenizer.encode(text).tolist() == library_ids(text)


@settings(deadline=None, max_examples=500)
@given(before=adversarial_texts, overlap=adversarial_texts, after=adversarial_texts)
def test_splitting_at_stable_boundary_preserves_tokens_in_any_context(
    tokenizer, library_ids, before, overlap, after
):
    for boundary in tokenizer.stable_boundaries(overlap):
        left = overlap.encode()[:boundary].decode()
        right = overlap.encode()[boundary:].decode()
        assert library_ids(before + left) + library_ids(right + after) == library_ids(
            before + overlap + after
        )


def test_handles_small_chunks_and_overlap_expansion(spark, library_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(300))) for _ in range(60)
    ]
    texts += [
        "so it goes " * 50,
        "go " * 99 + "x" * 200 + " on" * 999,
        "漢" * 400,
        *("a " * n for n in range(15, 40)),
    ]
    result_df = count_tokens(
        documents(spark, list(enumerate(texts))), chunk_bytes=24, overlap_bytes=8
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [len(library_ids(text)) for text in texts]
    assert [row.n_chunks for row in rows[60:63]] == [23, 6, 1]


def test_handles_edge_case_rows(spark, library_ids):
    rows = [*make_edge_case_rows(), (1, "<|endoftext|>")]
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(documents(spark, rows)).drop("n_chunks"), expected)
    assert count_tokens(documents(spark, [])).collect() == []


def test_encodes_very_long_whitespace_run(tokenizer, library_ids):
    assert tokenizer.encode(text := " " * 1_100_000 + "a").tolist() == library_ids(text)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(
            documents(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"),
        )


def test_counts_match_reference_tokenizer_on_sample_documents(spark, library_ids):
    rows = (
        read(spark, get_test_data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()), n := len(library_ids(text)), n > 1024)
        for doc_id, text in rows
    ]
    assert_rows(
        token_counts(spark, get_test_data_dir("sf0.01")).drop("n_chunks"), expected
    )
