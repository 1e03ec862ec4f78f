"""Executor-side routines that build rows of the document-by-n-gram matrix and multiply one block of rows."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallylake.llm.arrays import (
    ASCII_WHITESPACE,
    flatten_bytes,
    iter_chunk_slices,
    concat_ranges,
    runs,
    splitmix64_finalize,
    token_hashes,
)

SKETCH_SIZE = 1 << 21

_WORD_BYTES = np.isin(np.arange(256), ASCII_WHITESPACE, invert=True).astype(np.uint8)
_LENGTH_BITS = 6
_BYTES_PER_CHUNK = 1 << 19
_COLUMNS_PER_PANEL = 256


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit codes of each text's distinct n-grams. A text of fewer than n words forms one n-gram.

    A code's high bits encode length and the rest are a hash, so longer n-grams, rarely shared by chance, sort first.
    """
    for chunk in iter_chunk_slices(flatten_bytes(texts)[1], _BYTES_PER_CHUNK):
        word_hashes, lengths, offsets = token_hashes(texts[chunk], _WORD_BYTES)
        codes = _ngram_codes(word_hashes, lengths, n)
        for start, end in pairwise(offsets.tolist()):
            if end - start < n:
                yield _ngram_codes(
                    word_hashes[start:end], lengths[start:end], max(1, end - start)
                )
            else:
                yield (sorted_codes := np.sort(codes[start : end - n + 1]))[
                    runs(sorted_codes)[0]
                ]


def sketch_indices(codes: np.ndarray) -> np.ndarray:
    """Map each n-gram code to its counter index in the frequency sketch."""
    return codes.view(np.int64) & (SKETCH_SIZE - 1)


def compute_frequency_levels(sketch: np.ndarray) -> np.ndarray:
    """Quantize each counter's excess over the median on a log scale. Counts within the expected noise map to 0."""
    median = np.median(sketch)
    return np.log2(
        1 + np.maximum(sketch - median, 0) / (3 * np.sqrt(median) + 2)
    ).astype(np.uint8)


def rarest_prefix(
    codes: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a set's prefix-filter n-grams, rarest first. Any set that meets ``threshold`` must share one of them."""
    prefix_length = (
        len(codes)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    )
    return codes[levels[sketch_indices(codes)].argsort(kind="stable")[:prefix_length]]


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose.

    Columns with a single entry add no overlap and are dropped, so only off-diagonal counts are complete. The
    rest are multiplied one panel at a time, using only the panel's nonzero rows, and the counts are accumulated.
    """
    codes = np.concatenate(sets)
    order = codes.argsort(kind="stable")
    rows = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])[order]
    starts, doc_freqs = runs(codes[order])
    shared_columns = (doc_freqs > 1).nonzero()[0]
    shared_columns = shared_columns[rows[starts[shared_columns]].argsort(kind="stable")]
    counts = np.zeros((len(sets), len(sets)), np.int32)
    for panel_start in range(0, len(shared_columns), _COLUMNS_PER_PANEL):
        columns = shared_columns[panel_start : panel_start + _COLUMNS_PER_PANEL]
        panel = np.zeros((len(sets), len(columns)), bool)
        panel[
            rows[concat_ranges(starts[columns], doc_freqs[columns])],
            np.repeat(np.arange(len(columns)), doc_freqs[columns]),
        ] = 1
        nonzero_rows = panel.any(axis=1).nonzero()[0]
        dense = panel[nonzero_rows].astype(np.float32)
        counts[np.ix_(nonzero_rows, nonzero_rows)] += (dense @ dense.T).astype(np.int32)
    return counts


def build_adjacency_matrix(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the pairs with Jaccard similarity of at least ``threshold``, without self-loops."""
    sizes, (numerator, denominator) = (
        np.array([len(ngrams) for ngrams in sets]),
        threshold.as_integer_ratio(),
    )
    # Similarity t requires an overlap of t / (1 + t) times the sum of the two set sizes.
    adjacency = overlap_counts(sets) >= -(
        -np.add.outer(sizes, sizes) * numerator // (numerator + denominator)
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def label_connected_components(
    sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its component, linking sets with Jaccard similarity >= ``threshold``."""
    adjacency = build_adjacency_matrix(sets, threshold)
    roots = np.full(len(sets), -1)
    for root in range(len(sets)):
        if roots[root] >= 0:
            continue
        roots[root], queue = root, [root]
        for node in queue:
            neighbours = (adjacency[node] & (roots < 0)).nonzero()[0]
            roots[neighbours] = root
            queue.extend(neighbours)
    return roots


def _ngram_codes(word_hashes: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    ngram_count = max(0, len(word_hashes) - n + 1)
    hashes = np.zeros(ngram_count, np.uint64)
    ngram_lengths = np.zeros(ngram_count, np.int64)
    for offset in range(n):
        hashes = splitmix64_finalize(
            hashes + word_hashes[offset : offset + ngram_count]
        )
        ngram_lengths += lengths[offset : offset + ngram_count]
    inverted_lengths = np.maximum((1 << _LENGTH_BITS) - 1 - ngram_lengths, 0).view(
        np.uint64
    )
    return inverted_lengths << (64 - _LENGTH_BITS) | hashes >> _LENGTH_BITS
