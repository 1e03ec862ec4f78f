"""NumPy steps that several operators run inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = np.frombuffer(b" \t\n\v\f\r", np.uint8)
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64
_CACHE_CHUNK_BYTES = 1 << 15


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets at which they start and end."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of rows that hold at most ``limit`` items, or else a single row."""
    low = 0
    while low < len(offsets) - 1:
        high = max(
            low + 1,
            int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1,
        )
        yield slice(low, high)
        low = high


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that ``column`` holds about ``limit`` bytes in each, which bounds a task's working memory."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_chunk_slices(flatten_bytes(batch[column])[1], limit)
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, end to end."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of equal ``values``."""
    edge = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=edge[1:-1])
    edges = edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """A bijection on uint64 that spreads every bit over all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit Karp-Rabin hash of each ``width`` consecutive bytes."""
    sums = _prefix_sums(data, _powers(_HASH_BASE, len(data)))
    return (sums[width:] - sums[:-width]) * _powers(
        pow(_HASH_BASE, -1, _HASH_MODULUS), len(sums) - width, first=_HASH_BASE
    )


def token_hashes(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every token, with A-Z lower-cased, its length, and the offsets of each text's tokens.

    A token is a longest run of bytes of one class. Bytes of class 0 only separate tokens.
    """
    data, offsets = flatten_bytes(texts)
    classes = byte_classes.take(data)
    edge = np.empty(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=edge[1:-1])
    edge[offsets] = True
    edges = edge.nonzero()[0]
    tokens = classes[edges[:-1]].nonzero()[0]
    starts, ends = edges[tokens], edges[tokens + 1]
    return (
        splitmix64_finalize(_span_hashes(data, starts, ends)),
        ends - starts,
        np.searchsorted(starts, offsets),
    )


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ascending spans by differences of one running sum, which is computed a cache-sized stretch at a time."""
    forwards, backwards = (
        _powers(
            pow(_HASH_BASE, sign, _HASH_MODULUS), min(len(data), _CACHE_CHUNK_BYTES)
        )
        for sign in (1, -1)
    )
    at_start, at_end, rewind = np.empty((3, len(starts)), np.uint64)
    carry = 0
    for low in range(0, len(data) + 1, _CACHE_CHUNK_BYTES):
        sums = _prefix_sums(
            ASCII_LOWER.take(data[low : low + _CACHE_CHUNK_BYTES]), forwards
        )
        scale = pow(_HASH_BASE, low, _HASH_MODULUS)
        starting, ending = (
            slice(*np.searchsorted(edges, [low, low + _CACHE_CHUNK_BYTES]))
            for edges in (starts, ends)
        )
        at_start[starting] = sums[starts[starting] - low] * scale + carry
        at_end[ending] = sums[ends[ending] - low] * scale + carry
        rewind[starting] = backwards[starts[starting] - low] * pow(
            scale, -1, _HASH_MODULUS
        )
        carry = (carry + int(sums[-1]) * scale) % _HASH_MODULUS
    return (at_end - at_start) * rewind


def _powers(base: int, count: int, first: int = 1) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = first
    return np.cumprod(factors, out=factors)


def _prefix_sums(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums
