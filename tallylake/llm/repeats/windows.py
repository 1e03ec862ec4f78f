"""Executor-side routines that split text into segments by minimizer and find duplicate windows among them."""

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallylake.llm.arrays import flatten_bytes, concat_ranges, runs, window_hashes
from tallylake.llm.repeats.suffix_array import LANE_SENTINEL, build_suffix_arrays

_SEGMENT_SENTINEL = LANE_SENTINEL + 1
_BYTE_SYMBOL_OFFSET = LANE_SENTINEL + 2
_WINDOWS_PER_SEGMENT = 128
_POSITION_BITS = 32
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)


def split_by_minimizer(
    chunks: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split each chunk's ``data`` into runs of windows that share an anchor, with ``offset`` and ``length`` in bytes.

    A window's anchor (minimizer) is the smallest hash of its substrings of length ``anchor_bytes``, so
    equal windows have equal anchors. ``lead`` is the anchor's byte offset in the segment. ``periodic``
    means that the anchor recurs in the segment, which may therefore contain internal duplicates. If
    the anchor covers the whole window, only the first segment per chunk and anchor is returned, and
    the chunk must be searched separately for the others.
    """
    data, offsets = flatten_bytes(chunks["data"])
    hashes = window_hashes(data, anchor_bytes)
    packed = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = (
        _sliding_minimum(packed, window - anchor_bytes + 1) & _POSITION_MASK
    ).view(np.int64)

    position_changes, _ = runs(anchor_positions)
    hash_changes = position_changes[runs(hashes[anchor_positions[position_changes]])[0]]
    limits = offsets[1:] - window + 1
    bounds = np.sort(np.concatenate([hash_changes, offsets[:-1], limits]))
    chunk_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    n_splits = np.where(
        bounds[:-1] < limits[chunk_indices],
        -(-np.diff(bounds) // _WINDOWS_PER_SEGMENT),
        0,
    )

    starts = (
        np.repeat(bounds[:-1], n_splits)
        + concat_ranges(np.zeros_like(n_splits), n_splits) * _WINDOWS_PER_SEGMENT
    )
    last_window_starts = (
        np.minimum(starts + _WINDOWS_PER_SEGMENT, np.repeat(bounds[1:], n_splits)) - 1
    )
    chunk_indices = np.repeat(chunk_indices, n_splits)
    anchors = hashes[anchor_positions[starts]].view(np.int64)
    segments = pa.record_batch(
        {
            "anchor": anchors,
            "piece": chunks["piece"].take(chunk_indices),
            "offset": (starts - offsets[chunk_indices]).astype(np.int32),
            "length": (last_window_starts - starts + window).astype(np.int32),
            "lead": (anchor_positions[starts] - starts).astype(np.int32),
            "periodic": anchor_positions[starts]
            != anchor_positions[last_window_starts],
        }
    )
    if anchor_bytes < window:
        return segments
    return segments.filter(
        ~pd.MultiIndex.from_arrays([chunk_indices, anchors]).duplicated()
    )


def find_repeated_spans(lanes: pa.ListArray, window: int) -> pa.RecordBatch:
    """Return the ``document``, ``start`` and ``end`` of every run of windows that also occur earlier in their lane.

    A lane is a list of segments (``document``, its ``hash``, ``start``, ``data``) in document order, which may overlap.
    """
    segments = lanes.flatten()
    data, offsets = flatten_bytes(segments.field("data"))
    symbols = np.insert(
        data.astype(np.int16) + _BYTE_SYMBOL_OFFSET, offsets[1:], _SEGMENT_SENTINEL
    )
    symbol_offsets = offsets + np.arange(len(offsets))
    lane_lengths = lanes.value_lengths().to_numpy()
    symbols[symbol_offsets[lane_lengths.cumsum()] - 1] = LANE_SENTINEL

    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    data_positions = np.full(len(symbols), -1)
    data_positions[concat_ranges(symbol_offsets[:-1], n_windows)] = concat_ranges(
        offsets[:-1], n_windows
    )
    positions = (positions := data_positions[build_suffix_arrays(symbols)])[
        positions >= 0
    ]

    segment_ids = np.repeat(np.arange(len(segments)), np.diff(offsets))[positions]
    first_segments, n_segments = runs(segments.field("hash").to_numpy())
    segment_locations = (
        np.repeat(first_segments, n_segments) << _POSITION_BITS
        | segments.field("start").to_numpy()
    )
    locations = (segment_locations - offsets[:-1])[segment_ids] + positions

    # Equal windows are adjacent in a suffix array. All but the earliest occurrence are duplicates.
    lane_ids = np.repeat(np.arange(len(lanes)), lane_lengths)[segment_ids]
    group_starts, sizes = runs(
        _assign_group_ids(sliding_window_view(data, window)[positions]) + lane_ids
    )
    duplicates = np.sort(
        locations[
            locations > np.repeat(np.minimum.reduceat(locations, group_starts), sizes)
        ]
    )
    duplicates = duplicates[runs(duplicates)[0]]
    run_starts, lengths = runs(duplicates - np.arange(len(duplicates)))
    document_indices, start = np.divmod(duplicates[run_starts], 1 << _POSITION_BITS)
    documents = segments.field("document").take(document_indices)
    return pa.record_batch(
        {"document": documents, "start": start, "end": start + lengths + window - 1}
    )


def remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove one or more spans from ``text`` and return the remaining bytes and the merged spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = (ends[:-1] < starts[1:]).nonzero()[0]
    starts, ends = starts[[0, *(gaps + 1)]].tolist(), ends[[*gaps, -1]].tolist()
    kept_bytes = b"".join(
        text[low:high]
        for low, high in zip([0, *ends], [*starts, len(text)], strict=True)
    )
    return kept_bytes, list(zip(starts, ends, strict=True))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _assign_group_ids(rows: np.ndarray) -> np.ndarray:
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return is_group_start.cumsum()
