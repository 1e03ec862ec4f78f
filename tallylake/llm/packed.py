"""Serialize counters as compressed arrays, which are much cheaper for Spark to move than one row per counter."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.llm.arrays import runs
from tallylake.runtime.sizing import get_shuffle_partitions

_NUM_SLICES = 64
_ENTRIES_PER_MERGE = 1 << 20


def pack(array: np.ndarray) -> bytes:
    """Compress a 2D int64 array, grouping bytes by significance so that zero bytes compress well."""
    byte_planes = (
        np.ascontiguousarray(array, np.int64)
        .view(np.uint8)
        .reshape(*array.shape, 8)
        .transpose(0, 2, 1)
    )
    return np.array(array.shape, np.int64).tobytes() + pa.compress(
        byte_planes.copy().data, "zstd", asbytes=True
    )


def unpack(blob: bytes) -> np.ndarray:
    """Deserialize an array compressed by ``pack``."""
    n_rows, n_cols = np.frombuffer(blob, np.int64, 2)
    byte_planes = np.frombuffer(
        pa.decompress(memoryview(blob)[16:], n_rows * n_cols * 8, "zstd"), np.uint8
    )
    array = np.empty((n_rows, n_cols, 8), np.uint8)
    for byte_index, plane in enumerate(
        byte_planes.reshape(n_rows, 8, n_cols).swapaxes(0, 1)
    ):
        array[:, :, byte_index] = plane
    return array.view(np.int64).reshape(n_rows, n_cols)


def unpack_all(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    """Lazily deserialize each packed array in a binary column."""
    return (unpack(blob.as_py()) for batch in batches for blob in batch[column])


def sum_by_key(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Merge one or more arrays on the keys in their first row, summing the other rows. Output keys are ascending.

    Memory usage scales with the number of distinct keys, not the number of arrays.
    """
    buffer, pending_entries = [], 0
    for array in arrays:
        buffer.append(array)
        pending_entries += array.shape[1]
        if pending_entries >= _ENTRIES_PER_MERGE:
            buffer, pending_entries = [_merge(buffer)], 0
    return _merge(buffer)


def sum_counters(
    df: DataFrame,
    update_counters: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Run ``update_counters`` on each partition with zeroed counters of the given ``shape``, and sum the results.

    Each slice is aggregated on the executors, so the driver collects only one set of counters.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(shape, np.int64)
        update_counters(batches, counters)
        slices = [
            pack(part)
            for part in np.array_split(counters.reshape(1, -1), _NUM_SLICES, axis=1)
        ]
        yield pa.record_batch({"slice": range(_NUM_SLICES), "counts": slices})

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"slice": [key[0]], "counts": [pack(sum(unpack_all(batches, "counts")))]}
        )

    schema = "slice bigint, counts binary"
    n_partitions = max(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    sums_df = (
        df.coalesce(n_partitions)
        .mapInArrow(count_partition, schema)
        .groupBy("slice")
        .applyInArrow(sum_slice, schema)
    )
    slices = [unpack(counts) for _, counts in sorted(sums_df.collect())]
    return np.hstack(slices).reshape(shape) if slices else np.zeros(shape, np.int64)


def _merge(arrays: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate([array[0] for array in arrays])
    order = keys.argsort(kind="stable")
    starts, _ = runs(keys := keys[order])
    merged = np.empty((len(arrays[0]), len(starts)), np.int64)
    merged[0] = keys[starts]
    for row in range(1, len(merged)):
        np.add.reduceat(
            np.concatenate([array[row] for array in arrays])[order],
            starts,
            out=merged[row],
        )
    return merged
