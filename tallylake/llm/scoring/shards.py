"""Hash-sharded lookup tables of packed arrays, queried once per text chunk."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from tallylake.llm.arrays import runs, splitmix64_finalize
from tallylake.llm.packed import pack, unpack_all

SHARD_SCHEMA = "shard bigint, entries binary"

_CHUNK_SHARD_SCHEMA = f"{SHARD_SCHEMA}, chunk bigint"


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key."""
    shard_ids = (splitmix64_finalize(keys.view(np.uint64)) >> 32).view(
        np.int64
    ) * n_shards >> 32
    return shard_ids.astype(np.min_scalar_type(n_shards))


def partition_by_shard(entries: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Partition the columns of ``entries`` into one ``SHARD_SCHEMA`` row per non-empty shard, preserving order."""
    order = shard_ids.argsort(kind="stable")
    starts, lengths = runs(shard_ids[order])
    partitions = [
        pack(entries[:, order[start : start + length]])
        for start, length in zip(starts, lengths, strict=True)
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int64),
            "entries": pa.array(partitions, pa.binary()),
        }
    )


def distinct_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys, sorted by shard and then by key, and each input key's index into them."""
    distinct_keys, inverse_indices = np.unique(keys, return_inverse=True)
    order = assign_shards(distinct_keys, n_shards).argsort(kind="stable")
    sorted_positions = np.empty_like(order)
    sorted_positions[order] = np.arange(len(order))
    return distinct_keys[order], sorted_positions[inverse_indices]


def lookup_values(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up ``keys`` in ``entries``, whose first row must hold ascending keys. Missing keys return zeros."""
    if not entries.shape[1]:
        return np.zeros((len(entries) - 1, len(keys)), np.int64)
    indices = np.searchsorted(entries[0, :-1], keys)
    return entries[1:, indices] * (entries[0, indices] == keys)


def lookup_sharded(
    chunks: DataFrame,
    get_keys: Callable[[pa.RecordBatch], np.ndarray],
    table: DataFrame,
    n_shards: int,
    n_replicas: int,
) -> DataFrame:
    """Look up each chunk's distinct keys, given by ``get_keys``, in ``table``, which must have one row per shard.

    Returns one row per ``chunk`` and queried shard. Each shard's lookups are spread across ``n_replicas`` tasks.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            keys = get_keys(chunk)
            requests = partition_by_shard(keys[None], assign_shards(keys, n_shards))
            yield requests.append_column(
                "chunk", pa.repeat(chunk["chunk"][0], len(requests))
            )

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        (entries,) = unpack_all([shard], "entries")
        values = pa.array(
            [
                pack(lookup_values(entries, keys))
                for (keys,) in unpack_all([requests], "entries")
            ],
            pa.binary(),
        )
        return pa.table(
            {"shard": requests["shard"], "entries": values, "chunk": requests["chunk"]}
        )

    requests = chunks.mapInArrow(build_requests, _CHUNK_SHARD_SCHEMA).withColumn(
        "replica", pmod(F.hash("chunk"), lit(n_replicas))
    )
    replicas = table.select(
        "shard",
        "entries",
        explode(sequence(lit(0), lit(n_replicas - 1))).alias("replica"),
    )
    cogrouped = requests.groupBy("shard", "replica").cogroup(
        replicas.groupBy("shard", "replica")
    )
    return cogrouped.applyInArrow(lookup_in_shard, _CHUNK_SHARD_SCHEMA)


def gather_lookup_results(lookup_results: pa.Table) -> np.ndarray:
    """Concatenate one chunk's ``lookup_sharded`` results in ``distinct_by_shard`` order."""
    return np.hstack(list(unpack_all([lookup_results.sort_by("shard")], "entries")))
