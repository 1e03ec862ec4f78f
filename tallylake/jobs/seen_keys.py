"""A persisted Bloom filter over Bronze keys that identifies most new keys without scanning the existing ones."""

import math

from pyspark.sql import DataFrame

from tallylake.jobs.bronze import update_key_index
from tallylake.operators.bloom import (
    FILTER_SCHEMA,
    KEYS_PER_BLOCK,
    build_filter,
    probe_filters,
)
from tallylake.sources.declaration import Source
from tallylake.storage.lake import Lake
from tallylake.storage.table import Table, TableSpec

_MIN_BLOCKS = 256
_CAPACITY_HEADROOM = 2
_GROWTH_FACTOR = 4


def update_bloom_filters(lake: Lake, source: Source) -> Table:
    """Add the keys loaded since the last call to the Bloom filters.

    When the latest filter is full, a larger one is added. The filters therefore scale with Bronze
    without a rebuild, and the false positive rate grows only logarithmically with the number of keys.
    """
    index = update_key_index(lake, source)
    filter_table = _bloom_filter_table(lake, source)
    metadata = filter_table.head().notes
    latest = index.head().version
    last_processed = metadata.get("index_version", 0)
    sizes = metadata.get("sizes", [])
    remaining_capacity = metadata.get("room", 0)
    new_keys = index.read(latest, without=last_processed)
    if new_key_count := new_keys.count():
        if new_key_count > remaining_capacity:
            required_blocks = math.ceil(
                _CAPACITY_HEADROOM * new_key_count / KEYS_PER_BLOCK
            )
            sizes = [
                *sizes,
                max(
                    required_blocks, _GROWTH_FACTOR * max(sizes, default=0), _MIN_BLOCKS
                ),
            ]
            remaining_capacity = sizes[-1] * KEYS_PER_BLOCK
        checkpoint = {
            "index_version": latest,
            "sizes": sizes,
            "room": remaining_capacity - new_key_count,
        }
        filter_table.append(build_filter(new_keys, "record_key", sizes[-1]), checkpoint)
    return filter_table


def flag_maybe_seen(lake: Lake, source: Source, df: DataFrame) -> DataFrame:
    """Add ``maybe_seen`` to ``df``, which has one row per string key. It is true for every key added to the filters."""
    filter_table = _bloom_filter_table(lake, source)
    head = filter_table.head()
    return probe_filters(
        df,
        source.key,
        filter_table.read(head.version),
        head.notes.get("sizes", []),
        "maybe_seen",
    )


def _bloom_filter_table(lake: Lake, source: Source) -> Table:
    return lake.table(TableSpec("bronze", f"seen_{source.entity}", FILTER_SCHEMA))
