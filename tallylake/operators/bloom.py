"""A split-block Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key sets eight bits in one 256-bit block, and each block is a row. Filters with the same number
of ``blocks`` are merged by bitwise OR; filters of different sizes can coexist in one table.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    explode_outer,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

WORDS = ("word_0", "word_1", "word_2", "word_3")
FILTER_SCHEMA = "blocks bigint, block_no bigint, " + ", ".join(
    f"{word} bigint" for word in WORDS
)

# Gives a false positive rate of about 0.15%.
KEYS_PER_BLOCK = 16

# Caps a broadcast filter at 16 MB. Exceeding its key capacity only raises the false positive rate.
_BROADCAST_BLOCKS = 1 << 19


def build_filter(rows: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter from the non-null keys of ``rows`` and return its non-empty blocks."""
    non_null_rows = rows.filter(col(key).isNotNull()).withColumn(
        "blocks", lit(n_blocks).cast("bigint")
    )
    masks = (_mask(key, index).alias(word) for index, word in enumerate(WORDS))
    return merge_filters(non_null_rows.select("blocks", _block_no(key), *masks))


def merge_filters(filters: DataFrame) -> DataFrame:
    """Merge filter rows by bitwise OR into one row per block."""
    return filters.groupBy("blocks", "block_no").agg(
        *(bit_or(word).alias(word) for word in WORDS)
    )


def probe_filters(
    rows: DataFrame, key: str, filters: DataFrame, sizes: list[int], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is false only if no filter of the given ``sizes`` contains the key.

    Expects ``rows`` to have one row per key.
    """
    filter_size = explode_outer(lit(sizes).cast("array<bigint>"))
    probes = rows.withColumn("blocks", filter_size).select("*", _block_no(key))
    joined = probes.join(merge_filters(filters), ["blocks", "block_no"], "left")
    return joined.groupBy(*rows.columns).agg(
        (count_if(_all_bits_set(key)) > 0).alias(name)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and definite non-matches.

    ``keys`` must have a single column with the same name and type as in ``rows``, and is scanned several times.
    Null keys are always treated as possible matches.
    """
    [key] = keys.columns
    n_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, _BROADCAST_BLOCKS)
    bloom_filter = build_filter(keys.toDF("key"), "key", n_blocks).drop("blocks")
    probes = rows.select(
        struct("*").alias("row"), col(key).alias("key"), lit(n_blocks).alias("blocks")
    )
    joined = probes.select("*", _block_no("key")).join(
        broadcast(bloom_filter), "block_no", "left"
    )
    may_match = col("key").isNull() | _all_bits_set("key").eqNullSafe(True)
    return joined.filter(may_match).select("row.*"), joined.filter(~may_match).select(
        "row.*"
    )


def _all_bits_set(key: str) -> Column:
    return reduce(
        and_,
        (
            col(word).bitwiseOR(_mask(key, i)) == col(word)
            for i, word in enumerate(WORDS)
        ),
    )


def _block_no(key: str) -> Column:
    return pmod(xxhash64(lit("block"), key), col("blocks")).alias("block_no")


def _mask(key: str, word: int) -> Column:
    """Return the mask of the two bits that a key sets in one word, each selected by six bits of its hash."""
    bit_positions = (
        shiftright(xxhash64(key), 12 * word + shift).bitwiseAND(63).cast("int")
        for shift in (0, 6)
    )
    first_mask, second_mask = (
        call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bit_positions
    )
    return first_mask.bitwiseOR(second_mask)
