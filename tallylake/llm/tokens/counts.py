"""Token counting by overlap resynchronisation.

Long texts are split into overlapping chunks that are encoded in separate tasks. Tokens near a chunk edge may be wrong,
so adjacent chunks are spliced within their overlap, at a shared token boundary that is guaranteed not to depend on
the split. If any overlap has no such boundary, the text is retried with a larger overlap.
"""

import os
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    col,
    count,
    every,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    sequence,
    substring,
    when,
)

from tallylake.llm.corpus import sanitized_text
from tallylake.llm.tokens.byte_bpe import ByteLevelBpe
from tallylake.runtime.scratch import materialize, tidy

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_OVERLAP_GROWTH_FACTOR = 8
_ENCODED_SCHEMA = "struct<n_tokens: bigint, head: map<int, int>, tail: map<int, int>>"
_ARROW_BOUNDARIES_TYPE = pa.map_(pa.int32(), pa.int32())
_ARROW_ENCODED_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "head": _ARROW_BOUNDARIES_TYPE,
        "tail": _ARROW_BOUNDARIES_TYPE,
    }
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    chunk_bytes: int = 16_384,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each input row.

    The count matches encoding the whole text at once, regardless of the chunk and overlap sizes.
    ``tokenizer_file`` is read on the machine that submits the job, by default from ``$TOKENIZER_DIR``.
    Single-chunk texts are encoded in their input partition; only longer texts are shuffled.

    A null or empty text has zero bytes and zero tokens. Rows are counted independently, so duplicate
    rows and null ids are preserved. Other columns are ignored.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    tokenizer = ByteLevelBpe(path.read_text(encoding="utf-8"))

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (len(tokenizer.encode(text.as_py())) for text in texts), pa.int64()
        )

    texts = documents.select("doc_id", sanitized_text().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("bigint"))
    is_long = col("n_bytes") > chunk_bytes + overlap_bytes
    short_text_counts = texts.filter(~is_long).withColumns(
        {"n_tokens": count_tokens_udf("text"), "n_chunks": lit(1)}
    )
    results = [
        short_text_counts,
        *_count_in_chunks(texts.filter(is_long), tokenizer, chunk_bytes, overlap_bytes),
    ]
    return reduce(
        DataFrame.union,
        (df.select("doc_id", "n_bytes", "n_tokens", "n_chunks") for df in results),
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer: ByteLevelBpe, stride: int, overlap: int
) -> list[DataFrame]:
    """Count tokens in overlapping chunks, retrying texts that cannot be spliced with a larger overlap.

    Returns one DataFrame per attempt. The loop terminates because every text eventually fits in a single chunk.
    """
    results = []
    with tidy() as materialize_result:
        pending = materialize(texts.withColumn("row", monotonically_increasing_id()))
        while True:
            counts = materialize_result(
                _merge_chunk_counts(
                    _encode_chunks(pending, tokenizer, max(stride, overlap), overlap)
                )
            )
            results.append(counts.filter("aligned"))
            unaligned = counts.filter("NOT aligned")
            if unaligned.isEmpty():
                return results
            pending, overlap = (
                materialize(pending.join(unaligned, "row", "left_semi")),
                overlap * _OVERLAP_GROWTH_FACTOR,
            )


def _encode_chunks(
    texts: DataFrame, tokenizer: ByteLevelBpe, stride: int, overlap: int
) -> DataFrame:
    """Split texts into chunks and return each chunk's ``n_tokens`` and candidate splice points.

    ``head`` and ``tail`` map byte offsets in the two overlaps to the number of preceding tokens in the chunk.
    """

    def encode_chunk(chunk: bytes) -> tuple:
        skipped_bytes, text = _decode_utf8_slice(chunk)
        token_starts = tokenizer.token_starts(text) + skipped_bytes

        def find_splice_points(overlap_start: int) -> list[tuple[int, int]]:
            skipped_bytes, overlap_text = _decode_utf8_slice(
                chunk[overlap_start : overlap_start + overlap]
            )
            boundaries = (
                np.array(tokenizer.stable_boundaries(overlap_text), int) + skipped_bytes
            )
            tokens_before = np.searchsorted(token_starts, overlap_start + boundaries)
            is_token_start = (
                token_starts.take(tokens_before, mode="clip")
                == overlap_start + boundaries
            )
            return list(
                zip(
                    boundaries[is_token_start].tolist(),
                    tokens_before[is_token_start].tolist(),
                    strict=True,
                )
            )

        return len(token_starts), find_splice_points(0), find_splice_points(stride)

    @arrow_udf(_ENCODED_SCHEMA)
    def encode_chunks_udf(chunks: pa.Array) -> pa.Array:
        return pa.array(
            (encode_chunk(chunk.as_py()) for chunk in chunks), _ARROW_ENCODED_TYPE
        )

    chunk_starts = sequence(
        lit(0), greatest(col("n_bytes") - overlap - 1, lit(0)), lit(stride)
    )
    exploded = texts.withColumn("bytes", col("text").cast("binary")).withColumn(
        "start", explode(chunk_starts)
    )
    length = least(col("n_bytes") - col("start"), lit(stride + overlap))
    chunk = substring("bytes", (col("start") + 1).cast("int"), length.cast("int"))
    chunks = exploded.select(
        "row", "doc_id", "n_bytes", "start", chunk.alias("chunk")
    ).repartition("row", "start")
    return chunks.withColumn("chunk", encode_chunks_udf("chunk")).select(
        "row", "doc_id", "n_bytes", "start", "chunk.*"
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each text's token counts between splice points. ``aligned`` is true if every overlap has a splice point."""
    paired = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("row").orderBy("start"))
    )
    splice_offset = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Count tokens up to the splice point, and subtract the next chunk's tokens before it to avoid double counting.
    net_tokens = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        col("tail")[splice_offset] - col("next_head")[splice_offset]
    )
    return paired.groupBy("row", "doc_id", "n_bytes").agg(
        F.sum(net_tokens).alias("n_tokens"),
        count("*").alias("n_chunks"),
        every(net_tokens.isNotNull()).alias("aligned"),
    )


def _decode_utf8_slice(data: bytes) -> tuple[int, str]:
    """Return the count of skipped leading bytes and the text of a slice of valid UTF-8, dropping partial characters."""
    return len(data[:3]) - len(data[:3].lstrip(_CONTINUATION_BYTES)), data.decode(
        errors="ignore"
    )
