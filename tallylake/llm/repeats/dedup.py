"""Exact substring deduplication across a corpus.

A suffix array of the whole corpus would not fit on one machine, and only windows that could match need to be sorted
together. Windows are therefore partitioned by a content-defined anchor (a minimizer) into buckets called lanes, each
with its own suffix array. Anchors that are adjacent in one occurrence share a lane, so a repeated passage is sorted in
long segments. An anchor that occurs only once cannot belong to a duplicate, so its text is never sorted.

Skewed anchors, which have too much text for one lane, are split. Identical segments are deduplicated to their earliest
occurrence before the shuffle, and the rest are repartitioned by progressively longer anchors, up to the whole window.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    decode,
    encode,
    explode,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tallylake.llm.arrays import iter_chunk_slices, split_batches_by_size
from tallylake.llm.corpus import (
    document_key,
    rebalance_partitions,
    lean_steps,
    rebalance_and_materialize,
    sanitized_text,
)
from tallylake.llm.repeats.windows import (
    split_by_minimizer,
    remove_spans,
    find_repeated_spans,
)
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialize, tidy

_ANCHOR_FRACTIONS = (0.4, 0.8, 1.0)
_CHUNK_BYTES = 1 << 16
_STRETCH_BITS = 9
_MARK_BATCH_BYTES = 1 << 21
_SORT_BATCH_BYTES = 1 << 19

# Matches a truncated UTF-8 character at the start or end of bytes decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"

_MARKS_SCHEMA = (
    "anchor bigint, piece bigint, offset int, length int, lead int, periodic boolean"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ARROW_RESULT = pa.struct(
    {
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 100, skew_threshold: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Matches are found in
    the original input and may overlap, but never cross documents. Returns one row per input row:
    ``doc_id``, ``n_bytes``, the ``kept`` bytes and the ``removed`` spans (zero-based, ``end`` exclusive).
    A span may split a multi-byte character, so ``text`` holds only the characters left intact. An anchor
    with more than ``skew_threshold`` bytes of text is split, which does not affect the result.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result. Null ids sort first, and different texts with the same id are ordered by hash. Other
    columns are ignored.
    """
    texts = documents.select(
        document_key().alias("document"), sanitized_text().cast("binary").alias("data")
    )
    with lean_steps(documents.sparkSession), tidy() as keep:
        spans = _find_duplicate_spans(_pieces(texts, window), window, skew_threshold)
        per_document = spans.repartition("document").groupBy("document")
        span_bounds = keep(
            per_document.agg(
                *(collect_list(bound).alias(bound) for bound in ("start", "end"))
            )
        )

    @arrow_udf(f"struct<kept: binary, removed: {_SPANS_TYPE}>")
    def remove_spans_udf(data: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        results = (
            (
                remove_spans(
                    text.as_py(), low.values.to_numpy(), high.values.to_numpy()
                )
                if text.is_valid
                else (None, [])
            )
            for text, low, high in zip(data, starts, ends, strict=True)
        )
        return pa.array(results, _ARROW_RESULT)

    deduplicated = remove_spans_udf(
        when(col("start").isNotNull(), col("data")), "start", "end"
    )
    return texts.join(span_bounds, "document", "left").select(
        "document.doc_id",
        length("data").cast("bigint").alias("n_bytes"),
        coalesce(deduplicated["kept"], "data").alias("kept"),
        deduplicated["removed"].alias("removed"),
        _trim_partial_characters(col("data"), deduplicated["removed"]).alias("text"),
    )


def _trim_partial_characters(data: Column, removed: Column) -> Column:
    """Decode the kept bytes, trimming each range separately so partial characters never combine into a new one."""

    def trim_range(start: Column, end: Column) -> Column:
        kept_bytes = substring(data, (start + 1).cast("int"), (end - start).cast("int"))
        return regexp_replace(
            decode(kept_bytes, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )

    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], length(data))
    return encode(
        array_join(zip_with(starts, ends, trim_range), ""), "ISO-8859-1"
    ).cast("string")


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size chunks (``document``, ``start``, ``data``), with each window in exactly one."""
    starts = explode(sequence(lit(0), length("data") - window, lit(_CHUNK_BYTES)))
    chunks = texts.filter(length("data") >= window).withColumn("start", starts)
    return chunks.withColumn(
        "data", substring("data", col("start") + 1, _CHUNK_BYTES + window - 1)
    )


def _find_duplicate_spans(
    chunks: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    lane_segments, duplicate_spans = [], []
    for fraction in _ANCHOR_FRACTIONS:
        if (anchor_bytes := max(1, int(fraction * window))) == window:
            lane_segments.append(
                chunks.withColumn("lane", xxhash64("document", "start"))
            )
        segments = _find_shared_segments(chunks, window, anchor_bytes, skew_threshold)
        lane_segments.append(segments.filter("NOT crowded").drop("crowded"))
        chunks, duplicates = _deduplicate_segments(segments.filter("crowded"))
        duplicate_spans.append(duplicates)
    lane_spans = _sort_lanes(
        reduce(DataFrame.unionByName, [*lane_segments, chunks]), window
    )
    return reduce(DataFrame.unionByName, [lane_spans, *duplicate_spans])


def _find_shared_segments(
    chunks: DataFrame, window: int, anchor_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their ``lane`` and a skew flag (``crowded``)."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", _MARK_BATCH_BYTES):
            sub_batches = split_batches_by_size([batch], "data", _CHUNK_BYTES)
            yield pa.concat_batches(
                [
                    split_by_minimizer(sub_batch, window, anchor_bytes)
                    for sub_batch in sub_batches
                ]
            )

    chunks = chunks.select(
        "document", "start", "data", xxhash64("document", "start").alias("piece")
    )
    anchor_position = (
        col("piece")
        .bitwiseAND(-2 * _CHUNK_BYTES)
        .bitwiseOR(col("offset") + col("lead"))
    )
    with tidy() as keep:
        anchors = materialize(
            chunks.select("piece", "data").mapInArrow(find_anchors, _MARKS_SCHEMA)
        )
        stats = anchors.groupBy("anchor").agg(
            (F.sum(col("periodic").cast("int") + 1) > 1).alias("shared"),
            (F.sum("length") > skew_threshold).alias("crowded"),
            F.min(anchor_position).alias("home"),
        )
        shared = lookup_join(
            anchors,
            rebalance_and_materialize(stats.filter("shared").drop("shared")),
            "anchor",
            "inner",
        )
        segment_ranges = keep(rebalance_partitions(_merge_segments(shared)))
    segments = chunks.join(segment_ranges, "piece").select(
        "document", "start", "data", inline("places")
    )
    start = col("start") + col("offset")
    data = substring("data", col("offset") + 1, col("length"))
    return rebalance_and_materialize(
        segments.select(
            "lane", "crowded", "document", start.alias("start"), data.alias("data")
        )
    )


def _merge_segments(anchors: DataFrame) -> DataFrame:
    """Merge aligned segments and collect each chunk's segment ranges into ``places``.

    Non-skewed segments in a lane are aligned if their anchors are spaced as at their canonical positions (``home``).
    A merged segment may include windows between its parts. Those belong to other lanes and are harmless in this one.
    """
    is_skewed = col("crowded")
    offset = col("offset")
    lane = when(is_skewed, col("anchor")).otherwise(shiftright("home", _STRETCH_BITS))
    shift = when(is_skewed, offset).otherwise(
        offset + col("lead") - pmod("home", lit(2 * _CHUNK_BYTES))
    )
    with_lanes = anchors.select(
        "piece", lane.alias("lane"), "crowded", shift.alias("shift"), "offset", "length"
    )
    merged = (
        with_lanes.repartition("piece")
        .groupBy("piece", "lane", "crowded", "shift")
        .agg(
            F.min(offset).alias("offset"),
            (F.max(offset + col("length")) - F.min(offset)).alias("length"),
        )
    )
    segment_ranges = sort_array(
        collect_list(struct("offset", "length", "lane", "crowded"))
    )
    return merged.groupBy("piece").agg(segment_ranges.alias("places"))


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct segment's earliest occurrence, and the spans of later ones, which are full duplicates."""
    earliest = segments.groupBy("lane", "data").agg(
        F.min(struct("document", "start")).alias("place")
    )
    earliest = rebalance_and_materialize(earliest.select("lane", "place.*", "data"))
    spans = segments.select(
        "document", "start", (col("start") + length("data")).alias("end")
    )
    return earliest, spans.join(earliest, ["document", "start"], "left_anti")


def _sort_lanes(segments: DataFrame, window: int) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(
                np.concatenate([[0], batch["size"].to_numpy().cumsum()]),
                _SORT_BATCH_BYTES,
            ):
                yield find_repeated_spans(batch["segments"][rows], window)

    segment = struct("document", xxhash64("document").alias("hash"), "start", "data")
    aggregations = sort_array(collect_list(segment)).alias("segments"), F.sum(
        length("data")
    ).alias("size")
    lanes = segments.repartition("lane").groupBy("lane").agg(*aggregations)
    schema = StructType(
        [segments.schema["document"], *StructType.fromDDL("start bigint, end bigint")]
    )
    # A batch takes as many steps as its longest lane, so sort by size to batch similar lanes together.
    return lanes.sortWithinPartitions("size").mapInArrow(find_spans, schema)
