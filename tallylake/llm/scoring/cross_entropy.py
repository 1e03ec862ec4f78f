"""Cross-entropy difference (Moore and Lewis, "Intelligent selection of language model training data", 2010).

Both models are bigram models with the same vocabulary and smoothing. The vocabulary and per-word marginals are sharded
by token, and the exact corpus-wide counts by bigram. Both stay on the executors; only a few totals are collected.
Texts are tokenized in chunks, and each chunk looks up each of its distinct words and bigrams once.

A model is biased towards its own training data, so texts are split by hash into two folds that are fitted separately.
Each text is scored with the other fold's counts, which include none of its exact duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    xxhash64,
)

from tallylake.llm.arrays import runs, split_batches_by_size
from tallylake.llm.corpus import lean_steps, sanitized_text
from tallylake.llm.packed import pack, sum_by_key, unpack, unpack_all
from tallylake.llm.scoring.bigrams import (
    BOUNDARY,
    FIRST_WORD,
    UNKNOWN,
    bigram_keys,
    compute_token_losses,
    compute_marginals,
    tokens,
    assign_word_ids,
)
from tallylake.llm.scoring.shards import (
    SHARD_SCHEMA,
    partition_by_shard,
    distinct_by_shard,
    lookup_values,
    gather_lookup_results,
    lookup_sharded,
    assign_shards,
)
from tallylake.runtime.scratch import materialize, materialized, tidy
from tallylake.runtime.sizing import estimate_input_bytes

TARGET, BACKGROUND = _MODELS = range(2)

_NUM_FOLDS = 2
_NUM_MARGINALS = 3 * len(_MODELS)
_BYTES_PER_BATCH = 1 << 20
_TOKENS_PER_CHUNK = 3 << 18
_STORED_BYTES_PER_SHARD = 16 << 20
_LOOKUPS_PER_TASK = 8 << 20
# Losses are summed as fixed-point integers so that the result does not depend on summation order.
_UNITS_PER_BIT = 1 << 20
_NULL_ID = -(1 << 63)


@dataclass(frozen=True)
class FoldModels:
    """The target and background models of one fold, stored as one packed array per shard.

    ``words`` holds each word's hash, id and marginals, and ``counts`` holds each bigram's key and counts.
    ``marks`` holds the marginals of ``UNKNOWN`` and ``BOUNDARY``. ``n_bigrams`` is each model's distinct bigram count.
    """

    words: DataFrame
    counts: DataFrame
    marks: np.ndarray
    n_bigrams: np.ndarray


@dataclass(frozen=True)
class CrossEntropyModels:
    """Models for all folds. ``n_words`` is the shared vocabulary size, including ``UNKNOWN`` and ``BOUNDARY``."""

    n_words: int
    n_shards: int
    folds: tuple[FoldModels, ...]


def fit_models(
    target: DataFrame, background: DataFrame, *, n_shards: int | None = None
) -> CrossEntropyModels:
    """Fit bigram models on the ``text`` of both corpora. Duplicate rows are counted, and null text is treated as empty.

    The vocabulary is every token that occurs at least twice in either corpus. The two counts are not
    summed, since the target may be a subset of the background. An empty corpus yields a uniform model.
    ``n_shards`` scales with the size of the corpora by default, and never affects scores.
    """
    if n_shards is None:
        n_shards = (
            1
            + (estimate_input_bytes(target) + estimate_input_bytes(background))
            // _STORED_BYTES_PER_SHARD
        )
    texts = _assign_folds(target, lit(TARGET)).union(
        _assign_folds(background, lit(BACKGROUND))
    )
    with lean_steps(target.sparkSession), materialized(
        _build_vocabulary(texts, n_shards)
    ) as vocabulary:
        folds = tuple(
            _fit_fold(texts.filter(col("fold") == fold), vocabulary, n_shards)
            for fold in range(_NUM_FOLDS)
        )
        return CrossEntropyModels(
            FIRST_WORD + vocabulary.agg(F.sum("n_words")).first()[0], n_shards, folds
        )


def score_documents(
    documents: DataFrame,
    models: CrossEntropyModels,
    lookups_per_task: int = _LOOKUPS_PER_TASK,
) -> DataFrame:
    """Return ``n_tokens``, mean per-token ``target_bits`` and ``background_bits``, and ``score`` for each ``doc_id``.

    ``score`` is target bits minus background bits, so lower means more similar to the target.
    The end of the text counts as a token, so a null or empty text has one token. Rows with the same
    id, including null, are aggregated as one document. Other columns are ignored.

    Each shard gets an extra replica for every ``lookups_per_task`` document tokens per shard, which
    keeps lookups parallel when a large corpus is scored against a small model.
    """
    texts = _assign_folds(
        documents, coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID))
    )
    with lean_steps(documents.sparkSession):
        fold_losses = [
            _score_fold(
                texts.filter(col("fold") == fold),
                models,
                models.folds[1 - fold],
                lookups_per_task,
            )
            for fold in range(_NUM_FOLDS)
        ]
    losses = reduce(DataFrame.union, fold_losses)
    mean_bits = (
        (F.sum(model) / F.sum("n_tokens") / _UNITS_PER_BIT).alias(f"{model}_bits")
        for model in losses.columns[2:]
    )
    per_document = losses.groupBy(nullif("doc_id", lit(_NULL_ID)).alias("doc_id"))
    scored = per_document.agg(F.sum("n_tokens").alias("n_tokens"), *mean_bits)
    return scored.withColumn("score", col("target_bits") - col("background_bits"))


def _assign_folds(documents: DataFrame, owner_id: Column) -> DataFrame:
    fold = pmod(xxhash64(sanitized_text()), lit(_NUM_FOLDS))
    return documents.select(
        sanitized_text().alias("text"),
        fold.alias("fold"),
        owner_id.cast("bigint").alias("owner"),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of whole texts as arrays of token hashes, per-text ``owner`` ids and per-text token counts."""
    buffer, n_tokens = [], 0
    for batch in split_batches_by_size(batches, "text", _BYTES_PER_BATCH):
        hashes, offsets = tokens(batch["text"])
        buffer.append((hashes, batch["owner"].to_numpy().copy(), np.diff(offsets)))
        n_tokens += len(hashes) + len(batch)
        if n_tokens >= _TOKENS_PER_CHUNK:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, n_tokens = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _build_chunks(texts: DataFrame, n_shards: int) -> DataFrame:
    """Tokenize texts into dictionary-encoded chunks, one row per ``chunk``.

    ``words`` holds the distinct token hashes, ``places`` each token's index into them, and ``texts`` each text's
    owner id and length. Indices are 1-based, with 0 reserved for the boundary token around each text.
    Chunk ids are nondeterministic until the result is materialized.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owner_ids, lengths in _tokenize_batches(batches):
            words, word_indices = distinct_by_shard(hashes, n_shards)
            word_indices = np.insert(
                word_indices + 1, np.append(0, lengths.cumsum()), 0
            )
            text_metadata = pack(np.stack([owner_ids, lengths + 1]))
            yield _single_row_batch(
                n_tokens=len(word_indices) - 1,
                words=pack(words[None]),
                places=pack(word_indices[None]),
                texts=text_metadata,
            )

    chunks = texts.mapInArrow(
        encode_chunks, "n_tokens bigint, words binary, places binary, texts binary"
    )
    return chunks.withColumn("chunk", monotonically_increasing_id())


def _build_vocabulary(texts: DataFrame, n_shards: int) -> DataFrame:
    """Build the sharded vocabulary, with each word's hash and id and each shard's ``n_words``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, model_ids, lengths in _tokenize_batches(batches):
            yield from _count_keys_by_shard(
                hashes, np.repeat(model_ids, lengths), n_shards
            )

    def assign_ids(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        totals = sum_by_key(unpack_all(batches, "entries"))
        counts = totals[1:].max(axis=0)
        ids = assign_word_ids(counts[counts > 1], shard, n_shards)
        yield _single_row_batch(
            shard=shard,
            entries=pack(np.stack([totals[0, counts > 1], ids])),
            n_words=len(ids),
        )

    partial_counts = _pad_missing_shards(
        texts.mapInArrow(count_words, SHARD_SCHEMA), n_shards
    )
    return partial_counts.groupBy("shard").applyInArrow(
        assign_ids, f"{SHARD_SCHEMA}, n_words bigint"
    )


def _fit_fold(texts: DataFrame, vocabulary: DataFrame, n_shards: int) -> FoldModels:
    def count_bigrams(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        ids = _gather_word_stats(lookup_results, [BOUNDARY])[
            0, _unpack_column(chunk, "places")[0]
        ]
        return pa.Table.from_batches(
            _count_keys_by_shard(
                bigram_keys(ids), np.repeat(*_unpack_column(chunk, "texts")), n_shards
            )
        )

    def compute_partial_marginals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in unpack_all(batches, "entries"):
            marginals = compute_marginals(entries[0], entries[1:])
            yield partition_by_shard(marginals, marginals[0] % n_shards)

    with materialized(_build_chunks(texts, n_shards)) as chunks:
        n_replicas = _compute_replica_count(chunks, n_shards, _LOOKUPS_PER_TASK)
        partial_counts = _apply_with_word_stats(
            chunks, vocabulary, n_shards, n_replicas, count_bigrams, SHARD_SCHEMA
        )
        counts = materialize(
            _pad_missing_shards(partial_counts, n_shards)
            .groupBy("shard")
            .applyInArrow(_sum_counts, SHARD_SCHEMA)
        )
    cogrouped = vocabulary.groupBy("shard").cogroup(
        counts.mapInArrow(compute_partial_marginals, SHARD_SCHEMA).groupBy("shard")
    )
    words = materialize(
        cogrouped.applyInArrow(_sum_marginals, f"{SHARD_SCHEMA}, totals array<bigint>")
    )
    totals = words.agg(
        *(F.sum(col("totals")[i]) for i in range(_NUM_MARGINALS * (FIRST_WORD + 1)))
    ).first()
    totals = np.array(totals).reshape(_NUM_MARGINALS, -1)
    return FoldModels(
        words, counts, totals[:, :FIRST_WORD], totals[-len(_MODELS) :, FIRST_WORD]
    )


def _score_fold(
    texts: DataFrame,
    models: CrossEntropyModels,
    fold: FoldModels,
    lookups_per_task: int,
) -> DataFrame:
    """Return each text's ``doc_id``, bigram count and total loss under each model of ``fold``."""
    n_words = models.n_words
    n_shards = models.n_shards
    special_marginals = fold.marks
    n_bigrams = fold.n_bigrams

    def add_word_stats(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        word_stats = _gather_word_stats(
            lookup_results, [BOUNDARY, *special_marginals[:, BOUNDARY]]
        )
        word_stats[1:, word_stats[0] == UNKNOWN] = special_marginals[:, [UNKNOWN]]
        return chunk.append_column("ids", [[pack(word_stats[:1])]]).append_column(
            "margins", [[pack(word_stats[1:])]]
        )

    def get_distinct_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        keys = np.sort(
            bigram_keys(
                _unpack_column(chunk, "ids")[0, _unpack_column(chunk, "places")[0]]
            )
        )
        return keys[runs(keys)[0]]

    def sum_losses(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        (word_indices,), (doc_ids, lengths) = _unpack_column(
            chunk, "places"
        ), _unpack_column(chunk, "texts")
        _, bigram_indices = distinct_by_shard(
            bigram_keys(_unpack_column(chunk, "ids")[0, word_indices]), n_shards
        )
        marginals = _unpack_column(chunk, "margins").reshape(3, len(_MODELS), -1)
        counts = gather_lookup_results(lookup_results)
        token_losses = (
            compute_token_losses(
                marginals[:, model],
                word_indices,
                counts[model, bigram_indices],
                n_bigrams[model],
                n_words,
            )
            for model in _MODELS
        )
        starts = lengths.cumsum() - lengths
        text_losses = (
            np.add.reduceat(np.rint(loss * _UNITS_PER_BIT).astype(np.int64), starts)
            for loss in token_losses
        )
        return pa.table(
            [doc_ids, lengths, *text_losses],
            ["doc_id", "n_tokens", "target", "background"],
        )

    with tidy() as materialize_result:
        with materialized(_build_chunks(texts, n_shards)) as chunks:
            n_replicas = _compute_replica_count(chunks, n_shards, lookups_per_task)
            schema = (
                "chunk bigint, places binary, texts binary, ids binary, margins binary"
            )
            enriched_chunks = materialize(
                _apply_with_word_stats(
                    chunks, fold.words, n_shards, n_replicas, add_word_stats, schema
                )
            )
        lookup_input = enriched_chunks.select("chunk", "places", "ids")
        lookup_results = lookup_sharded(
            lookup_input, get_distinct_bigrams, fold.counts, n_shards, n_replicas
        )
        schema = "doc_id bigint, n_tokens bigint, target bigint, background bigint"
        return materialize_result(
            _apply_with_lookup_results(
                enriched_chunks, lookup_results, sum_losses, schema
            )
        )


def _compute_replica_count(
    chunks: DataFrame, n_shards: int, lookups_per_task: int
) -> int:
    return 1 + (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // (
        n_shards * lookups_per_task
    )


def _apply_with_word_stats(
    chunks: DataFrame,
    words: DataFrame,
    n_shards: int,
    n_replicas: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Look up each chunk's distinct words in ``words``, then apply ``func`` to the chunk and its results."""
    lookup_input = chunks.select("chunk", "words")
    lookup_results = lookup_sharded(
        lookup_input,
        lambda chunk: _unpack_column(chunk, "words")[0],
        words,
        n_shards,
        n_replicas,
    )
    return _apply_with_lookup_results(
        chunks.select("chunk", "places", "texts"), lookup_results, func, schema
    )


def _apply_with_lookup_results(
    chunks: DataFrame, lookup_results: DataFrame, func: Callable, schema: str
) -> DataFrame:
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    chunks = chunks.select(*(col(name).alias(name) for name in chunks.columns))
    return (
        chunks.groupBy("chunk")
        .cogroup(lookup_results.groupBy("chunk"))
        .applyInArrow(func, schema)
    )


def _gather_word_stats(
    lookup_results: pa.Table, boundary_stats: list[int]
) -> np.ndarray:
    """Return the stats for each word index of a chunk. A chunk with only empty texts has no lookup results."""
    return np.column_stack(
        [boundary_stats, gather_lookup_results(lookup_results)]
        if len(lookup_results)
        else [boundary_stats]
    )


def _count_keys_by_shard(
    keys: np.ndarray, model_ids: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct ``keys`` with their per-model counts, partitioned by shard."""
    for model in np.unique(model_ids):
        distinct_keys, counts = np.unique(keys[model_ids == model], return_counts=True)
        entries = np.stack(
            [distinct_keys, counts * (model == TARGET), counts * (model == BACKGROUND)]
        )
        yield partition_by_shard(entries, assign_shards(distinct_keys, n_shards))


def _pad_missing_shards(partial_counts: DataFrame, n_shards: int) -> DataFrame:
    empty_entries = pack(np.empty((1 + len(_MODELS), 0), np.int64))
    return partial_counts.union(
        partial_counts.sparkSession.range(0, n_shards, 1, 1).select(
            "id", lit(empty_entries)
        )
    )


def _sum_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _single_row_batch(
        shard=key[0], entries=pack(sum_by_key(unpack_all(batches, "entries")))
    )


def _sum_marginals(vocabulary: pa.Table, partials: pa.Table) -> pa.Table:
    """Sum the marginals of one shard's words. ``totals`` holds those of ``UNKNOWN``, ``BOUNDARY`` and all ids."""
    marginals = (
        sum_by_key(unpack_all([partials], "entries"))
        if len(partials)
        else np.empty((1 + _NUM_MARGINALS, 0), np.int64)
    )
    hashes, ids = _unpack_column(vocabulary, "entries")
    entries = pack(np.vstack([hashes, ids, lookup_values(marginals, ids)]))
    totals = np.column_stack(
        [lookup_values(marginals, np.arange(FIRST_WORD)), marginals[1:].sum(axis=1)]
    )
    return pa.table(
        {"shard": vocabulary["shard"], "entries": [entries], "totals": [totals.ravel()]}
    )


def _unpack_column(row: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return unpack(row[column][0].as_py())


def _single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})
