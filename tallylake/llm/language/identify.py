"""Train a byte-level language identification model on labelled documents and apply it to a corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallylake.llm.arrays import flatten_bytes, iter_chunk_slices, runs
from tallylake.llm.corpus import sanitized_text
from tallylake.llm.language.network import (
    PAD,
    Weights,
    init_weights,
    label_probabilities,
    train,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64

_PREDICTION = ("lang_pred", "score", "clarity")
_EXCERPT_CHARS = 512
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.04
_WINDOWS_PER_INFERENCE_BATCH = 512
_BYTES_PER_CHUNK = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language for each label index."""

    languages: tuple[str, ...]
    weights: Weights

    def pool(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Mean-pool the per-byte language probabilities and per-byte maximum probability over each text.

        Each text starts a new window, so its result is independent of other texts. Empty texts return zeros.
        """
        windows, text_indices = _build_windows(texts)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        max_prob_sums = np.zeros(len(texts))
        for batch_slice, probabilities in self._labelled(windows):
            np.add.at(prob_sums, text_indices[batch_slice], probabilities.sum(axis=0).T)
            np.add.at(
                max_prob_sums,
                text_indices[batch_slice],
                probabilities.max(axis=1).sum(axis=0),
            )
        n_bytes = np.array([max(1, len(text)) for text in texts])
        return prob_sums / n_bytes[:, None], max_prob_sums / n_bytes

    def spans(self, text: bytes) -> list[tuple[str, int, int]]:
        """Return (language, start, end) for each run of bytes with the same predicted language."""
        if not (text and self.languages):
            return []
        batch_labels = [
            probabilities.argmax(axis=1).T.ravel()
            for _, probabilities in self._labelled(_build_windows([text])[0])
        ]
        labels = np.concatenate(batch_labels)[: len(text)]
        return [
            (self.languages[labels[start]], start, start + length)
            for start, length in zip(*runs(labels), strict=True)
        ]

    def _labelled(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), _WINDOWS_PER_INFERENCE_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_INFERENCE_BATCH)
            yield batch_slice, label_probabilities(
                self.weights, windows[batch_slice]
            ) * (windows[batch_slice].T != PAD)[:, None]


def fit_language_model(
    labelled_df: DataFrame,
    sample_documents: int = 8000,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``sample_documents`` rows, roughly balanced across languages.

    Each sampled row contributes an excerpt at a random offset. Rows with a null language or no
    letters are skipped; if none remain, the model has no languages. Training is deterministic
    regardless of input partitioning. ``units`` is the hidden state size per direction: the
    default suits a handful of languages, and more languages need more units and ``steps``.
    """
    sample = _balanced_sample(labelled_df, sample_documents, seed)
    languages = tuple(sorted({row.lang for row in sample}))
    rng = np.random.default_rng(seed)
    weights = init_weights(units, len(languages), rng)
    if sample:
        windows, text_indices = _build_windows([row.excerpt.encode() for row in sample])
        labels = np.array([languages.index(row.lang) for row in sample])[text_indices]
        train(
            weights,
            _random_batches(windows, labels, rng),
            np.linspace(_LEARNING_RATE, 0, steps, endpoint=False),
        )
    return LanguageModel(languages, weights)


def predict_language(model: LanguageModel) -> Column:
    """Return the predicted language of ``text`` (``lang_pred``), its pooled probability (``score``) and ``clarity``.

    Clarity is the mean per-byte maximum probability, so it stays high for text that mixes known
    languages. The result is ``und`` with zero score and clarity if the text is null or has no
    letters, or if the model has no languages.
    """
    language_codes = pa.array([UNDETERMINED, *model.languages])

    @arrow_udf("struct<lang_pred: string, score: double, clarity: double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(language_codes)))
        clarity = np.zeros(len(texts))
        if model.languages:
            for chunk_slice in iter_chunk_slices(
                flatten_bytes(texts)[1], _BYTES_PER_CHUNK
            ):
                scores[chunk_slice, 1:], clarity[chunk_slice] = model.pool(
                    texts[chunk_slice].to_pylist()
                )
        field_arrays = [
            language_codes.take(scores.argmax(axis=1)),
            scores.max(axis=1).round(4),
            clarity.round(4),
        ]
        return pa.StructArray.from_arrays(field_arrays, _PREDICTION)

    return predict(_bytes_to_label())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the three ``predict_language`` fields as columns, replacing existing columns with the same names.

    Only ``text`` is read, so duplicate rows get identical results and nulls elsewhere are ignored. Does not shuffle.
    """
    prediction = predict_language(model)
    return documents.withColumns({name: prediction[name] for name in _PREDICTION})


def predict_language_spans(model: LanguageModel) -> Column:
    """Return (``lang``, ``start``, ``end``) spans covering the UTF-8 bytes of ``text``; empty for ``und`` text."""
    arrow_type = pa.list_(
        pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    @arrow_udf("array<struct<lang: string, start: bigint, end: bigint>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        return pa.array((model.spans(text.as_py()) for text in texts), arrow_type)

    return predict_spans(_bytes_to_label())


def _bytes_to_label() -> Column:
    return when(_has_letter(), sanitized_text()).otherwise("").cast("binary")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _balanced_sample(labelled_df: DataFrame, sample_size: int, seed: int) -> list:
    labelled_df = labelled_df.select("lang", "text").filter(col("lang").isNotNull())
    counts = labelled_df.groupBy("lang").count().collect()
    if not counts:
        return []
    fractions = create_map(
        *(
            lit(x)
            for lang, count in counts
            for x in (lang, sample_size / len(counts) / count)
        )
    )
    text_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 52))
    start = text_hash % greatest(F.length("text") - _EXCERPT_CHARS + 1, lit(1)) + 1
    sampled_df = labelled_df.filter(
        (text_hash / (1 << 52) < fractions[col("lang")]) & _has_letter()
    ).select(
        text_hash.alias("draw"),
        "lang",
        substring(sanitized_text(), start.cast("int"), _EXCERPT_CHARS).alias("excerpt"),
    )
    return sampled_df.distinct().orderBy("draw", "lang").limit(sample_size).collect()


def _build_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each window's text index."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * WINDOW_BYTES, bytes([PAD]))
        for text, n in zip(texts, window_counts, strict=True)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(texts)), window_counts
    )


def _random_batches(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely, truncating some windows to mimic the last window of a text."""
    while True:
        indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        lengths = rng.integers(4, 5 * WINDOW_BYTES, size=(_WINDOWS_PER_STEP, 1))
        yield np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[indices], PAD
        ), labels[indices]
