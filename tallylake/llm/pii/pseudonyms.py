"""Format-preserving pseudonymization of PII in documents."""

import re
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from tallylake.llm.corpus import sanitized_text
from tallylake.llm.pii.feistel import Permutation
from tallylake.llm.pii.formats import FORMATS, PREFILTER_PATTERN

# Spark redacts config values from its logs when the config key contains "secret".
KEY_SETTING = "spark.tallylake.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"

_CANDIDATE_PATTERN = re.compile(
    "(?<![0-9A-Za-z])(?:"
    + "|".join(f"{x.context}(?:{x.pattern})" for x in FORMATS)
    + ")"
)
_MATCHERS = [(x, re.compile(f"{x.context}({x.pattern})")) for x in FORMATS]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_ARROW_RESULT = pa.struct({"text": pa.string(), "spans": pa.list_(_ARROW_SPAN)})


def get_session_key(spark: SparkSession) -> bytes:
    """Read the key from ``spark.tallylake.pseudonym.secret``. If unset, warn and use an insecure default key."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return (_INSECURE_DEFAULT_KEY if key is None else key).encode()


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII and credentials in ``text``, and add ``pii_spans`` with each replacement's kind and offsets.

    Emails, phone numbers, card numbers, IBANs, SSNs, IP and MAC addresses, dates, access keys, bearer
    tokens and assigned secrets are replaced with valid values of the same format. A pseudonym depends
    only on ``key`` and the value, so the mapping is consistent across documents and runs without a lookup
    table or shuffle. Numbers that fail validation, such as the Luhn check, are left unchanged.

    Spans are zero-based code point offsets into the output text, with ``end`` exclusive. All rows and
    columns are preserved, including duplicate rows. Null or empty text is unchanged and has no spans. An
    existing ``pii_spans`` column is replaced.
    """
    return _rewrite_texts(documents, Permutation(key))


def depseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_texts(documents, Permutation(key, inverse=True))


def rewrite(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return ``text`` with its PII values permuted, and a (kind, start, end) span for each replacement."""
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for kind, match, pseudonym in _iter_valid_matches(text, permutation):
        start = output_offset + match.start(1) - input_offset
        parts += (text[input_offset : match.start(1)], pseudonym)
        input_offset = match.end()
        output_offset = start + len(pseudonym)
        spans.append((kind, start, output_offset))
    return "".join([*parts, text[input_offset:]]), spans


def _iter_valid_matches(
    text: str, permutation: Permutation
) -> Iterator[tuple[str, re.Match, str]]:
    position = 0
    while candidate := _CANDIDATE_PATTERN.search(text, position):
        position = candidate.start() + 1
        for pii_format, matcher in _MATCHERS:
            match = matcher.match(text, candidate.start())
            if match and (pseudonym := pii_format.rewrite(match[1], permutation)):
                yield pii_format.kind, match, pseudonym
                position = match.end()
                break


def _rewrite_texts(documents: DataFrame, permutation: Permutation) -> DataFrame:
    if not permutation.key:
        raise ValueError("Pseudonyms need a secret key")

    @arrow_udf(f"struct<text: string, spans: {_SPANS_TYPE}>")
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = (
            rewrite(text.as_py(), permutation) if text.is_valid else (None, [])
            for text in texts
        )
        return pa.array(results, _ARROW_RESULT)

    # Prefilter in the JVM so texts that cannot match any PII format are not sent to Python.
    result = rewrite_batch(when(col("text").rlike(PREFILTER_PATTERN), sanitized_text()))
    return documents.withColumns(
        {"text": coalesce(result["text"], col("text")), "pii_spans": result["spans"]}
    )
