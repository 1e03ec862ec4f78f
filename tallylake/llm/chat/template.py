"""Chat template rendering and parsing, with reversible escaping and an assistant-only loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TRAINED_ROLE = "assistant"

# Opening and closing turn delimiters per role. Any other role name goes between the first two FALLBACK_DELIMITERS.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("<s>", "</s>"),
}
FALLBACK_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    *(marker for pair in ROLE_DELIMITERS.values() for marker in pair),
    *FALLBACK_DELIMITERS,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        ),
    ]
)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGESTS_PER_BATCH = 4096


def escape(text: Column) -> Column:
    """Double each backslash and insert one into each control string, so message text cannot open or close a turn."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def render(messages: DataFrame) -> DataFrame:
    """Apply the chat template to the output of ``reconstruct_messages``.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``. Most conversations have one part;
    for longer ones, concatenate the parts in order, nulls last. Turns are ordered by ``turn``, nulls
    last, with ties broken by role and text. ``loss_spans`` cover exactly the assistant's text, as
    zero-based code point offsets with an exclusive ``end``. This adds no shuffle after ``reconstruct_messages``.
    """
    role = col("role")
    opening = concat(
        lit(FALLBACK_DELIMITERS[0]), escape(role), lit(FALLBACK_DELIMITERS[1])
    )
    closing = lit(FALLBACK_DELIMITERS[2])
    for role_name, delimiters in ROLE_DELIMITERS.items():
        opening = when(role == role_name, delimiters[0]).otherwise(opening)
        closing = when(role == role_name, delimiters[1]).otherwise(closing)
    turns = messages.withColumn(
        "rendered", concat(opening, escape(col("text")), closing)
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    end_offset = F.sum(length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    text_start = col("end") - length("rendered") + length(opening)
    loss_span = when(
        role == TRAINED_ROLE,
        struct(text_start.alias("start"), (col("end") - length(closing)).alias("end")),
    )
    sorted_turns = sort_array(
        collect_list(struct("end", "rendered", loss_span.alias("loss")))
    )
    parts = (
        turns.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    return parts.select(
        "conv_id",
        "part",
        array_join("turns.rendered", "").alias("formatted"),
        array_compact("turns.loss").alias("loss_spans"),
    )


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a rendered conversation."""
    segments = _CONTROL_PATTERN.split(formatted)
    for before, delimiter, after in zip(
        segments[:-1:2], segments[1::2], segments[2::2], strict=True
    ):
        if delimiter in _ROLE_BY_OPENING_DELIMITER:
            yield _ROLE_BY_OPENING_DELIMITER[delimiter], unescape(after)
        elif delimiter == FALLBACK_DELIMITERS[1]:
            yield unescape(before), unescape(after)


def compute_rendered_digests(parts: DataFrame) -> DataFrame:
    """Compute digests of the rendered ``parts`` for validation against the source, one row per ``conv_id``.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns``. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Partial SHA-256 digests cannot be merged,
    so all parts of a conversation stream through one task, which holds one batch in memory at a time.
    """
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            {"conv_id": conv_id, **_digest_conversation(rows)}
            for conv_id, rows in conversations
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch), arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return sorted_parts.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest_partition, schema
    )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        totals["formatted_chars"] += len(part["formatted"])
        for role, text in parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
