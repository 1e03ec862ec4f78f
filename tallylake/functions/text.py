"""String expressions for keys, pseudonyms and stage paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

BATCH_MARKER = "batch_id="
STAGE_PREFIX = "@landing/"


def pseudonym(text: Column, digits: int = 16) -> Column:
    """Return the truncated SHA-256 hex digest of ``text``. Unsalted: suitable as a join key, not for anonymization."""
    return substring(sha2(text, 256), 1, digits)


def build_business_key(prefix: Column, timestamp: Column, number: Column) -> Column:
    """Build ``<prefix>-<yyyyMMdd>-<number>``, zero-padding the number to at least six digits.

    Returns null if any input is null or the number is negative.
    """
    date_key = translate(timestamp.cast("date").cast("string"), "-", "")
    digits = number.cast("string")
    padded = lpad(digits, greatest(length(digits), lit(6)), "0")
    return when(number >= 0, concat(prefix, lit("-"), date_key, lit("-"), padded))


def label_key(text: Column) -> Column:
    """Normalize a label by lowercasing, collapsing repeated spaces and trimming; null if the result is empty."""
    return nullif(trim(regexp_replace(lower(text), " {2,}", " ")), lit(""))


def batch_id_of(path: Column) -> Column:
    """Extract the batch id between the first ``batch_id=`` and the next slash; empty if the marker is missing."""
    return regexp_extract(path, f"{BATCH_MARKER}([^/]*)", 1)


def extract_file_name(path: Column) -> Column:
    """Return the part of ``path`` after the last slash."""
    return substring_index(path, "/", -1)


def strip_digest_suffix(path: Column) -> Column:
    """Remove the digest suffix added to a staged file's name when it is re-uploaded with different content."""
    return regexp_replace(path, r"(/\d{8})-[0-9a-f]{32}\.json\z", "$1.json")


def stage_path(relative_path: Column) -> Column:
    """Prepend the stage prefix to a relative path, matching the format in the audit table."""
    return concat(lit(STAGE_PREFIX), relative_path)


def batch_folder(batch_id: Column) -> Column:
    """Return a batch's folder path relative to the stage."""
    return concat(lit(BATCH_MARKER), batch_id, lit("/"))
