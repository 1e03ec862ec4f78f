"""Fuzzy matching of titles to names, tolerating typos and a suffix, with an equi-join instead of a cross join.

A name that allows k edits is split into k + 1 segments, so any matching title contains one of them unchanged, within
k characters of its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). One character is skipped between
segments so that a transposition cannot affect two. Candidates are joined on segments, then verified by edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    log,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
)

from tallylake.operators.dedupe import top_n_per_key
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialize
from tallylake.runtime.sizing import get_shuffle_partitions


def match_titles(titles_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return the best matching ``name`` in the same scope, if any, for each distinct (``scope``, ``title``).

    A title matches if a prefix ending at a word boundary is within the allowed number of deletions, insertions,
    substitutions or moves of the name. Digits must match exactly, since they distinguish the parts of a series,
    and an extra leading word is not a typo. The suffix must be separated by punctuation or be shorter than
    the prefix. Matches are ranked by the lowest sum of ``suffix_length`` and ``typos``, then by the fewest typos.
    """
    name, prefix = col("name"), col("stem")
    names_df = names_df.select(
        "scope", "name", F.length(name).alias("length")
    ).distinct()
    segment_index_df = materialize(
        _with_segments(names_df, name, leeway=lit(0)).select("segment", "name")
    )
    probes_df = _with_segments(
        _candidate_prefixes(titles_df, names_df),
        prefix,
        leeway=_max_edit_distance(col("length")),
    )
    candidates_df = (
        probes_df.join(segment_index_df, "segment")
        .select("scope", "title", "stem", "name")
        .distinct()
    )
    has_leading_word = prefix.endswith(concat(lit(" "), name))
    scored_df = (
        candidates_df.filter(~has_leading_word)
        .select(
            "scope",
            "title",
            name,
            (F.length("title") - F.length(prefix)).alias("suffix_length"),
            _edit_distance(prefix, name).alias("typos"),
        )
        .filter(col("typos") <= _max_edit_distance(F.length(name)))
    )
    order_by = [col("suffix_length") + col("typos"), "typos", "name"]
    return top_n_per_key(scored_df, ["scope", "title"], order_by, 1, "rank").drop(
        "rank"
    )


def _max_edit_distance(length: Column) -> Column:
    """Return the edits allowed, which grow with log4 of ``length``: one from 5 characters, two from 17, three from 65."""
    return floor(log(4.0, greatest(length - 0.5, lit(1)))).cast("int")


def _edit_distance(text: Column, name: Column) -> Column:
    """Return the edit distance, counting a moved character once: it costs two edits, but none after sorting characters."""
    distance = levenshtein(text, name)
    sorted_distance = levenshtein(
        *(array_join(sort_array(split(column, "")), "") for column in (text, name))
    )
    return ceil((distance + least(distance, sorted_distance)) / 2).cast("int")


def _candidate_prefixes(titles_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return each title prefix that leaves a valid suffix, paired with each name ``length`` it could match."""
    title, end = col("title"), col("end")
    positions_df = titles_df.withColumn(
        "end", explode(sequence(lit(1), F.length(title)))
    )
    at_word_end = substr(title, end, lit(2)).rlike(r"^\S[^\p{L}\p{N}]?\z")
    followed_by_punctuation = substr(title, end + 1, lit(2)).rlike(r"^ ?[^\p{L}\p{N} ]")
    prefixes_df = positions_df.filter(
        at_word_end & (followed_by_punctuation | (2 * end > F.length(title)))
    )
    max_length_diff = _max_edit_distance(2 * end)
    lengths_df = prefixes_df.withColumn(
        "length", explode(sequence(end - max_length_diff, end + max_length_diff))
    )
    within_tolerance_df = lengths_df.filter(
        F.abs(col("length") - end) <= _max_edit_distance(col("length"))
    )
    join_key = struct("scope", "length").alias("size")
    candidates_df = lookup_join(
        within_tolerance_df.select("*", join_key),
        names_df.select(join_key).distinct(),
        "size",
        "left_semi",
    )
    return candidates_df.select(
        "scope", title, left(title, end).alias("stem"), "length"
    )


def _with_segments(df: DataFrame, text: Column, leeway: Column) -> DataFrame:
    """Split ``text`` like a name of the row's ``length``, with one row per ``segment`` and shift of up to ``leeway``."""
    last_index = _max_edit_distance(col("length"))
    segment_index = col("number")
    start, next_start = (
        floor(n * (col("length") + 1) / (last_index + 1)).cast("int")
        for n in (segment_index, segment_index + 1)
    )
    segment_text = substr(
        text, greatest(start + col("shift"), lit(0)) + 1, next_start - start - 1
    )
    digits = regexp_replace(text, r"\D+", "")
    # Repartition first: the explodes multiply the rows, so partitions based on the input size would be too large.
    repartitioned_df = df.repartition(get_shuffle_partitions(df), *df.columns)
    numbered_df = repartitioned_df.withColumn(
        "number", explode(sequence(lit(0), last_index))
    )
    shifted_df = numbered_df.withColumn("shift", explode(sequence(-leeway, leeway)))
    segment = struct(
        "scope",
        "length",
        digits.alias("digits"),
        segment_index,
        segment_text.alias("piece"),
    )
    return shifted_df.select(*df.columns, segment.alias("segment"))
