"""Counts and ratios that describe a text, from built-in functions alone and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallylake.functions.binding import let
from tallylake.llm.corpus import WORD_PATTERN, sanitized_text, words

REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_COLUMNS = (
    "symbols_per_word",
    "repeat_word_share",
    "dup_line_share",
    "stutter_share",
    "upper_case_share",
    "non_letter_share",
    "distinct_word_share",
    "mean_word_length",
    "words_per_line",
)


def compute_text_statistics(documents: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns, and the ``COUNTS`` and ``FEATURES`` of each whole text. All are 0 without words.

    ``word_chars`` counts the code points in words and ``n_symbols`` those among ``#*$%&|<>``.
    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words in eight-word windows that occur more than once, first occurrences included.
    ``stutter_share`` is the share of words that equal the word before them.
    """
    text = col("text")
    tokens = col("words")
    lines = col("lines")
    split = documents.select(*carried, sanitized_text().alias("text")).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": _count_matching_chars(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    n_words = col("n_words")
    word_chars = col("word_chars")
    stutters = size(
        F.filter(tokens, lambda word, place: word == get(tokens, place - 1))
    )
    fractions = {
        "symbols_per_word": (col("n_symbols"), n_words),
        "repeat_word_share": (col("n_repeat_words"), n_words),
        "dup_line_share": (col("n_dup_lines"), size(lines)),
        "stutter_share": (stutters, n_words),
        "upper_case_share": (_count_matching_chars(text, r"\p{Lu}"), word_chars),
        "non_letter_share": (_count_matching_chars(text, r"[^\p{L}\s]"), word_chars),
        "distinct_word_share": (size(array_distinct(tokens)), n_words),
        "mean_word_length": (word_chars, n_words),
        "words_per_line": (n_words, size(lines)),
    }
    counted = split.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    ratios = (
        (part / greatest(whole, lit(1))).alias(name)
        for name, (part, whole) in fractions.items()
    )
    return counted.select(*carried, *COUNT_COLUMNS, *ratios)


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_repeated_words(tokens: Column) -> Column:
    """Distinct hashes prove that no window repeats, as in most texts. Only the others sort their windows."""

    def window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry["window"].isin(
                get(ordered, place - 1)["window"], get(ordered, place + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def words_covered(starts: Column) -> Column:
        steps = transform(starts, lambda start, place: start - get(starts, place - 1))
        return aggregate(
            steps, lit(0), lambda total, step: total + least(step, lit(REPEAT_WINDOW))
        )

    n_windows = size(tokens) - REPEAT_WINDOW + 1
    every_start = sequence(lit(0), n_windows - 1)
    hashes = transform(every_start, lambda start: xxhash64(*window(start)))
    spelt = transform(
        every_start,
        lambda start: struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(let(sort_array(spelt), starts_of_repeats), words_covered))
    )
