"""Small corpora, all made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "sk ol vik en bj rn heim ø st ad".split(),
    "south": "la mi to ra cio ne ll à pe zz".split(),
    "east": "ра ви ко ст но ль ми да".split(),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "document row data start end size n_tokens score key fold epoch draw origin kept pii_spans a.b".split()


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and blank texts, duplicates, one ID with two texts, and a very long text."""
    duplicate_row = (-4, generate_text(901, 60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        duplicate_row,
        duplicate_row,
        (-5, generate_text(902, 50)),
        (-5, generate_text(903, 50)),
        (None, generate_text(904, 40)),
        (None, None),
        (-6, generate_text(905, 30_000)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, padded_rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
