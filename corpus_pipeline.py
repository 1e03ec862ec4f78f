"""Build a training mix from raw documents: language ID, deduplication, decontamination, PII masking, source mixing.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next one's ``docs``.
All stages except the last preserve their input columns, including any extra ones.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from tallylake.llm.corpus import LOW_MEMORY_CONFIG, configure, read
from tallylake.llm.decontamination import drop_leaks, find_leaks
from tallylake.llm.jaccard.join import deduplicate_by_cluster, cluster_similar_documents
from tallylake.llm.language.identify import fit_language_model, predict_language
from tallylake.llm.mixing import mix_sources
from tallylake.llm.pii.pseudonyms import pseudonymize, get_session_key
from tallylake.runtime.scratch import tidy
from tallylake.runtime.session import build_session

# Clarity score threshold for long texts (see ``predict_language``). It is lowered by 1/sqrt(n) for a text of
# n bytes, because shorter texts score lower.
MIN_CLARITY = 0.6

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_low_memory_config(stage: Stage) -> Stage:
    """Apply the low-memory config before a stage. It is not restored, because the result is evaluated lazily."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        configure(spark, LOW_MEMORY_CONFIG)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_low_memory_config
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the ``lang`` labels and drop texts that are null, have no letters or are in an unknown language.

    A text may mix known languages, and its own ``lang`` may be null.
    If no row is labeled, no language is known and the result is empty.
    """
    clarity = predict_language(fit_language_model(docs))["clarity"]
    return docs.filter(
        clarity > greatest(MIN_CLARITY - F.pow(octet_length("text"), -0.5), lit(0))
    )


@_with_low_memory_config
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the lowest-id row per cluster."""
    return deduplicate_by_cluster(docs, cluster_similar_documents(docs))


@_with_low_memory_config
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_leaks(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")))


@_with_low_memory_config
def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in every text and recompute ``n_chars`` for changed rows. No rows are dropped."""
    n_chars = when(size("pii_spans") > 0, length("text")).otherwise(col("row.n_chars"))
    pseudonymized_df = pseudonymize(
        docs.select(struct("*").alias("row"), "text"), get_session_key(spark)
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


@_with_low_memory_config
def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the input's token count with smoothed source weights; see ``mix_sources`` for the added columns."""
    return mix_sources(docs).documents


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Their results go to ``spark.checkpoint.dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with tidy() as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training mix from a folder of tables and write it ordered by mix position."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.cores)
    with tidy():
        run(spark, args.tables).orderBy("mix_position").write.parquet(args.output)


if __name__ == "__main__":
    main()
