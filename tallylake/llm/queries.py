"""Queries that run each operator with its standard settings on the corpus tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from tallylake.llm.corpus import read
from tallylake.llm.decontamination import find_leaks, flag_leaks
from tallylake.llm.jaccard.join import cluster_similar_documents
from tallylake.llm.language.identify import fit_language_model, identify_languages
from tallylake.llm.mixing import mix_sources
from tallylake.llm.pii.pseudonyms import pseudonymize, get_session_key
from tallylake.llm.quality.rules import fit_quality_rules, apply_quality_rules
from tallylake.llm.repeats.dedup import remove_duplicate_substrings
from tallylake.llm.scoring.cross_entropy import fit_models, score_documents
from tallylake.llm.scoring.target import select_high_quality_texts
from tallylake.llm.tokens.counts import count_tokens

CONTEXT_TOKENS = 1024


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII and credentials replaced, plus the count and spans of the replacements."""
    pseudonymized = pseudonymize(
        read(spark, data_dir, "documents"), get_session_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pii_spans").cast("bigint").alias("n_replaced"),
        "pii_spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% of documents are ``held_out`` from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    documents = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from ``labels``."""
    documents = read(spark, data_dir, "documents")
    return apply_quality_rules(
        documents, fit_quality_rules(documents, read(spark, data_dir, "labels"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document removal counts and a hash of the kept bytes."""
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(read(spark, data_dir, "documents"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles.

    ``component_id`` is the smallest id in the document's connected component. ``n_links`` counts its direct neighbours.
    """
    clusters = cluster_similar_documents(
        read(spark, data_dir, "documents"), n=4, threshold=0.85, count_links=True
    )
    component_id = col("first.doc_id").alias("component_id")
    return clusters.select(
        "document.doc_id", "n_shingles", component_id, "class_size", "n_links"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same token count with smoothed source weights, returning one row per document draw."""
    return mix_sources(read(spark, data_dir, "documents")).documents


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a ``benchmark`` item, either verbatim or with different parameters."""
    documents = read(spark, data_dir, "documents")
    return flag_leaks(
        documents, find_leaks(documents, read(spark, data_dir, "benchmark"))
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between a model of good, non-toxic texts and a corpus model."""
    documents = read(spark, data_dir, "documents")
    target = select_high_quality_texts(documents, read(spark, data_dir, "labels"))
    return score_documents(documents, fit_models(target, documents))
