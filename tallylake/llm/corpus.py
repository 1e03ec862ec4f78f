"""Shared helpers for corpus operators: table reads, text and word columns, document keys and intermediate tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tallylake.runtime.files import escape_glob
from tallylake.runtime.scratch import materialize
from tallylake.runtime.sizing import estimate_input_bytes, get_shuffle_partitions
from tallylake.sources.datasets import get_dataset_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Full document texts create large off-heap buffers: Arrow batches, and one per thread in a vectored Parquet read.
LOW_MEMORY_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "parquet.hadoop.vectored.io.enabled": "false",
}

_MIN_FILE_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` dataset from ``base_dir``."""
    return spark.read.parquet(escape_glob(get_dataset_path(base_dir, name)))


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null join key that rows share only if they have the same ``doc_id`` and text."""
    # A nullable hash keeps the key's type the same after a write and read. A cast in a join would add a shuffle.
    return struct(
        col("doc_id"),
        when(col("text").isNotNull(), xxhash64("text")).alias("text_hash"),
    )


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small result to avoid writing a tiny file for every shuffle partition.

    The upstream step runs unchanged. Its output must not depend on the order in which a task receives its input.
    """
    n_partitions = get_shuffle_partitions(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_overpartitioned = (
        n_partitions > 10 * n_cores
        and estimate_input_bytes(df) < n_partitions * _MIN_FILE_BYTES
    )
    return df.repartition(n_cores) if is_overpartitioned else df


def rebalance_and_materialize(df: DataFrame) -> DataFrame:
    """Apply ``rebalance_partitions`` to avoid small files, then materialize the result."""
    return materialize(rebalance_partitions(df))


def configure(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Apply ``settings`` to the session and return their previous values. ``None`` means unset."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    return previous_settings


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``LOW_MEMORY_CONFIG`` and eager shuffle cleanup, for jobs that materialize each step.

    A step's shuffle files are deleted when it finishes instead of at a later garbage collection.
    """
    previous_settings = configure(spark, LOW_MEMORY_CONFIG | _SHUFFLE_CLEANUP_CONFIG)
    try:
        yield
    finally:
        configure(spark, previous_settings)
