"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.runtime.files import ManagedFolder, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_INLINE_ROWS = 2000

# Without dictionary encoding, writes take about 60% of the time and file size is closer to in-memory size.
# Small row groups limit reader memory usage when rows contain whole documents.
_SCRATCH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallylake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a uniquely named scratch directory under the checkpoint directory."""
    return ManagedFolder(spark, f"{get_checkpoint_dir(spark).rstrip('/')}/tallylake")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitions and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. The files are deleted when the enclosing ``tidy`` block, if any, exits.

    Unlike a checkpoint, the result supports column pruning and has size statistics,
    so Spark can decide whether to broadcast it in a later join.
    """
    folder = new_scratch_folder(rows.sparkSession)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return _copy(rows, folder)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Materialize a small control DataFrame, such as one with a row per batch.

    Up to ``MAX_INLINE_ROWS`` rows are inlined in the query plan, so filtering and collecting them
    triggers no Spark job. Larger inputs fall back to ``materialize``.
    """
    head = rows.limit(MAX_INLINE_ROWS + 1).toArrow()
    return (
        rows.sparkSession.createDataFrame(head, rows.schema)
        if len(head) <= MAX_INLINE_ROWS
        else materialize(rows)
    )


@contextmanager
def tidy() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete data materialized within the block so that long-running applications don't leak scratch files.

    Yields a ``materialize`` bound to the outer context, for results that must outlive the block.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield partial(outer_context.run, materialize)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    folder = new_scratch_folder(rows.sparkSession)
    try:
        yield _copy(rows, folder)
    finally:
        folder.remove()


@contextmanager
def split_by(rows: DataFrame, column: str) -> Iterator[dict[str, DataFrame]]:
    """Like ``materialized``, but partition by ``column`` and yield a dict of one DataFrame per value, in sorted order.

    Intended for low-cardinality columns with simple values, such as dates.
    """
    folder = new_scratch_folder(rows.sparkSession)
    try:
        rows.write.options(**_SCRATCH_PARQUET_OPTIONS).partitionBy(column).parquet(
            folder.path, compression="zstd"
        )
        partition_dirs = folder.glob(f"{column}=*")
        yield {
            name.partition("=")[2]: _read_materialized(
                rows.drop(column), f"{folder.path}/{name}"
            )
            for name in partition_dirs
        }
    finally:
        folder.remove()


def _copy(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    rows.write.options(**_SCRATCH_PARQUET_OPTIONS).parquet(folder.path)
    return _read_materialized(rows, folder.path)


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
