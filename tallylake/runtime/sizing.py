"""DataFrame size estimates and the partitioning and broadcast decisions based on them."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallylake.runtime.files import escape_glob

# Target compressed input size per sort task. The data is roughly 15 times larger in memory.
BYTES_PER_TASK_SETTING = "spark.tallylake.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 16 << 20

_MIN_TASK_BYTES = 256 << 10
_TASK_COUNT_THRESHOLD_BYTES = 16 << 20
_ROW_GROUP_BYTES = 128 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, derived from the underlying file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's leaf inputs. Unlike the optimizer's estimate, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_tiny(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too small to benefit from more than one task."""
    return estimate_size_bytes(rows) <= _MIN_TASK_BYTES


def tasks_filled(rows: DataFrame) -> int:
    """Return the task count for the input of ``rows`` at ``spark.tallylake.bytesPerTask``; 0 if its size is unknown."""
    spark = rows.sparkSession
    size = estimate_input_bytes(rows)
    if size >= spark._jconf.defaultSizeInBytes():
        return 0
    return math.ceil(
        size / int(spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK)))
    )


def estimate_sort_partitions(*dfs: DataFrame) -> int | None:
    """Return a sort partition count rounded up to a multiple of the core count; None if session defaults suffice."""
    num_tasks = sum(map(tasks_filled, dfs))
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return (
        None
        if num_tasks <= min(cores, get_shuffle_partitions(dfs[0]))
        else math.ceil(num_tasks / cores) * cores
    )


def repartition_for_join(
    rows: DataFrame, min_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition a join's right side by ``keys`` into at least ``min_partitions`` partitions, if given.

    Spark shuffles the left side to match. By default it sizes join tasks by compressed bytes,
    which underestimates highly compressible join keys.
    """
    return (
        rows
        if min_partitions is None
        else rows.repartition(max(min_partitions, get_shuffle_partitions(rows)), *keys)
    )


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition so grouping needs no shuffle. Return larger ones unchanged."""
    return rows.coalesce(1) if is_tiny(rows) else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, column: str) -> DataFrame:
    """Repartition an input that would leave half the cores idle, before expensive per-row work such as JSON parsing.

    Spark cannot split a Parquet row group. An input with enough row groups, which includes any large one,
    is returned without a shuffle. Rows are hash-partitioned by a high-cardinality ``column`` and their
    input partition ID, which avoids a sort and keeps duplicates from different tasks from causing skew.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(rows)
    num_tasks = min(cores, size // _MIN_TASK_BYTES)
    if (
        num_tasks < 2
        or size >= cores * _ROW_GROUP_BYTES
        or 2 * _count_nonempty_partitions(rows, size) > num_tasks
    ):
        return rows
    return rows.repartition(num_tasks, column, spark_partition_id())


def _count_nonempty_partitions(rows: DataFrame, size_bytes: int) -> int:
    """Estimate the number of non-empty scan partitions of ``rows``. For Parquet this reads only the footers."""
    files = rows.inputFiles()
    if size_bytes < _TASK_COUNT_THRESHOLD_BYTES or not all(
        file.endswith(".parquet") for file in files
    ):
        return len(files)
    paths = [escape_glob(unquote(file)) for file in files]
    scan_df = rows.sparkSession.read.parquet(*paths) if paths else rows
    return scan_df.select(spark_partition_id()).distinct().count()
