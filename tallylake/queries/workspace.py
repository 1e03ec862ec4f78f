"""Lake setup for queries that write tables."""

from pyspark.sql import SparkSession

from tallylake.jobs.setup import attach
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec


def open_lake(
    spark: SparkSession, data_dir: str, lake: Lake | None, *seed_tables: TableSpec
) -> Lake:
    """Return ``lake`` or a new scratch lake, initializing missing ``seed_tables`` from the datasets in ``data_dir``."""
    lake = lake or Lake.scratch(spark)
    for spec in seed_tables:
        attach(lake, data_dir, spec)
    return lake
