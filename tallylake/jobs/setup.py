"""Initialize a lake from the pipeline's existing tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallylake.jobs.control import AUDIT, WATERMARKS
from tallylake.operators.merge import union_by_name
from tallylake.runtime.threads import run_concurrently
from tallylake.sources import datasets
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec
from tallylake.tickets import TICKETS

# Tables that cannot be rebuilt from others, each paired with its last-modified timestamp column.
STATE_TABLES = (
    (TICKETS.bronze, "loaded_at"),
    (TICKETS.silver, "loaded_at"),
    (AUDIT, "updated_at"),
    (WATERMARKS, "updated_at"),
)


def initialize_lake(lake: Lake, data_dir: str) -> None:
    """Create the layers and copy in the state tables. Existing layers and tables are left unchanged."""
    lake.create_layers()
    run_concurrently(
        lake.spark,
        *(partial(copy_in, lake, data_dir, spec) for spec, _ in STATE_TABLES)
    )


def copy_in(lake: Lake, data_dir: str, spec: TableSpec) -> None:
    """If the table does not exist, create it as a validated copy of the dataset with the same name."""
    table = lake.table(spec)
    if not table.exists():
        table.replace(datasets.read(lake.spark, data_dir, spec.name))


def attach(lake: Lake, data_dir: str, spec: TableSpec) -> None:
    """If the table does not exist, create it by referencing the dataset with the same name in place."""
    table = lake.table(spec)
    if not table.exists():
        table.attach(datasets.get_dataset_path(data_dir, spec.name))


def summarize_state_tables(lake: Lake) -> DataFrame:
    """Return the row count and latest write timestamp of each state table, read by layer and name."""
    return union_by_name(
        lake.read(spec.layer, spec.name).agg(
            lit(spec.layer).alias("layer"),
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            F.max(timestamp_column).alias("newest_at"),
        )
        for spec, timestamp_column in STATE_TABLES
    )
