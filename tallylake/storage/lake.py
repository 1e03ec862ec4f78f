"""Access data lake tables by layer and name under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.runtime.files import Folder
from tallylake.runtime.scratch import new_scratch_folder
from tallylake.storage.table import FIRST_COMMIT, Table, TableSpec, read_commit

# Staged files, raw records, typed rows, reports, and ingestion control tables, respectively.
LAYERS = ("raw", "bronze", "silver", "gold", "orch")


class MissingTable(LookupError):
    """Raised when the requested table has not been written."""


class Lake:
    """A data lake with tables at ``<root>/<layer>/<name>``, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str, default_layer: str = "raw"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.default_layer = default_layer

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark).path)

    def create_layers(self) -> None:
        """Create any missing standard layer directories."""
        for layer in LAYERS:
            Folder(self.spark, f"{self.root}/{layer}").create()

    def path(self, layer: str | None, name: str) -> str:
        """Return the path of ``name``. ``layer`` is trimmed and falls back to the default layer if blank or None."""
        return f"{self.root}/{(layer or '').strip() or self.default_layer}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""
        return Table(self.spark, self.path(spec.layer, spec.name), spec)

    def open(self, layer: str | None, name: str) -> Table:
        """Open an existing table by name. Raises ``MissingTable`` if it does not exist."""
        path = self.path(layer, name)
        commit = read_commit(Folder(self.spark, path))
        if commit.schema is None:
            raise MissingTable(f"There is no table at {path}")
        return self.table(
            TableSpec(layer, name, commit.schema, period=commit.period, key=commit.key)
        )

    def read(self, layer: str | None, name: str) -> DataFrame:
        """Read the current snapshot of an existing table."""
        return self.open(layer, name).read()

    def tables(self) -> list[Table]:
        """List all existing tables."""
        return [
            self.open(*path.split("/")[:2])
            for path in Folder(self.spark, self.root).glob(f"*/*/{FIRST_COMMIT}")
        ]

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view ``<layer>_<name>`` for SQL queries."""
        for table in self.tables():
            table.read().createOrReplaceTempView(
                f"`{table.spec.layer}_{table.spec.name}`"
            )
