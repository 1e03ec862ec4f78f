"""A Parquet table with atomic commits.

Plain Parquet has no merge, and overwriting a folder deletes the old rows before the new ones are
durable. Each change is therefore written to a new folder, and a small commit file then lists the
folders that make up the table, or the remaining files of a partially replaced folder::

    <table>/data/<write>/[period=<date>/]part-*.parquet
    <table>/commits/<version>.json

A job that fails before committing leaves the table unchanged. Files are never deleted, so a
DataFrame keeps reading the snapshot it was created from. Each table supports one writer at a time.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct
from pyspark.sql.types import StructField, StructType

from tallylake.operators import bloom, merge
from tallylake.operators.skew import lookup_join
from tallylake.runtime.files import Folder, escape_glob
from tallylake.runtime.scratch import materialized
from tallylake.runtime.sizing import (
    estimate_size_bytes,
    estimate_sort_partitions,
    tasks_filled,
)

CommitMetadata = Mapping[str, Any]

CURRENT_UTC_TIME = "convert_timezone('UTC', localtimestamp())"

# Maximum rows per file in a keyed table, which bounds how much an update to one key rewrites.
ROWS_PER_FILE_SETTING = "spark.tallylake.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 500_000

# Spark cannot split a row group, so small row groups let several tasks read a file without a shuffle.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

_RELATIVE_FILE_PATH_SQL = (
    "'data/' || substring_index(_metadata.file_path, '/data/', -1)"
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, constraints and storage layout.

    Attributes:
        layer: The table's namespace, or None for the lake's default layer.
        name: The table name within the layer.
        schema: The schema as a Spark DDL string.
        required: Non-nullable columns. A null in any of them fails the write.
        defaults: Default SQL expressions for columns missing from the input DataFrame.
        period: A SQL expression for the partition date.
        key: The lookup column. Files are sorted by it, so a lookup can skip most of them.
    """

    layer: str | None
    name: str
    schema: str
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    period: str | None = None
    key: str | None = None


@dataclass(frozen=True)
class Commit:
    """A table version. ``notes`` holds progress metadata that must be committed atomically with the data."""

    version: int = 0
    schema: str | None = None
    period: str | None = None
    folders: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)
    key: str | None = None


def read_commit(folder: Folder, version: int | None = None) -> Commit:
    """Read the commit for ``version``, or the latest. Version 0 represents a table that does not exist yet."""
    if version is None:
        # Versions are contiguous, so binary search finds the latest without listing every commit.
        upper = 1
        while folder.has(_get_commit_path(upper)):
            upper *= 2
        version = bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda v: not folder.has(_get_commit_path(v)),
        )
    return (
        Commit(**json.loads(folder.read_text(_get_commit_path(version))))
        if version
        else Commit()
    )


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


FIRST_COMMIT = _get_commit_path(1)


class Table:
    """Reads and writes the table defined by ``spec`` at ``path``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(spec.schema)
        self._waiting: list[Commit] | None = None

    def head(self) -> Commit:
        """Return the latest commit."""
        return read_commit(self.folder)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.folder.has(FIRST_COMMIT)

    def read(self, version: int | None = None, without: int = 0) -> DataFrame:
        """Read the given or latest version, excluding files it shares with version ``without``.

        ``read(new, without=old)`` returns the rows written between the two versions, and
        ``read(old, without=new)`` returns the rows they replaced. A nonexistent table reads as empty.
        """
        included, excluded = (
            set(read_commit(self.folder, v).folders) for v in (version, without)
        )
        included, excluded = included - excluded, excluded - included
        to_expand = {
            _parent(path) for path in included | excluded if _is_managed_file(path)
        }
        return self._scan(
            sorted(
                self._as_files(included, to_expand)
                - self._as_files(excluded, to_expand)
            )
        )

    def paths(self) -> list[str]:
        """Return the absolute URIs of the folders and files in the current version."""
        root = self.folder.uri()
        return [
            f"{root}/{path}" if _is_managed(path) else path
            for path in self.head().folders
        ]

    def stream_versions(self) -> DataFrame:
        """Return a streaming DataFrame with one ``version`` row per commit."""
        return self.spark.readStream.schema("version int").json(
            f"{escape_glob(self.folder.path)}/commits/*.json", multiLine=True
        )

    def read_appended(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows appended by ``versions``, skipping commits that replaced folders, such as compactions."""
        appended_paths = set()
        for version in versions:
            before, after = (
                set(read_commit(self.folder, v).folders) for v in (version - 1, version)
            )
            if before <= after:
                appended_paths |= after - before
        return self._scan(sorted(appended_paths))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(Commit(), [])

    def attach(self, path: str) -> None:
        """Initialize the table from an external Parquet dataset, which is not copied and never modified."""
        self._commit(Commit(), [Folder(self.spark, path).uri()])

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        head = self.head()
        self._commit(head, [*head.folders, *self._write(df, sized_by=[df])], metadata)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite all rows and commit metadata. ``df`` may be derived from the table itself."""
        self._commit(
            Commit(self.head().version),
            self._write(df, keep_empty=True, sized_by=[df]),
            metadata,
        )

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Rewrite the files containing any of ``keys`` by applying ``transform`` to their rows.

        ``keys`` holds distinct values of one table column, matched with null-safe equality. Other files are unchanged.
        ``transform`` must preserve rows with other keys: in a large table, most of them bypass it and are copied as is.
        """
        head = self.head()
        if not (
            self.spec.period
            and keys.columns == [self.spec.key]
            and tasks_filled(self._scan(head.folders)) > 1
        ):
            paths = (
                _find_matching_files(self._locate(keys, head.folders), head.folders)
                if head.folders
                else set()
            )
            existing_df = self._scan(sorted(paths))
            self._swap(
                head,
                paths,
                self._write(transform(existing_df), sized_by=[existing_df, keys]),
                metadata,
            )
            return
        with materialized(self._locate(keys, head.folders)) as matches:
            paths = _find_matching_files(matches, head.folders)
            self._swap(
                head,
                paths,
                self._write_changed(paths, keys, matches.drop("_file"), transform),
                metadata,
            )

    def upsert(
        self, updates: DataFrame, key: str, metadata: CommitMetadata | None = None
    ) -> None:
        """Replace rows that match ``updates`` on ``key`` and insert the unmatched updates. Null keys never match.

        ``updates`` must have one row per key. It is evaluated several times, so it should be cheap or materialized.
        """
        keys = updates.select(key).filter(col(key).isNotNull())
        self.rewrite(
            keys,
            lambda df: merge.upsert(df, updates.select(*df.columns), key),
            metadata,
        )

    @contextmanager
    def committing_last(self) -> Iterator[None]:
        """Defer the commit of a single write made inside the block until the whole block succeeds."""
        self._waiting = pending_commits = []
        try:
            yield
        finally:
            self._waiting = None
        for commit in pending_commits:
            self._publish(commit)

    def follow(
        self, upstream: "Table", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform and append the rows added to the append-only ``upstream`` table since the last call."""
        last_processed = self.head().notes.get("upstream_version", 0)
        latest = upstream.head().version
        if latest > last_processed:
            new_df = (
                upstream.read_appended(range(last_processed + 1, latest + 1))
                if last_processed
                else upstream.read(latest)
            )
            self.append(transform(new_df), {"upstream_version": latest})

    def compact(self, threshold_bytes: int = 64 << 20) -> None:
        """Compact the small folders produced by frequent loads, preserving rows and commit metadata."""
        head = self.head()
        small_paths = {
            path
            for path in head.folders
            if estimate_size_bytes(self._scan([path])) < threshold_bytes
        }
        if len(small_paths) > 1:
            self._swap(
                head,
                small_paths,
                self._write(self._scan(sorted(small_paths)).hint("rebalance")),
            )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List paths unreferenced by the last ``keep_versions`` versions: replaced data and aborted writes.

        Deletion is left to the operator. An in-progress write is indistinguishable from an aborted one.
        """
        latest = self.head().version
        retained = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced = {
            path
            for version in {*retained, latest}
            for path in read_commit(self.folder, version).folders
        }
        ancestors = {
            "data",
            *(
                parent
                for path in referenced
                if _is_managed(path)
                for parent in _parents(path)
            ),
        }
        children = (
            path
            for folder in sorted(ancestors)
            for path in self.folder.glob(f"{folder}/[^_.]*")
        )
        return [
            f"{self.folder.path}/{path}"
            for path in children
            if path not in referenced and path not in ancestors
        ]

    def _swap(
        self,
        head: Commit,
        removed: set[str],
        added: list[str],
        metadata: CommitMetadata | None = None,
    ) -> None:
        retained = (
            self._as_files(
                head.folders,
                {_parent(path) for path in removed if _is_managed_file(path)},
            )
            - removed
        )
        self._commit(head, [*retained, *added], metadata)

    def _as_files(self, paths: Iterable[str], to_expand: set[str]) -> set[str]:
        """Return ``paths`` with each folder in ``to_expand`` replaced by its data files."""
        return {
            x
            for path in paths
            for x in (
                self.folder.glob(f"{path}/part-*") if path in to_expand else [path]
            )
        }

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return (
                self.spark.range(1)
                .selectExpr(
                    *(_build_cast_sql("NULL", column) for column in self.schema)
                )
                .limit(0)
            )
        full_paths = (
            escape_glob(f"{self.folder.path}/{path}" if _is_managed(path) else path)
            for path in paths
        )
        return (
            self.spark.read.schema(self.spec.schema)
            .option("recursiveFileLookup", True)
            .parquet(*full_paths)
        )

    def _scan_in_small_tasks(self, paths: Sequence[str]) -> DataFrame:
        """Scan in partitions small enough to sort. Spark splits a scan by core count, so large inputs need several scans."""
        num_scans = math.ceil(
            tasks_filled(self._scan(paths)) / self.spark.sparkContext.defaultParallelism
        )
        return merge.union_by_name(
            map(self._scan, batched(paths, math.ceil(len(paths) / num_scans)))
        )

    def _locate(self, keys: DataFrame, paths: Sequence[str]) -> DataFrame:
        """Return the key and ``_file`` path of every existing row that matches ``keys``."""
        file_keys = self._scan(paths).select(
            *keys.columns, F.expr(_RELATIVE_FILE_PATH_SQL).alias("_file")
        )
        if (in_list_filter := merge.build_in_list_filter(keys)) is not None:
            return file_keys.filter(in_list_filter)
        join_key = struct(*keys.columns).alias("key")
        matches = lookup_join(
            file_keys.select(join_key, "_file"),
            keys.select(join_key),
            "key",
            "left_semi",
            estimate_sort_partitions(file_keys, keys),
        )
        return matches.select("key.*", "_file")

    def _write_changed(
        self,
        paths: set[str],
        keys: DataFrame,
        matched_keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Rewrite ``paths``. For large inputs, only rows that may match ``matched_keys`` go through ``transform``."""
        existing_df = self._scan(sorted(paths))
        if tasks_filled(existing_df) <= 1:
            return self._write(transform(existing_df), sized_by=[existing_df, keys])
        candidate_df, unmatched_df = bloom.split_by_bloom_filter(
            self._scan_in_small_tasks(sorted(paths)), matched_keys
        )
        if all(map(_is_managed, paths)):
            return self._write(
                transform(candidate_df), filed=unmatched_df, sized_by=[keys]
            )
        return self._write(
            self._conform(transform(candidate_df)).unionByName(unmatched_df),
            sized_by=[existing_df, keys],
        )

    def _write(
        self,
        df: DataFrame,
        keep_empty: bool = False,
        filed: DataFrame | None = None,
        sized_by: Sequence[DataFrame] = (),
    ) -> list[str]:
        """Write ``df`` to a new data folder and return the paths to commit.

        ``filed`` holds additional rows that come from this table's partitions and so need no shuffle.
        The combined input size of ``sized_by`` approximates the size of ``df``.
        """
        path = f"data/{uuid.uuid4().hex}"
        df = self._conform(df)
        observation = Observation()
        partition_cols = ["period"] if self.spec.period else []
        if partition_cols:
            df = self._by_period(df, sized_by)
        if filed is not None:
            df = df.unionByName(filed.withColumn("period", F.expr(self.spec.period)))
        options = dict(_PARQUET_OPTIONS)
        if self.spec.key:
            df = df.sortWithinPartitions(*partition_cols, self.spec.key)
            options["maxRecordsPerFile"] = self.spark.conf.get(
                ROWS_PER_FILE_SETTING, str(DEFAULT_ROWS_PER_FILE)
            )
        if not partition_cols:
            df = df.observe(observation, count("*").alias("rows"))
        df.write.options(**options).partitionBy(*partition_cols).parquet(
            f"{self.folder.path}/{path}"
        )
        if partition_cols:
            return self.folder.glob(f"{path}/period=*")
        return [path] if keep_empty or observation.get["rows"] else []

    def _by_period(self, df: DataFrame, sized_by: Sequence[DataFrame]) -> DataFrame:
        """Add the ``period`` partition column and repartition ``df`` for sorting and writing."""
        df = df.withColumn("period", F.expr(self.spec.period))
        if not (
            self.spec.key
            and sized_by
            and (num_partitions := estimate_sort_partitions(*sized_by))
        ):
            # Rebalancing coalesces small partitions into few files and splits a skewed one across many tasks.
            return df.hint("rebalance", "period")
        # Range partitioning stays balanced under period skew. Salting with the input partition ID splits hot keys.
        salted_df = df.withColumn("_origin", spark_partition_id())
        return salted_df.repartitionByRange(
            num_partitions, "period", self.spec.key, "_origin"
        ).drop("_origin")

    def _conform(self, df: DataFrame) -> DataFrame:
        exprs = {**self.spec.defaults, **{name: f"`{name}`" for name in df.columns}}
        if missing := set(self.schema.names) - set(exprs):
            raise ValueError(
                f"Rows for {self.spec.name} lack the columns {sorted(missing)}"
            )
        for name in self.spec.required:
            exprs[name] = (
                f"coalesce({exprs[name]}, raise_error('{self.spec.name}.{name} must not be null'))"
            )
        return df.selectExpr(
            *(_build_cast_sql(exprs[column.name], column) for column in self.schema)
        )

    def _commit(
        self, head: Commit, paths: list[str], metadata: CommitMetadata | None = None
    ) -> None:
        metadata = {**head.notes, **(metadata or {})}
        commit = Commit(
            head.version + 1,
            self.spec.schema,
            self.spec.period,
            sorted(paths),
            metadata,
            self.spec.key,
        )
        if (commit.schema, commit.folders, commit.notes) != (
            head.schema,
            head.folders,
            head.notes,
        ):
            self._publish(commit)

    def _publish(self, commit: Commit) -> None:
        if self._waiting is None:
            self.folder.publish_text(
                _get_commit_path(commit.version), json.dumps(asdict(commit), indent=1)
            )
        else:
            self._waiting.append(commit)


def _build_cast_sql(expr: str, column: StructField) -> str:
    return f"CAST({expr} AS {column.dataType.simpleString()}) AS `{column.name}`"


def _find_matching_files(matches: DataFrame, paths: Sequence[str]) -> set[str]:
    """Return the files under ``paths`` that contain ``matches``. An external dataset counts as one file."""
    matched_files = {row[0] for row in matches.select("_file").distinct().collect()}
    committed_paths = set(paths)
    managed = {
        path for path in matched_files if {path, _parent(path)} & committed_paths
    }
    return (
        managed
        if managed == matched_files
        else managed | {path for path in paths if not _is_managed(path)}
    )


def _is_managed(folder: str) -> bool:
    """Return whether the table wrote this folder. External datasets are listed by absolute URI instead."""
    return folder.startswith("data/")


def _is_managed_file(path: str) -> bool:
    return _is_managed(path) and path.endswith(".parquet")


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _parents(path: str) -> list[str]:
    return [path[:end] for end, char in enumerate(path) if char == "/"]
