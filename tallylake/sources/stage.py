"""Staging area that stores batches as uncompressed ``{"data": [...]}`` documents on a shared file system."""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    pmod,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    when,
    xxhash64,
)

from tallylake.functions.text import BATCH_MARKER, batch_folder, batch_id_of
from tallylake.functions.times import utc_now, to_utc_ntz
from tallylake.runtime.files import Folder, ManagedFolder, escape_glob

DOCUMENT_BYTES = 8 << 20

_RECORDS_PER_SECTION = 20_000
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_WRITTEN_FILE = re.compile(
    r"(?P<batch>[^/]+)/part-(?P<task>\d+)-.*c(?P<number>\d+)\.txt"
)


class Stage:
    """Batches in persistent directories ``<root>/batch_id=<id>/``, uploaded by this library or by another tool.

    Uploads are written to a temporary sibling directory, then each batch directory is moved into place, so
    readers never see a partial batch. Replaced directories are archived under ``<root>_replaced/``.
    """

    def __init__(
        self, spark: SparkSession, root: str, document_bytes: int = DOCUMENT_BYTES
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.document_bytes = document_bytes

    def address(self, batch_id: Column) -> Column:
        """Return the full URI of a batch directory."""
        return concat(lit(f"{self.folder.uri()}/"), batch_folder(batch_id))

    def upload(self, records_df: DataFrame) -> list[str]:
        """Write any number of batches in one job, replacing their existing files, and return the batch IDs.

        ``records_df`` has ``batch_id``, the JSON string ``record``, and two ordering columns: a ``section``
        small enough for one task, and a ``position`` within it. Files are numbered in that order. When a
        batch is re-uploaded, unchanged files keep their names, and changed files get a checksum suffix so
        that streaming readers treat them as new.
        """
        temp_dir = ManagedFolder(self.spark, f"{self.folder.path}_drafts")
        try:
            writer = _pack_documents(records_df, self.document_bytes).write.option(
                "maxRecordsPerFile", 1
            )
            writer.partitionBy("batch_id").text(temp_dir.path, compression="none")
            files_by_batch = _list_written_files(temp_dir)
            self._move_in(temp_dir, files_by_batch)
        finally:
            temp_dir.remove()
        return [name.removeprefix(BATCH_MARKER) for name in files_by_batch]

    def files(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Return one row per file in the given batches, or in the whole stage. No other directory is listed or read.

        Columns: relative_path, batch_id, path, size_bytes, last_modified, file_text, and ``arrival``, a key
        that groups a batch's files so they load together. Files are opened only if ``file_text`` is used.
        """
        folders = self._existing(batch_ids)
        reader = (
            self.spark.read.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        files_df = self._described(
            reader.load([escape_glob(f"{self.folder.path}/{name}") for name in folders])
        )
        return files_df.unionByName(self._empty_files(folders))

    def empty_files(self) -> DataFrame:
        """Return the ``files`` rows for zero-byte files, which Spark's file source skips. ``last_modified`` is null."""
        return self._empty_files(self._existing(None))

    def stream(self) -> DataFrame:
        """Return ``files`` as a stream that emits each new path once. An empty file only triggers a micro-batch."""
        self.folder.create()
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        # The default maxFileAge skips files a week older than the newest one, which could exclude restored files.
        # Files can be missing if their batch was replaced by a smaller one while the stream was stopped.
        return self._described(
            reader.options(maxFileAge="36500d", ignoreMissingFiles=True).load(
                self.folder.path
            )
        )

    def replaced_folders(self) -> list[str]:
        """Return the archive paths of replaced uploads, for manual cleanup."""
        archive_dir = Folder(self.spark, f"{self.folder.path}_replaced")
        return [f"{archive_dir.path}/{name}" for name in archive_dir.glob("*")]

    def _move_in(self, temp_dir: Folder, files_by_batch: dict[str, list[str]]) -> None:
        archive_dir = Folder(
            self.spark,
            f"{self.folder.path}_replaced/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
        )
        self.folder.create()
        existing = {batch for batch in files_by_batch if self.folder.has(batch)}
        digests = self._digests(temp_dir, existing)
        old_names = {
            (_get_numbered_stem(name), digest): name
            for name, digest in self._digests(self.folder, existing).items()
        }
        for batch, files in files_by_batch.items():
            for index, file in enumerate(files):
                stem, digest = f"{batch}/{index:08}", digests.get(file)
                name = (
                    old_names.get((stem, digest), f"{stem}-{digest}.json")
                    if digest
                    else f"{stem}.json"
                )
                temp_dir.move(file, f"{temp_dir.path}/{name}")
            if batch in existing:
                archive_dir.create()
                self.folder.move(batch, f"{archive_dir.path}/{batch}")
            temp_dir.move(batch, f"{self.folder.path}/{batch}")

    def _digests(self, folder: Folder, batches: set[str]) -> dict[str, str]:
        if not batches:
            return {}
        files_df = Stage(self.spark, folder.path).files(
            [batch.removeprefix(BATCH_MARKER) for batch in batches]
        )
        return dict(files_df.select("relative_path", md5("file_text")).collect())

    def _existing(self, batch_ids: Sequence[str] | None) -> list[str]:
        folders = (
            [""]
            if batch_ids is None
            else [f"{BATCH_MARKER}{batch_id}/" for batch_id in sorted(set(batch_ids))]
        )
        return [name for name in folders if self.folder.has(name or ".")]

    def _empty_files(self, folders: list[str]) -> DataFrame:
        root = self.folder.uri()
        paths = [
            f"{root}/{name}"
            for name, size in self.folder.file_sizes(*folders).items()
            if not size
        ]
        paths_df = self.spark.range(1).select(
            explode(lit(paths).cast("array<string>")).alias("path")
        )
        empty_file_exprs = (
            "timestamp(NULL) AS modificationTime",
            "0L AS length",
            "X'' AS content",
        )
        return self._described(
            paths_df.limit(len(paths)).selectExpr("path", *empty_file_exprs)
        )

    def _described(self, files_df: DataFrame) -> DataFrame:
        relative_path = substr("path", lit(len(self.folder.uri()) + 2))
        return files_df.select(
            relative_path.alias("relative_path"),
            batch_id_of(relative_path).alias("batch_id"),
            "path",
            col("length").alias("size_bytes"),
            to_utc_ntz("modificationTime").alias("last_modified"),
            col("content").cast("string").alias("file_text"),
            batch_id_of(relative_path).alias("arrival"),
        )


def assign_unordered_positions(records_df: DataFrame) -> DataFrame:
    """Add hash-based ``position`` and ``section`` columns to records whose order does not matter.

    Each row must include its batch's ``record_count``. The number of sections scales with that count,
    so a small batch produces one file and a large batch produces many.
    """
    # The input partition ID distinguishes duplicate records and is stable across task retries.
    position = xxhash64("record", spark_partition_id())
    num_sections = ceil(col("record_count") / _RECORDS_PER_SECTION)
    return records_df.withColumn("position", position).withColumn(
        "section", pmod("position", num_sections)
    )


def _list_written_files(temp_dir: Folder) -> dict[str, list[str]]:
    """Map each batch directory to its files, in the order Spark wrote them."""
    files_by_batch = defaultdict(list)
    matches = map(_WRITTEN_FILE.fullmatch, temp_dir.glob(f"{BATCH_MARKER}*/part-*"))
    for match in sorted(
        matches, key=lambda match: (int(match["task"]), int(match["number"]))
    ):
        files_by_batch[match["batch"]].append(match[0])
    return files_by_batch


def _get_numbered_stem(name: str) -> str:
    return re.sub(r"(-[0-9a-f]{32})?\.json$", "", name)


def _pack_documents(records_df: DataFrame, document_bytes: int) -> DataFrame:
    """Pack each section's records into JSON documents of at most ``document_bytes`` plus one record."""
    window = (
        Window.partitionBy("batch_id", "section")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = records_df.select(
        "batch_id", "section", "position", "record"
    ).repartitionByRange("batch_id", "section")
    offsets_df = partitioned_df.withColumn(
        "end", F.sum(octet_length("record") + 1).over(window)
    )
    chunks_df = offsets_df.groupBy(
        "batch_id", "section", expr(f"`end` div {document_bytes}").alias("chunk")
    ).agg(
        array_join(
            sort_array(collect_list(struct("end", "record")))["record"], ","
        ).alias("data")
    )
    invalid_id_error = raise_error(
        format_string("Batch id '%s' cannot be used as a folder name", "batch_id")
    )
    document = when(
        col("batch_id").rlike(r"^[\w.-]+\z"),
        concat(lit('{"data":['), "data", lit("]}")),
    )
    sorted_df = chunks_df.sortWithinPartitions("batch_id", "section", "chunk")
    return sorted_df.select(
        "batch_id", document.otherwise(invalid_id_error).alias("value")
    )
