"""Validate staged JSON documents, explode their records and select the new records to load into Bronze.

``files`` is always a DataFrame with one row per file and at least ``relative_path`` and ``file_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)

from tallylake.functions.binding import with_columns_no_pushdown
from tallylake.functions.json_text import (
    extract_raw_elements,
    is_json,
    member_as_text,
    members_as_text,
    parse_object,
)
from tallylake.functions.text import (
    batch_id_of,
    extract_file_name,
    strip_digest_suffix,
    stage_path,
)
from tallylake.operators.merge import prefilter_by_keys, union_by_name
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialize
from tallylake.runtime.sizing import spread, coalesce_if_tiny

VERDICT_OK = "ok"


def list_files(files: DataFrame) -> DataFrame:
    """Return each file's batch ID, name, full stage path, size in bytes and upload time."""
    path = col("relative_path")
    return files.select(
        path,
        batch_id_of(path).alias("batch_id"),
        extract_file_name(path).alias("file_name"),
        stage_path(path).alias("stage_path"),
        octet_length("file_text").cast("bigint").alias("size_bytes"),
        "last_modified",
    )


def get_file_notifications(changes: DataFrame) -> DataFrame:
    """Return ``relative_path`` and ``changed_at`` for each file insert in the stage's change feed."""
    return changes.filter(col("file_action") == "INSERT").select(
        "relative_path", "changed_at"
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Add each file's ``batch_id``, validation ``verdict`` and, if valid, the ``elements`` of its data array."""
    text = col("file_text")
    elements = parse_object(text, {"data": "array<string>"})["data"]
    parsed = with_columns_no_pushdown(spread(files, "relative_path"), elements=elements)
    validation_status = (
        when(col("elements").isNotNull(), VERDICT_OK)
        .when(text == "", "zero_bytes")
        .when(is_json(text), "no_data_array")
        .otherwise("not_json")
    )
    return parsed.withColumns(
        {"batch_id": batch_id_of(col("relative_path")), "verdict": validation_status}
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, with ``record_count`` for valid files and ``file_text`` for invalid ones."""
    record_count = array_size("elements").cast("bigint").alias("record_count")
    return parse_documents(files).select(
        "relative_path", "batch_id", "verdict", record_count, _text_if_invalid()
    )


def flatten(files: DataFrame, record_column: str = "record") -> DataFrame:
    """Explode valid files into one row per record: source_file, record_no, batch_id and the record's JSON text."""
    return parse_documents(files).select(
        col("relative_path").alias("source_file"),
        posexplode(_record_texts()).alias("record_no", record_column),
        "batch_id",
    )


def extract_json_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Replace the ``record`` column with the given JSON fields as string columns."""
    parsed = with_columns_no_pushdown(
        records, _members=members_as_text(col("record"), *field_names)
    )
    return parsed.select(
        *records.drop("record").columns,
        *(col("_members")[name].alias(name) for name in field_names),
    )


def explode_records(files: DataFrame, key_field: str) -> DataFrame:
    """Parse each file once for loading and return one row per ``record`` with its ``record_key``.

    A file without records yields one row with a null ``record_no``. Invalid files retain their ``file_text``.
    ``files`` must also have an ``arrival`` column that gives the load order.
    """
    documents = parse_documents(files).select(
        "relative_path",
        "batch_id",
        "arrival",
        "verdict",
        _text_if_invalid(),
        _record_texts().alias("records"),
    )
    exploded = documents.select(
        "*", posexplode_outer("records").alias("record_no", "record")
    ).drop("records")
    return exploded.withColumn("record_key", member_as_text(col("record"), key_field))


def get_file_rows(exploded: DataFrame) -> DataFrame:
    """Return one row per file from the output of ``explode_records``."""
    return exploded.filter(col("record_no").isNull() | (col("record_no") == 0))


def summarize_batches(exploded: DataFrame) -> DataFrame:
    """Count ``files`` and ``records_staged`` per ``batch_id``."""
    return (
        coalesce_if_tiny(exploded.select("batch_id", "record_no"))
        .groupBy("batch_id")
        .agg(
            count_if(zeroifnull("record_no") == 0).alias("files"),
            count("record_no").alias("records_staged"),
        )
    )


def filter_new_records(exploded: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the records an insert-only merge adds, given the record_key and source_file of each ``existing`` row.

    The merge key (``claim``) is the record key, or the source file if the key is null. Merge keys already
    in Bronze are skipped. For each new one, all records from the earliest arrival are kept, including duplicates.
    """
    record_key = col("record_key")
    source_file = strip_digest_suffix(col("relative_path"))
    merge_key = coalesce(_merge_key("key", record_key), _merge_key("file", source_file))
    records = exploded.filter(col("record_no").isNotNull()).withColumn(
        "claim", merge_key
    )
    # Look up each kind of merge key by its raw column so that data skipping prunes most files on small loads.
    keyless_paths = records.filter(record_key.isNull()).select(
        source_file.alias("source_file")
    )
    existing_record_keys = prefilter_by_keys(
        existing, records.select(record_key).dropna()
    ).select(_merge_key("key", record_key).alias("claim"))
    existing_keys = existing_record_keys.union(
        prefilter_by_keys(existing, keyless_paths).select(
            _merge_key("file", col("source_file"))
        )
    )
    all_keys = union_by_name(
        [
            records.select("claim", "arrival"),
            existing_keys.withColumn("held", lit(True)),
        ]
    )
    key_stats = all_keys.groupBy("claim").agg(
        F.min("arrival").alias("winner"), count("held").alias("held")
    )
    new_keys = materialize(key_stats.filter("held = 0").drop("held"))
    return lookup_join(records, new_keys, "claim", "inner").filter(
        col("arrival") <= col("winner")
    )


def _merge_key(prefix: str, value: Column) -> Column:
    return concat(lit(f"{prefix}:"), value)


def _record_texts() -> Column:
    return extract_raw_elements(col("file_text"), "data", array_size("elements"))


def _text_if_invalid() -> Column:
    return when(col("elements").isNull(), col("file_text")).alias("file_text")
