"""Bronze-to-Silver transforms: parse records, reject invalid ones and deduplicate to the latest version per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallylake.functions.binding import with_columns_no_pushdown
from tallylake.functions.json_text import has_member, member_as_variant, members_as_text
from tallylake.operators.dedupe import (
    latest_per_key,
    first_per_key_with_ties,
    first_per_key_with_ties_repartitioned,
)
from tallylake.operators.skew import find_oversized_keys
from tallylake.runtime.sizing import estimate_sort_partitions, spread
from tallylake.sources.declaration import Source


def with_record_key(bronze: DataFrame, source: Source) -> DataFrame:
    """Add each row's ``record_key`` as a string, even if the rest of the record is invalid."""
    return with_columns_no_pushdown(
        spread(bronze, source.record_column), record_key=source.record_key()
    )


def parse_records(bronze: DataFrame, source: Source) -> DataFrame:
    """Add the source's typed columns and a rejection ``reason``, which is null for valid rows.

    Missing or null JSON fields become null and do not cause a rejection. The key must be present but may be null.
    """
    record = col(source.record_column)
    members = col("_members")
    typed_fields = [field for field in source.fields if field.kind.decode]
    members_expr = members_as_text(
        record,
        *(f.member for f in source.fields),
        decoded=[f.member for f in typed_fields],
    )
    parsed = with_columns_no_pushdown(
        spread(bronze, source.record_column), _members=members_expr
    )

    typed_cols = {
        f.column: f.kind.decode(members[f.member], member_as_variant(record, f.member))
        for f in typed_fields
    }
    string_cols = {
        field.column: members[field.member]
        for field in source.fields
        if field not in typed_fields
    }

    reason = when(members.isNull(), "not_object")
    reason = reason.when(
        members[source.key].isNull() & ~has_member(record, source.key),
        f"no_{source.key}",
    )
    for field in typed_fields:
        reason = reason.when(
            col(field.column).isNull() & members[field.member].isNotNull(),
            field.reject_reason,
        )
    return (
        with_columns_no_pushdown(parsed, **typed_cols)
        .withColumns({**string_cols, "reason": reason})
        .drop("_members")
    )


def valid_versions(bronze: DataFrame, source: Source) -> DataFrame:
    """Return the Bronze rows that pass validation, with their typed columns."""
    return parse_records(bronze, source).filter(col("reason").isNull()).drop("reason")


def rejected_rows(bronze: DataFrame, source: Source) -> DataFrame:
    """Return the Bronze rows that fail validation, with their original columns and rejection ``reason``."""
    return (
        parse_records(bronze, source.narrowed())
        .filter(col("reason").isNotNull())
        .select(*bronze.columns, "reason")
    )


def has_invalid_value(source: Source) -> Column:
    """Check whether a row was rejected for an invalid field value, which means data loss rather than feed noise."""
    return col("reason").isin([field.reject_reason for field in source.fields])


def latest_versions(bronze: DataFrame, source: Source) -> DataFrame:
    """Return the latest valid version per key in the Silver schema. Null keys form one group."""
    latest = latest_per_key(
        valid_versions(bronze, source), [source.key], source.version_order
    )
    return latest.select(*source.silver_columns)


def triage(bronze: DataFrame, source: Source) -> DataFrame:
    """Return the latest valid version per key and all rejected rows from a single ``parse_records`` pass.

    Rejected rows with equal version-order values are grouped separately, so they all tie for first rank and are kept.
    Bronze columns that are in neither the version order nor the Silver schema are set to null for valid rows.
    Inputs too large for one task per core are sorted in more partitions to limit task size.
    """
    is_valid = col("reason").isNull()
    unused_cols = set(bronze.columns) - {*source.version_order, *source.silver_columns}
    parsed = parse_records(bronze, source).withColumns(
        {
            **{name: when(~is_valid, col(name)) for name in unused_cols},
            "_reject_group": when(
                ~is_valid, struct(spark_partition_id(), *source.version_order)
            ),
            "_copy": when(is_valid, monotonically_increasing_id()),
        }
    )
    # Sort by plain columns only, because Spark copies each sort expression into every row.
    keys = [source.key, "_reject_group"]
    order = [desc_nulls_last(name) for name in (*source.version_order, "_copy")]
    if (num_partitions := estimate_sort_partitions(bronze)) is None:
        deduped = first_per_key_with_ties(parsed, keys, order)
    else:
        deduped = first_per_key_with_ties_repartitioned(
            parsed,
            keys,
            order,
            num_partitions,
            find_oversized_keys(bronze, source.record_key(), num_partitions),
        )
    return deduped.drop("_reject_group", "_copy")
