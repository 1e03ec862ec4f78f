"""Incremental extraction from a source table: bookmarks, time windows and pagination.

Windows exclude the lower bound and include the upper bound, so adjacent windows have no overlaps or gaps.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    when,
)

from tallylake.functions.times import iso_text, moment, utc_instant, to_utc_ntz
from tallylake.operators.merge import union_by_name
from tallylake.operators.numbering import number_rows_within
from tallylake.operators.skew import lookup_join
from tallylake.sources.declaration import Source
from tallylake.sources.page_requests import BACKFILL_PAGE_SIZE, PAGE_SIZE

INCREMENTAL = "incremental"
BACKFILL = "backfill"
INVALID = "invalid"

# Lookback period for a feed without a bookmark.
BACKFILL_LOOKBACK = timedelta(days=7)


def distinct_entities(df: DataFrame, source: Source) -> DataFrame:
    """Return the distinct non-null ``entity_name`` values in a source table."""
    return df.select(source.entity_name().alias("entity_name")).dropna().distinct()


def with_extract_modes(entities: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Full outer join entities to bookmarks, adding ``last_watermark``, ``extract_mode`` and ``since_utc``.

    A missing or empty bookmark triggers a backfill. An unparseable one is marked invalid, because
    a backfill would silently skip rows between the lost bookmark and the start of the lookback window.
    """
    return _with_mode(
        entities.join(
            bookmarks.select("entity_name", "last_watermark"), "entity_name", "full"
        )
    )


def page_size(
    incremental_size: int = PAGE_SIZE, backfill_size: int = BACKFILL_PAGE_SIZE
) -> Column:
    """Return the page size for a row's ``extract_mode``."""
    return when(col("extract_mode") == BACKFILL, backfill_size).otherwise(
        incremental_size
    )


def backfill_window(df: DataFrame, source: Source, end_time: datetime) -> DataFrame:
    """Return the rows in the lookback window ending at ``end_time``, regardless of entity or bookmark."""
    return _filter_time_range(
        df, source, moment(end_time - BACKFILL_LOOKBACK), end_time
    )


def extract_window(
    df: DataFrame, bookmarks: DataFrame, source: Source, end_time: datetime
) -> DataFrame:
    """Return each entity's rows in (lower bound, ``end_time``], with ``entity_name`` and ``is_backfill`` first."""
    # Collect the earliest lower bound as a literal so the filter can be pushed down to the source.
    min_bound = least(
        F.min(utc_instant(col("last_watermark"))), moment(end_time - BACKFILL_LOOKBACK)
    )
    start_time = lit(
        bookmarks.coalesce(1).agg(min_bound.cast("string")).first()[0]
    ).cast("timestamp_ntz")
    extract = _flag_due(
        _filter_time_range(df, source, start_time, end_time),
        bookmarks,
        source,
        end_time,
    ).filter("is_due")
    return extract.select(
        "entity_name", "is_backfill", *(field.member for field in source.fields)
    )


def count_extract_rows(
    df: DataFrame, bookmarks: DataFrame, source: Source, extract: DataFrame
) -> DataFrame:
    """Return the ``with_extract_modes`` columns for every entity, plus its ``total`` row count in ``extract``.

    Only the entity name column is read from the source table ``df``.
    """
    entity_dfs = [
        df.select(source.entity_name().alias("entity_name")).dropna(),
        bookmarks.select("entity_name", "last_watermark"),
        extract.select("entity_name", lit(True).alias("extracted")),
    ]
    aggregations = F.max("last_watermark").alias("last_watermark"), count(
        "extracted"
    ).alias("total")
    return _with_mode(
        union_by_name(entity_dfs).groupBy("entity_name").agg(*aggregations)
    )


def extract_summary(
    df: DataFrame, bookmarks: DataFrame, source: Source, end_time: datetime
) -> DataFrame:
    """Return each entity's lower bound, row count and pagination, excluding those with invalid bookmarks."""
    extract = extract_window(df, bookmarks, source, end_time)
    row_counts = count_extract_rows(df, bookmarks, source, extract).filter(
        col("extract_mode") != INVALID
    )
    return row_counts.withColumn("per_page", page_size()).select(
        "entity_name",
        coalesce("since_utc", moment(end_time - BACKFILL_LOOKBACK)).alias(
            "watermark_used"
        ),
        "total",
        "per_page",
        expr("greatest(total - 1, 0) div per_page + 1").alias("total_pages"),
        (col("total") > col("per_page")).alias("has_more"),
    )


def filter_behind_bookmark(
    df: DataFrame, bookmarks: DataFrame, source: Source
) -> DataFrame:
    """Return the rows at or before their entity's bookmark (``since_utc``), which later extracts will skip."""
    return _with_bookmark(df, bookmarks, source).filter(
        col(source.time) <= col("since_utc")
    )


def paginate(df: DataFrame, source: Source, per_page: int = PAGE_SIZE) -> DataFrame:
    """Assign ``page_no`` and ``position_no`` per entity, ordered by timestamp and key. Drop null timestamps."""
    timestamped = df.withColumn("entity_name", source.entity_name()).filter(
        col(source.time).isNotNull()
    )
    numbered = number_rows_within(
        timestamped,
        ["entity_name"],
        [source.time, asc_nulls_last(source.key)],
        "row_no",
    )
    return numbered.withColumns(
        {
            "page_no": expr(f"(row_no - 1) div {per_page} + 1"),
            "position_no": ((col("row_no") - 1) % per_page + 1).cast("int"),
        }
    ).drop("row_no")


def _with_mode(entities: DataFrame) -> DataFrame:
    watermark = col("last_watermark")
    since = utc_instant(watermark)
    mode = (
        when(_is_unset(watermark), BACKFILL)
        .when(since.isNotNull(), INCREMENTAL)
        .otherwise(INVALID)
    )
    return entities.withColumns({"extract_mode": mode, "since_utc": since})


def _is_unset(bookmark: Column) -> Column:
    return bookmark.isNull() | (bookmark == "")


def _in_time_range(source: Source, start_time: Column, end_time: Column) -> Column:
    return (col(source.time) > start_time) & (col(source.time) <= end_time)


def _filter_time_range(
    df: DataFrame, source: Source, start_time: Column, end_time: datetime
) -> DataFrame:
    """Filter by constant bounds, cast to the column's timestamp type (LTZ or NTZ) to allow predicate pushdown."""
    bounds = (
        iso_text(bound).cast(df.schema[source.time].dataType)
        for bound in (start_time, moment(end_time))
    )
    return _timestamps_to_utc(df.filter(_in_time_range(source, *bounds)))


def _timestamps_to_utc(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: to_utc_ntz(name) for name, dtype in df.dtypes if dtype == "timestamp"}
    )


def _with_bookmark(df: DataFrame, bookmarks: DataFrame, source: Source) -> DataFrame:
    watermark = col("last_watermark")
    parsed_bookmarks = bookmarks.select(
        "entity_name",
        _is_unset(watermark).alias("is_backfill"),
        utc_instant(watermark).alias("since_utc"),
    )
    entity_rows = (
        _timestamps_to_utc(df)
        .withColumn("entity_name", source.entity_name())
        .filter(col("entity_name").isNotNull())
    )
    return lookup_join(entity_rows, parsed_bookmarks, "entity_name").fillna(
        {"is_backfill": True}
    )


def _flag_due(
    df: DataFrame, bookmarks: DataFrame, source: Source, end_time: datetime
) -> DataFrame:
    lower_bound = when(
        col("is_backfill"), moment(end_time - BACKFILL_LOOKBACK)
    ).otherwise(col("since_utc"))
    in_window = _in_time_range(source, lower_bound, moment(end_time))
    return _with_bookmark(df, bookmarks, source).withColumn("is_due", in_window)
