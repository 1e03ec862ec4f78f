"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so downstream filters do not recompute them.

    Spark pushes a filter below ``withColumns`` by inlining the column's expression at every
    reference in the predicate. It does not push such a filter below a generator.
    """
    return rows.select(
        "*",
        inline_outer(
            array(struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
