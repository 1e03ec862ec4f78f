"""Parsing, exact aggregation and bucketing of monetary amounts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    schema_of_variant,
    try_divide,
    when,
    zeroifnull,
)

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
MEAN_TYPE = "decimal(21,2)"

# Maps each revenue band to its exclusive lower bound. The next band's bound is its inclusive upper bound.
REVENUE_BANDS = {"small": 0, "medium": 50, "large": 200, "enterprise": 1000}

_DOLLARS_PATTERN = r"^-?\d+(?:\.\d{1,2})?\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def price_from_json(text: Column, value: Column) -> Column:
    """Parse a JSON number or numeric string, rounding half away from zero to cents; null if invalid or on overflow.

    ``text`` and ``value`` are the same member as a string and as a variant. Strings with up to two decimals
    cover nearly every price. The variant is evaluated only for the rest, where the string may have
    lost precision and cannot distinguish the number 1e3 from the string "1e3".
    """
    exact_text = value.try_cast("string")
    is_numeric = exact_text.rlike(r"^[+-]?\d+(?:\.\d+)?\z") | (
        schema_of_variant(value) == "DOUBLE"
    )
    return (
        when(text.isNull() | text.rlike(_DOLLARS_PATTERN), text)
        .when(is_numeric, exact_text)
        .try_cast(PRICE_TYPE)
    )


def price_from_cents(text: Column) -> Column:
    """Parse integer cents as a price; null if invalid or on overflow."""
    return (when(text.rlike(r"^-?\d+\z"), text.try_cast("decimal(10,0)")) / 100).cast(
        PRICE_TYPE
    )


def price_from_dollars(text: Column) -> Column:
    """Parse a dollar amount with up to two decimals as a price; null if invalid or on overflow."""
    return when(text.rlike(_DOLLARS_PATTERN), text.try_cast(PRICE_TYPE))


def parse_finite_double(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent; null for NaN, infinities and invalid input."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def total(amount: Column | str) -> Column:
    """Aggregate to an exact sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate to an exact sum, or 0 if there are no non-null amounts."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def mean_to_cents(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded once to cents, half away from zero; null if the count is 0.

    ``round(avg(x), 2)`` would round twice, because Spark's decimal average keeps only six decimal places.
    """
    return F.round(try_divide(amount, count), 2).cast(MEAN_TYPE)


def band(amount: Column, bands: Mapping[str, float] = REVENUE_BANDS) -> Column:
    """Return the label of the band with the highest lower bound below ``amount``; null if there is none."""
    labels_desc = sorted(bands, key=bands.get, reverse=True)
    return coalesce(*(when(amount > bands[label], label) for label in labels_desc))
