"""Parsing, formatting and arithmetic for ``timestamp_ntz`` values interpreted as UTC.

Nothing here converts through Spark's time-zone-aware timestamp type, so results are independent of the
session time zone, even during a daylight saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    substring_index,
    translate,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

EPOCH = datetime(1970, 1, 1)

# ISO 8601 date with optional time, up to six fractional digits and UTC offset. Group 1 is the local timestamp.
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?))(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_MONTH_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(\d{4})((?: \d\d:\d\d:\d\d)?)\z"
_DAY_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d:\d\d)\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Time-zone-aware values are converted to UTC first."""
    if value is not None and value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 string as a local timestamp, ignoring any offset; null if invalid."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def utc_instant(text: Column) -> Column:
    """Parse an ISO 8601 string to UTC; null if invalid. The offset defaults to UTC and the time to midnight."""
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    offset_sign = when(substring(text, -6, 1) == "+", 1).when(
        substring(text, -6, 4).like("-__:"), -1
    )
    return wall_clock(text) - make_dt_interval(
        mins=zeroifnull(offset_sign * (60 * hours + minutes))
    )


def parse_month_first_timestamp(text: Column) -> Column:
    """Parse ``MM/dd/yyyy`` with an optional ``HH:mm:ss``; null for other formats and invalid dates or times."""
    return when(
        text.rlike(_MONTH_FIRST_PATTERN),
        wall_clock(regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2$4")),
    )


def day_first_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss``; null for other formats and invalid dates or times."""
    return when(
        text.rlike(_DAY_FIRST_PATTERN),
        wall_clock(regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1$4")),
    )


def epoch_millis_time(text: Column) -> Column:
    """Parse up to 13 digits as Unix epoch milliseconds; null for any other input."""
    return from_epoch_micros(
        when(text.rlike(r"^\d{1,13}\z"), text.try_cast("bigint")) * 1000
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert Unix epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return moment(EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware Spark timestamp to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def iso_text(time: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss[.SSSSSS]+00:00``, omitting the fraction when it is zero."""
    formatted = translate(time.cast("string"), " ", "T")
    fraction = rpad(substring_index(formatted, ".", -1), 6, "0")
    padded = when(
        formatted.contains("."),
        concat(substring_index(formatted, ".", 1), lit("."), fraction),
    )
    return concat(padded.otherwise(formatted), lit("+00:00"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``seconds_between`` rounded down to whole seconds."""
    return floor(seconds_between(start, end)).cast("bigint")


def window_start(time: Column, window_seconds: int) -> Column:
    """Return the start of the tumbling window of length ``window_seconds`` that contains ``time``."""
    window_index = floor(seconds_between(moment(EPOCH), time) / window_seconds).cast(
        "bigint"
    )
    return from_epoch_micros(window_index * (window_seconds * 1_000_000))


def truncate_to_date(time: Column) -> Column:
    """Return the date part of ``time``."""
    return time.cast("date")


def truncate_to_week(time: Column) -> Column:
    """Return the Monday of the week that contains ``time``."""
    return trunc(truncate_to_date(time), "week")
