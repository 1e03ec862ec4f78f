"""Declarative data quality checks, with helpers to list failing rows and values and to report across tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from tallylake.operators.grouping import aggregate
from tallylake.operators.merge import union_by_name

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class NotNull:
    """Counts one failure for each row in which the column is null."""

    name: ClassVar[str] = "not_null"
    column: str

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure for each row whose value is not in ``values``. Nulls are ignored; see ``NotNull``."""

    name: ClassVar[str] = "accepted_values"
    column: str
    values: tuple[str, ...]

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return col(self.column).isNotNull() & ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Counts one failure for each value that occurs in multiple rows. Nulls are ignored; see ``NotNull``."""

    name: ClassVar[str] = "unique"
    column: str

    def repeated_values(self, df: DataFrame) -> DataFrame:
        """Return each duplicate value, cast to string, with its number of ``occurrences``."""
        counts = aggregate(
            df.filter(col(self.column).isNotNull()),
            [self.column],
            F.count("*").alias("occurrences"),
        )
        value = col(self.column).cast("string").alias("repeated_value")
        return counts.filter(col("occurrences") > 1).select(value, "occurrences")


RowCheck = NotNull | AcceptedValues
Check = RowCheck | Unique
Suite = Mapping[str, Sequence[Check]]


class ChecksFailed(RuntimeError):
    """Raised when data quality checks fail and the tables should not be used downstream."""


@dataclass(frozen=True)
class CheckResult:
    """A ``report`` with one row per check, and the overall pass/fail status."""

    report: DataFrame

    @cached_property
    def failed(self) -> tuple[str, ...]:
        """A description of each check that failed."""
        description = format_string(
            "%s.%s %s: %d", "table_name", "column_name", "check_name", "failures"
        )
        return tuple(
            sorted(
                row[0]
                for row in self.report.filter("NOT passed")
                .select(description)
                .collect()
            )
        )

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def require_passed(self) -> None:
        """Raise ``ChecksFailed`` unless every check passed."""
        if self.failed:
            raise ChecksFailed("; ".join(self.failed))


def filter_checks_by_type(checks: Sequence[Check], check_type: type) -> list:
    """Return the checks that are instances of ``check_type``."""
    return [check for check in checks if isinstance(check, check_type)]


def fails_any(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true for rows that fail at least one of ``checks``."""
    return reduce(or_, (check.fails() for check in checks), lit(False))


def get_failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, prefixed with the ``column_name`` and its ``found_value`` as a string."""
    violations = (
        when(
            check.fails(),
            struct(
                lit(check.column).alias("column_name"),
                col(check.column).cast("string").alias("found_value"),
            ),
        )
        for check in checks
    )
    return df.filter(fails_any(checks)).select(
        inline(array_compact(array(*violations))), "*"
    )


def repeated_values(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return the duplicate values that fail the suite's ``Unique`` checks, by ``table_name`` and ``column_name``."""
    return union_by_name(
        check.repeated_values(tables[table_name]).select(
            lit(table_name).alias("table_name"),
            lit(check.column).alias("column_name"),
            "*",
        )
        for table_name, checks in suite.items()
        for check in filter_checks_by_type(checks, Unique)
    )


def run_suite(tables: Mapping[str, DataFrame], suite: Suite) -> CheckResult:
    """Count the failures of every check without failing fast. All row-level checks on a table share one scan."""
    reports = []
    for table_name, checks in suite.items():
        df = tables[table_name]
        if row_checks := filter_checks_by_type(checks, RowCheck):
            reports.append(
                _count_failures(
                    df,
                    table_name,
                    [(check, count_if(check.fails())) for check in row_checks],
                )
            )
        for check in filter_checks_by_type(checks, Unique):
            reports.append(
                _count_failures(
                    check.repeated_values(df), table_name, [(check, F.count("*"))]
                )
            )
    return CheckResult(
        union_by_name(reports).withColumn("passed", col("failures") == 0)
    )


def _count_failures(
    df: DataFrame, table_name: str, counts: Sequence[tuple[Check, Column]]
) -> DataFrame:
    outcomes = (
        struct(lit(table_name), lit(check.column), lit(check.name), count)
        for check, count in counts
    )
    aggregated = df.agg(array(*outcomes).alias("outcomes"))
    return aggregated.select(
        inline("outcomes").alias("table_name", "column_name", "check_name", "failures")
    )
