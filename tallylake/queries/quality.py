"""Data quality queries for Silver and Gold: check results, failing rows and column profiles for new checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallylake.functions.times import utc_now
from tallylake.jobs import models
from tallylake.operators import checks
from tallylake.operators.merge import union_by_name
from tallylake.operators.profile import profile_columns
from tallylake.plans import gold
from tallylake.queries import sql_parts as sql
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read
from tallylake.storage.lake import Lake
from tallylake.tickets import CHECKS, TICKETS

# Per-column predicates that match rows failing the accepted-values check.
UNACCEPTED_SQL = {
    "category": "category NOT IN ('VIP', 'Premium', 'Standard', 'General Admission')",
    "ticket_status": "ticket_status NOT IN ('confirmed', 'pending', 'cancelled', 'refunded')",
    "currency": "currency <> 'USD'",
}
_NOT_NULL = {
    "fact_tickets": ("ticket_id", "event_id"),
    "dim_events": ("event_key", "event_id", "event_name"),
    "fact_revenue": ("revenue_date", "event_id", "total_tickets", "total_revenue"),
}
_UNIQUE = (
    ("fact_tickets", "ticket_id"),
    ("dim_events", "event_key"),
    ("dim_events", "event_id"),
)


def _models_sql(silver: str) -> str:
    return f"""WITH built_fact_tickets AS (FROM {silver}), built_dim_events AS {sql.build_event_dimension("built_fact_tickets")},
        built_fact_revenue AS {sql.revenue("built_fact_tickets")}"""


def _duplicates_sql(table: str, column: str) -> str:
    return f"""(SELECT {column}::VARCHAR AS repeated_value, count(*) AS occurrences FROM built_{table}
        WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""


def _report_sql() -> str:
    check_specs = [
        (table, column, "unique", _duplicates_sql(table, column))
        for table, column in _UNIQUE
    ]
    for table, columns in _NOT_NULL.items():
        check_specs += [
            (table, column, "not_null", f"built_{table} WHERE {column} IS NULL")
            for column in columns
        ]
    for column, condition in UNACCEPTED_SQL.items():
        check_specs.append(
            (
                "fact_tickets",
                column,
                "accepted_values",
                f"built_fact_tickets WHERE {condition}",
            )
        )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
            count(*) AS failures, count(*) = 0 AS passed FROM {failures_sql}"""
        for table, column, check, failures_sql in check_specs
    )


def contract_report(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Run the 15 declared checks on Silver and its derived Gold models, and return the failure count per check.

    If ``must_pass`` is set, any failure raises ``ChecksFailed`` after all checks have run.
    """
    result = checks.run_suite(_build_models(spark, data_dir), CHECKS)
    if must_pass:
        result.require_passed()
    return result.report


CONTRACT_REPORT_SQL = f"{_models_sql('fact_tickets')} {_report_sql()}"


def tested_full_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Rebuild Silver and Gold from Bronze, validate the written tables and summarize check results per table.

    ``blocked`` signals that downstream jobs should wait. With ``must_pass``, ``ChecksFailed`` is raised instead.
    """
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze)
    models.run_models(lake, full_refresh=True)
    result = models.run_checks(lake)
    if must_pass:
        result.require_passed()
    row_counts = union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in models.read_model_tables(lake).items()
    )
    check_summary = result.report.groupBy("table_name").agg(
        count("*").alias("checks_run"),
        count_if(~col("passed")).alias("checks_failed"),
        F.sum("failures").alias("failures"),
    )
    return row_counts.join(check_summary, "table_name").withColumn(
        "blocked", lit(not result.passed)
    )


TESTED_FULL_REFRESH_SQL = f"""{_models_sql(sql.select_latest_rows())},
report AS ({_report_sql()}),
sizes AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM built_{t}" for t in _NOT_NULL)})
SELECT table_name, row_count, count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed,
    sum(failures)::BIGINT AS failures, EXISTS (FROM report WHERE NOT passed) AS blocked
FROM sizes JOIN report USING (table_name) GROUP BY 1, 2
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows that fail a not-null check, once per failing column, so they can be traced and fixed."""
    not_null_checks = checks.filter_checks_by_type(
        CHECKS["fact_tickets"], checks.NotNull
    )
    return checks.get_failing_rows(
        read(spark, data_dir, "fact_tickets"), not_null_checks
    ).drop("found_value")


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM fact_tickets WHERE {column} IS NULL"
    for column in _NOT_NULL["fact_tickets"]
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that fail a uniqueness check on Silver or the event dimension, with their occurrence counts."""
    return checks.repeated_values(_build_models(spark, data_dir), CHECKS)


CHECK_UNIQUE_SQL = _models_sql("fact_tickets") + " UNION ALL ".join(
    f" SELECT '{table}' AS table_name, '{column}' AS column_name, * FROM {_duplicates_sql(table, column)}"
    for table, column in _UNIQUE
)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows whose category, status or currency is not an accepted value."""
    accepted_values_checks = checks.filter_checks_by_type(
        CHECKS["fact_tickets"], checks.AcceptedValues
    )
    failing_rows = checks.get_failing_rows(
        read(spark, data_dir, "fact_tickets"), accepted_values_checks
    )
    return failing_rows.select("column_name", "found_value", "ticket_id", "batch_id")


CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {column} AS found_value, ticket_id, batch_id "
    f"FROM fact_tickets WHERE {condition}"
    for column, condition in UNACCEPTED_SQL.items()
)


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every Silver column for nulls, distinct values, skew and length."""
    return profile_columns(read(spark, data_dir, "fact_tickets"))


SILVER_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM fact_tickets GROUP BY {column}))
            AS top_count,
        max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR') AS max_length
    FROM fact_tickets"""
    for column in TICKETS.silver_columns
)


def _build_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tickets = read(spark, data_dir, "fact_tickets")
    return {
        "fact_tickets": tickets,
        "dim_events": gold.event_dimension(tickets, utc_now()),
        "fact_revenue": gold.daily_revenue(tickets),
    }
