"""Queries over a vendor's full payments export."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.exports import load_vendor_export
from tallylake.plans import vendor
from tallylake.queries import sql_parts as sql
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read
from tallylake.storage.lake import Lake

_CAST_EXPORT = rf"""(
    SELECT *,
        CASE WHEN regexp_full_match(a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(a AS DOUBLE))
            THEN try_cast(a AS DOUBLE) END AS amount_value,
        CASE WHEN regexp_full_match(c, '\d\d/\d\d/\d{{4}}( {sql.TIME_OF_DAY})?')
            THEN try_strptime(c, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) ELSE {sql.parse_utc_timestamp("c")} END AS created_at_value
    FROM (SELECT *, trim(amount, ' ') AS a, trim(created_at, ' ') AS c FROM vendor_records))"""


def vendor_records_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the payments table with the export's first row per ID, casting columns and adding a revenue band."""
    return load_vendor_export(
        open_lake(spark, data_dir, lake), read(spark, data_dir, "vendor_records")
    ).read()


VENDOR_RECORDS_LOAD_SQL = f"""
SELECT row_no, record_id, amount_value AS amount, created_at_value AS created_at,
    {sql.revenue_band("amount_value")} AS revenue_bucket
FROM {_CAST_EXPORT} QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY row_no) = 1
"""


def vendor_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's values by lenient cast outcome: cast, missing, blank or rejected (cast to null)."""
    return vendor.count_cast_outcomes(read(spark, data_dir, "vendor_records"))


VENDOR_CAST_REPORT_SQL = " UNION ALL ".join(f"""SELECT '{column}' AS column_name,
        CASE WHEN {column} IS NULL THEN 'missing' WHEN trim({column}, ' ') = '' THEN 'blank'
            WHEN {column}_value IS NULL THEN 'rejected' ELSE 'cast' END AS outcome,
        count(*) AS row_count, count(DISTINCT {column}) AS distinct_texts, min(row_no) AS first_row_no
    FROM {_CAST_EXPORT} GROUP BY 2""" for column in ("amount", "created_at"))
