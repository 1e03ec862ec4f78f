"""Publish tables under stable names in the Spark catalog for SQL-only consumers."""

from itertools import groupby

from tallylake.runtime.files import escape_glob
from tallylake.storage.table import Table


def publish(table: Table) -> str:
    """Point the catalog view ``<layer>.<name>`` at the table's current snapshot and return the view name.

    The view is plain SQL over Parquet paths, so any session that shares the catalog can read it.
    It is updated in a single catalog operation, and the previous snapshot's files remain readable.
    """
    spark = table.spark
    view = f"{_quote_identifier(table.spec.layer)}.{_quote_identifier(table.spec.name)}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(table.spec.layer)}")
    # Avoid CREATE OR REPLACE: it drops the view first, leaving it briefly unavailable.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {_build_select_sql(table)}"
    )
    return f"{table.spec.layer}.{table.spec.name}"


def _build_select_sql(table: Table) -> str:
    columns = [
        (_quote_identifier(column.name), column.dataType.simpleString())
        for column in table.schema
    ]
    data_dir, patterns = f"{table.folder.uri()}/data/", []
    for in_data_dir, paths in groupby(
        table.paths(), lambda path: path.startswith(data_dir)
    ):
        if in_data_dir:
            patterns.append(
                f"{escape_glob(data_dir)}{{{','.join(path.removeprefix(data_dir) for path in paths)}}}"
            )
        else:
            patterns += map(escape_glob, paths)
    if not patterns:
        return f"SELECT {', '.join(f'CAST(NULL AS {sql_type}) AS {name}' for name, sql_type in columns)} WHERE false"
    select_list = ", ".join(
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in columns
    )
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.{_quote_identifier(pattern)}"
        for pattern in patterns
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
