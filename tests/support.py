"""Test helpers for comparing DataFrames with each other and with DuckDB, and for writing small tables."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.operators.skew import HOT_KEY_ROWS_CONF
from tallylake.runtime.files import Folder
from tallylake.sources.datasets import SCHEMAS

# Force large-input code paths on small data: disable broadcasts and coalescing, and lower the hot key threshold.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_CONF: "3",
}

DUCKDB_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the given tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is DDL or a dataset name, and dict rows may omit null columns."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(
    output_dir: Path, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    """Write every dataset to ``output_dir`` as Parquet. Datasets missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over the datasets in ``data_dir`` and return the columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        rows = connection.execute(statement).fetchall()
        columns = [
            (name, str(dtype).lower()) for name, dtype, *_ in connection.description
        ]
    return [(name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in columns], rows


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert actual_df.dtypes == columns
    assert_rows(actual_df, expected)


def assert_rows(actual_df: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_counts = _to_multiset(actual_df.collect())
    expected_counts = _to_multiset(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    extra, missing = (
        sorted(diff.elements(), key=_non_float_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows, such as {extra[:4]}; {len(missing)} missing, such as {missing[:4]}"


def record(ticket_id, **members) -> str:
    """Build a JSON ticket record. Defaults to a confirmed VIP ticket; ``members`` override or add fields."""
    defaults = {
        "event_id": "E1",
        "event_name": "Alpha",
        "venue": "Hall",
        "category": "VIP",
        "price": 10,
    }
    defaults |= {
        "currency": "USD",
        "status": "confirmed",
        "purchase_timestamp": "2025-06-02T09:00:00+00:00",
    }
    return json.dumps({"ticket_id": ticket_id, **defaults, **members})


def document(*records: str) -> str:
    return f'{{"data": [{", ".join(records)}]}}'


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_before_commit(table_name: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a crash between writing a table's files and committing them, and expect the block to raise it."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/{table_name}")
            and next(commit_counter) == occurrence
        ):
            raise SimulatedCrash("stopped for the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield


def values(df: DataFrame, column: str) -> list:
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
