"""Tests for table storage, lake layers and scratch storage."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tallylake.functions.times import utc_now
from tallylake.jobs import setup
from tallylake.jobs.control import AUDIT, WATERMARKS
from tallylake.runtime import scratch
from tallylake.runtime.files import Folder
from tallylake.runtime.threads import run_concurrently
from tallylake.storage.lake import LAYERS, Lake, MissingTable
from tallylake.storage.table import ROWS_PER_FILE_SETTING, TableSpec
from tallylake.tickets import TICKETS
from tests.support import assert_rows, make_df, settings, stopped_before_commit, values

SALES = TableSpec("silver", "sales", "id string, day date, amount int", period="day")
MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
ROWS = [("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3), (None, TUESDAY, 4)]


@pytest.fixture
def sales(spark):
    return lambda *rows: make_df(spark, SALES.schema, rows)


@pytest.fixture
def table(lake, sales):
    table = lake.table(SALES)
    table.replace(sales(*ROWS))
    return table


def test_upsert_rewrites_only_files_with_matching_keys(table, sales):
    files_before = set(table.read().inputFiles())
    table.upsert(sales(("a", TUESDAY, 9), ("d", None, 9), (None, MONDAY, 9)), "id")
    assert_rows(
        table.read(), [*ROWS[1:], ("a", TUESDAY, 9), ("d", None, 9), (None, MONDAY, 9)]
    )
    assert [
        Path(file).parent.name for file in files_before - set(table.read().inputFiles())
    ] == [f"period={MONDAY}"]


def test_partial_partition_rewrite_preserves_unaffected_files(spark, lake, sales):
    table = lake.table(replace(SALES, key="id"))
    with settings(spark, {ROWS_PER_FILE_SETTING: "2"}):
        table.replace(sales(*((key, MONDAY, 1) for key in "fbdace")))
        table.upsert(sales(("c", MONDAY, 9)), "id")
        table.upsert(sales(("f", MONDAY, 8)), "id")
    assert values(table.read(), "amount") == [1, 1, 1, 1, 8, 9]
    assert_rows(table.read(1, without=2).drop("day"), [("c", 1), ("d", 1)])
    assert_rows(table.read(3, without=2).drop("day"), [("e", 1), ("f", 8)])
    assert values(spark.read.parquet(*table.unused_folders(keep_versions=1)), "id") == [
        "c",
        "d",
        "e",
        "f",
    ]


def test_upsert_updates_row_in_null_partition(table, sales):
    table.upsert(sales(("c", MONDAY, 9)), "id")
    assert values(table.read(), "amount") == [1, 2, 4, 9]


@pytest.mark.parametrize("change", ["append", "replace"])
def test_crash_before_commit_leaves_table_unchanged(table, sales, change):
    with stopped_before_commit("sales"):
        getattr(table, change)(sales(("z", MONDAY, 9)))
    assert_rows(table.read(), ROWS)


def test_reader_keeps_snapshot_during_self_overwrite(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", col("amount") * 10))
    assert values(snapshot_df, "amount") == [1, 2, 3, 4]
    assert values(table.read(), "amount") == [10, 20, 30, 40]


def test_head_returns_latest_version(lake, sales):
    table = lake.table(SALES)
    for version in range(1, 10):
        table.append(sales(), {"number": version})
        assert (table.head().version, table.head().notes) == (
            version,
            {"number": version},
        )


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit.json", "second")
    assert folder.read_text("commit.json") == "first"


def test_upsert_does_not_modify_attached_dataset(spark, tmp_path, sales):
    external_path = str(tmp_path / "old [copy] *")
    sales(*ROWS).write.parquet(external_path)
    files_before = sorted(Path(external_path).iterdir())
    table = Lake(spark, str(tmp_path / "my lake {1}")).table(SALES)
    table.attach(external_path)
    table.upsert(sales(("new", MONDAY, 8)), "id")
    assert table.read(without=1).count() == 1
    table.upsert(sales(("a", MONDAY, 9)), "id")
    assert values(table.read(), "amount") == [2, 3, 4, 8, 9]
    assert sorted(Path(external_path).iterdir()) == files_before


def test_follow_processes_each_row_exactly_once(lake, table, sales):
    target_table = lake.table(TableSpec("gold", "ids", "id string"))
    target_table.follow(table, lambda df: df.dropna(subset=["id"]))
    table.append(sales(("d", MONDAY, 5)))
    for _ in range(2):
        table.compact()
        target_table.follow(table, lambda df: df.dropna(subset=["id"]))
    assert values(target_table.read(), "id") == ["a", "b", "c", "d"]


def test_compaction_preserves_rows_and_commit_metadata(lake, sales):
    table = lake.table(replace(SALES, period=None))
    for index, row in enumerate(ROWS):
        table.append(sales(row), {"number": index})
    table.compact()
    assert len(table.head().folders) == 1 and table.head().notes == {"number": 3}
    assert_rows(table.read(), ROWS)


def test_unused_folders_lists_replaced_partitions_and_uncommitted_writes(table, sales):
    monday_partition = next(
        name for name in table.head().folders if name.endswith(str(MONDAY))
    )
    table.upsert(sales(("a", MONDAY, 9)), "id")
    assert table.unused_folders(keep_versions=2) == []
    assert table.unused_folders(keep_versions=0) == [
        f"{table.folder.path}/{monday_partition}"
    ]
    with stopped_before_commit("sales"):
        table.append(sales(*ROWS))
    assert len(table.unused_folders(keep_versions=2)) == 1


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark, lake):
    audit_table = lake.table(AUDIT)
    start_time = utc_now()
    audit_table.append(make_df(spark, "batch_id string", [("new",)]))
    audit_table.append(make_df(spark, "batch_audit", [{"batch_id": "stored"}]))
    defaulted_row, null_row = audit_table.read().orderBy("batch_id").collect()
    assert (
        defaulted_row.status == "PENDING"
        and start_time <= defaulted_row.created_at <= utc_now()
    )
    assert (null_row.status, null_row.created_at) == (None, None)


@pytest.mark.parametrize(
    ("spec", "row"),
    [
        (TICKETS.bronze, {"batch_id": "b"}),
        (TICKETS.bronze, {"ticket_data": "{}"}),
        (AUDIT, {}),
        (WATERMARKS, {}),
    ],
)
def test_append_rejects_null_in_required_column(spark, lake, spec, row):
    with pytest.raises(Exception, match="must not be null"):
        lake.table(spec).append(make_df(spark, spec.name, [row]))
    assert not lake.table(spec).exists()


def test_tables_are_resolved_by_layer_and_name(spark, lake, table, sales):
    lake.table(replace(SALES, layer=None)).replace(sales(ROWS[0]))
    assert (
        lake.read(" silver ", "sales").count(),
        lake.read("raw", "sales").count(),
    ) == (4, 1)
    with pytest.raises(MissingTable):
        lake.read("gold", "sales")
    lake.create_views()
    assert spark.sql("SELECT sum(amount) FROM silver_sales").first()[0] == 10


def test_setup_rerun_leaves_existing_tables_unchanged(
    lake, awkward_tables, empty_tables
):
    setup.initialize_lake(lake, awkward_tables)
    initial_summary = setup.summarize_state_tables(lake).collect()
    setup.initialize_lake(lake, empty_tables)
    assert_rows(setup.summarize_state_tables(lake), initial_summary)
    assert {folder.name for folder in Path(lake.root).iterdir()} == set(LAYERS)


def test_scratch_files_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with scratch.tidy():
        dfs = [
            scratch.materialize(spark.range(3)),
            *run_concurrently(spark, lambda: scratch.materialize(spark.range(3))),
        ]
        files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
        checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir) for file in files
        )
    assert not any(file.exists() for file in files)


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": checkpoint_dir})


def test_checkpoint_dir_is_read_from_config_and_required_outside_local_mode():
    assert (
        scratch.get_checkpoint_dir(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(
        scratch.get_checkpoint_dir(make_mock_session("local[2]", None))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_mock_session("yarn", None))
