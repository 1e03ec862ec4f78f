"""Staging batches and loading them into Bronze. The cut-off documents are made up for the tests."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylake.functions.times import utc_now
from tallylake.jobs import bronze, seen_keys
from tallylake.jobs.control import AUDIT
from tallylake.plans import documents
from tallylake.queries import bronze as queries
from tallylake.queries import control
from tallylake.sources.stage import Stage, assign_unordered_positions
from tallylake.tickets import TICKETS
from tests.support import (
    assert_rows,
    parse_timestamp,
    document,
    make_df,
    get_test_data_dir,
    record,
    run_sql,
    values,
)

EARLY = parse_timestamp("2025-06-09 10:00")
LATE = parse_timestamp("2025-06-09 11:00")


@pytest.fixture
def records(spark):
    def make_records_df(batch_id, ticket_ids):
        rows = [
            (batch_id, position // 10, position, record(ticket_id))
            for position, ticket_id in enumerate(ticket_ids)
        ]
        return make_df(
            spark,
            "batch_id string, section int, position int, record string",
            reversed(rows),
        )

    return make_records_df


def get_staged_ids(files_df):
    return values(
        documents.extract_json_fields(documents.flatten(files_df), "ticket_id"),
        "ticket_id",
    )


def test_upload_splits_large_batch_into_ordered_size_limited_files(
    spark, tmp_path, records
):
    stage = Stage(spark, str(tmp_path), document_bytes=1000)
    ticket_ids = [f"T{i}" for i in range(25)]
    start_time = utc_now().replace(microsecond=0)
    files = (
        stage.files(stage.upload(records("007", ticket_ids)))
        .orderBy("relative_path")
        .collect()
    )
    file_texts = [Path(file.path.removeprefix("file:")).read_text() for file in files]
    assert [
        ticket["ticket_id"]
        for text in file_texts
        for ticket in json.loads(text)["data"]
    ] == ticket_ids
    assert [file.size_bytes for file in files] == [
        len(text) for text in file_texts
    ] and max(map(len, file_texts)) < 1300
    assert all(
        file.batch_id == "007" and start_time <= file.last_modified <= utc_now()
        for file in files
    )


def test_file_count_depends_on_batch_size_not_input_partitions(spark, tmp_path):
    df = spark.range(0, 50_050, 1, 30).selectExpr(
        "if(id % 1001 = 0, 'small', 'copies') AS batch_id"
    )
    records_df = df.selectExpr(
        "batch_id",
        "'{}' AS record",
        "if(batch_id = 'small', 50, 50000) AS record_count",
    )
    stage = Stage(spark, str(tmp_path))
    files_df = documents.validate_files(
        stage.files(stage.upload(assign_unordered_positions(records_df)))
    )
    batch_counts_df = files_df.groupBy("batch_id").agg(
        F.count("*"), F.sum("record_count")
    )
    assert_rows(batch_counts_df, [("small", 1, 50), ("copies", 3, 50_000)])


def test_second_upload_replaces_only_its_own_batch(spark, tmp_path, records):
    stage = Stage(spark, str(tmp_path), document_bytes=300)
    assert get_staged_ids(stage.files()) == []
    stage.upload(records("a", ["A1", "A2", "A3"]).union(records("b", ["B1"])))
    stage.upload(records("a", ["A4"]))
    assert get_staged_ids(stage.files()) == ["A4", "B1"]
    file_paths = sorted(file for file in tmp_path.rglob("*") if file.is_file())
    assert [file.parent for file in file_paths] == [
        tmp_path / "batch_id=a",
        tmp_path / "batch_id=b",
    ]
    [replaced_dir] = stage.replaced_folders()
    assert get_staged_ids(Stage(spark, replaced_dir).files()) == ["A1", "A2", "A3"]


def test_replay_reads_only_requested_batch_directories(spark, lake, tmp_path, records):
    stage = Stage(spark, str(tmp_path / "stage"))
    stage.upload(records("a", ["A1"]).union(records("b", ["B1"])))
    assert [
        Path(file).parent.name for file in stage.files(["a", "gone"]).inputFiles()
    ] == ["batch_id=a"]
    assert_rows(
        bronze.replay_batches(lake, TICKETS, stage, ["a"]).select(
            "batch_id", "record_count"
        ),
        [("a", 1)],
    )
    [bronze_row] = lake.table(TICKETS.bronze).read().collect()
    assert (
        bronze_row.ticket_data
        in (tmp_path / "stage" / bronze_row.source_file).read_text()
    )


def test_failed_upload_leaves_batch_unchanged(spark, tmp_path, records):
    stage = Stage(spark, str(tmp_path))
    stage.upload(records("a", ["A1"]))
    with pytest.raises(Exception, match="cannot be used as a folder name"):
        stage.upload(records("a", ["A2"]).union(records("../b", ["B1"])))
    assert get_staged_ids(stage.files()) == ["A1"]


def test_batch_files_load_together_exactly_once(spark, lake, tmp_path, records):
    stage = Stage(spark, str(tmp_path / "stage"), document_bytes=100)
    for _ in range(2):
        stage.upload(records("a", ["T1", None, "T1"]))
        bronze.land_files(lake, TICKETS, stage.files())
        assert lake.table(TICKETS.bronze).read().count() == 3


def test_load_keeps_earliest_file_per_key_and_preserves_raw_records(spark, lake):
    extended_record = record("T1", seat={"row": "B", "no": [1, 2]}, note="é\n").replace(
        "[1, 2]", "[100.10, 12345678.5, 1e999]"
    )
    files = [
        (
            "batch_id=late/t.json",
            LATE,
            document(record("T1", status="refunded"), record("T2"), '"ping"'),
        ),
        ("batch_id=early/t.json", EARLY, document(extended_record, extended_record)),
    ]
    bronze.land_files(lake, TICKETS, make_df(spark, "stage_files", files))
    rows = (
        lake.table(TICKETS.bronze).read().orderBy("source_file", "record_no").collect()
    )
    expected = [
        ("early", 0, extended_record),
        ("early", 1, extended_record),
        ("late", 1, record("T2")),
        ("late", 2, '"ping"'),
    ]
    assert [(row.batch_id, row.record_no, row.ticket_data) for row in rows] == expected


def test_load_timestamps_increase_when_clock_moves_backwards(spark, lake, monkeypatch):
    for name, now in {"first": LATE, "second": EARLY}.items():
        monkeypatch.setattr(bronze, "utc_now", lambda now=now: now)
        bronze.land_files(
            lake,
            TICKETS,
            make_df(spark, "stage_files", [(name, EARLY, document(record(name)))]),
        )
    first_row, second_row = (
        lake.table(TICKETS.bronze).read().orderBy("source_file").collect()
    )
    assert LATE == first_row.loaded_at < second_row.loaded_at


def test_failed_batch_completes_after_file_is_repaired_and_replayed(spark, lake):
    audit_table = lake.table(AUDIT)
    audit_table.append(make_df(spark, "batch_id string", [("a",), ("a",), ("idle",)]))
    valid_file = ("batch_id=a/1.json", EARLY, document(record("T1")))
    unregistered_file = ("batch_id=unknown/1.json", EARLY, document(record("T3")))

    def read_audit_state():
        return audit_table.read().select(
            "batch_id", "status", "record_count_loaded", "error_message"
        )

    bronze.load_files(
        lake,
        TICKETS,
        make_df(
            spark,
            "stage_files",
            [valid_file, unregistered_file, ("batch_id=a/2.json", EARLY, '{"da')],
        ),
    )
    assert_rows(
        read_audit_state(),
        [("a", "FAILED", 1, "batch_id=a/2.json: not_json")] * 2
        + [("idle", "PENDING", None, None)],
    )
    assert_rows(
        lake.table(TICKETS.bad_files).read(),
        [("batch_id=a/2.json", "a", "not_json", '{"da')],
    )

    unselected_file = ("batch_id=idle/1.json", LATE, document(record("T4")))
    files_after_repair = [
        valid_file,
        unselected_file,
        ("batch_id=a/2.json", LATE, document(record("T2"))),
    ]
    bronze.replay_batches(
        lake, TICKETS, make_df(spark, "stage_files", files_after_repair), ["a"]
    )
    assert_rows(
        read_audit_state(),
        [("a", "BRONZE_COMPLETE", 2, None)] * 2 + [("idle", "PENDING", None, None)],
    )
    assert lake.table(TICKETS.bad_files).read().isEmpty()


def test_validation_quarantines_every_bad_file(spark, lake, awkward_tables):
    bad_files_df = (
        queries.stage_file_validation(spark, awkward_tables, lake)
        .filter("verdict != 'ok'")
        .drop("record_count")
    )
    assert set(values(bad_files_df, "verdict")) == {
        "zero_bytes",
        "not_json",
        "no_data_array",
    }
    assert_rows(
        lake.table(TICKETS.bad_files).read().select(*bad_files_df.columns), bad_files_df
    )


def test_externally_written_files_are_listed_by_relative_path(spark, tmp_path):
    file_path = tmp_path / "drop zone" / "batch_id=007" / "a b.json"
    file_path.parent.mkdir(parents=True)
    file_path.write_text("é", encoding="utf-8")
    (file_path.parent / "empty é.json").touch()
    (file_path.parent / "_SUCCESS").touch()
    files_df = (
        Stage(spark, str(file_path.parents[1]))
        .files()
        .select("relative_path", "batch_id", "size_bytes", "file_text")
    )
    assert_rows(
        files_df,
        [
            ("batch_id=007/a b.json", "007", 2, "é"),
            ("batch_id=007/empty é.json", "007", 0, ""),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [control.batch_register, control.batch_status_update, control.watermark_advance],
)
def test_control_queries_are_idempotent(spark, lake, awkward_tables, query):
    assert_rows(query(spark, awkward_tables, lake), query(spark, awkward_tables, lake))


def test_approx_seen_keys_has_no_false_negatives(spark, awkward_tables, empty_tables):
    for data_dir in (get_test_data_dir("sf0.01"), awkward_tables, empty_tables):
        approx_by_key = {
            row.ticket_id: row
            for row in queries.approx_seen_keys(spark, data_dir).collect()
        }
        _, exact_rows = run_sql(queries.EXACT_SEEN_KEYS_SQL, data_dir)
        assert {key: row.staged_records for key, row in approx_by_key.items()} == {
            key: count for key, count, _ in exact_rows
        }
        assert all(approx_by_key[key].maybe_seen for key, _, seen in exact_rows if seen)
        false_positive_flags = [
            approx_by_key[key].maybe_seen for key, _, seen in exact_rows if not seen
        ]
        assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 1


def test_bloom_filters_grow_with_bronze(spark, lake):
    ids_df = spark.range(30_000).selectExpr("id", "cast(id AS string) AS ticket_id")
    assert (
        seen_keys.flag_maybe_seen(lake, TICKETS, ids_df).filter("maybe_seen").isEmpty()
    )
    bronze_exprs = [
        "'b' AS batch_id",
        "to_json(struct(ticket_id)) AS ticket_data",
        "'f' AS source_file",
    ]
    for predicate in ("id < 100", "id BETWEEN 100 AND 199", "id BETWEEN 200 AND 19999"):
        lake.table(TICKETS.bronze).append(
            ids_df.filter(predicate).selectExpr(*bronze_exprs)
        )
        bloom_table = seen_keys.update_bloom_filters(lake, TICKETS)
    flagged_ids = values(
        seen_keys.flag_maybe_seen(lake, TICKETS, ids_df).filter("maybe_seen"), "id"
    )
    assert flagged_ids[:20_000] == list(range(20_000)) and len(flagged_ids) < 20_050
    assert len(bloom_table.head().notes["sizes"]) == 2
