"""Streams fed in pieces and stopped in the middle of a micro-batch. The cut-off document is made up for the tests."""

import shutil
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallylake.jobs import ingest
from tallylake.jobs.control import AUDIT
from tallylake.queries import bronze, control, gold, monitoring, silver
from tallylake.sources import datasets
from tallylake.streaming import layers, monitors, runner
from tallylake.streaming.arrivals import load_files_from_folder
from tallylake.tickets import TICKETS
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    document,
    make_df,
    record,
    run_sql,
    stopped_before_commit,
    values,
)


@contextmanager
def stopped_after_micro_batch():
    """Inject a crash after a micro-batch is applied but before Spark commits it, and expect the block to raise."""
    original_start = runner.start

    def start_with_crash(lake, name, stream, apply, every):
        def apply_and_crash(batch_df, epoch):
            apply(batch_df, epoch)
            raise SimulatedCrash("stopped for the test")

        return original_start(lake, name, stream, apply_and_crash, every)

    with patch.object(runner, "start", start_with_crash):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            yield


@pytest.fixture
def feed(awkward_tables, tmp_path):
    """Copy the test tables and write the named one in chunks, yielding the data directory after each chunk."""

    def write_chunks(table_name, num_chunks):
        data_dir = shutil.copytree(
            awkward_tables,
            tmp_path / "tables",
            ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        )
        (data_dir / f"{table_name}.parquet").mkdir()
        arrow_table = pq.read_table(Path(awkward_tables) / f"{table_name}.parquet")
        for chunk_index in range(num_chunks):
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(
                arrow_table[chunk_index::num_chunks], tmp_path / "next.parquet"
            )
            (tmp_path / "next.parquet").rename(
                data_dir / f"{table_name}.parquet" / f"{chunk_index}.parquet"
            )
            yield str(data_dir)

    return write_chunks


@pytest.mark.parametrize(
    ("query", "statement", "source", "written_tables"),
    [
        (
            bronze.stream_new_files,
            bronze.STREAM_NEW_FILES_SQL,
            "stage_changes",
            ["file_uploads", "arrived_files"],
        ),
        (
            silver.stream_silver_upsert,
            silver.STREAM_SILVER_UPSERT_SQL,
            "raw_tickets",
            ["live_tickets"] * 2,
        ),
        (
            gold.stream_revenue,
            gold.STREAM_REVENUE_SQL,
            "raw_tickets",
            ["live_tickets", "running_revenue"],
        ),
        (
            control.stream_batch_timeouts,
            control.STREAM_BATCH_TIMEOUTS_SQL,
            "control_calls",
            ["batch_calls", "batch_outcomes"],
        ),
        (
            monitoring.stream_load_monitor,
            monitoring.STREAM_LOAD_MONITOR_SQL,
            "raw_tickets",
            ["load_windows"] * 2,
        ),
    ],
    ids=["files", "silver", "revenue", "timeouts", "monitor"],
)
def test_stream_matches_sql_after_chunking_crashes_and_replay(
    spark, lake, feed, query, statement, source, written_tables
):
    for crash_table, data_dir in zip(
        [None, *written_tables], feed(source, 3), strict=True
    ):
        if crash_table:
            with stopped_before_commit(crash_table):
                query(spark, data_dir, lake)
        else:
            with stopped_after_micro_batch():
                query(spark, data_dir, lake)
        assert_matches_sql(query(spark, data_dir, lake), statement, data_dir)
    if "live_tickets" in written_tables:
        assert_matches_sql(
            layers.get_streaming_quarantine_table(lake, TICKETS).read(),
            silver.BRONZE_REJECTS_SQL,
            data_dir,
        )


def test_change_feed_files_are_loaded_exactly_once_across_chunks(spark, lake, feed):
    for crash_table, data_dir in zip(
        ["raw_tickets", "batch_audit"], feed("stage_changes", 2), strict=True
    ):
        with stopped_before_commit(
            crash_table, occurrence=2 if crash_table == "raw_tickets" else 1
        ):
            bronze.stream_bronze_load(spark, data_dir, lake)
        loaded_df = bronze.stream_bronze_load(spark, data_dir, lake)

    _, expected_rows = run_sql(bronze.STREAM_BRONZE_LOAD_SQL, data_dir)
    assert values(loaded_df, "ticket_id") == sorted(row[0] for row in expected_rows)
    per_file_sql = f"SELECT ticket_id, source_file, batch_id, count(*) FROM ({bronze.FLATTEN_ENVELOPES_SQL}) GROUP BY ALL"
    assert set(loaded_df.collect()) <= set(run_sql(per_file_sql, data_dir)[1])
    appended_df = lake.table(TICKETS.bronze).read().dropna(subset=["record_no"])
    assert (
        appended_df.groupBy("source_file", "record_no")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    bad_file_batches_df = (
        lake.table(AUDIT)
        .read()
        .join(lake.table(TICKETS.bad_files).read(), "batch_id", "left_semi")
    )
    assert set(values(bad_file_batches_df, "status")) == {"FAILED"}


def test_running_stream_keeps_sink_table_up_to_date(spark, lake, feed):
    chunks = feed("raw_tickets", 2)
    data_dir = next(chunks)
    query = monitors.monitor_loads(
        lake, datasets.stream(spark, data_dir, "raw_tickets"), every="100 milliseconds"
    )
    try:
        for _ in chain([data_dir], chunks):
            query.processAllAvailable()
            assert_matches_sql(
                lake.table(monitors.LOAD_WINDOWS).read(),
                monitoring.STREAM_LOAD_MONITOR_SQL,
                data_dir,
            )
    finally:
        query.stop()


def test_table_source_delivers_committed_rows_exactly_once(spark, lake):
    table = lake.table(TICKETS.bronze)

    def append_record(payload, loaded_at):
        table.append(
            make_df(
                spark, "raw_tickets", [("b", payload, "f", parse_timestamp(loaded_at))]
            )
        )

    def run_monitor_and_get_counts():
        monitors.monitor_loads(lake, table).awaitTermination()
        return values(lake.table(monitors.LOAD_WINDOWS).read(), "bronze_rows")

    append_record(record("T1"), "2025-06-02 10:00")
    with stopped_before_commit("raw_tickets"):
        append_record(record("T2"), "2025-06-02 10:01")
    assert run_monitor_and_get_counts() == [1]
    append_record(record("T3"), "2025-06-02 10:02")
    table.compact()
    append_record(record("T4"), "2025-06-02 10:03")
    assert run_monitor_and_get_counts() == [3]


def test_new_files_are_loaded_incrementally(spark, lake, tmp_path):
    lake.table(AUDIT).append(
        make_df(spark, "batch_id string", [("007",), ("008",), ("009",), ("010",)])
    )
    uploads = [
        {
            "batch_id=007/t.json": document(record("T1")),
            "batch_id=008/cut.json": '{"data": [{',
        },
        {
            "batch_id=008/t.json": document(record("T1"), record("T2")).replace(
                ", ", ",\n"
            )
        },
        {"batch_id=009/empty.json": ""},
        {"batch_id=010/t.json": document(), "batch_id=010/empty.json": ""},
    ]
    for files in uploads:
        for name, content in files.items():
            (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "drop" / name).write_text(content)
        load_files_from_folder(lake, TICKETS, str(tmp_path / "drop")).awaitTermination()
    bronze_df = (
        lake.table(TICKETS.bronze).read().select(TICKETS.record_key(), "source_file")
    )
    assert_rows(
        bronze_df, [("T1", "batch_id=007/t.json"), ("T2", "batch_id=008/t.json")]
    )
    audit_df = (
        lake.table(AUDIT).read().select("batch_id", "status", "record_count_loaded")
    )
    failed_batches = [("008", "FAILED", 1), ("009", "FAILED", 0), ("010", "FAILED", 0)]
    assert_rows(audit_df, [("007", "BRONZE_COMPLETE", 1), *failed_batches])
    assert values(lake.table(TICKETS.bad_files).read(), "verdict") == [
        "not_json",
        "zero_bytes",
        "zero_bytes",
    ]


def test_stage_load_is_idempotent_across_crash_and_reupload(spark, lake):
    sales = [
        ("T1", "2025-06-02"),
        (None, "2025-06-02"),
        ("T1", "2025-06-03"),
        ("T2", "2025-06-03"),
        ("T3", None),
    ]
    rows = [
        {"ticket_id": key, "purchase_timestamp": sold_at and parse_timestamp(sold_at)}
        for key, sold_at in sales
    ]
    stage_path = ingest.get_stage(lake, TICKETS).folder.path
    ingest.stage_by_day(lake, TICKETS, make_df(spark, "source_tickets", rows[:2]))
    with stopped_after_micro_batch():
        load_files_from_folder(lake, TICKETS, stage_path).awaitTermination()
    ingest.stage_by_day(lake, TICKETS, make_df(spark, "source_tickets", rows))
    load_files_from_folder(lake, TICKETS, stage_path).awaitTermination()
    assert all(
        Path(stage_path, name).exists()
        for name in values(lake.table(TICKETS.bronze).read(), "source_file")
    )
    counts = {"20250602": (2, 2, 1), "20250603": (2, 1, 0), "undated": (1, 1, 0)}
    assert_rows(
        ingest.build_stage_report(lake, TICKETS),
        [(batch, "BRONZE_COMPLETE", *row) for batch, row in counts.items()],
    )


def test_reuploading_repaired_or_extended_batch_loads_only_new_records(spark, lake):
    stage_folder = ingest.get_stage(lake, TICKETS).folder
    stage_folder.publish_text("batch_id=undated/empty.json", "")
    load_files_from_folder(lake, TICKETS, stage_folder.path).awaitTermination()
    for ids in (["T1", None], ["T1", None, "T2"]):
        ingest.stage_by_day(
            lake,
            TICKETS,
            make_df(spark, "source_tickets", [{"ticket_id": key} for key in ids]),
        )
        load_files_from_folder(lake, TICKETS, stage_folder.path).awaitTermination()
        assert_rows(
            ingest.build_stage_report(lake, TICKETS),
            [("undated", "BRONZE_COMPLETE", len(ids), len(ids), 1)],
        )


def test_revenue_stream_catches_up_after_standalone_silver_run(
    spark, lake, awkward_tables
):
    silver.stream_silver_upsert(spark, awkward_tables, lake)
    assert_matches_sql(
        gold.stream_revenue(spark, awkward_tables, lake),
        gold.STREAM_REVENUE_SQL,
        awkward_tables,
    )


def test_sink_table_rejects_stream_after_checkpoint_reset(spark, lake, awkward_tables):
    table = lake.table(TICKETS.bronze)

    def run_stream(checkpoint_name):
        def append_batch(batch_df, epoch):
            runner.apply_once(
                table, epoch, lambda metadata: table.append(batch_df, metadata)
            )

        stream_df = datasets.stream(spark, awkward_tables, "raw_tickets")
        runner.start(
            lake, checkpoint_name, stream_df, append_batch, None
        ).awaitTermination()

    run_stream("first")
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        run_stream("new")
