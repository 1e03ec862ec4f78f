"""Tests that the cost of an incremental load scales with the changed data, not with the size of the tables."""

from contextlib import contextmanager

import pytest

from tallylake.jobs.control import AUDIT
from tallylake.jobs.ingest import ingest_table
from tallylake.jobs.silver import newest_load, refresh_silver
from tallylake.storage.table import ROWS_PER_FILE_SETTING
from tallylake.streaming.arrivals import FILE_REGISTER, register_files
from tallylake.tickets import TICKETS
from tests.support import parse_timestamp, make_df, record, settings, values

HISTORY_ROW_COUNT = 200_000


@pytest.fixture(autouse=True)
def small_files(spark):
    with settings(spark, {ROWS_PER_FILE_SETTING: "5000"}):
        yield


@contextmanager
def measured(spark):
    """Yield a dict that is filled on exit with the block's counts of ``jobs`` and input ``rows`` from Spark metrics."""
    context = spark.sparkContext._jsc.sc()
    metrics = {}
    scheduler = context.dagScheduler()
    first_job = scheduler.numTotalJobs()
    first_stage = int(scheduler.nextStageId())
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stages = map(
        context.statusStore().lastStageAttempt,
        range(first_stage, int(scheduler.nextStageId())),
    )
    metrics.update(
        jobs=scheduler.numTotalJobs() - first_job,
        rows=sum(stage.inputRecords() for stage in stages),
    )


def test_scattered_updates_read_and_rewrite_only_affected_files(spark, lake):
    def append_to_bronze(loaded_at, ticket_numbers):
        rows = [
            (
                "b",
                record(f"T{number:06}", status="refunded"),
                "f",
                parse_timestamp(loaded_at),
            )
            for number in ticket_numbers
        ]
        lake.table(TICKETS.bronze).append(make_df(spark, "raw_tickets", rows))

    history_df = spark.range(HISTORY_ROW_COUNT).selectExpr(
        "format_string('T%06d', id) AS ticket_id",
        "timestamp_ntz'2025-03-03' + make_dt_interval(int(id / 3000)) AS purchase_timestamp",
        "'old' AS batch_id",
    )
    append_to_bronze("2025-06-01", [0])
    silver = refresh_silver(
        lake,
        TICKETS,
        start_from=history_df.unionByName(make_df(spark, "fact_tickets", []), True),
    )
    with measured(spark) as metrics:
        assert newest_load(silver) == parse_timestamp("2025-06-01")
    assert metrics["jobs"] == 0

    updated_numbers = range(7, HISTORY_ROW_COUNT, HISTORY_ROW_COUNT // 5)
    before_df = silver.read()
    affected_files = before_df.filter(
        before_df.ticket_id.isin([f"T{number:06}" for number in updated_numbers])
    ).select("_metadata.file_path")
    append_to_bronze("2025-06-02", updated_numbers)
    with measured(spark) as metrics:
        after_df = refresh_silver(lake, TICKETS).read()
    rewritten_files = {
        file.replace("///", "/")
        for file in set(before_df.inputFiles()) - set(after_df.inputFiles())
    }
    assert (
        rewritten_files == set(values(affected_files, "file_path"))
        and len(rewritten_files) == 5
    )
    assert metrics["rows"] < HISTORY_ROW_COUNT / 3
    assert (
        after_df.count(),
        after_df.filter("ticket_status = 'refunded'").count(),
    ) == (HISTORY_ROW_COUNT, 6)


def test_small_ingest_avoids_full_scan_of_bronze_key_and_audit_tables(spark, lake):
    history_df = spark.range(HISTORY_ROW_COUNT).selectExpr(
        "format_string('1999-%06d', id) AS batch_id",
        "to_json(named_struct('ticket_id', format_string('T%06d', id))) AS ticket_data",
        "format_string('batch_id=1999-%06d/t.json', id) AS source_file",
    )
    lake.table(TICKETS.bronze).append(history_df)
    lake.table(AUDIT).append(history_df)
    sales = [
        ("U1", "2025-06-11"),
        ("U2", "2025-06-13"),
        ("T000007", "2025-06-13"),
        (None, "2025-06-13"),
    ]
    rows = [
        {
            "entity_name": "web",
            "ticket_id": key,
            "purchase_timestamp": parse_timestamp(time),
        }
        for key, time in sales
    ]
    ingest_table(
        lake,
        TICKETS,
        make_df(spark, "source_tickets", rows),
        parse_timestamp("2025-06-12"),
    )
    with measured(spark) as metrics:
        report = ingest_table(
            lake,
            TICKETS,
            make_df(spark, "source_tickets", rows),
            parse_timestamp("2025-06-14"),
        ).first()
    assert (report.record_count_expected, report.record_count_loaded) == (3, 2)
    assert metrics["rows"] < HISTORY_ROW_COUNT / 8 and metrics["jobs"] <= 40


def test_small_micro_batch_avoids_full_scan_of_stored_facts(spark, lake, tmp_path):
    def process_file_events(ids_df):
        changes = ids_df.selectExpr(
            "format_string('f%06d', id) AS relative_path",
            "'INSERT' AS file_action",
            "localtimestamp() AS changed_at",
        )
        changes.write.mode("append").parquet(str(tmp_path / "feed"))
        register_files(
            lake,
            spark.readStream.schema(changes.schema).parquet(str(tmp_path / "feed")),
        ).awaitTermination()

    process_file_events(spark.range(HISTORY_ROW_COUNT))
    with measured(spark) as metrics:
        process_file_events(spark.range(HISTORY_ROW_COUNT - 1, HISTORY_ROW_COUNT + 2))
    assert metrics["rows"] < HISTORY_ROW_COUNT / 8
    assert (
        lake.table(FILE_REGISTER.summary).read().groupBy().sum("uploads").first()[0]
        == HISTORY_ROW_COUNT + 3
    )
