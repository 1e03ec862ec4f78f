"""Load staged files into Bronze and finalize their batches in the audit table.

Bronze is insert-only, and each key is loaded from the first file that contains it. Loads are
idempotent, which makes retries, redeliveries and replays safe.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, format_string, lit, struct, when

from tallylake.functions.text import batch_id_of, strip_digest_suffix
from tallylake.functions.times import moment, utc_now
from tallylake.jobs.control import update_batches
from tallylake.operators.merge import high_water_mark, prefilter_by_keys, union_by_name
from tallylake.plans import control, documents
from tallylake.plans.silver import with_record_key
from tallylake.runtime.scratch import materialize, materialized, materialize_small
from tallylake.runtime.threads import run_concurrently
from tallylake.sources.declaration import Source
from tallylake.sources.stage import Stage
from tallylake.storage.lake import Lake
from tallylake.storage.table import Table


def load_files(lake: Lake, source: Source, files: DataFrame) -> DataFrame:
    """Load ``files`` into Bronze, then finalize their batches. Returns the result of ``finalize_batches``."""
    return finalize_batches(lake, source, land_files(lake, source, files))


def load_from_stage(
    lake: Lake, source: Source, stage: Stage, files: DataFrame
) -> DataFrame:
    """Load a subset of a stage's files, like ``load_files``.

    Quarantined files that were removed from their batch's folder are released and no longer fail the batch.
    """
    batches_df = land_files(lake, source, files)
    quarantine_df = lake.table(source.bad_files).read()
    bad_files_df = quarantine_df.filter("batch_id != ''").join(
        batches_df, "batch_id", "left_semi"
    )
    if failed_ids := [
        row.batch_id for row in bad_files_df.select("batch_id").distinct().collect()
    ]:
        with materialized(
            bad_files_df.join(stage.files(failed_ids), "relative_path", "left_anti")
        ) as removed_df:
            quarantine_files(
                lake,
                source,
                removed_df.withColumn("verdict", lit(documents.VERDICT_OK)),
            )
    return finalize_batches(lake, source, batches_df)


def replay_batches(
    lake: Lake,
    source: Source,
    files: Stage | DataFrame,
    batch_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Reload the given batches, or all batches by default. Only records missing from Bronze are inserted.

    ``files`` is a stage or a DataFrame of files. For a stage, only the selected batches' folders are read.
    """
    if isinstance(files, Stage):
        return load_from_stage(lake, source, files, files.files(batch_ids))
    replay_df = (
        files
        if batch_ids is None
        else files.filter(batch_id_of(col("relative_path")).isin(list(batch_ids)))
    )
    return load_files(lake, source, replay_df)


def land_files(lake: Lake, source: Source, files: DataFrame) -> DataFrame:
    """Append the new records in ``files`` to Bronze and quarantine invalid files.

    Files are loaded in ``arrival`` order, with ties loaded together. Without that column, they are ordered by
    ``last_modified`` and path. Returns batch_id, files and records_staged for each batch.
    """
    if "arrival" not in files.columns:
        files = files.withColumn("arrival", struct("last_modified", "relative_path"))
    metrics = Observation()

    def parse_files() -> DataFrame:
        any_bad = bool_or(col("verdict") != documents.VERDICT_OK).alias("any_bad")
        return stack.enter_context(
            materialized(
                documents.explode_records(files, source.key).observe(metrics, any_bad)
            )
        )

    def update_quarantine() -> None:
        if metrics.get["any_bad"] or lake.table(source.bad_files).exists():
            quarantine_files(lake, source, documents.get_file_rows(parsed_df))

    with ExitStack() as stack:
        parsed_df, loaded_keys_df, loaded_at = run_concurrently(
            lake.spark,
            parse_files,
            lambda: update_key_index(lake, source).read(),
            lambda: _next_load_time(lake, source),
        )
        _, _, batches_df = run_concurrently(
            lake.spark,
            lambda: _append_to_bronze(
                lake,
                source,
                documents.filter_new_records(parsed_df, loaded_keys_df),
                loaded_at,
            ),
            update_quarantine,
            lambda: materialize(documents.summarize_batches(parsed_df)),
        )
    return batches_df


def update_key_index(lake: Lake, source: Source) -> Table:
    """Incrementally update the index of loaded keys from Bronze, parsing each Bronze row only once."""
    index = lake.table(source.landed_keys)
    path = strip_digest_suffix(col("source_file"))
    index.follow(
        lake.table(source.bronze),
        lambda df: with_record_key(df, source).withColumn("source_file", path),
    )
    return index


def quarantine_files(lake: Lake, source: Source, validation_df: DataFrame) -> None:
    """Quarantine the invalid files in ``validation_df`` and release those that are now valid."""

    def merge_results(existing_df: DataFrame) -> DataFrame:
        invalid_df = validation_df.filter(
            col("verdict") != documents.VERDICT_OK
        ).select(*existing_df.columns)
        return existing_df.join(
            validation_df, "relative_path", "left_anti"
        ).unionByName(invalid_df)

    lake.table(source.bad_files).rewrite(
        validation_df.select("relative_path"), merge_results
    )


def finalize_batches(
    lake: Lake,
    source: Source,
    batches: DataFrame,
    extra_errors_df: DataFrame | None = None,
) -> DataFrame:
    """Mark each of ``batches`` as complete, or as failed if any of its files is quarantined.

    A batch also fails if ``extra_errors_df`` has an error_message for its batch_id. Returns ``batches`` with
    status, error_message and record_count, which is the batch's total row count in Bronze.
    """
    file_error = format_string("%s: %s", "relative_path", "verdict").alias(
        "error_message"
    )
    bronze_df = prefilter_by_keys(
        lake.table(source.bronze).read(), batches.select("batch_id")
    )
    quarantine_df = lake.table(source.bad_files).read().select("batch_id", file_error)
    errors_df = (
        quarantine_df
        if extra_errors_df is None
        else quarantine_df.unionByName(extra_errors_df)
    )
    by_batch = union_by_name(
        [bronze_df.select("batch_id", lit(1).alias("row")), errors_df]
    ).groupBy("batch_id")
    totals_df = by_batch.agg(
        count("row").alias("record_count"),
        F.min("error_message").alias("error_message"),
    )
    status = when(col("error_message").isNull(), control.COMPLETE).otherwise(
        control.FAILED
    )
    result_df = materialize_small(
        batches.join(totals_df, "batch_id", "left")
        .fillna({"record_count": 0})
        .withColumn("status", status)
    )
    update_batches(lake, result_df.withColumn("called_at", moment(utc_now())))
    return result_df


def _next_load_time(lake: Lake, source: Source) -> datetime:
    """Return the current time, or one microsecond after the last load if the clock is behind it.

    Load timestamps must strictly increase, because Silver skips rows at or below its high-water mark.
    """
    bronze = lake.table(source.bronze)
    if recorded_time := bronze.head().notes.get("loaded_at"):
        last_loaded_at = datetime.fromisoformat(recorded_time)
    else:
        existing_df = union_by_name(
            table.read().select("loaded_at")
            for table in (bronze, lake.table(source.silver))
        )
        last_loaded_at = high_water_mark(existing_df, "loaded_at") or datetime.min
    return max(utc_now(), last_loaded_at + timedelta(microseconds=1))


def _append_to_bronze(
    lake: Lake, source: Source, records_df: DataFrame, loaded_at: datetime
) -> None:
    renamed_df = records_df.withColumnsRenamed(
        {"record": source.record_column, "relative_path": "source_file"}
    )
    bronze_df = renamed_df.withColumn("loaded_at", moment(loaded_at))
    lake.table(source.bronze).append(bronze_df, {"loaded_at": loaded_at.isoformat()})
