"""Full and incremental refreshes of Silver from Bronze."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from tallylake.functions.times import truncate_to_date, truncate_to_week
from tallylake.operators.merge import high_water_mark, filter_after_watermark
from tallylake.operators.skew import lookup_join
from tallylake.plans import silver
from tallylake.runtime.scratch import materialize, split_by, tidy
from tallylake.runtime.threads import run_concurrently
from tallylake.sources.declaration import Source
from tallylake.storage.lake import Lake
from tallylake.storage.table import Table, TableSpec

_IMPORT_LOG_SCHEMA = "week_start date, bronze_rows bigint, inserted bigint, updated bigint, silver_rows bigint"


class UnreadableRecord(ValueError):
    """Raised when a strict refresh encounters a record whose values cannot be parsed."""


def refresh_silver(
    lake: Lake,
    source: Source,
    full_refresh: bool = False,
    strict: bool = False,
    start_from: DataFrame | None = None,
) -> Table:
    """Upsert the Bronze rows loaded after Silver's watermark, or rebuild the table if requested or missing.

    The watermark is based on load time, so late-arriving records are always included. Only files that
    contain a changed key are rewritten. Records that cannot be cast are quarantined; with ``strict``, a
    malformed record fails the run before anything is merged. A missing table can be bootstrapped from
    the existing rows in ``start_from``, which are written while Bronze is being parsed.
    """
    bronze, table, quarantine = (
        lake.table(spec) for spec in (source.bronze, source.silver, source.rejects)
    )
    bootstrap = start_from is not None and not full_refresh and not table.exists()
    rebuild = full_refresh or not (bootstrap or table.exists())
    # Bronze directories processed by an earlier run contain no new rows, so skip listing them.
    last_processed = 0 if rebuild else table.head().notes.get("bronze_version", 0)
    latest = bronze.head().version
    if latest == last_processed and not (rebuild or bootstrap):
        return table

    def read_new_rows() -> (
        tuple[datetime | None, DataFrame, DataFrame, datetime | None]
    ):
        watermark = (
            None
            if rebuild
            else (
                high_water_mark(start_from, "loaded_at")
                if bootstrap
                else newest_load(table)
            )
        )
        pending_df = filter_after_watermark(
            bronze.read(latest, without=last_processed), "loaded_at", watermark
        )
        return watermark, *_split_latest_and_rejected(pending_df, source, strict)

    def write_quarantine() -> None:
        if rebuild:
            quarantine.replace(rejected_df)
        else:
            quarantine.append(
                _exclude_processed_loads(
                    rejected_df,
                    filter_after_watermark(quarantine.read(), "loaded_at", watermark),
                )
            )

    with tidy():
        bootstrap_tasks = [partial(table.replace, start_from)] if bootstrap else []
        watermark, updates_df, rejected_df, max_loaded_at = run_concurrently(
            lake.spark, read_new_rows, *bootstrap_tasks
        )[0]
        max_loaded_at = max_loaded_at or watermark
        checkpoint = {
            "bronze_version": latest,
            "newest_load": max_loaded_at and max_loaded_at.isoformat(),
        }
        merge = (
            partial(table.replace, updates_df, checkpoint)
            if rebuild
            else partial(table.upsert, updates_df, source.key, checkpoint)
        )
        # Commit the quarantine first: once Silver's checkpoint advances, no later run reads these rows again.
        with table.committing_last():
            run_concurrently(lake.spark, merge, write_quarantine)
    return table


def newest_load(table: Table) -> datetime | None:
    """Return the latest load time in a Silver table, using commit metadata when available to avoid a scan."""
    stored_watermark = table.head().notes.get("newest_load")
    return (
        datetime.fromisoformat(stored_watermark)
        if stored_watermark
        else high_water_mark(table.read(), "loaded_at")
    )


def rebuild_quarantine(lake: Lake, source: Source) -> Table:
    """Overwrite the quarantine table with all rejected Bronze rows, leaving Silver unchanged."""
    quarantine = lake.table(source.rejects)
    quarantine.replace(silver.rejected_rows(lake.table(source.bronze).read(), source))
    return quarantine


def backfill_by_week(lake: Lake, source: Source, history: DataFrame) -> Table:
    """Backfill an empty lake with historical Bronze rows, one load week at a time, refreshing Silver after each.

    This keeps each merge small when migrating a long history, and an interrupted backfill resumes
    from the week it had reached. Rows with a null load time belong to no week and are skipped.
    Returns the import log, which has one row per week.
    """
    bronze = lake.table(source.bronze)
    log = lake.table(TableSpec("orch", f"imported_{source.entity}", _IMPORT_LOG_SCHEMA))
    history_with_week = history.withColumn(
        "week", truncate_to_week(col("loaded_at")).cast("string")
    )
    with split_by(
        history_with_week.filter(col("week") > log.head().notes.get("week", "")), "week"
    ) as weeks:
        for week, week_df in weeks.items():
            if bronze.head().notes.get("week") != week:
                bronze.append(week_df, {"week": week})
            log.append(
                _build_import_log_entry(
                    week, week_df, refresh_silver(lake, source).read(), log.read()
                ),
                {"week": week},
            )
    return log


def _split_latest_and_rejected(
    pending_df: DataFrame, source: Source, strict: bool
) -> tuple[DataFrame, DataFrame, datetime | None]:
    """Parse once and return the latest valid row per key, the rejected rows, and the max load time of those valid rows."""
    is_rejected = col("reason").isNotNull()
    observation = Observation()
    classified_df = silver.triage(pending_df, source).observe(
        observation, F.max(when(~is_rejected, col("loaded_at"))).alias("newest")
    )
    df = materialize(
        classified_df.withColumn(
            source.record_column, when(is_rejected, col(source.record_column))
        )
    )
    if strict and (row := df.filter(silver.has_invalid_value(source)).first()):
        raise UnreadableRecord(
            f"{row.reason} in batch {row.batch_id}, file {row.source_file}"
        )
    return df.filter(~is_rejected), df.filter(is_rejected), observation.get["newest"]


def _exclude_processed_loads(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop rows whose file load is already in ``existing_df``, since an interrupted run may have written them."""
    load_key = struct("batch_id", "source_file", "loaded_at").alias("load")
    return lookup_join(
        df.select("*", load_key),
        existing_df.select(load_key).distinct(),
        "load",
        "left_anti",
    )


def _build_import_log_entry(
    week: str, week_df: DataFrame, silver_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Build one week's log entry. Inserts are the growth in Silver's row count; the week's other merged rows are updates."""
    week_start = lit(week).cast("date")
    counts = silver_df.agg(
        count("*").alias("silver_rows"),
        count_if(truncate_to_date(col("loaded_at")) >= week_start).alias("merged"),
    )
    inserted = col("silver_rows") - log_df.agg(zeroifnull(F.sum("inserted"))).scalar()
    entry = counts.withColumns(
        {
            "week_start": week_start,
            "bronze_rows": week_df.agg(count("*")).scalar(),
            "inserted": inserted,
        }
    )
    return entry.withColumn("updated", col("merged") - col("inserted"))
