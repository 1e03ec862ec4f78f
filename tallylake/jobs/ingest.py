"""Incremental ingestion: extract from the watermark, stage, load into Bronze, audit, then advance the watermark.

A run that fails before the last step leaves the watermark unchanged. The next run re-extracts
the same rows, and Bronze skips keys that already exist.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    lit,
    struct,
    translate,
    when,
    zeroifnull,
)

from tallylake.functions.text import pseudonym
from tallylake.functions.times import truncate_to_date, iso_text, moment, utc_now
from tallylake.jobs.bronze import finalize_batches, land_files
from tallylake.jobs.control import (
    AUDIT,
    WATERMARKS,
    advance_watermarks,
    register_batches,
)
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.merge import filter_new_keys, prefilter_by_keys, union_by_name
from tallylake.operators.skew import lookup_join
from tallylake.plans import control, documents, extracts, pages
from tallylake.plans.silver import with_record_key
from tallylake.runtime.scratch import materialize, materialize_small
from tallylake.runtime.sizing import coalesce_if_tiny
from tallylake.sources import api
from tallylake.sources.declaration import Source
from tallylake.sources.page_requests import MAX_ATTEMPTS, Endpoint
from tallylake.sources.stage import Stage, assign_unordered_positions
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec

REQUEST_LOG = TableSpec("raw", "api_responses", api.REQUEST_LOG)
SKIPPED = "SKIPPED"

_PAGES_PER_CHUNK = 200


class InvalidBookmark(ValueError):
    """Raised when a stored watermark is not a valid timestamp, so the start of the next extract is unknown."""


@dataclass(frozen=True)
class Delivery:
    """The batches of one ingestion run, to be loaded from the stage into Bronze.

    Attributes:
        batches: One row per batch: batch_id, entity_name, run_id, record_count, the new_watermark
            to set on success, and the ``arrival`` sort key.
        staged: IDs of the batches that have staged files.
    """

    lake: Lake
    source: Source
    batches: DataFrame
    staged: list[str]

    @classmethod
    def stage(
        cls, lake: Lake, source: Source, batches: DataFrame, records: DataFrame
    ) -> "Delivery":
        """Register ``batches`` before uploading their ``records``, so the audit row always exists before a load."""
        if batches.isEmpty():
            return cls(lake, source, batches, [])
        register_uploads(lake, source, batches)
        return cls(lake, source, batches, get_stage(lake, source).upload(records))

    def land(self) -> DataFrame:
        """Load the staged files into Bronze and finalize the batches. A batch with missing records fails.

        Returns ``batches`` with the status and loaded record_count written to the audit table.
        """
        if self.batches.isEmpty():
            return self.batches.withColumn("status", lit(control.COMPLETE))
        files = get_stage(self.lake, self.source).files(self.staged).drop("arrival")
        files_with_arrival = lookup_join(
            files, self.batches.select("batch_id", "arrival"), "batch_id"
        )
        load_results = land_files(self.lake, self.source, files_with_arrival)
        staged = zeroifnull(F.sum("records_staged"))
        expected = F.sum("record_count")
        error = when(
            staged != expected,
            format_string("the stage holds %d of %d records", staged, expected),
        )
        errors = (
            coalesce_if_tiny(union_by_name([self.batches, load_results]))
            .groupBy("batch_id")
            .agg(error.alias("error_message"))
        )
        return finalize_batches(
            self.lake, self.source, self.batches.drop("record_count"), errors
        )


def get_stage(lake: Lake, source: Source) -> Stage:
    """Return the stage for a source's batches."""
    return Stage(lake.spark, lake.path("raw", f"{source.entity}_stage"))


def register_uploads(lake: Lake, source: Source, batches: DataFrame) -> None:
    """Register ``batches`` (batch_id, entity_name, run_id, record_count) in the audit table with their stage paths."""
    audit_columns = {
        "source_name": lit(source.name),
        "stage_path": get_stage(lake, source).address(col("batch_id")),
        "called_at": moment(utc_now()),
    }
    register_batches(lake, batches.withColumns(audit_columns))


def stage_batches(
    lake: Lake, source: Source, records: DataFrame, run_id: str | None = None
) -> Delivery:
    """Register and upload ``records`` (batch_id, record) whose order within a batch does not matter."""
    batch_counts = records.groupBy("batch_id").agg(count("*").alias("record_count"))
    metadata = {"entity_name": lit(source.entity), "run_id": lit(run_id).cast("string")}
    batches = materialize_small(
        batch_counts.withColumns(metadata).withColumn("arrival", col("batch_id"))
    )
    return Delivery.stage(
        lake,
        source,
        batches,
        assign_unordered_positions(lookup_join(records, batches, "batch_id", "inner")),
    )


def stage_by_day(lake: Lake, source: Source, source_df: DataFrame) -> Delivery:
    """Register and upload the rows of a source table as one batch per day, named yyyyMMdd or ``undated``."""
    day = translate(truncate_to_date(col(source.time)).cast("string"), "-", "")
    records = source_df.select(
        coalesce(day, lit("undated")).alias("batch_id"), source.record_text()
    )
    return stage_batches(lake, source, records)


def build_stage_report(lake: Lake, source: Source) -> DataFrame:
    """Count the records staged and the rows loaded into Bronze for each audited batch in a source's stage.

    Columns: batch_id, status, records_staged, rows_landed and keyless_landed (loaded rows with a null key).
    """
    stage = get_stage(lake, source)
    audited = (
        lake.table(AUDIT)
        .read()
        .filter(col("stage_path") == stage.address(col("batch_id")))
    )
    landed = with_record_key(
        lake.table(source.bronze).read().filter(col("record_no").isNotNull()), source
    )
    return control.with_row_counts(
        materialize(audited.select("batch_id", "status")),
        records_staged=documents.flatten(stage.files()),
        rows_landed=landed,
        keyless_landed=landed.filter(col("record_key").isNull()),
    )


def with_audit_status(lake: Lake, batches: DataFrame) -> DataFrame:
    """Add each batch's latest status and record_count_loaded from the audit table."""
    audit_df = prefilter_by_keys(lake.table(AUDIT).read(), batches.select("batch_id"))
    latest_audit = latest_per_key(audit_df, ["batch_id"], ["updated_at"]).select(
        "batch_id", "status", "record_count_loaded"
    )
    return materialize_small(batches.join(latest_audit, "batch_id", "left"))


def advance_watermarks_for_batches(lake: Lake, audited: DataFrame) -> None:
    """Advance each entity's watermark past its complete batches in ``audited``, stopping at the first incomplete one."""
    is_complete = col("status").eqNullSafe(control.COMPLETE)
    if audited.filter(is_complete).isEmpty():
        return
    first_incomplete = F.min(when(~is_complete, col("arrival"))).over(
        Window.partitionBy("entity_name")
    )
    eligible = (
        coalesce_if_tiny(audited)
        .withColumn("stop", first_incomplete)
        .filter("stop IS NULL OR arrival < stop")
    )
    updates = latest_per_key(
        eligible.dropna(subset=["new_watermark"]), ["entity_name"], ["arrival"]
    )
    advance_watermarks(lake, updates.withColumn("called_at", moment(utc_now())))


def ingest_table(
    lake: Lake,
    source: Source,
    source_df: DataFrame,
    source_time: datetime,
    run_id: str | None = None,
    advance: bool = True,
) -> DataFrame:
    """Ingest every entity of a source table as of ``source_time``, the source system's current time.

    The watermark advances to ``source_time``, not to the latest record. With ``advance=False`` it is
    left unchanged, as if the run had failed just before the last step. Returns one row per entity:
    status, record_count_expected, record_count_loaded and the resulting last_watermark.
    """
    attempt_id = f"{source_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    batch_id = concat_ws("-", lit(attempt_id), pseudonym(col("entity_name")))
    watermark_table = lake.table(WATERMARKS)
    watermarks = watermark_table.read()
    window_df = extracts.extract_window(source_df, watermarks, source, source_time)
    extract = materialize(window_df.select("entity_name", source.record_text()))
    entities = materialize_small(
        extracts.count_extract_rows(source_df, watermarks, source, extract).select(
            "entity_name",
            "extract_mode",
            when(col("total") > 0, batch_id).alias("batch_id"),
            lit(run_id or attempt_id).alias("run_id"),
            col("total").alias("record_count"),
            iso_text(moment(source_time)).alias("new_watermark"),
            col("entity_name").alias("arrival"),
        )
    )
    batches = entities.dropna(subset=["batch_id"])
    records = assign_unordered_positions(
        lookup_join(extract, batches, "entity_name", "inner")
    )
    audited = Delivery.stage(lake, source, batches, records).land()
    if advance:
        advance_watermarks_for_batches(lake, audited)

    fallback_status = when(
        col("extract_mode") == extracts.INVALID, control.FAILED
    ).otherwise(SKIPPED)
    loaded = audited.select(
        "entity_name", "status", col("record_count").alias("record_count_loaded")
    )
    return (
        entities.join(loaded, "entity_name", "left")
        .join(watermark_table.read(), "entity_name", "left")
        .select(
            "entity_name",
            coalesce("status", fallback_status).alias("status"),
            col("record_count").alias("record_count_expected"),
            zeroifnull("record_count_loaded").alias("record_count_loaded"),
            "last_watermark",
        )
    )


def pull_api(
    lake: Lake,
    endpoint: Endpoint,
    entities: list[str],
    connections: int = api.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch each entity's pages after its stored watermark, append the requests to the request log and return them.

    Raises ``InvalidBookmark`` before sending any request if a watermark cannot be parsed.
    """
    entities_df = lake.spark.range(1).select(
        explode(lit(sorted(set(entities)))).alias("entity_name")
    )
    modes = extracts.with_extract_modes(
        entities_df,
        lake.table(WATERMARKS).read().filter(col("entity_name").isin(entities)),
    )
    if invalid := modes.filter(col("extract_mode") == extracts.INVALID).first():
        raise InvalidBookmark(
            f"The bookmark of {invalid.entity_name} is not a time: {invalid.last_watermark!r}"
        )
    request_params = modes.select(
        concat(lit(f"run-{uuid.uuid4().hex}-"), "entity_name").alias("run_id"),
        "entity_name",
        iso_text(col("since_utc")).alias("since"),
        extracts.page_size(endpoint.page_size, endpoint.backfill_page_size).alias(
            "per_page"
        ),
    )
    log = lake.table(REQUEST_LOG)
    requests = api.fetch_all_pages(
        endpoint, request_params, connections, logged=log.read().count()
    )
    log.append(requests)
    return requests


def stage_runs(
    lake: Lake, source: Source, parsed_log: pages.ParsedRequestLog
) -> Delivery:
    """Stage and register each complete, non-empty API run as a batch, unless that batch is already in Bronze."""
    completed = lake.table(AUDIT).read().filter(col("status") == control.COMPLETE)
    pending = pages.ParsedRequestLog(
        parsed_log.pages,
        materialize(filter_new_keys(parsed_log.staged_runs(), completed, "batch_id")),
    )
    records = pending.records().withColumns(
        {
            "section": expr(f"page_no div {_PAGES_PER_CHUNK}"),
            "position": struct("page_no", "record_no"),
        }
    )
    return Delivery.stage(lake, source, _get_run_batches(pending), records)


def ingest_requests(
    lake: Lake, source: Source, requests: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Stage and load the runs of a request log in start order, then advance the watermarks.

    Returns one row per run; see ``ParsedRequestLog.runs``.
    """
    parsed_log = pages.parse_request_log(requests, max_attempts)
    stage_runs(lake, source, parsed_log).land()
    advance_watermarks_for_batches(
        lake, with_audit_status(lake, _get_run_batches(parsed_log))
    )
    return parsed_log.runs


def ingest_api(
    lake: Lake,
    source: Source,
    endpoint: Endpoint,
    entities: list[str],
    connections: int = api.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Ingest ``entities`` from a live API. Returns the result of ``ingest_requests``."""
    return ingest_requests(
        lake,
        source,
        pull_api(lake, endpoint, entities, connections),
        endpoint.max_attempts,
    )


def _get_run_batches(parsed_log: pages.ParsedRequestLog) -> DataFrame:
    return parsed_log.staged_runs().withColumn("arrival", col("batch_id"))
