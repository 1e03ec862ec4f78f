"""Read a paginated, rate-limited API into a DataFrame.

Reading produces a request log with one row per attempt, which ``plans.pages`` converts into runs
and records. A recorded log can therefore be replayed in place of the live API, and retries of
downstream Spark tasks never call the API again.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.times import utc_now
from tallylake.operators.numbering import number_rows
from tallylake.plans import pages
from tallylake.runtime.files import escape_glob
from tallylake.runtime.scratch import checkpoint, materialize
from tallylake.sources.datasets import SCHEMAS
from tallylake.sources.page_requests import BACKFILL_PAGE_SIZE, PAGE_SIZE, Endpoint

REQUEST_LOG = SCHEMAS["api_responses"]
DEFAULT_CONNECTIONS = 8


def is_live_api(address: str) -> bool:
    """Return whether ``address`` is a live API URL rather than the path of a recorded request log."""
    return address.startswith(("http://", "https://"))


def read_api(
    spark: SparkSession,
    address: str,
    token: str | None = None,
    since: str | None = None,
    page_size: int | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Read all pages after the watermark ``since`` and return the request log.

    An HTTP(S) ``address`` is called with the bearer ``token``. Any other address is read as a recorded
    Parquet request log and filtered to the runs that match the given arguments.
    """
    if not is_live_api(address):
        log_df = spark.read.schema(REQUEST_LOG).parquet(escape_glob(address))
        for column, value in {
            "entity_name": entity,
            "since": since,
            "per_page": page_size,
        }.items():
            log_df = log_df if value is None else log_df.where(col(column) == value)
        return log_df
    extract_df = spark.range(1).select(
        lit(f"run-{uuid.uuid4().hex}").alias("run_id"),
        lit(entity or "").alias("entity_name"),
        lit(since).cast("string").alias("since"),
        lit(page_size or (PAGE_SIZE if since else BACKFILL_PAGE_SIZE)).alias(
            "per_page"
        ),
    )
    return fetch_all_pages(Endpoint(address, token), extract_df)


def fetch_all_pages(
    endpoint: Endpoint,
    extracts_df: DataFrame,
    connections: int = DEFAULT_CONNECTIONS,
    logged: int = 0,
) -> DataFrame:
    """Fetch every page of ``extracts_df`` (run_id, entity_name, since, per_page) on the executors.

    Each first page gives the page count, and the remaining pages are fetched by at most ``connections``
    concurrent tasks. If a source grows during the fetch, additional rounds fetch the new pages.
    Request numbers are offset by ``logged``, the number of requests from earlier fetches.
    """
    pending_df = extracts_df.select(
        "run_id", "entity_name", "since", "per_page", lit(1).alias("page_no")
    )
    log_df = _fetch(endpoint, pending_df, connections, logged)
    while not (
        pending_df := checkpoint(pages.pending_pages(log_df, endpoint.max_attempts))
    ).isEmpty():
        log_df = log_df.unionByName(
            _fetch(endpoint, pending_df, connections, logged + log_df.count())
        )
    return log_df


def _fetch(
    endpoint: Endpoint, pending_df: DataFrame, connections: int, logged: int
) -> DataFrame:
    log_schema = StructType.fromDDL(REQUEST_LOG)
    arrow_schema = to_arrow_schema(log_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            responses = endpoint.attempts(
                page["entity_name"], page["since"], page["per_page"], page["page_no"]
            )
            log_rows = [
                {
                    **page,
                    **response._asdict(),
                    "request_no": attempt,
                    "requested_at": utc_now(),
                }
                for attempt, response in enumerate(responses)
            ]
            yield pa.RecordBatch.from_pylist(log_rows, arrow_schema)

    partitioned_df = pending_df.repartition(
        connections, "run_id", "page_no"
    ).sortWithinPartitions("page_no")
    responses_df = materialize(partitioned_df.mapInArrow(fetch_partition, log_schema))
    numbered_df = number_rows(
        responses_df, ["run_id", "page_no", "request_no"], "number"
    )
    return numbered_df.withColumn("request_no", col("number") + logged).drop("number")
