"""Run the scheduled production pipeline: ingestion, models, then data quality checks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallylake.functions.times import utc_now
from tallylake.jobs.ingest import ingest_api, ingest_table
from tallylake.jobs.models import publish_models, run_checks, run_models
from tallylake.operators.checks import CheckResult
from tallylake.sources.page_requests import Endpoint
from tallylake.storage.lake import Lake
from tallylake.tickets import API_TICKETS, TICKETS


@dataclass(frozen=True)
class ScheduledRun:
    """Ingestion report and check results. ``checks.require_passed()`` raises if downstream jobs should be blocked."""

    ingest: DataFrame
    checks: CheckResult


def run_schedule(
    lake: Lake,
    feed: DataFrame | Endpoint,
    source_time: datetime | None = None,
    entities: Sequence[str] = (TICKETS.entity,),
    publish: bool = False,
) -> ScheduledRun:
    """Ingest the vendor table as of ``source_time``, or ``entities`` from a live API, then build and validate the models.

    Ingestion returns only after every batch is finalized in the audit table, and a failed or empty feed does not
    block other work. The models process all Bronze rows not yet in Silver, so tickets loaded by an interrupted
    run also reach Gold. With ``publish``, tables that pass the checks replace those in the catalog.
    """
    lake.table(TICKETS.bronze).create()
    if isinstance(feed, Endpoint):
        source = API_TICKETS
        report = ingest_api(lake, API_TICKETS, feed, list(entities))
    else:
        source = TICKETS
        report = ingest_table(lake, TICKETS, feed, source_time or utc_now())
    run_models(lake, source=source)
    checks = run_checks(lake)
    if publish and checks.passed:
        publish_models(lake)
    return ScheduledRun(report, checks)
