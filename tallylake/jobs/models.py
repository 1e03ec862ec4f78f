"""Run the ticket models in dependency order and run data quality checks on their output tables."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from tallylake.functions.times import utc_now
from tallylake.jobs.ingest import ingest_requests
from tallylake.jobs.silver import newest_load, refresh_silver
from tallylake.operators.checks import REPORT_SCHEMA, CheckResult, Suite, run_suite
from tallylake.operators.merge import union_by_name
from tallylake.plans import gold
from tallylake.runtime.scratch import materialized
from tallylake.runtime.threads import run_concurrently
from tallylake.sources.declaration import Source
from tallylake.storage.catalog import publish
from tallylake.storage.lake import Lake, MissingTable
from tallylake.storage.table import Table, TableSpec
from tallylake.tickets import (
    API_TICKETS,
    CHECKS,
    DIM_EVENTS,
    FACT_REVENUE,
    RUNNING_REVENUE,
    TICKETS,
)

MODEL_LAYERS = ("silver", "gold")
CHECK_REPORT = TableSpec("orch", "check_report", REPORT_SCHEMA)
RESTATEMENTS = TableSpec(
    "gold",
    "restated_revenue",
    "revenue_date date, event_id string, event_name string, category string, "
    "tickets_before bigint, tickets_after bigint, revenue_before decimal(20,2), revenue_after decimal(20,2)",
)

_MODELS = (TICKETS.silver, DIM_EVENTS, FACT_REVENUE)


def run_models(
    lake: Lake,
    layers: Collection[str] = MODEL_LAYERS,
    full_refresh: bool = False,
    strict: bool = False,
    source: Source = TICKETS,
) -> None:
    """Refresh Silver, then rebuild both Gold tables from it. If Silver fails, Gold is left unchanged."""
    if unknown := set(layers) - set(MODEL_LAYERS):
        raise ValueError(
            f"There are no models in {sorted(unknown)}; choose from {MODEL_LAYERS}"
        )
    if "silver" in layers:
        if not lake.table(source.bronze).exists():
            raise MissingTable(f"{lake.root} has no Bronze table to build Silver from")
        refresh_silver(lake, source, full_refresh, strict)
    if "gold" in layers:
        run_concurrently(
            lake.spark, lambda: rebuild_dimension(lake), lambda: rebuild_revenue(lake)
        )


def run_flow(lake: Lake, requests: DataFrame) -> CheckResult:
    """Process an API request log through staging, Bronze, Silver and Gold, then run the data quality checks."""
    lake.table(API_TICKETS.bronze).create()
    ingest_requests(lake, API_TICKETS, requests)
    run_models(lake, source=API_TICKETS)
    return run_checks(lake)


def rebuild_dimension(lake: Lake) -> Table:
    """Rebuild the event dimension from Silver."""
    table = lake.table(DIM_EVENTS)
    table.replace(gold.event_dimension(_read_silver(lake), utc_now()))
    return table


def rebuild_revenue(lake: Lake) -> Table:
    """Rebuild the revenue fact table from Silver."""
    table = lake.table(FACT_REVENUE)
    table.replace(gold.daily_revenue(_read_silver(lake)))
    return table


def update_revenue_incrementally(lake: Lake, silver: Table) -> Table:
    """Update the running revenue table from ``silver``, reading only the files changed since the last update.

    Replaced rows are subtracted and new rows are added, so the result matches a full rebuild.
    The table records the last processed Silver version, so no change is applied twice.
    """
    table = lake.table(RUNNING_REVENUE)
    last_processed = table.head().notes.get("silver_version", 0)
    latest = silver.head().version
    if latest > last_processed:
        changes = gold.revenue_adjustments(
            silver.read(latest, without=last_processed),
            silver.read(last_processed, without=latest),
        )
        with materialized(changes) as deltas:
            affected_dates = deltas.select("revenue_date").distinct()
            table.rewrite(
                affected_dates,
                lambda existing: gold.revenue_from_deltas(
                    union_by_name([existing, deltas])
                ),
                {"silver_version": latest},
            )
    return table


def restate_revenue(lake: Lake) -> Table:
    """Refresh Silver and the running revenue, and record changes to previously reported figures.

    The report checkpoints the last revenue version it covers, and the next report starts from there.
    An interrupted run therefore loses no restatements, and a run with no new data keeps the last report.
    """
    silver = lake.table(TICKETS.silver)
    report = lake.table(RESTATEMENTS)

    def update_revenue_and_get_checkpoint() -> dict:
        until = newest_load(silver)
        return {
            "revenue_version": update_revenue_incrementally(lake, silver)
            .head()
            .version,
            "until": until and until.isoformat(),
        }

    if not report.exists():
        report.replace(report.read(), update_revenue_and_get_checkpoint())
    previous = report.head().notes
    refresh_silver(lake, TICKETS)
    if (current := update_revenue_and_get_checkpoint()) != previous:
        before, after = (
            lake.table(RUNNING_REVENUE).read(checkpoint["revenue_version"])
            for checkpoint in (previous, current)
        )
        until = previous["until"] and datetime.fromisoformat(previous["until"])
        report.replace(gold.restated_revenue(before, after, until), current)
    return report


def publish_models(lake: Lake) -> list[str]:
    """Publish the current Silver and Gold tables to the Spark catalog and return their catalog names."""
    return [publish(lake.open(spec.layer, spec.name)) for spec in _MODELS]


def read_model_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return the Silver and Gold tables by name. Raises ``MissingTable`` if one has not been built."""
    return {spec.name: lake.read(spec.layer, spec.name) for spec in _MODELS}


def run_checks(lake: Lake, suite: Suite = CHECKS) -> CheckResult:
    """Run every check on the model tables, continuing past failures, and store the report."""
    table = lake.table(CHECK_REPORT)
    table.replace(run_suite(read_model_tables(lake), suite).report)
    return CheckResult(table.read())


def _read_silver(lake: Lake) -> DataFrame:
    return lake.read(TICKETS.silver.layer, TICKETS.silver.name)
