"""Gold queries: table rebuilds, full model runs and revenue restatement for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tallylake.functions.numbers import PRICE_TYPE, total
from tallylake.jobs import models
from tallylake.operators.merge import union_by_name
from tallylake.plans import gold
from tallylake.queries import sql_parts as sql
from tallylake.queries.silver import STREAM_SILVER_UPSERT_SQL
from tallylake.queries.workspace import open_lake
from tallylake.runtime.scratch import materialize
from tallylake.sources.datasets import read, stream
from tallylake.storage.lake import Lake
from tallylake.streaming import layers
from tallylake.tickets import FACT_REVENUE, RUNNING_REVENUE, TICKETS


def dim_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the event dimension from Silver: one row per ID, name and venue, with a gap-free surrogate key."""
    return models.rebuild_dimension(
        open_lake(spark, data_dir, lake, TICKETS.silver)
    ).read()


# Excludes created_at because it depends on when the job runs.
DIM_EVENTS_KEYS_SQL = f"SELECT * FROM {sql.build_event_dimension()}"


def dim_events_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event with its latest name and venue, so joins on ``event_id`` do not fan out."""
    return gold.current_events(read(spark, data_dir, "fact_tickets"))


DIM_EVENTS_CURRENT_SQL = """
SELECT event_id, event_name, venue, count(DISTINCT (event_name, venue)) OVER event AS label_count,
    min(purchase_timestamp) OVER event AS first_purchase, max(purchase_timestamp) OVER event AS last_purchase
FROM fact_tickets WHERE event_id IS NOT NULL
WINDOW event AS (PARTITION BY event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_name IS NULL OR venue IS NULL,
    purchase_timestamp DESC NULLS LAST, event_name NULLS LAST, venue NULLS LAST) = 1
"""


def fact_revenue(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the revenue table from Silver: ticket count, revenue and mean price per day, event and category."""
    return models.rebuild_revenue(
        open_lake(spark, data_dir, lake, TICKETS.silver)
    ).read()


FACT_REVENUE_SQL = f"SELECT * FROM {sql.revenue()}"


def model_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge new Bronze rows into Silver, rebuild both Gold tables from it, and return the revenue table."""
    lake = open_lake(spark, data_dir, lake, TICKETS.bronze, TICKETS.silver)
    models.run_models(lake)
    return lake.table(FACT_REVENUE).read()


MODEL_RUN_SQL = f"SELECT * FROM {sql.revenue(sql.MERGED_SILVER)}"


def publish_layers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish Silver and Gold to the catalog before and after merging Bronze, and summarize each release's tables."""
    lake, release_summaries = open_lake(spark, data_dir, lake, TICKETS.bronze), []
    lake.table(TICKETS.silver).replace(read(spark, data_dir, "fact_tickets"))
    for release_no, layers_to_run in enumerate(
        [["gold"], models.MODEL_LAYERS], start=1
    ):
        models.run_models(lake, layers_to_run)
        table_stats = union_by_name(
            _summarize_published_table(spark, name)
            for name in models.publish_models(lake)
        )
        release_summaries.append(
            materialize(table_stats.select(lit(release_no).alias("release_no"), "*"))
        )
    return union_by_name(release_summaries)


def _summarize_published_table(spark: SparkSession, name: str) -> DataFrame:
    amount_columns = {
        "silver.fact_tickets": "price",
        "gold.fact_revenue": "total_revenue",
    }
    return spark.table(name).agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_count"),
        total(amount_columns.get(name, lit(None).cast(PRICE_TYPE))).alias(
            "total_amount"
        ),
    )


PUBLISH_LAYERS_SQL = " UNION ALL ".join(
    f"""SELECT {release_no} AS release_no, '{name}' AS table_name, count(*) AS row_count,
    count(DISTINCT event_id) AS event_count, {sql.total(amount_expr)} AS total_amount FROM {relation}"""
    for release_no, silver in enumerate(["fact_tickets", sql.MERGED_SILVER], start=1)
    for name, relation, amount_expr in [
        ("silver.fact_tickets", silver, "sum(price)"),
        ("gold.dim_events", sql.build_event_dimension(silver), "NULL"),
        ("gold.fact_revenue", sql.revenue(silver), "sum(total_revenue)"),
    ]
)


def late_arrival_restatement(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge new Bronze rows, restate the revenue table, and return the previously reported totals that changed."""
    return models.restate_revenue(
        open_lake(spark, data_dir, lake, TICKETS.bronze, TICKETS.silver)
    ).read()


LATE_ARRIVAL_RESTATEMENT_SQL = f"""
SELECT * FROM (
    SELECT {", ".join(f"coalesce(b.{name}, a.{name}) AS {name}" for name in gold.REVENUE_GRAIN)},
        coalesce(b.total_tickets, 0) AS tickets_before, coalesce(a.total_tickets, 0) AS tickets_after,
        b.total_revenue AS revenue_before, a.total_revenue AS revenue_after
    FROM {sql.revenue()} b FULL JOIN {sql.revenue(sql.MERGED_SILVER)} a
        ON {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in gold.REVENUE_GRAIN)})
WHERE revenue_date <= {sql.SILVER_WATERMARK}::DATE
    AND (tickets_before <> tickets_after OR revenue_before IS DISTINCT FROM revenue_after)
"""


def stream_revenue(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update revenue incrementally from a Bronze stream, retracting tickets that are later refunded or corrected."""
    lake = open_lake(spark, data_dir, lake)
    layers.start_revenue_stream(
        lake, stream(spark, data_dir, "raw_tickets")
    ).awaitTermination()
    return lake.table(RUNNING_REVENUE).read().drop("priced_tickets")


STREAM_REVENUE_SQL = f"SELECT * FROM {sql.revenue(f'({STREAM_SILVER_UPSERT_SQL})')}"
