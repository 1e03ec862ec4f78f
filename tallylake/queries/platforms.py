"""Tickets and events across sales platforms."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.exports import combine_platforms
from tallylake.jobs.platforms import unify_platforms
from tallylake.plans import identity, platforms
from tallylake.queries import sql_parts as sql
from tallylake.queries.workspace import open_lake
from tallylake.sources.datasets import read
from tallylake.storage.lake import Lake
from tallylake.tickets import TICKETS

_NORMALIZED_COLUMNS = (
    "delivery_no",
    "platform",
    "ticket_id",
    "event_id",
    "event_name",
    "venue",
    "category",
    "price",
    "ticket_status",
    "purchase_timestamp",
)

_NORMALIZED_SQL = rf"""(
    SELECT delivery_no, platform, listing_id AS event_id, title AS event_name, place AS venue, tier AS category,
        lower(status) AS ticket_status, 'USD' AS currency, sha256(buyer_email)[:16] AS attendee_email_hash,
        CASE WHEN platform = 'quorvix' AND regexp_full_match(amount, '-?\d+')
                THEN (try_cast(amount AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2)
            WHEN platform = 'zelpano' AND regexp_full_match(amount, '-?\d+(\.\d\d?)?')
                THEN try_cast(amount AS DECIMAL(10, 2)) END AS price,
        CASE WHEN platform = 'quorvix' AND regexp_full_match(sold_at, '\d{{1,13}}')
                THEN make_timestamp(try_cast(sold_at AS BIGINT) * 1000)
            WHEN platform = 'zelpano' AND regexp_full_match(sold_at, '\d\d/\d\d/\d{{4}} {sql.TIME_OF_DAY}')
                THEN try_strptime(sold_at, '%d/%m/%Y %H:%M:%S') END AS purchase_timestamp,
        CASE WHEN ticket_no >= 0 THEN if(platform = 'quorvix', 'QVX', 'ZLP')
            || strftime(purchase_timestamp, '-%Y%m%d-') || printf('%06d', ticket_no) END AS ticket_id
    FROM platform_tickets)"""


def _label_key_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace(lower({column}), ' +', ' ', 'g'), ' '), '')"


def pseudonymize_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace buyer emails with Silver's truncated hash and flag buyers that already exist in Silver."""
    return platforms.flag_known_buyers(
        read(spark, data_dir, "platform_tickets"), read(spark, data_dir, "fact_tickets")
    )


PSEUDONYMIZE_BUYERS_SQL = f"""
SELECT delivery_no, platform, attendee_email_hash,
    EXISTS (SELECT 1 FROM fact_tickets t WHERE t.attendee_email_hash = p.attendee_email_hash) AS known_attendee
FROM {_NORMALIZED_SQL} p
"""


def normalize_platform_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize external tickets' amounts, timestamps and statuses to Silver's format and add a business key."""
    return platforms.normalize_deliveries(
        read(spark, data_dir, "platform_tickets")
    ).select(*_NORMALIZED_COLUMNS)


NORMALIZE_PLATFORM_TICKETS_SQL = (
    f"SELECT {', '.join(_NORMALIZED_COLUMNS)} FROM {_NORMALIZED_SQL}"
)


def multi_source_tickets(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the union of Silver tickets and the latest version of each external platform ticket."""
    return combine_platforms(
        open_lake(spark, data_dir, lake), *_read_tickets_and_deliveries(spark, data_dir)
    ).read()


MULTI_SOURCE_TICKETS_SQL = f"""
SELECT 'primary' AS platform, * EXCLUDE (batch_id, loaded_at) FROM fact_tickets
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_no) FROM {_NORMALIZED_SQL} WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY delivery_no DESC) = 1
"""


def cross_platform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events across platforms by name and venue, and return each event's platforms and combined sales."""
    return platforms.events_across_platforms(
        platforms.all_tickets(*_read_tickets_and_deliveries(spark, data_dir))
    )


CROSS_PLATFORM_EVENTS_SQL = f"""
SELECT {_label_key_sql("event_name")} AS name_key, {_label_key_sql("venue")} AS venue_key,
    list(DISTINCT platform ORDER BY platform) AS source_platforms,
    count(DISTINCT (platform, event_id)) FILTER (event_id IS NOT NULL) AS listings,
    count(*) FILTER ({sql.IS_SOLD}) AS total_tickets,
    {sql.total(f"coalesce(sum(price) FILTER ({sql.IS_SOLD}), 0)")} AS total_revenue
FROM ({MULTI_SOURCE_TICKETS_SQL}) WHERE name_key IS NOT NULL AND venue_key IS NOT NULL GROUP BY 1, 2
"""


def event_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve event IDs across platforms, renames and relistings into one identity group per real-world event."""
    return identity.identity_groups(*_read_tickets_and_deliveries(spark, data_dir))


EVENT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
labels AS (
    SELECT DISTINCT platform, event_id, platform || ':' || event_id AS listing,
        {_label_key_sql("event_name")} AS name_key, {_label_key_sql("venue")} AS venue_key
    FROM (
        SELECT 'primary' AS platform, event_id, event_name, venue FROM fact_tickets
        UNION ALL SELECT platform, listing_id, title, place FROM platform_tickets)
    WHERE event_id IS NOT NULL),
links AS (SELECT DISTINCT a.listing, b.listing AS linked FROM labels a JOIN labels b USING (name_key, venue_key)),
reached AS (
    SELECT platform, event_id, listing FROM labels
    UNION SELECT platform, event_id, linked FROM reached JOIN links USING (listing))
SELECT platform, event_id, min(listing) AS group_id, count(DISTINCT listing) AS group_size FROM reached GROUP BY 1, 2
"""


def platforms_to_gold(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest external platform tickets and return daily revenue with events deduplicated across platforms."""
    lake = open_lake(spark, data_dir, lake, TICKETS.silver)
    return unify_platforms(lake, read(spark, data_dir, "platform_tickets")).read()


PLATFORMS_TO_GOLD_SQL = f"""
SELECT purchase_timestamp::DATE AS revenue_date, group_id, category,
    list_sort(list(DISTINCT platform)) AS source_platforms, count(*) AS total_tickets,
    {sql.total("sum(price)")} AS total_revenue, {sql.mean_price()} AS avg_ticket_price
FROM ({MULTI_SOURCE_TICKETS_SQL}) LEFT JOIN ({EVENT_IDENTITY_GROUPS_SQL}) USING (platform, event_id)
WHERE {sql.IS_SOLD} GROUP BY 1, 2, 3
"""


def fuzzy_event_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match external listings to primary events, tolerating misspellings and suffixes in titles."""
    return identity.match_listings(*_read_tickets_and_deliveries(spark, data_dir))


def _read_tickets_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "fact_tickets"), read(
        spark, data_dir, "platform_tickets"
    )
