"""Normalize tickets from other sales platforms to the Silver schema and union them with Silver."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from tallylake.functions.binding import with_columns_no_pushdown
from tallylake.functions.numbers import (
    mean_to_cents,
    price_from_cents,
    price_from_dollars,
    total,
    sum_or_zero,
)
from tallylake.functions.text import build_business_key, label_key, pseudonym
from tallylake.functions.times import day_first_time, epoch_millis_time
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.skew import lookup_join
from tallylake.plans.gold import is_sold, sold_tickets
from tallylake.runtime.scratch import materialize
from tallylake.runtime.sizing import spread
from tallylake.tickets import TICKETS

PRIMARY_PLATFORM = "primary"


@dataclass(frozen=True)
class Platform:
    """A platform's business key prefix and its price and timestamp parsers."""

    key_prefix: str
    read_price: Callable[[Column], Column]
    read_time: Callable[[Column], Column]


PLATFORMS = {
    "quorvix": Platform("QVX", price_from_cents, epoch_millis_time),
    "zelpano": Platform("ZLP", price_from_dollars, day_first_time),
}
PLATFORM_CURRENCY = "USD"


def normalize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add the Silver ticket columns to each delivery and drop the plaintext email. Unparseable values become null."""
    sold_at = _case_by_platform(lambda platform: platform.read_time(col("sold_at")))
    with_timestamp = with_columns_no_pushdown(
        spread(deliveries, "delivery_no"), purchase_timestamp=sold_at
    )
    prefix = _case_by_platform(lambda platform: lit(platform.key_prefix))
    return with_timestamp.withColumns(
        {
            "ticket_id": build_business_key(
                prefix, col("purchase_timestamp"), col("ticket_no")
            ),
            "event_id": col("listing_id"),
            "event_name": col("title"),
            "venue": col("place"),
            "category": col("tier"),
            "price": _case_by_platform(
                lambda platform: platform.read_price(col("amount"))
            ),
            "currency": lit(PLATFORM_CURRENCY),
            "ticket_status": lower("status"),
            "attendee_email_hash": pseudonym(col("buyer_email")),
        }
    ).drop("buyer_email")


def unkeyed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries for which no ticket ID can be built, without the plaintext email."""
    return normalize_deliveries(deliveries).filter(col("ticket_id").isNull())


def flag_known_buyers(deliveries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Hash each delivery's buyer email and flag whether it matches an attendee in Silver."""
    join_key = "attendee_email_hash"
    buyers = deliveries.select(
        "delivery_no", "platform", pseudonym(col("buyer_email")).alias(join_key)
    )
    attendees = materialize(tickets.select(join_key).distinct()).withColumn(
        "known_attendee", lit(True)
    )
    return (
        lookup_join(buyers, attendees, join_key)
        .select(*buyers.columns, "known_attendee")
        .fillna({"known_attendee": False})
    )


def all_tickets(tickets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union Silver with the latest delivery of each platform ticket, with ``platform`` as the first column."""
    columns = ["platform", *(field.column for field in TICKETS.fields)]
    keyed = normalize_deliveries(deliveries).filter(col("ticket_id").isNotNull())
    latest = latest_per_key(keyed, ["ticket_id"], ["delivery_no"])
    return (
        tickets.withColumn("platform", lit(PRIMARY_PLATFORM))
        .select(*columns)
        .unionByName(latest.select(*columns))
    )


def events_across_platforms(tickets: DataFrame) -> DataFrame:
    """Aggregate platforms, listings and sales from ``all_tickets`` by normalized event name and venue."""
    sold = is_sold()
    listing_sales = tickets.groupBy("event_name", "venue", "platform", "event_id").agg(
        count_if(sold).alias("tickets"),
        F.sum(when(sold, col("price"))).alias("revenue"),
    )
    keys = {
        "name_key": label_key(col("event_name")),
        "venue_key": label_key(col("venue")),
    }
    return (
        with_columns_no_pushdown(listing_sales, **keys)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            # The set is bounded: at most one entry for each of PLATFORMS, plus the primary source.
            sort_array(collect_set("platform")).alias("source_platforms"),
            count_distinct("platform", "event_id").alias("listings"),
            F.sum("tickets").alias("total_tickets"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )


def unified_revenue(tickets: DataFrame, event_groups: DataFrame) -> DataFrame:
    """Aggregate daily revenue and source platforms from ``all_tickets`` by resolved event and category.

    ``event_groups`` maps each (platform, event_id) to a ``group_id``. Tickets are pre-aggregated before the join.
    """
    listing = struct("platform", "event_id").alias("listing")
    by_listing = sold_tickets(tickets).groupBy("revenue_date", listing, "category")
    listing_sales = by_listing.agg(
        count("*").alias("tickets"),
        F.sum("price").alias("revenue"),
        count("price").alias("priced"),
    )
    joined = lookup_join(
        listing_sales, event_groups.select(listing, "group_id"), "listing"
    )
    return joined.groupBy("revenue_date", "group_id", "category").agg(
        sort_array(collect_set("listing.platform")).alias("source_platforms"),
        F.sum("tickets").alias("total_tickets"),
        total("revenue").alias("total_revenue"),
        mean_to_cents(total("revenue"), F.sum("priced")).alias("avg_ticket_price"),
    )


def unified_events(event_groups: DataFrame) -> DataFrame:
    """Return one row per resolved event, with its ``group_id``, source platforms and number of ``listings``."""
    platforms = sort_array(collect_set("platform")).alias("source_platforms")
    return event_groups.groupBy("group_id").agg(platforms, count("*").alias("listings"))


def _case_by_platform(build_expr: Callable[[Platform], Column]) -> Column:
    return coalesce(
        *(
            when(col("platform") == name, build_expr(platform))
            for name, platform in PLATFORMS.items()
        )
    )
