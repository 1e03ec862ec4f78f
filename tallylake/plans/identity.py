"""Entity resolution: identify listings that refer to the same event across platforms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    explode,
    length,
    lit,
    struct,
    when,
)

from tallylake.functions.binding import with_columns_no_pushdown
from tallylake.functions.text import label_key
from tallylake.operators.components import connected_components
from tallylake.operators.dedupe import top_n_per_key
from tallylake.operators.skew import lookup_join
from tallylake.operators.spelling import match_titles
from tallylake.plans.platforms import PRIMARY_PLATFORM
from tallylake.runtime.scratch import materialize

# Wildcard blocking key (scope) for listings without a venue. Real venue keys are never empty.
_ANYWHERE = ""


def identity_groups(tickets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Group listings that share a name and venue, directly or transitively through renames and relistings."""
    listing = struct("platform", col("listing_id").alias("event_id")).alias("node")
    label = when(
        col("title").isNotNull() & col("place").isNotNull(), struct("title", "place")
    ).alias("label")
    labels = materialize(
        _primary_labels(tickets)
        .unionByName(_listing_labels(deliveries))
        .select(listing, label)
    )

    # Link each listing to one representative per label, which connects them without generating all pairs.
    labelled = labels.filter(col("label").isNotNull())
    representatives = labelled.groupBy("label").agg(F.min("node").alias("neighbour"))
    components = connected_components(
        lookup_join(labelled, representatives, "label", "inner")
    )

    listings = labels.select("node").distinct().join(components, "node", "left")
    members = materialize(
        listings.select("node.*", coalesce("component", "node").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min(concat_ws(":", "platform", "event_id")).alias("group_id"),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, "component", "inner").drop("component")


def match_listings(tickets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per listing from another platform, matched to a primary event at the same venue.

    ``match_kind`` is exact, suffix, misspelt, misspelt_with_suffix or unmatched. ``similarity`` is
    the fraction of the title that matches the event name. Each listing uses its best-scoring
    title. If several events share a name and venue, the one with the most tickets is selected.
    A title without a venue is matched against events at all venues.
    """
    blocking_keys = explode(array_compact(array("place", lit(_ANYWHERE))))
    candidates = (
        _primary_labels(tickets)
        .dropna(subset=["title"])
        .withColumn("place", blocking_keys)
    )
    events = materialize(
        top_n_per_key(
            candidates, ["title", "place"], [desc("tickets"), "listing_id"], 1, "rank"
        ).select(
            col("place").alias("scope"),
            col("title").alias("name"),
            col("listing_id").alias("event_id"),
            col("as_written.title").alias("event_name"),
            col("as_written.place").alias("venue"),
        )
    )
    listings = materialize(
        _listing_labels(deliveries)
        .withColumnRenamed("place", "scope")
        .fillna({"scope": _ANYWHERE})
    )
    matches = match_titles(
        listings.select("scope", "title").dropna().distinct(),
        events.select("scope", "name"),
    )
    resolved = materialize(
        _lookup_join_on_keys(matches, events, ("scope", "name"), "inner")
    )

    has_typos = col("typos") > 0
    has_suffix = col("suffix_length") > 0
    match_kind = when(col("event_id").isNull(), "unmatched").when(
        has_typos & has_suffix, "misspelt_with_suffix"
    )
    scored = _lookup_join_on_keys(
        listings, resolved, ("scope", "title"), "left"
    ).withColumns(
        {
            "match_kind": match_kind.when(has_typos, "misspelt")
            .when(has_suffix, "suffix")
            .otherwise("exact"),
            "similarity": 1 - (col("typos") + col("suffix_length")) / length("title"),
        }
    )
    order_by = [
        desc_nulls_last("similarity"),
        col("scope") == _ANYWHERE,
        desc("tickets"),
        "as_written",
    ]
    return top_n_per_key(
        scored, ["platform", "listing_id"], order_by, 1, "rank"
    ).select(
        "platform",
        "listing_id",
        "as_written.*",
        "event_id",
        "event_name",
        "venue",
        "match_kind",
        "similarity",
    )


def _listing_labels(df: DataFrame) -> DataFrame:
    """Count ``tickets`` per listing and normalised ``title`` and ``place``, with one raw spelling in ``as_written``."""
    spelling_counts = (
        df.filter(col("listing_id").isNotNull())
        .groupBy("platform", "listing_id", "title", "place")
        .count()
    )
    normalised = with_columns_no_pushdown(
        spelling_counts.select(
            "platform",
            "listing_id",
            "count",
            struct("title", "place").alias("as_written"),
        ),
        title=label_key(col("as_written.title")),
        place=label_key(col("as_written.place")),
    )
    return normalised.groupBy("platform", "listing_id", "title", "place").agg(
        F.sum("count").alias("tickets"), F.min("as_written").alias("as_written")
    )


def _primary_labels(tickets: DataFrame) -> DataFrame:
    listings = tickets.withColumnsRenamed(
        {"event_id": "listing_id", "event_name": "title", "venue": "place"}
    )
    return _listing_labels(listings.withColumn("platform", lit(PRIMARY_PLATFORM)))


def _lookup_join_on_keys(
    df: DataFrame, lookup_df: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    join_key = struct(*keys)
    return lookup_join(
        df.withColumn("key", join_key),
        lookup_df.withColumn("key", join_key).drop(*keys),
        "key",
        how,
    ).drop("key")
