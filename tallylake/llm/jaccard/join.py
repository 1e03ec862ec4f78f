"""Exact Jaccard self-join, computed as a blocked sparse product of the document-by-n-gram matrix and its transpose.

Nearly all pairs fall below the threshold and can be pruned using set sizes (Bayardo, Ma and Srikant, "Scaling up
all pairs similarity search", 2007). With n-grams in a global order, rarest first, two linked rows must share an n-gram
in their prefixes. The position of the first shared n-gram gives an upper bound on the other row's size, stored as the
entry's ``reach``. Only candidate rows within these bounds are grouped and multiplied.

The join runs in two passes, so a very large group of near-duplicates takes linear work. The first pass multiplies the
blocks around each group's most central row, its leader. The second multiplies the remaining candidates that the first
did not connect. No link that could change a cluster is missed.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tallylake.llm.arrays import split_batches_by_size
from tallylake.llm.corpus import (
    document_key,
    rebalance_partitions,
    lean_steps,
    rebalance_and_materialize,
    sanitized_text,
)
from tallylake.llm.jaccard.blocks import IncidenceMatrix
from tallylake.llm.jaccard.incidence import (
    SKETCH_SIZE,
    compute_frequency_levels,
    ngram_sets,
    rarest_prefix,
    sketch_indices,
)
from tallylake.llm.packed import sum_counters
from tallylake.operators.components import connected_components
from tallylake.operators.dedupe import first_per_key
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialize, materialized, tidy

_BYTES_PER_BATCH = 1 << 20


def cluster_similar_documents(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_ngrams: int = 1 << 18,
    count_links: bool = False,
) -> DataFrame:
    """Return ``document`` (see ``document_key``), ``n_shingles``, ``first`` and ``class_size`` for each input row.

    Each document is represented by its set of word n-grams, with A-Z lowercased; fewer than n words
    form one n-gram. Documents are linked if their Jaccard similarity is at least ``threshold``, and
    ``first`` is the smallest document key in the connected component. N-grams are compared by 64-bit
    codes. ``block_ngrams`` bounds the work per task and does not affect the result.

    ``count_links`` adds ``n_links``, the exact number of other rows that a row links to directly. Clustering
    does not require it, and its cost is quadratic in the number of distinct sets within a cluster.

    Text that is null or has no words yields an empty set and no links. Duplicate rows get the same
    result and each counts towards ``class_size`` and ``n_links``. Null IDs sort first.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    with lean_steps(documents.sparkSession), tidy() as keep:
        members, rows = _deduplicate_sets(texts, n, ratio)
        matrix = IncidenceMatrix(texts, rows, n, ratio, block_ngrams)
        entries = _find_shared_prefix_entries(rows, ratio)
        row_leaders = rebalance_and_materialize(_choose_leaders(entries))
        clusters = rebalance_and_materialize(
            _assign_clusters(
                row_leaders, matrix.multiply(_build_leader_groups(row_leaders))
            )
        )
        remaining_links = matrix.multiply(
            _find_remaining_candidates(entries.join(clusters, "row"))
        )
        sets = rows.join(_find_components(clusters, remaining_links), "row", "left")
        sets = rebalance_and_materialize(
            sets.select("digest", coalesce("component", "row").alias("component"))
        )
        if count_links:
            sets = rebalance_and_materialize(_with_link_counts(sets, members, matrix))
        return keep(rebalance_partitions(_label_documents(members, sets)))


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for the ``first`` document of each cluster from ``cluster_similar_documents``."""
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    canonical = clusters.filter(col("document") == col("first"))
    return (
        keyed.dropDuplicates(["document"])
        .join(canonical.select("document").distinct(), "document")
        .select("row.*")
    )


def _deduplicate_sets(
    texts: DataFrame, n: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set ``size`` and ``digest``, and one matrix row per distinct non-empty set."""
    with materialized(_build_profiles(texts, n, threshold)) as profiles:
        members = materialize(profiles.select("document", "size", "digest"))
        return members, rebalance_and_materialize(
            first_per_key(profiles.filter("size > 0"), ["digest"], ["row"])
        )


def _build_profiles(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Compute each document's ``row`` ID and the ``size``, ``digest`` and rarest-first ``prefix`` of its n-gram set."""

    def update_sketch(batches: Iterator[pa.RecordBatch], sketch: np.ndarray) -> None:
        for batch in split_batches_by_size(batches, "text", _BYTES_PER_BATCH):
            np.add.at(
                sketch,
                sketch_indices(np.concatenate(list(ngram_sets(batch["text"], n)))),
                1,
            )

    # The sketch has a fixed size. It only orders the n-grams, and any order produces the same clusters.
    levels = compute_frequency_levels(
        sum_counters(texts.select("text"), update_sketch, (SKETCH_SIZE,))
    )

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BYTES_PER_BATCH):
            sets = list(ngram_sets(batch["text"], n))
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "size": [len(codes) for codes in sets],
                    "digest": [xxh3_128_digest(codes) for codes in sets],
                    "prefix": [
                        rarest_prefix(codes, levels, threshold).view(np.int64)
                        for codes in sets
                    ],
                }
            )

    profile_fields = StructType.fromDDL(
        "size bigint, digest binary, prefix array<bigint>"
    )
    profiles = texts.mapInArrow(
        profile_partition, StructType([texts.schema["document"], *profile_fields])
    )
    return profiles.withColumn("row", monotonically_increasing_id())


def _find_shared_prefix_entries(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix entries (``ngram``, ``row``, ``size``, ``reach``) whose n-gram occurs in multiple prefixes."""
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"(size - rank) * {numerator + denominator} div {numerator} - size"
    ).alias("reach")
    ranked = rows.select("row", "size", posexplode("prefix").alias("rank", "ngram"))
    entries = ranked.select("ngram", "row", "size", max_match_size)
    shared_ngrams = rebalance_and_materialize(
        entries.groupBy("ngram").count().filter("count > 1").drop("count")
    )
    return rebalance_and_materialize(
        lookup_join(entries, shared_ngrams, "ngram", "left_semi")
    )


def _within_size_bounds(
    size_col: str, bound_col: str, other_size_col: str, other_bound_col: str
) -> Column:
    return (col(size_col) <= col(other_bound_col)) & (
        col(other_size_col) <= col(bound_col)
    )


def _choose_leaders(entries: DataFrame) -> DataFrame:
    """Assign each row a ``leader``, setting ``out_of_reach`` if the pair fails the size bounds.

    An n-gram's leader is the row in which it ranks earliest, which is the row with the least unique content.
    """
    candidate = struct(
        (col("size") / col("reach")).alias("lateness"), "row", "size", "reach"
    )
    leaders = rebalance_and_materialize(
        entries.groupBy("ngram").agg(F.min(candidate).alias("best"))
    )
    out_of_bounds = ~_within_size_bounds("size", "reach", "best.size", "best.reach")
    sort_key = struct(
        out_of_bounds.alias("out_of_reach"),
        "best.lateness",
        col("best.row").alias("leader"),
    )
    row_leaders = (
        lookup_join(entries, leaders, "ngram", "inner")
        .groupBy("row", "size")
        .agg(F.min(sort_key).alias("option"))
    )
    return row_leaders.select("row", "size", "option.leader", "option.out_of_reach")


def _build_leader_groups(row_leaders: DataFrame) -> DataFrame:
    followers = row_leaders.filter("row != leader AND NOT out_of_reach").select(
        col("leader").alias("group"), "row", "size"
    )
    leaders = (
        followers.select("group")
        .distinct()
        .withColumns({"row": col("group"), "size": lit(1)})
    )
    members = followers.unionByName(leaders)
    return members.withColumns(
        {"is_host": col("row") == col("group"), "label": col("row")}
    )


def _assign_clusters(row_leaders: DataFrame, links: DataFrame) -> DataFrame:
    """Split each leader's rows by whether they are ``connected`` to it. Connected rows use it as their ``label``."""
    is_connected = (col("row") == col("leader")) | col("linked_to").eqNullSafe(
        col("leader")
    )
    with_counts = lookup_join(
        row_leaders,
        rebalance_and_materialize(row_leaders.groupBy("leader").count()),
        "leader",
        "inner",
    )
    out_of_bounds = (col("out_of_reach") & ~is_connected).alias("far")
    return with_counts.join(links.drop("label"), "row", "left").select(
        "row",
        struct("count", "leader", is_connected.alias("connected"), out_of_bounds).alias(
            "cluster"
        ),
        when(is_connected, col("leader")).otherwise(col("row")).alias("label"),
    )


def _find_remaining_candidates(entries: DataFrame) -> DataFrame:
    """Return the rows that may have a link not implied by the first pass, as input for ``multiply``.

    Size bounds are first checked between whole clusters for each n-gram. The smaller row of a linked pair has
    ``reach >= size``, so n-grams with no such row, such as boilerplate, generate no candidate pairs.
    """
    entries = rebalance_and_materialize(entries)
    cluster_bounds = entries.groupBy("ngram", "cluster").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        count("*").alias("n_rows"),
    )
    cluster_bounds = rebalance_and_materialize(
        cluster_bounds.select(
            "ngram", struct("cluster", "size", "reach", "n_rows").alias("cell")
        )
    )
    left, right = col("cell"), col("other")
    needs_self_join = ~left["cluster"]["connected"] & (left["n_rows"] > 1)
    cluster_pairs = (
        cluster_bounds.join(
            cluster_bounds.filter("cell.reach >= cell.size").withColumnRenamed(
                "cell", "other"
            ),
            "ngram",
        )
        .filter((left["cluster"] != right["cluster"]) | needs_self_join)
        .filter(
            _within_size_bounds("cell.size", "cell.reach", "other.size", "other.reach")
        )
    )
    symmetric_pairs = (
        struct(a["cluster"].alias("cluster"), b.alias("other"))
        for a, b in ((left, right), (right, left))
    )
    cluster_pairs = cluster_pairs.select(
        "ngram", inline(array(*symmetric_pairs))
    ).distinct()

    within_bounds = _within_size_bounds("size", "reach", "other.size", "other.reach")
    candidates = entries.join(cluster_pairs, ["ngram", "cluster"]).filter(within_bounds)
    # Put the larger cluster on the host side, so it is read once for all the smaller clusters paired with it.
    cluster = col("cluster")
    other_cluster = right["cluster"]
    host_flags = when(cluster == other_cluster, array(lit(True), lit(False))).otherwise(
        array(cluster > other_cluster)
    )
    members = candidates.select(
        greatest(cluster, other_cluster).alias("group"),
        "row",
        "size",
        "label",
        host_flags.alias("roles"),
    ).distinct()
    return rebalance_and_materialize(
        members.withColumn("is_host", explode("roles")).drop("roles").distinct()
    )


def _find_components(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Find each clustered row's ``component``. The graph has one node per label, so it is small and shallow."""
    followers = clusters.filter("row != label")
    leader_edges = followers.join(
        followers.select(col("label").alias("row")).distinct(), "row"
    ).select("row", "label")
    edges = (
        links.select("label", "linked_to").union(leader_edges).toDF("node", "neighbour")
    )
    components = rebalance_and_materialize(
        connected_components(edges).withColumnRenamed("node", "label")
    )
    return lookup_join(clusters, components, "label").select(
        "row", coalesce("component", "label").alias("component")
    )


def _with_link_counts(
    sets: DataFrame, members: DataFrame, matrix: IncidenceMatrix
) -> DataFrame:
    """Add ``n_links``, counting a set's own duplicates plus all copies of the sets it links to in its component."""
    copy_counts = members.groupBy("digest").agg(count("*").alias("copies"))
    sets = rebalance_and_materialize(
        sets.join(copy_counts, "digest").join(
            matrix.rows.select("digest", "row", "size"), "digest"
        )
    )
    non_singletons = rebalance_and_materialize(
        sets.groupBy("component").count().filter("count > 1").drop("count")
    )
    link_counts = matrix.count_links(
        lookup_join(sets, non_singletons, "component", "left_semi").withColumnRenamed(
            "component", "group"
        )
    )
    n_links = col("copies") - 1 + zeroifnull("linked_copies")
    return sets.join(link_counts, "row", "left").select(
        "digest", "component", n_links.alias("n_links")
    )


def _label_documents(members: DataFrame, sets: DataFrame) -> DataFrame:
    link_cols = (
        [zeroifnull("n_links").alias("n_links")] if "n_links" in sets.columns else []
    )
    members = lookup_join(members, sets, "digest")
    empty_doc_key = when(col("size") == 0, col("document")).alias("alone")
    members = rebalance_and_materialize(
        members.select(
            "document",
            "size",
            struct("component", empty_doc_key).alias("class"),
            *link_cols,
        )
    )
    clusters = members.groupBy("class").agg(
        F.min("document").alias("first"), count("*").alias("class_size")
    )
    labelled = lookup_join(
        members, rebalance_and_materialize(clusters), "class", "inner"
    )
    return labelled.select(
        "document", col("size").alias("n_shingles"), "first", "class_size", *link_cols
    )
