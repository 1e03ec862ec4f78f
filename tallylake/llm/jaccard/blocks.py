"""Block matrix multiplication over groups of incidence matrix rows, with a bounded block size."""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallylake.llm.corpus import rebalance_and_materialize
from tallylake.llm.jaccard.incidence import (
    build_adjacency_matrix,
    label_connected_components,
    ngram_sets,
)
from tallylake.operators.skew import lookup_join

# Each row counts as at least this many n-grams, which bounds a block's row count as well as its entry count.
_MIN_ROW_WEIGHT = 512
_TILE_KEY = ("group", "host_block", "visitor_block")


@dataclass(frozen=True)
class IncidenceMatrix:
    """Document-by-n-gram incidence matrix, stored as document ``texts`` because they are smaller than their n-grams.

    ``rows`` maps each ``row`` ID to its ``document`` key.
    """

    texts: DataFrame
    rows: DataFrame
    n: int
    threshold: Fraction
    block_ngrams: int

    def multiply(self, members: DataFrame) -> DataFrame:
        """Find similarity links between the two sides (host and visitor) of each ``group``.

        ``members`` has ``group``, ``is_host``, ``row``, ``size`` and a ``label`` that identifies the row in
        the output. Both sides are split into blocks of about ``block_ngrams`` n-grams, and each pair of blocks
        is processed as one tile. Instead of pairs, a tile returns each linked ``row`` with its ``label`` and
        ``linked_to``, the label of the first row in its connected component. Host rows sort first.
        """
        tiles = self._with_texts(self._tiles(members)).groupBy(*_TILE_KEY)
        n, threshold = self.n, self.threshold

        def multiply_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by(
                [
                    ("is_host", "descending"),
                    ("label", "ascending"),
                    ("row", "ascending"),
                ]
            )
            roots = label_connected_components(
                list(ngram_sets(tile["text"].combine_chunks(), n)), threshold
            )
            links = tile.select(["row", "label"]).append_column(
                "linked_to", tile["label"].take(roots)
            )
            return links.filter(pc.field("label") != pc.field("linked_to"))

        return rebalance_and_materialize(
            tiles.applyInArrow(
                multiply_tile, "row bigint, label bigint, linked_to bigint"
            )
        )

    def count_links(self, members: DataFrame) -> DataFrame:
        """Compute ``linked_copies`` per ``row``: the total ``copies`` of the other rows it links to in its ``group``.

        ``members`` has ``group``, ``row``, ``copies`` and ``size``. Each group is split into blocks, and a tile
        pairs a block with itself or a later block. A tile returns one sum per row instead of the linked pairs.
        """
        block_counts = members.groupBy("group").agg(
            ceil(F.sum(self._share_of_block())).alias("n_blocks")
        )
        assignments = lookup_join(
            members, rebalance_and_materialize(block_counts), "group", "inner"
        ).select(
            "group",
            "row",
            "copies",
            pmod(xxhash64("row"), "n_blocks").alias("block"),
            explode(sequence(lit(0), col("n_blocks") - 1)).alias("facing"),
        )
        tile_coords = {
            "low": least("block", "facing"),
            "high": greatest("block", "facing"),
        }
        tiles = self._with_texts(assignments.withColumns(tile_coords)).groupBy(
            "group", *tile_coords
        )
        n, threshold = self.n, self.threshold

        def count_tile_links(tile: pa.Table) -> pa.Table:
            adjacency = build_adjacency_matrix(
                list(ngram_sets(tile["text"].combine_chunks(), n)), threshold
            )
            adjacency &= tile["facing"].to_numpy()[:, None] == tile["block"].to_numpy()
            return pa.table(
                {"row": tile["row"], "copies": adjacency @ tile["copies"].to_numpy()}
            )

        counts = tiles.applyInArrow(count_tile_links, "row bigint, copies bigint")
        return rebalance_and_materialize(
            counts.groupBy("row").agg(F.sum("copies").alias("linked_copies"))
        )

    def _with_texts(self, assignments: DataFrame) -> DataFrame:
        assignments = rebalance_and_materialize(
            assignments.join(self.rows.select("row", "document"), "row")
        )
        return assignments.join(
            self.texts.dropDuplicates(["document"]), "document"
        ).drop("document")

    def _share_of_block(self) -> Column:
        return least(greatest("size", lit(_MIN_ROW_WEIGHT)) / self.block_ngrams, lit(1))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash each member to one block on its own side and pair that block with every block on the other side."""
        weight = self._share_of_block()
        sides = {"host": col("is_host"), "visitor": ~col("is_host")}
        block_counts = (
            ceil(F.sum(when(on_side, weight))).alias(f"{side}_blocks")
            for side, on_side in sides.items()
        )
        assignments = lookup_join(
            members,
            rebalance_and_materialize(members.groupBy("group").agg(*block_counts)),
            "group",
            "inner",
        )
        for side, on_side in sides.items():
            n_blocks = col(f"{side}_blocks")
            own_block = array(pmod(xxhash64("row"), n_blocks))
            all_blocks = sequence(lit(0), n_blocks - 1)
            assignments = assignments.withColumn(
                f"{side}_block", explode(when(on_side, own_block).otherwise(all_blocks))
            )
        return assignments.groupBy(*_TILE_KEY, "row", "label").agg(
            F.max("is_host").alias("is_host")
        )
