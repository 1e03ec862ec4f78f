"""Per-key streaming aggregations that handle late and out-of-order facts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.merge import prefilter_by_keys
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialized
from tallylake.storage.lake import Lake
from tallylake.storage.table import TableSpec
from tallylake.streaming import runner


@dataclass(frozen=True)
class KeyedSummary:
    """A summary table with one row per ``key``, aggregated by ``summarize`` from all ``facts`` for that key.

    Each micro-batch appends its facts and recomputes the summary for the affected keys only.
    Facts are stored sorted by key, so a small micro-batch can skip most of them.
    ``summarize`` must ignore duplicate facts.
    """

    key: str
    facts: TableSpec
    summary: TableSpec
    summarize: Callable[[DataFrame], DataFrame]

    def start(
        self, lake: Lake, stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that incrementally updates the summary from a ``stream`` of facts."""
        fact_table = lake.table(self.facts)
        summary_table = lake.table(self.summary)

        def process_batch(batch_df: DataFrame, epoch: runner.Epoch) -> None:
            with materialized(batch_df.distinct()) as new_facts:
                runner.apply_once(
                    fact_table,
                    epoch,
                    lambda metadata: fact_table.append(new_facts, metadata),
                )
                keys = new_facts.select(self.key)
                matching_facts = lookup_join(
                    prefilter_by_keys(fact_table.read(), keys),
                    keys.distinct(),
                    self.key,
                    "left_semi",
                )
                with materialized(self.summarize(matching_facts)) as updates:
                    summary_table.upsert(updates, self.key)

        return runner.start(lake, self.summary.name, stream, process_batch, every)
