"""Label-based selection of the target corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallylake.llm.corpus import lean_steps
from tallylake.runtime.scratch import materialize, materialized

# Caps the broadcast at 32 MB of join keys.
MAX_BROADCAST_IDS = 4_000_000


def select_high_quality_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` of documents with at least one label that has ``quality`` 1 and is not flagged ``toxic``.

    Up to ``MAX_BROADCAST_IDS`` matching ids are broadcast to avoid shuffling the text. Larger sets use a shuffle join.
    """
    high_quality_ids = (
        labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    with lean_steps(documents.sparkSession), materialized(high_quality_ids) as ids:
        join_ids = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
        return materialize(
            documents.join(join_ids, "doc_id", "left_semi").select("text")
        )
