"""Every ready-made query on odd and on empty tables. The hostile texts are made up for the test."""

import pytest

from tallylake.llm import queries
from tallylake.llm.corpus import rebalance_and_materialize
from tallylake.llm.pii.pseudonyms import KEY_SETTING
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import make_df, settings

ADVERSARIAL_TEXTS = [
    "x" * 300_000,
    "1,2." * 50_000,
    "\n" * 200_000,
    "a@" * 50_000,
    "\0" * 300,
    "漢字" * 20_000,
    "İß ǅ😀 " * 40,
]
QUERIES = [
    queries.pseudonymized_documents,
    queries.document_languages,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.token_counts,
    queries.near_duplicate_classes,
    queries.training_mix,
    queries.benchmark_contamination,
    queries.cross_entropy_scores,
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    """Write the input tables and return their directory and the set of document IDs."""
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text, "north") for doc_id, text in enumerate(ADVERSARIAL_TEXTS)),
    ]
    labels = [(0, None, None), (1, 0, None), (-4, 1, None), (-4, 1, None)]
    items = [(None, None), (1, generate_text(0, 20))]
    if request.param == "empty":
        rows = labels = items = []
    data_dir = tmp_path_factory.mktemp(request.param)
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), {row[0] for row in rows}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_preserves_all_document_ids(spark, tables, query):
    data_dir, expected_ids = tables
    with settings(spark, {KEY_SETTING: "made up for the test"}):
        assert {row.doc_id for row in query(spark, data_dir).collect()} == expected_ids


def test_rebalance_limits_file_count_for_small_intermediate_table(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        counts_df = rebalance_and_materialize(
            spark.range(1000).join(spark.range(2000), "id").groupBy("id").count()
        )
    assert (
        counts_df.count() == 1000
        and len(counts_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )
