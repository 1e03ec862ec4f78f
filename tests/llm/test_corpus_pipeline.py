"""The stages in a row. The question and the address are made up for the test."""

import pytest

import corpus_pipeline
from tallylake.llm.corpus import LOW_MEMORY_CONFIG
from tallylake.llm.pii.pseudonyms import KEY_SETTING
from tallylake.runtime.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, settings, values

BENCHMARK_ITEM = generate_text(500, 25)
EMAIL_ADDRESS = "jo@example.org"


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    with settings(spark, LOW_MEMORY_CONFIG | {KEY_SETTING: "made up for the test"}):
        yield str(tmp_path)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, folder):
    languages = list(SYLLABLES)
    clean_rows = [
        (
            i,
            generate_text(i, 120, languages[i % 3]),
            languages[i % 3],
            "web" if i % 6 else "books",
        )
        for i in range(30)
    ]
    bad_rows = [
        (30, "12 34"),
        (31, mutate_text(clean_rows[0][1], 0, 1)),
        (32, f"{generate_text(32, 60)} {BENCHMARK_ITEM}"),
    ]
    pii_row = (
        33,
        f"{generate_text(33, 60)} {EMAIL_ADDRESS} on May 1, 2020",
        None,
        "books",
    )
    docs_df = input_df = documents(
        spark, [*clean_rows, *bad_rows, pii_row, *make_edge_case_rows()]
    )
    remaining_ids = values(docs_df, "doc_id")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [[30, -1, -2, -3, None], [31, -4], [32], []],
        strict=False,
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs_df.dtypes == input_df.dtypes
            and values(docs_df, "doc_id") == remaining_ids
        )
    [changed_row] = docs_df.exceptAll(input_df).collect()
    assert (
        changed_row.doc_id == 33
        and EMAIL_ADDRESS not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, folder)
    assert (
        mixed_df.filter("source = 'books'").count()
        > docs_df.filter("source = 'books'").count()
    )


def test_empty_corpus_produces_empty_mix(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/mix"])
    assert spark.read.parquet(f"{folder}/mix").collect() == []
