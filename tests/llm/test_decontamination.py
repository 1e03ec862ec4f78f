"""Finding benchmark items as they are and re-parameterised. The questions are made up for the test."""

import pytest

from tallylake.llm.corpus import read
from tallylake.llm.decontamination import (
    MAX_BROADCAST_WINDOWS,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tallylake.llm.queries import benchmark_contamination
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, make_df, get_test_data_dir

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{0} walks {3} {5} to the shop and meets {1}, who tells {2} that the way back is only {4} {5} by the sea."
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ada", "Ben", "Ada", 12, 7, "miles")


@pytest.mark.parametrize("broadcast_windows", [MAX_BROADCAST_WINDOWS, 0])
def test_detects_only_copies_and_consistent_variants(
    spark, as_if_large, broadcast_windows
):
    rows = [
        (1, f"{generate_text(1, 50)} {BENCHMARK_ITEM} {generate_text(2, 50)}"),
        (2, BENCHMARK_ITEM.upper().replace(" ", " \n ").replace(",", ";")),
        (3, BENCHMARK_ITEM.title()),
        (4, QUESTION_TEMPLATE.format("Zoë", "Li", "Zoë", "1,500.5", "nine", "km")),
        (5, QUESTION_TEMPLATE.format("Zoë", "Li", "Max", 3, 4, "km")),
        (6, QUESTION_TEMPLATE.format("Li", "Li", "Li", 3, 4, "km")),
        (7, " ".join(BENCHMARK_ITEM.split()[:12])),
        (8, " ".join(BENCHMARK_ITEM.split()[:13])),
        (9, "Quiz: what is 3 times 9? Think first."),
        (10, "1 2 3 4 5 6 7 8 9"),
        (11, "9 8 7 6 5 4 3 2 1 yes"),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, "What is 6 times 7?"),
        (3, "1 2 3 4 5 6 7 8 9"),
    ]
    items += [(4, "yes"), (5, None), (6, "")]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
        broadcast_windows=broadcast_windows,
    )
    assert_rows(
        leaks_df.select(
            "document.doc_id", "item_id", "matched_tokens", "changed_slots"
        ),
        [
            (1, 1, 24, 0),
            (2, 1, 24, 0),
            (3, 1, 24, 0),
            (4, 1, 24, 7),
            (8, 1, 13, 0),
            (9, None, 5, 2),
            (10, 3, 9, 0),
        ],
    )


@pytest.mark.parametrize("broadcast_windows", [MAX_BROADCAST_WINDOWS, 0])
def test_slot_heavy_spans_match_only_with_consistent_substitutions(
    spark, broadcast_windows
):
    items = [
        (1, "If Tom runs 5 km in 30 minutes, how far does he run?"),
        (2, "Tom buys 3 kg for $12 and Ann buys 5 kg for $20. Who pays more?"),
        (3, "What is the mean of 2, 4, 6, 8, 10, 12, 14, 16 and 18?"),
        (4, "Compute 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9"),
        (
            5,
            "Find the value that occurs more often than any other one in this list: 4, 1, 2, 3, 5, 6, 4",
        ),
        (6, "Tom and Ann"),
    ]
    rows = [
        (1, "If Max runs 8 miles in 45 minutes, how far does he run?"),
        (
            2,
            f"{generate_text(1, 30)} Max buys 4 lb for €15 and Eva buys 6 lb for €21. Who pays more? {generate_text(2, 30)}",
        ),
        (3, "What is the mean of 1, 3, 5, 7, 9, 11, 13, 15 and 17?"),
        (4, "Compute 11 + 12 + 13 + 14 + 15 + 16 + 17 + 18 + 19"),
        (5, "4 lb for €15 and Eva buys 6 lb for €21. Who pays more?"),
        (6, "Max buys 4 lb for €15 and Max buys 6 lb for €21. Who pays more?"),
        (7, "If Max swims 8 miles in 45 minutes, how far does he run?"),
        (8, "Compute 11 + 12 + 13 + 14 + 15 + 16 + 17 by hand"),
        (
            9,
            "Find the value that occurs more often than any other two in this list: 9, 8, 7, 6, 3, 2, 1",
        ),
        (10, "Max and Eva"),
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_df(spark, BENCHMARK_SCHEMA, items),
        broadcast_windows=broadcast_windows,
    )
    assert_rows(
        leaks_df.select(
            "document.doc_id", "item_id", "matched_tokens", "changed_slots"
        ),
        [(1, 1, 13, 4), (2, 2, 18, 10), (3, 3, 15, 9), (4, 4, 10, 9), (5, 2, 16, 9)],
    )


def test_edge_case_rows_are_flagged_independently(spark):
    contaminated_rows = [
        (-5, BENCHMARK_ITEM),
        (-5, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, f"{generate_text(3, 40_000)} {BENCHMARK_ITEM}"),
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    leaks_df = find_leaks(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)])
    )
    expected = [(doc_id, False, 0) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, True, 1) for doc_id, _ in contaminated_rows
    ]
    assert_rows(
        flag_leaks(docs_df, leaks_df).select("doc_id", "contaminated", "n_items"),
        expected,
    )
    assert_rows(drop_leaks(docs_df, leaks_df), documents(spark, make_edge_case_rows()))


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            documents(spark, []),
            make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [(1, BENCHMARK_ITEM), (2, "")]),
            make_df(spark, BENCHMARK_SCHEMA, []),
        ).collect()
        == []
    )


def test_flags_sample_documents_sharing_13_gram_with_benchmark(spark):
    def extract_ngrams(text):
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    data_dir = get_test_data_dir("sf0.01")
    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in read(spark, data_dir, "benchmark").collect()
        )
    )
    expected = [
        (row.doc_id, bool(extract_ngrams(row.text) & benchmark_ngrams))
        for row in read(spark, data_dir, "documents").collect()
    ]
    assert sum(flag for _, flag in expected) > 10
    assert_rows(
        benchmark_contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
