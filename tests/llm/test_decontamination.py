"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import pytest

from returnrisk.llm import queries
from returnrisk.llm.decontamination import decontaminate
from tests.helpers import get_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_column,
)


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "block_bytes": 300}], ids=["whole", "in_parts"]
)
def test_result_is_independent_of_shard_and_block_size(spark, sizes):
    items = [(n, generate_text(n, 25, vocabulary=2)) for n in range(5, 13)]
    items += [
        (1, "One!"),
        (1, "One!"),
        (2, "one"),
        (3, None),
        (4, "?!"),
        (None, "again " * 10),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200, vocabulary=2).upper() for seed in range(100, 130)),
    ]
    actual = decontaminate(documents(spark, texts), benchmark(spark, *items), **sizes)
    actual = collect_by_doc_id(actual, "clean_text", "item_ids", "n_words", "n_hit")
    expected = brute_force.find_contamination(texts, items, 10)
    assert [
        (brute_force.plain_words(text), ids) for text, ids, _, _ in actual
    ] == expected
    assert [n_words - n_hit for _, _, n_words, n_hit in actual] == [
        len(clean_words) for clean_words, _ in expected
    ]


def test_spans_merge_within_but_not_across_documents(spark):
    docs = documents(
        spark, ["Keep É: A, b; C d. Keep a", "b c", "b c d", "a b c", None]
    ).coalesce(1)
    result_df = decontaminate(
        docs.sortWithinPartitions("doc_id"), benchmark(spark, (7, "a b c d")), window=3
    )
    assert collect_by_doc_id(result_df, "spans", "clean_text") == [
        ([(2, 6)], "Keep É: . Keep a"),
        ([], "b c"),
        ([(0, 3)], ""),
        ([(0, 3)], ""),
        ([], None),
    ]


def test_empty_benchmark_leaves_text_unchanged(spark):
    result_df = decontaminate(documents(spark, EDGE_CASE_TEXTS), benchmark(spark))
    assert collect_by_doc_id(result_df, "clean_text") == EDGE_CASE_TEXTS


def test_report_matches_brute_force(spark):
    texts = read_column("documents", scale="sf0.01")
    items = list(
        zip(
            read_column("benchmark", "item_id", "sf0.01"),
            read_column("benchmark", scale="sf0.01"),
        )
    )
    expected = [
        (
            len(brute_force.plain_words(text)) - len(clean_words),
            brute_force.sha256(",".join(ids)),
            bool(ids),
        )
        for text, (clean_words, ids) in zip(
            texts, brute_force.find_contamination(texts, items, 10)
        )
    ]
    report = queries.benchmark_decontamination(spark, get_data_dir("sf0.01"))
    assert (
        collect_by_doc_id(report, "n_hit", "items_sha256", "contaminated") == expected
    )
    assert any(contaminated for _, _, contaminated in expected)
