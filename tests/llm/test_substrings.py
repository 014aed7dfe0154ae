"""Tests for substring deduplication, checked against brute-force window counts."""

import pytest

from returnrisk.llm import frames, queries
from returnrisk.llm.substrings import SubstringSettings, remove_repeated_spans
from tests.helpers import assert_rows_equal, get_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_column,
)


@pytest.mark.parametrize(
    "chosen",
    [
        SubstringSettings(),
        SubstringSettings(shard_words=2_000, broadcast_shards=2),
        SubstringSettings(window=9, shard_words=300, broadcast_shards=0),
        SubstringSettings(window=1),
        SubstringSettings(window=120, shard_words=1_000, broadcast_shards=1),
    ],
    ids=[
        "all_broadcast",
        "some_broadcast",
        "none_broadcast",
        "single_words",
        "wide_window",
    ],
)
def test_matches_brute_force_across_sharding_settings(
    spark, spread_out, monkeypatch, chosen
):
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", 0)
    passage = generate_text(0, 150).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300, vocabulary=2) for seed in range(1, 9)),
    ]
    texts += [
        f"{generate_text(n, 40)}\n{' '.join(passage[n % 7 : n])}\t{generate_text(-n - 999, 9)}"
        for n in range(9, 150)
    ]
    texts += [generate_text(200, 50)] * 60 + [
        f"{generate_text(201, 40)} between {generate_text(201, 40).replace(' ', '  ')}"
    ]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), chosen),
        "clean_text",
        "n_words",
        "n_removed",
    )
    expected = brute_force.remove_repeated_windows(texts, chosen.window)
    assert [brute_force.split_on_whitespace(text) for text, _, _ in actual] == expected
    assert [n_words - n_removed for _, n_words, n_removed in actual] == [
        len(words) for words in expected
    ]


def test_removes_maximal_spans_and_preserves_remaining_text(spark):
    texts = ["Go\ta b c d\n stop a b c", "b c d", "A b c", None]
    result_df = remove_repeated_spans(
        documents(spark, texts), SubstringSettings(window=3)
    )
    assert collect_by_doc_id(result_df, "spans", "clean_text") == [
        ([(1, 5), (6, 9)], "Go\t\n stop "),
        ([(0, 3)], ""),
        ([], "A b c"),
        ([], None),
    ]


@pytest.mark.parametrize("broadcast_shards", [0, 8])
def test_identifies_duplicates_by_text_not_doc_id(spark, broadcast_shards):
    texts = ["a b c", "a b c", "d e f", "g h i", "g h i j", "k l m"]
    docs = documents(spark, texts, ids=[1, 1, 1, None, None, None])
    result_df = remove_repeated_spans(
        docs, SubstringSettings(3, broadcast_shards=broadcast_shards)
    )
    assert_rows_equal(
        result_df.select("text", "n_removed"), zip(texts, [3, 3, 0, 3, 3, 0])
    )


def test_report_matches_brute_force(spark):
    expected_words = brute_force.remove_repeated_windows(
        read_column("documents", scale="sf0.01"), 35
    )
    actual = collect_by_doc_id(
        queries.substring_dedup(spark, get_data_dir("sf0.01")), "kept_sha256"
    )
    assert actual == [brute_force.sha256(" ".join(words)) for words in expected_words]
