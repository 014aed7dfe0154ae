"""Tests for phrase matching, sentiment and clustering of return reasons. All texts are synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from returnrisk.analytics import reasons
from returnrisk.plans.reasons import reason_text_clusters
from returnrisk.sources.schemas import REASON_LEXICON, RETURNS
from tests.helpers import assert_rows_equal, get_data_dir, table


@pytest.fixture(scope="module")
def lexicon(spark):
    return table(
        spark,
        REASON_LEXICON,
        "term kind weight",
        ("worn", "suspicious", 1),
        ("Worn once", "suspicious", 3),
        ("don't ask", "suspicious", 2),
        ("?!", "suspicious", 9),
        ("so so", "sentiment", -1),
        ("great", "sentiment", 3),
        ("once", "Suspicious", 9),
    )


def test_phrases_match_whole_words_anywhere_in_text(spark, lexicon):
    texts = [
        ("overlap", "WORN,  once; worn"),
        ("apart", "outworn once, don't you ask ?!"),
        ("long", "filler " * 20_000 + "Don t\nask"),
        ("empty", ""),
    ]
    returns = table(spark, RETURNS, "order_id return_reason", *texts, texts[0])
    actual = reasons.suspicious_phrase_matches(returns, lexicon)
    expected = [("overlap", ["Worn once", "worn"], 4)] * 2 + [
        ("long", ["don't ask"], 2)
    ]
    assert_rows_equal(actual.select("order_id", "terms", "suspicion"), expected)


def test_sentiment_counts_overlapping_term_matches(spark, lexicon):
    texts = ["so so so", "so so so", "great, so-so", "", None]
    returns = table(
        spark, RETURNS, "customer_id return_reason", *(("X", text) for text in texts)
    )
    assert_rows_equal(
        reasons.reason_sentiment(returns, lexicon), [("X", 4, 2, 1, -0.5, -2)]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_cohesive_and_labelled_with_most_frequent_words(spark, scale):
    actual = reason_text_clusters(spark, get_data_dir(scale)).toPandas()
    tokenize = regex.compile(r"[\p{L}\p{Nd}]+").findall
    token_sets = actual.return_reason.map(
        lambda reason: frozenset(tokenize(reason.lower()))
    )
    vectors = pd.DataFrame(
        [dict.fromkeys(tokens, len(tokens) ** -0.5) for tokens in token_sets]
    ).fillna(0)
    within_cluster_sse = np.square(
        vectors - vectors.groupby(actual.cluster_id).transform("mean")
    ).values.sum()
    assert within_cluster_sse <= 0.85 * np.square(vectors - vectors.mean()).values.sum()
    assert actual.cluster_id.between(0, 9).all()
    assert len(set(zip(token_sets, actual.cluster_id))) == len(set(token_sets))
    for _, cluster in actual.groupby("cluster_id"):
        word_counts = Counter(
            word for tokens in token_sets[cluster.index] for word in tokens
        )
        top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:5]
        assert all(list(keywords) == top_words for keywords in cluster.keywords)


def test_clusters_stay_cohesive_when_vocabulary_far_exceeds_dimensions(spark):
    def make_reason(index: int) -> str:
        common_words = (f"theme{index % 10}word{i}" for i in range(6))
        return " ".join([*common_words, *(f"rare{index}word{i}" for i in range(8))])

    def compute_sse(texts: pd.Series) -> float:
        word_counts = Counter(word for text in texts for word in text.split())
        return len(texts) - sum(
            count**2 for count in word_counts.values()
        ) / 14 / len(texts)

    returns = table(
        spark, RETURNS, "return_reason", *zip(map(make_reason, range(5_000)))
    )
    actual = reasons.reason_text_clusters(returns, dimensions=512).toPandas()
    within_cluster_sse = (
        actual.groupby("cluster_id").return_reason.apply(compute_sse).sum()
    )
    assert within_cluster_sse <= 0.85 * compute_sse(actual.return_reason)


def test_clustering_with_fewer_reasons_than_clusters(spark):
    texts = ["Too big", "big, too", "Too big", "Broken", "???", None]
    actual = reasons.reason_text_clusters(
        table(spark, RETURNS, "return_reason", *zip(texts))
    )
    expected = [("Too big", 2, ["big", "too"]), ("big, too", 1, ["big", "too"])]
    assert_rows_equal(actual.drop("cluster_id"), [*expected, ("Broken", 1, ["broken"])])
