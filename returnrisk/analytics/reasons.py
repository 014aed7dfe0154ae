"""Keyword, phrase, sentiment and cluster analysis of return reasons. Text is never truncated."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.config import DetectorSettings
from returnrisk.features.labels import attach_labels
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.text import digest, words
from returnrisk.operators.joins import lookup_join
from returnrisk.session import materialize

_REASON_KEY = f"{digest('return_reason')} AS reason_key"
_REASON_WORDS = f"{words('return_reason')} AS words"


def reason_keyword_counts(customers: DataFrame, returns: DataFrame) -> DataFrame:
    """Count occurrences, returns, distinct customers and confirmed fraudsters' returns per word."""
    labelled = attach_labels(returns.select("customer_id", "return_reason"), customers)
    # Append each text's distinct words to count term and document frequency in a single pass.
    tokens = labelled.selectExpr(
        "customer_id", "is_fraudster", _REASON_WORDS
    ).selectExpr(
        "customer_id",
        "is_fraudster",
        "size(words) AS length",
        "posexplode(concat(words, array_distinct(words))) AS (index, word)",
    )
    return tokens.groupBy("word").agg(
        *named_columns(
            occurrences="count_if(index < length)",
            return_count="count_if(index >= length)",
            customers="count(DISTINCT customer_id)",
            fraudster_returns="count_if(index >= length AND is_fraudster)",
        )
    )


def _term_matches(returns: DataFrame, lexicon: DataFrame, kind: str) -> DataFrame:
    """Return (reason_key, start, term, weight) for each phrase match of a lexicon term.

    Each token position is joined to the terms that start with that token, with a lookahead limited
    to the length of the longest term. The lexicon can be of any size. Reasons are deduplicated
    first, so each distinct text is processed once.
    """
    terms = (
        lexicon.filter(f"kind = {literal(kind)}")
        .selectExpr("term", "weight", f"{words('term')} AS phrase")
        .selectExpr("*", "get(phrase, 0) AS word")
    )
    max_term_len = terms.selectExpr("max(size(phrase))").first()[0] or 1
    positions = (
        returns.select("return_reason")
        .distinct()
        .selectExpr(_REASON_KEY, _REASON_WORDS)
        .selectExpr("*", "posexplode_outer(words) AS (start, word)")
        .selectExpr(
            "reason_key",
            "start",
            "word",
            f"slice(words, start + 1, {max_term_len}) AS ahead",
        )
    )
    return (
        positions.join(terms, "word")
        .filter("slice(ahead, 1, size(phrase)) = phrase")
        .select("reason_key", "start", "term", "weight")
    )


def suspicious_phrase_matches(returns: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find returns whose reason contains suspicious terms, with the terms and their total weight."""
    matches = (
        _term_matches(returns, lexicon, "suspicious")
        .groupBy("reason_key")
        .agg(*named_columns(found="sort_array(collect_set(struct(term, weight)))"))
    )
    id_cols = ["return_id", "order_id", "customer_id"]
    return lookup_join(
        returns.selectExpr(*id_cols, _REASON_KEY), matches, "reason_key", how="inner"
    ).select(
        *id_cols,
        *named_columns(
            terms="found.term", suspicion="aggregate(found.weight, 0L, (a, b) -> a + b)"
        ),
    )


def reason_sentiment(returns: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Summarize reason sentiment per customer. Each occurrence of a term adds its weight."""
    returns = returns.filter("customer_id IS NOT NULL AND return_reason IS NOT NULL")
    sentiment_scores = (
        _term_matches(returns, lexicon, "sentiment")
        .groupBy("reason_key")
        .agg(*named_columns(tone="sum(weight)"))
    )
    return (
        lookup_join(
            returns.selectExpr("customer_id", _REASON_KEY),
            sentiment_scores,
            "reason_key",
        )
        .fillna(0, ["tone"])
        .groupBy("customer_id")
        .agg(
            *named_columns(
                return_count="count(*)",
                negative_returns="count_if(tone < 0)",
                positive_returns="count_if(tone > 0)",
                mean_sentiment="avg(tone)",
                min_sentiment="min(tone)",
            )
        )
    )


def _with_cluster_id(
    reasons: DataFrame, num_clusters: int, seed: int, dimensions: int
) -> DataFrame:
    """Add ``cluster_id`` using k-means on L2-normalized binary term vectors of ``words``."""
    hashed = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=dimensions, binary=True
    ).transform(reasons)
    vectors = materialize(
        Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
    )
    # KMeans fails if k exceeds the number of distinct vectors.
    num_clusters = min(
        num_clusters, vectors.selectExpr("count(DISTINCT xxhash64(hashed))").first()[0]
    )
    if num_clusters < 2:
        return reasons.selectExpr("*", "0 AS cluster_id")
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(vectors)
    return model.transform(vectors).drop("hashed", "features")


def reason_text_clusters(
    returns: DataFrame,
    num_clusters: int = 10,
    num_keywords: int = 5,
    seed: int = DetectorSettings.seed,
    dimensions: int = 2**16,
) -> DataFrame:
    """Cluster the distinct reasons that contain words and label each cluster with its top keywords.

    Words are hashed into ``dimensions`` buckets, so the model size is ``num_clusters * dimensions``
    regardless of vocabulary size. Clusters are driven by frequent words, so set ``dimensions`` well
    above the number of such words. Hash collisions with rare words only add uniform noise. Keyword
    counts are exact.
    """
    reasons = (
        returns.groupBy("return_reason")
        .agg(*named_columns(return_count="count(*)"))
        .selectExpr("*", f"array_distinct({words('return_reason')}) AS words")
        .filter("size(words) > 0")
    )
    clustered = materialize(_with_cluster_id(reasons, num_clusters, seed, dimensions))
    frequency_window = Window.partitionBy("cluster_id").orderBy(F.desc("count"), "word")
    cluster_keywords = (
        clustered.selectExpr("cluster_id", "explode(words) AS word")
        .groupBy("cluster_id", "word")
        .count()
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(f"rank <= {num_keywords}")
        .groupBy("cluster_id")
        .agg(
            *named_columns(keywords="sort_array(collect_list(struct(rank, word))).word")
        )
    )
    return clustered.join(F.broadcast(cluster_keywords), "cluster_id").select(
        "return_reason", "return_count", "cluster_id", "keywords"
    )
