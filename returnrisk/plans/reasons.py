"""Text analysis queries on return reasons."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import reasons
from returnrisk.sources.datasets import read_shop_tables
from returnrisk.sources.schemas import CUSTOMERS, REASON_LEXICON, RETURNS

_WORD_SQL = r"'[\p{L}\p{Nd}]+'"


def reason_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word frequencies in return reasons, including usage by confirmed fraudsters."""
    return reasons.reason_keyword_counts(
        *read_shop_tables(spark, data_dir, CUSTOMERS, RETURNS)
    )


REASON_KEYWORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT request) AS return_count,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT request) FILTER (is_fraudster) AS fraudster_returns
FROM (
    SELECT request, customer_id, unnest(regexp_extract_all(lower(return_reason), {_WORD_SQL})) word
    FROM (SELECT *, row_number() OVER () AS request FROM shop_returns)
) LEFT JOIN shop_customers USING (customer_id)
GROUP BY word
"""

# One row per occurrence of a lexicon term in each distinct return reason.
_TERM_MATCHES_SQL = f"""
SELECT return_reason, term, kind, weight
FROM (
    SELECT return_reason, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM (
        SELECT DISTINCT return_reason, regexp_extract_all(lower(return_reason), {_WORD_SQL}) words
        FROM shop_returns
    )
) JOIN (
    SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS step
    FROM (SELECT *, regexp_extract_all(lower(term), {_WORD_SQL}) AS words FROM reason_lexicon)
) USING (word)
GROUP BY return_reason, term, kind, weight, place - step HAVING count(*) = min(len(words))
"""


def suspicious_phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns whose reason contains a suspicious phrase from the analysts' lexicon."""
    return reasons.suspicious_phrase_matches(
        *read_shop_tables(spark, data_dir, RETURNS, REASON_LEXICON)
    )


SUSPICIOUS_PHRASE_MATCHES_SQL = f"""
SELECT return_id, order_id, customer_id, terms, suspicion FROM shop_returns JOIN (
    SELECT return_reason, list(term ORDER BY term) AS terms, sum(weight)::BIGINT AS suspicion
    FROM (SELECT DISTINCT * FROM ({_TERM_MATCHES_SQL}) WHERE kind = 'suspicious') GROUP BY 1
) USING (return_reason)
"""


def reason_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lexicon-based sentiment scores of return reasons per customer."""
    return reasons.reason_sentiment(
        *read_shop_tables(spark, data_dir, RETURNS, REASON_LEXICON)
    )


REASON_SENTIMENT_SQL = f"""
SELECT customer_id, count(*) AS return_count, count(*) FILTER (tone < 0) AS negative_returns,
       count(*) FILTER (tone > 0) AS positive_returns, avg(coalesce(tone, 0)) AS mean_sentiment,
       min(coalesce(tone, 0))::BIGINT AS min_sentiment
FROM shop_returns LEFT JOIN (
    SELECT return_reason, sum(weight) AS tone FROM ({_TERM_MATCHES_SQL})
    WHERE kind = 'sentiment' GROUP BY 1
) USING (return_reason)
WHERE customer_id IS NOT NULL AND return_reason IS NOT NULL GROUP BY customer_id
"""


def reason_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster return reasons into ten topics and label each with its keywords."""
    return reasons.reason_text_clusters(*read_shop_tables(spark, data_dir, RETURNS))
