"""Maintain a score table across scoring runs and track how each customer's score changes."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.functions.columns import literal
from returnrisk.sources.keyed_table import KeyedTable

_SCORE_MOVEMENT = """CASE
    WHEN previous_score IS NULL THEN 'new'
    WHEN fraud_score > previous_score THEN 'up'
    WHEN fraud_score < previous_score THEN 'down'
    ELSE 'same' END"""


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the score table, keyed by ``customer_id``."""
    return KeyedTable(spark, path, ["customer_id"])


def merge_scores(table: KeyedTable, scored: DataFrame, run_id: str) -> None:
    """Upsert customer scores into the table.

    Each row stores the id of the run that wrote it. Merging the same run again skips the row, so
    a retried job cannot overwrite the previous values with the current ones.
    """
    current = scored.select("customer_id", "total_returns", "fraud_score")
    if table.latest_version() is None:
        stored = current.selectExpr("*", "'' AS run_id").filter("false")
    else:
        stored = table.read()
    previous = stored.selectExpr(
        "customer_id",
        "total_returns AS previous_total_returns",
        "fraud_score AS previous_score",
        "run_id AS previous_run_id",
    )
    updates = current.join(previous, "customer_id", "left").filter(
        f"previous_run_id IS DISTINCT FROM {literal(run_id)}"
    )
    table.upsert(
        updates.selectExpr(
            "customer_id",
            "previous_total_returns",
            "total_returns",
            "previous_score",
            "fraud_score",
            f"{_SCORE_MOVEMENT} AS movement",
            f"{literal(run_id)} AS run_id",
        )
    )
