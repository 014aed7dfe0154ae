"""Ground-truth fraud labels, used in reports and never passed to the detectors."""

from pyspark.sql import DataFrame

from returnrisk.operators.joins import lookup_join

LABEL_COLUMNS = ("is_fraudster", "fraud_type")


def has_labels(customers: DataFrame) -> bool:
    """Return whether the customer table has both label columns."""
    return set(LABEL_COLUMNS) <= set(customers.columns)


def is_confirmed_fraudster(customers: DataFrame) -> str:
    """Return a SQL predicate for confirmed fraudsters; always false without the label column."""
    return "is_fraudster" if "is_fraudster" in customers.columns else "false"


def attach_labels(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Append ``is_fraudster`` and ``fraud_type``, null for unmatched or unlabelled customers."""
    if not has_labels(customers):
        return df.selectExpr(
            "*", "boolean(NULL) AS is_fraudster", "string(NULL) AS fraud_type"
        )
    labelled = lookup_join(
        df, customers.select("customer_id", *LABEL_COLUMNS), "customer_id"
    )
    return labelled.select(*df.columns, *LABEL_COLUMNS)
