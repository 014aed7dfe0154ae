"""Supervised classifier that estimates each customer's fraud probability from labelled data."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.config import DetectorSettings
from returnrisk.features.counters import FEATURES
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.draws import DeterministicRandom
from returnrisk.session import run_concurrently, materialize

# Counts and amounts are long-tailed. A signed log transform compresses them and needs no fitting.
_INPUTS = [f"signum({name}) * log1p(abs({name}))" for name in FEATURES]


def _fit_probability_expr(training: DataFrame, fraudsters: int, labelled: int) -> str:
    """Fit on ``training`` and return the fraud probability as a SQL expression of the features."""
    if fraudsters in (0, labelled):
        return literal(fraudsters / max(labelled, 1))
    examples_df = training.select(
        F.col("is_fraudster").cast("double").alias("label"),
        array_to_vector(F.expr(f"array({', '.join(_INPUTS)})")).alias("features"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(examples_df)
    terms = (
        f"{literal(float(coef))} * {input_expr}"
        for coef, input_expr in zip(model.coefficients, _INPUTS)
    )
    return f"1 / (1 + exp(-({literal(model.intercept)} + {' + '.join(terms)})))"


def fraud_classifier(
    labelled: DataFrame, num_folds: int = 5, seed: int = DetectorSettings.seed
) -> DataFrame:
    """Return each customer's fold and out-of-fold fraud probability from logistic regression.

    No customer is scored by a model trained on their label, so the probabilities of labelled
    customers can be used to estimate performance on unlabelled ones.
    """
    fold_expr = f"int({DeterministicRandom(seed, 'customer_id').integer('fold', 0, num_folds - 1)}) AS fold"
    customers_df = materialize(
        labelled.selectExpr("customer_id", "is_fraudster", fold_expr, *FEATURES)
    )
    fold_counts = (
        customers_df.groupBy("fold")
        .agg(
            *named_columns(
                fraudsters="count_if(is_fraudster)", labelled="count(is_fraudster)"
            )
        )
        .collect()
    )
    fit_jobs = (
        partial(
            _fit_probability_expr,
            customers_df.filter(f"fold != {fold} AND is_fraudster IS NOT NULL"),
            sum(row.fraudsters for row in fold_counts if row.fold != fold),
            sum(row.labelled for row in fold_counts if row.fold != fold),
        )
        for fold in range(num_folds)
    )
    probability_exprs = run_concurrently(labelled.sparkSession, fit_jobs)
    when_clauses = " ".join(
        f"WHEN {fold} THEN {expr}" for fold, expr in enumerate(probability_exprs)
    )
    return customers_df.selectExpr(
        "customer_id",
        "is_fraudster",
        "fold",
        f"CASE fold {when_clauses} END AS fraud_probability",
    )
