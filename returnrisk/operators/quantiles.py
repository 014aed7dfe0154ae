"""Exact, linearly interpolated quantiles for datasets of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from returnrisk.functions.columns import literal, named_columns
from returnrisk.operators.running import with_running_totals

# Spark's built-in `percentile` buffers a group's values in one task, which is safe up to this size.
IN_MEMORY_VALUES = 200_000


def exact_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per group with a quantile column per entry in ``probabilities``.

    Null values are ignored. The quantile for probability p is at zero-based position p * (n - 1).
    Without keys the result is exactly one row. ``rows`` is scanned twice unless ``row_count`` is
    given.
    """
    values = rows.selectExpr(*keys, f"{value} AS _value").filter("_value IS NOT NULL")
    if (rows.count() if row_count is None else row_count) > IN_MEMORY_VALUES:
        return _compute_quantiles_by_rank(values, probabilities, keys)
    percentile_expr = f"percentile(_value, {literal(list(probabilities.values()))})"
    quantile_exprs = {
        name: f"{percentile_expr}[{index}]" for index, name in enumerate(probabilities)
    }
    return values.groupBy(*keys).agg(*named_columns(**quantile_exprs))


def _compute_quantiles_by_rank(
    values: DataFrame, probabilities: Mapping[str, float], keys: Sequence[str]
) -> DataFrame:
    """Rank distinct values across partitions and interpolate at each quantile's position."""
    counts = values.groupBy(*keys, "_value").agg(*named_columns(n="count(*)"))
    quantile_exprs = {}
    for name, probability in probabilities.items():
        position = f"({literal(float(probability))} * (n_total - 1))"
        lower = f"max(if(n_before <= floor({position}), _value, NULL))"
        upper = f"max(if(n_before <= ceil({position}), _value, NULL))"
        weight = f"max({position} - floor({position}))"
        interpolated = f"(1 - {weight}) * {lower} + {weight} * {upper}"
        quantile_exprs[name] = f"if({lower} = {upper}, {lower}, {interpolated})"
    return (
        with_running_totals(counts, keys, ["_value"], ["n"])
        .groupBy(*keys)
        .agg(*named_columns(**quantile_exprs))
    )


def exact_quantile(
    rows: DataFrame, value: str, probability: float, row_count: int | None = None
) -> float | None:
    """Return a single quantile over all rows, or None if there are no non-null values."""
    return exact_quantiles(
        rows, value, {"quantile": probability}, row_count=row_count
    ).first()[0]
