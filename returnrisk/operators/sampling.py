"""Deterministic uniform sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame

from returnrisk.functions.columns import literal
from returnrisk.functions.draws import DeterministicRandom


def fixed_size_sample(
    df: DataFrame, key: str, size: int, seed: int, row_count: int | None = None
) -> DataFrame:
    """Return the ``size`` rows with the lowest random draws, in ascending order of draw.

    Draws are derived from the unique ``key``, so a smaller sample is a prefix of a larger one.
    Draws above a threshold are filtered out during the scan, so tasks emit little more than
    ``size`` rows in total, regardless of the number of tasks. The probability that the filter
    leaves too few rows is below 1e-21.
    """
    row_count = df.count() if row_count is None else row_count
    draw_threshold = (size + 10 * math.sqrt(size) + 100) / max(row_count, 1)
    return (
        df.selectExpr(
            "*", f"{DeterministicRandom(seed, key).uniform('sample')} AS _draw"
        )
        .filter(f"_draw < {literal(draw_threshold)}")
        .orderBy("_draw", key)
        .limit(size)
        .drop("_draw")
    )
