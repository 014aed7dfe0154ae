"""Test joins, running totals, quantiles, sampling and grid sweeps against in-memory references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnrisk.functions.numeric import total
from returnrisk.operators import quantiles
from returnrisk.operators.grids import aggregate_over_grid
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.running import (
    with_running_totals,
    top_n_rows,
    with_row_number,
)
from returnrisk.operators.sampling import fixed_size_sample
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def lopsided() -> pd.DataFrame:
    """Build a skewed dataset in which one key holds about half of the rows."""
    rng = np.random.default_rng(2)
    keys = np.where(rng.random(2_000) < 0.5, 17, rng.integers(0, 40, 2_000))
    return pd.DataFrame(
        {
            "k": keys,
            "t": rng.permutation(2_000),
            "n": rng.integers(-3, 9, 2_000),
            "x": rng.integers(0, 300, 2_000) / 7,
        }
    )


@pytest.mark.usefixtures("spread_out")
def test_lookup_join_allows_aqe_skew_join_on_unmaterialized_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS k"
    )
    joined = lookup_join(df, df.groupBy("k").count(), "k").selectExpr(
        "sum(count * sign(id + 1))"
    )
    key_counts = df.toPandas().k.value_counts()
    assert joined.collect()[0][0] == (key_counts**2).sum()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_never_matches_null_keys(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    assert_rows_equal(
        lookup_join(df, lookup_df, "k"), [("a", 1), (None, None), ("b", None)]
    )


@pytest.mark.usefixtures("spread_out")
def test_running_totals_accumulate_across_partitions(spark, lopsided):
    actual = with_running_totals(
        spark.createDataFrame(lopsided), ["k"], [F.desc("t")], ["n"]
    )
    ordered = lopsided.sort_values("t", ascending=False)
    groups = ordered.groupby("k").n
    expected = zip(ordered.t, groups.cumsum() - ordered.n, groups.transform("sum"))
    assert_rows_equal(actual.select("t", "n_before", "n_total"), expected)


@pytest.mark.usefixtures("spread_out")
def test_row_number_distributes_single_group_across_partitions(spark):
    df = spark.range(8_000).selectExpr("'guest' AS k", "id")
    numbered = with_row_number(df, ["k"], ["id"])
    partition_counts = numbered.groupBy(F.spark_partition_id()).agg(F.count("position"))
    assert max(count for _, count in partition_counts.collect()) < 4_500


@pytest.mark.usefixtures("spread_out")
def test_row_number_without_grouping_keys(spark, lopsided):
    actual = with_row_number(spark.createDataFrame(lopsided), [], ["t"])
    assert_rows_equal(
        actual.select("t", "position"), [(t, t + 1) for t in range(2_000)]
    )


def test_top_n_rows(spark):
    assert top_n_rows(spark.range(100), ["-id"], 2).collect() == [(1, 99), (2, 98)]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("in_memory", [0, 10**6], ids=["ranked", "in_memory"])
def test_exact_quantiles(spark, lopsided, monkeypatch, in_memory):
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", in_memory)
    probabilities = {"low": 0.0, "q1": 0.25, "p90": 0.9, "high": 1.0}
    actual = quantiles.exact_quantiles(
        spark.createDataFrame(lopsided), "x", probabilities, ["k"]
    )
    expected = [
        (int(k), *x.quantile(list(probabilities.values())))
        for k, x in lopsided.groupby("k").x
    ]
    assert_rows_equal(actual, expected)

    prices = spark.createDataFrame(
        [(10.0,), (20.0,), (None,), (30.0,), (100.0,)], "x double"
    )
    assert quantiles.exact_quantile(prices, "x", 0.75) == 47.5
    assert quantiles.exact_quantile(prices.where("x IS NULL"), "x", 0.75) is None


def test_fixed_size_sample_is_exact_uniform_nested_and_deterministic(spark):
    df = spark.range(50_000).selectExpr("string(id) AS key", "id")

    def sample_ids(source_df, size, seed=42):
        return [
            row.id for row in fixed_size_sample(source_df, "key", size, seed).collect()
        ]

    sample = sample_ids(df, 10_000)
    assert len(set(sample)) == 10_000
    assert np.mean(np.array(sample) < 25_000) == pytest.approx(0.5, abs=0.02)
    assert sample_ids(df.repartition(13), 10_000) == sample
    assert sample_ids(df, 1) == sample[:1]
    assert sample_ids(df, 100, seed=43) != sample[:100]
    assert sorted(sample_ids(df.where("id < 7"), 100)) == list(range(7))


def test_aggregate_over_grid_returns_all_combinations_even_for_empty_input(spark):
    grid = {"low": [0, 5], "step": [1, 2]}
    conditional_sum = total("id * step", "id > low")
    expected = [(0, 1, 21), (0, 2, 42), (5, 1, 6), (5, 2, 12)]
    assert_rows_equal(
        aggregate_over_grid(spark.range(7), grid, s=conditional_sum), expected
    )
    assert_rows_equal(
        aggregate_over_grid(spark.range(0), grid, s=conditional_sum),
        [(0, 1, 0), (0, 2, 0), (5, 1, 0), (5, 2, 0)],
    )
