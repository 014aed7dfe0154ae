"""Tests for scalar and aggregate SQL expressions."""

import math
from datetime import datetime

import numpy as np
import pytest

from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.dates import add_days, month, whole_days_between
from returnrisk.functions.draws import DeterministicRandom
from returnrisk.functions.numeric import known, safe_divide, stable_sum
from returnrisk.functions.risk import label_status, risk_level
from returnrisk.functions.text import row_digest, normalize_text, words
from tests.helpers import NAN


def evaluate_expressions(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def at(timestamp: str) -> str:
    return f"TIMESTAMP_NTZ '{timestamp}'"


def test_literals_round_trip(spark):
    values = ["it's a \\ 'test'\n", "", 0.1, -1e-300, math.inf, 7, True, ["a", "b"]]
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_named_columns_accepts_special_characters(spark):
    assert spark.range(1).select(*named_columns(**{"a `b`.c": "id"})).columns == [
        "a `b`.c"
    ]


def test_numeric_helpers_handle_zero_null_and_nan(spark):
    assert evaluate_expressions(
        spark, safe_divide("1", "0"), safe_divide("NULL", "2"), safe_divide("1", "4")
    ) == [0, 0, 0.25]
    assert evaluate_expressions(spark, known(literal(NAN))) == [None]


def test_stable_sum_is_independent_of_row_order_and_partitioning(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=3_000) * 10.0 ** rng.integers(-6, 9, 3_000)
    sums = {
        spark.createDataFrame(rng.permutation(values)[:, None].tolist(), "x double")
        .repartition(num_partitions)
        .selectExpr(stable_sum("x"))
        .first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(values), rel=1e-15)


@pytest.mark.parametrize("value", [23.95, -1234.56, 0.0, 1e300, math.inf])
def test_stable_sum_preserves_single_value(spark, value):
    assert evaluate_expressions(spark, stable_sum(literal(value))) == [value]


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00", 0),
        ("2024-01-02 01:00:00", "2024-01-01 23:00:00", -1),
        ("2024-01-01 12:00:00", "2024-01-02 12:00:00", 1),
        ("2024-01-01 12:00:00.000001", "2024-01-02 12:00:00", 0),
        ("2024-03-09 02:45:00", "2024-03-10 02:30:00", 0),
        ("2024-03-09 12:00:00", "2024-03-10 12:00:00", 1),
    ],
)
def test_whole_days_between_floors_and_ignores_dst(spark, start, end, days):
    assert evaluate_expressions(spark, whole_days_between(at(start), at(end))) == [days]


def test_add_days_and_month(spark):
    actual = evaluate_expressions(
        spark, add_days(at("2024-03-09 02:30:00"), "1"), month(at("2024-12-31 23:59"))
    )
    assert actual == [datetime(2024, 3, 10, 2, 30), "2024-12"]


def test_text_normalization_and_tokenization(spark):
    actual = evaluate_expressions(
        spark,
        normalize_text(literal(" São\t\r\n PAULO ")),
        normalize_text(literal(" \n ")),
        words(literal("Don't_ask: DÉÇUE, Спасибо 😞 x2 返品")),
    )
    assert actual == [
        "são paulo",
        None,
        ["don", "t", "ask", "déçue", "спасибо", "x2", "返品"],
    ]


def test_row_digest_is_unique_per_distinct_row(spark):
    noon = datetime(2024, 1, 1, 12)
    rows = [
        ("a", None, 1.0, noon),
        (None, "a", 1.0, noon),
        ("a", "", 1.0, noon),
        ("a", None, NAN, noon),
        ("a", None, None, noon),
        ("a", None, 1.0, noon.replace(microsecond=1)),
    ]
    df = spark.createDataFrame(
        rows * 2, "x string, y string, z double, t timestamp_ntz"
    )
    assert df.selectExpr(row_digest(df.columns)).distinct().count() == len(rows)


def test_high_risk_requires_all_three_votes(spark):
    levels = evaluate_expressions(
        spark, *(risk_level(f"{votes} / 3") for votes in range(4))
    )
    assert levels == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_label_status(spark):
    cases = [
        ("true", "'empty_box'"),
        ("true", "NULL"),
        ("false", "'x'"),
        ("boolean(NULL)", "'x'"),
    ]
    actual = evaluate_expressions(spark, *(label_status(*case) for case in cases))
    assert actual == ["empty_box", "Yes", "No", "Unknown"]


def test_random_columns_are_uncorrelated_and_match_their_distributions(spark):
    rng = DeterministicRandom(3, "id")
    columns = named_columns(
        a=rng.uniform("a"),
        b=rng.uniform("b"),
        other_seed=DeterministicRandom(4, "id").uniform("a"),
        die=rng.integer("die", 1, 6),
        wait=rng.exponential("wait", 7),
        token=rng.token("token"),
    )
    samples = spark.range(30_000).select(*columns).toPandas()
    assert samples.a.between(0, 1, inclusive="left").all()
    assert samples.a.mean() == pytest.approx(0.5, abs=0.01)
    assert (
        max(abs(samples.a.corr(samples.b)), abs(samples.a.corr(samples.other_seed)))
        < 0.02
    )
    assert np.bincount(samples.die).tolist() == pytest.approx(
        [0] + [5_000] * 6, rel=0.06
    )
    assert samples.wait.mean() == pytest.approx(7, abs=0.2)
    assert samples.token.is_unique
