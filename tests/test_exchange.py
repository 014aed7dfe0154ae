"""Tests for column profiling of exported tables."""

import re

from returnrisk.jobs.exchange import column_profile
from tests.helpers import NAN, assert_rows_equal


def test_profile_handles_edge_case_values_duplicates_and_empty_tables(spark):
    rows = [
        ("é😞", None, 0.0, [1]),
        ("é😞", None, 0.0, [1]),
        ("", None, -0.0, []),
        (" ", None, NAN, [1, None]),
        ("NaN", None, NAN, None),
        (None, None, None, None),
    ]
    tables = {
        "it's": spark.createDataFrame(
            rows, "value string, place string, `a.b` double, is_row array<int>"
        ),
        "empty": spark.createDataFrame([], "value string, copies int"),
    }
    expected = [
        ("it's", "value", 6, 5, 4, 8),
        ("it's", "place", 6, 0, 0, 0),
        ("it's", "a.b", 6, 5, 2, None),
        ("it's", "is_row", 6, 4, 3, None),
        ("empty", "value", 0, 0, 0, 0),
        ("empty", "copies", 0, 0, 0, None),
    ]
    assert_rows_equal(column_profile(tables), expected)


def test_profile_reads_one_column_per_scan_and_shuffles_values_once(shop, capsys):
    column_profile(shop._asdict()).explain()
    plan = capsys.readouterr().out
    expected_schemas = [
        f"{column}:{dtype}" for df in shop for column, dtype in df.dtypes
    ]
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == expected_schemas
    assert len(re.findall(r"Exchange hashpartitioning\(.*value", plan)) == 1
