"""Helpers for building small test DataFrames and comparing results regardless of row order."""

import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from returnrisk.sources.schemas import TableSpec

NAN = float("nan")

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(
    spark: SparkSession, spec: TableSpec, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame for ``spec``; unlisted columns are null and timestamps may be ISO strings."""

    def coerce_value(value, dtype: str):
        if dtype == "timestamp_ntz" and isinstance(value, str):
            return datetime.fromisoformat(value)
        return float(value) if dtype == "double" and value is not None else value

    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    data = [
        [coerce_value(row.get(name), dtype) for name, dtype in spec.columns.items()]
        for row in records
    ]
    return spark.createDataFrame(data, spec.ddl)


def in_memory(scored_df: DataFrame) -> pd.DataFrame:
    """Convert scored rows to pandas, adding non-null boolean label columns ``guilty`` and ``cleared``."""
    pdf = scored_df.toPandas()
    return pdf.assign(
        guilty=pdf.is_fraudster.eq(True), cleared=pdf.is_fraudster.eq(False)
    )


def pandas_to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    """Convert pandas rows to tuples of the Python types Spark returns, mapping NaN to None."""

    def to_python_value(value):
        if pd.isna(value):
            return None
        return value.to_pydatetime() if isinstance(value, pd.Timestamp) else value

    return [tuple(map(to_python_value, row)) for row in pdf.itertuples(index=False)]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        round(float(value), 5) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB on ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            # Load via Arrow: DuckDB's Parquet reader relies on file statistics, which ignore NaN.
            if path.stem in sql:
                conn.from_arrow(pq.read_table(path)).create(path.stem)
        expected = conn.sql(sql)
        spark_types = [DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
        assert actual_df.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(actual_df, expected.fetchall())
