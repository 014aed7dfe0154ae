"""Export the four shop tables to another format and profile their columns for reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from returnrisk.functions.columns import literal, named_columns, quoted
from returnrisk.functions.numeric import total
from returnrisk.operators.grids import append_null_row
from returnrisk.sources.datasets import (
    Shop,
    Source,
    read_shop,
    require_distinct_paths,
    write_shop,
)
from returnrisk.sources.files import CSV, CsvDialect


def export_shop(
    spark: SparkSession,
    source: Source,
    output: str,
    dialect: CsvDialect = CsvDialect(),
    file_format: str = CSV,
) -> Shop:
    """Write the four tables to ``output`` and read them back."""
    require_distinct_paths(spark, source, output)
    return read_shop(
        spark, write_shop(read_shop(spark, source, dialect), output, file_format)
    )


def _column_cells(
    column_index: int, df: DataFrame, column: str, dtype: str
) -> DataFrame:
    """Return a column's values as strings. Adding zero to a double normalizes -0.0 to 0.0."""
    string_expr = f"string({quoted(column)}{' + 0D' if dtype == 'double' else ''})"
    values = append_null_row(
        df.select(*named_columns(value=string_expr, is_row="true"))
    )
    return values.selectExpr(f"{column_index} AS place", "value", "is_row")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, non-null and distinct counts and total string length for every column.

    Each column is scanned by separate tasks, so a task holds the values of only one column.
    Columns are identified by index until the final aggregation. Pass tables with columnar storage,
    such as those returned by ``export_shop``.
    """
    columns = [(name, *field) for name, df in tables.items() for field in df.dtypes]
    column_dfs = (
        _column_cells(column_index, tables[name], column, dtype)
        for column_index, (name, column, dtype) in enumerate(columns)
    )
    all_values = reduce(DataFrame.union, column_dfs)
    value_counts = all_values.groupBy("place", "value").agg(
        *named_columns(copies="count(is_row)")
    )
    table_names, column_names, dtypes = map(literal, zip(*columns))
    aggregates = named_columns(
        table_name=f"{table_names}[place]",
        column_name=f"{column_names}[place]",
        row_count=total("copies"),
        filled=total("copies", "value IS NOT NULL"),
        distinct_values="count(value)",
        total_chars=f"if({dtypes}[place] = 'string', {total('copies * length(value)')}, NULL)",
    )
    return value_counts.groupBy("place").agg(*aggregates).drop("place")
