"""Single-pass aggregation for reports with a fixed set of rows, such as a parameter grid."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from returnrisk.functions.columns import literal, named_columns


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row, so that a report includes every group even for empty input."""
    null_row = rows.sparkSession.range(0, 1, 1, 1).select()
    return rows.unionByName(null_row, allowMissingColumns=True)


def aggregate_over_grid(
    rows: DataFrame, grid: Mapping[str, Sequence], **measures: str
) -> DataFrame:
    """Aggregate ``rows`` once for every combination of the grid's values.

    The measures can reference each grid parameter as a column and must ignore an all-null row.
    Each input row is replicated once per combination, so pre-aggregate if the grid is large.
    """
    exploded = append_null_row(rows)
    for name, values in grid.items():
        exploded = exploded.selectExpr(
            "*", f"explode({literal(tuple(values))}) AS {name}"
        )
    return exploded.groupBy(*grid).agg(*named_columns(**measures))


def with_overall_aggregates(report: DataFrame, **aggregates: str) -> DataFrame:
    """Add report-wide aggregates to each row. The report must have a small, fixed row count."""
    overall = report.agg(*named_columns(_cells="collect_list(struct(*))", **aggregates))
    return overall.selectExpr("inline(_cells)", *aggregates)
