"""Running totals and ranks over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.session import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` for each integer column in ``count_cols``.

    These are the column's sums over the group's preceding rows and over the whole group. Keys must
    not be null. Ties in ``order_by`` are ordered nondeterministically, so aggregate tied rows
    first if they should not count toward each other's running totals.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    evenly, the window runs within each partition, and groups that span several partitions are
    offset by the sums from the other partitions.
    """
    if not keys:
        single_group_df = df.withColumn("_group", F.lit(0))
        return with_running_totals(
            single_group_df, ["_group"], order_by, count_cols
        ).drop("_group")
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]

    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offset_exprs = {"_slices": f"count(*) OVER ({partition_clause})"}
    for column in count_cols:
        offset_exprs[f"{column}_before"] = (
            f"sum({column}) OVER ({partition_clause} ORDER BY _slice) - {column}"
        )
        offset_exprs[f"{column}_total"] = (
            f"sum({column}) OVER ({partition_clause}) - {column}"
        )
    # Only a partition's first and last groups can span partitions, so this has at most two rows
    # per partition.
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*named_columns(**{column: f"sum({column})" for column in count_cols}))
        .select(*partition_keys, *named_columns(**offset_exprs))
        .filter("_slices > 1")
        .drop("_slices")
    )

    ordered_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for column in count_cols:
        before_col = f"{column}_before"
        total_col = f"{column}_total"
        sums[before_col] = F.sum(column).over(running_window) + F.expr(
            f"coalesce({before_col}, 0) - {column}"
        )
        sums[total_col] = F.sum(column).over(full_window) + F.expr(
            f"coalesce({total_col}, 0)"
        )
    return (
        partitioned_df.join(F.broadcast(offsets_df), partition_keys, "left")
        .withColumns(sums)
        .drop("_slice")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    counted_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return counted_df.select(*df.columns, *named_columns(position="_row_before + 1"))


def top_n_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, with their ``position``.

    ``order_by`` holds SQL expressions. Each task emits only its local top rows.
    """
    top_df = df.orderBy(*map(F.expr, order_by)).limit(limit)
    sorted_rows_expr = (
        f"sort_array(collect_list(struct({', '.join(order_by)}, struct(*) AS row))).row"
    )
    indexed_df = top_df.agg(*named_columns(rows=sorted_rows_expr)).selectExpr(
        "posexplode(rows) AS (index, row)"
    )
    return indexed_df.selectExpr("index + 1 AS position", "row.*")
