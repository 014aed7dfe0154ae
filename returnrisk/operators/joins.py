"""Skew-tolerant many-to-one joins that let Spark split a hot key across tasks."""

from pyspark.sql import DataFrame


def _get_unused_column_name(*dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = "_key_hash"
    while name in existing_names:
        name += "_"
    return name


def _cast_join_key(df: DataFrame, lookup_df: DataFrame, key: str) -> str:
    """Return a SQL expression for the join key in a type common to both sides.

    The cast is needed because equal numbers of different types hash differently.
    """
    if df.schema[key].dataType == lookup_df.schema[key].dataType:
        return key
    [(_, common_type)] = df.select(key).union(lookup_df.select(key)).dtypes
    return f"CAST({key} AS {common_type})"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which can be any size but must have at most one row per key.

    Spark broadcasts the lookup table if it finds it small enough. Otherwise adaptive query
    execution splits skewed partitions, but only when both sides come directly from a shuffle,
    which is not the case for a table just aggregated by the join key. Prepending a hash to the
    join keys forces a separate shuffle on each side. It also lets the sort-merge join compare
    integers instead of ids with a long common prefix.
    """
    key_exprs = ", ".join(_cast_join_key(df, lookup_df, key) for key in keys)
    hash_column = _get_unused_column_name(df, lookup_df)
    df, lookup_df = (
        side.selectExpr("*", f"xxhash64({key_exprs}) AS {hash_column}")
        for side in (df, lookup_df)
    )
    return df.join(lookup_df, [hash_column, *keys], how).drop(hash_column)
