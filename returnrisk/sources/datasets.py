"""Dataset I/O for the four shop tables and the five marketplace export tables."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from returnrisk.session import run_concurrently
from returnrisk.sources import folders
from returnrisk.sources.files import (
    PARQUET,
    CsvDialect,
    publish,
    read_table,
    write_table,
)
from returnrisk.sources.schemas import MARKET_TABLES, SHOP_TABLES, InputError, TableSpec

# A directory containing the tables, or a mapping from table name to path.
Source = str | Mapping[str, str]

SHOP_PREFIX = "shop_"
MARKET_PREFIX = "market_"

_FILE_SUFFIX_GLOB = "{,.parquet,.csv,.csv.gz,.csv.bz2}"


class Shop(NamedTuple):
    """The four standard tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    returns: DataFrame


class MarketplaceExport(NamedTuple):
    """The five raw tables of a marketplace that records reviews but no returns."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame


def find_table(spark: SparkSession, source: Source, name: str, prefix: str = "") -> str:
    """Resolve a table name to a file or directory path.

    For ``orders``, the lookup order is ``<prefix>orders``, ``orders``, then the export-style
    ``<anything>_orders_dataset``, each with or without a file extension.
    """
    if isinstance(source, Mapping):
        if not source.get(name):
            raise InputError(f"Table '{name}' is missing: no path was given")
        return source[name]
    for stem in (prefix + name, name, f"*_{name}_dataset"):
        matches = folders.glob_paths(spark, f"{source}/{stem}{_FILE_SUFFIX_GLOB}")
        if len(matches) > 1:
            raise InputError(f"Table '{name}' is ambiguous: {', '.join(matches)}")
        if matches:
            return matches[0]
    raise InputError(
        f"Table '{name}' is missing: {source} holds no {name}.csv or {name}.parquet"
    )


def read_tables(
    spark: SparkSession,
    source: Source,
    specs: Sequence[TableSpec],
    prefix: str = "",
    dialect: CsvDialect = CsvDialect(),
) -> list[DataFrame]:
    """Resolve all table paths up front, then read the tables concurrently."""
    paths = [find_table(spark, source, spec.name, prefix) for spec in specs]
    return run_concurrently(
        spark,
        (
            partial(read_table, spark, path, spec, dialect)
            for path, spec in zip(paths, specs)
        ),
    )


def read_shop_tables(
    spark: SparkSession, source: Source, *specs: TableSpec
) -> list[DataFrame]:
    """Read only the specified shop tables."""
    return read_tables(spark, source, specs, SHOP_PREFIX)


def read_market_tables(
    spark: SparkSession, source: Source, *specs: TableSpec
) -> list[DataFrame]:
    """Read only the specified marketplace tables."""
    return read_tables(spark, source, specs, MARKET_PREFIX)


def read_shop(
    spark: SparkSession, source: Source, dialect: CsvDialect = CsvDialect()
) -> Shop:
    """Read all four shop tables."""
    return Shop(*read_tables(spark, source, SHOP_TABLES, SHOP_PREFIX, dialect))


def read_marketplace(
    spark: SparkSession, source: Source, dialect: CsvDialect = CsvDialect()
) -> MarketplaceExport:
    """Read all five marketplace tables."""
    return MarketplaceExport(
        *read_tables(spark, source, MARKET_TABLES, MARKET_PREFIX, dialect)
    )


def write_shop(
    shop: Shop, output_dir: str, file_format: str = PARQUET
) -> dict[str, str]:
    """Write the four tables concurrently and return their paths keyed by table name."""
    writes = (
        partial(write_table, df, output_dir, name, file_format)
        for name, df in shop._asdict().items()
    )
    return dict(zip(Shop._fields, run_concurrently(shop.orders.sparkSession, writes)))


def publish_shop(shop: Shop, output_dir: str, file_format: str = PARQUET) -> Shop:
    """Write the four tables concurrently and return them as read back from storage."""
    writes = (
        partial(publish, df, output_dir, name, file_format)
        for name, df in shop._asdict().items()
    )
    return Shop(*run_concurrently(shop.orders.sparkSession, writes))


def require_distinct_paths(
    spark: SparkSession, source: Source, output_dir: str
) -> None:
    """Raise ``InputError`` if writing shop tables to ``output_dir`` could replace the input."""
    qualified_output = folders.qualify_path(spark, output_dir)
    table_dirs = tuple(f"{qualified_output}/{name}/" for name in Shop._fields)
    for path in source.values() if isinstance(source, Mapping) else [source]:
        qualified_input = folders.qualify_path(spark, path)
        if qualified_input == qualified_output or f"{qualified_input}/".startswith(
            table_dirs
        ):
            raise InputError(
                f"The output folder {output_dir} holds the input {path}; choose another"
            )
