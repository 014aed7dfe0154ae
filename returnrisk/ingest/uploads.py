"""Parse uploaded order records from raw strings and select the latest version of each order."""

from pyspark.sql import DataFrame

from returnrisk.functions.columns import literal, named_columns
from returnrisk.sources.schemas import ORDERS

# Strings treated as null, and the only accepted date and number formats.
# Spark's casts alone are too permissive: they would parse '45321' as a year, for example.
NULL_MARKERS = ("", "NaN", "NaT")
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"
WHOLE_NUMBER_PATTERN = r"\A-?\d+(\.0+)?\z"


def _parse_cell(column: str, dtype: str) -> str:
    if dtype == "string":
        return column
    pattern, cast_input = {
        "timestamp_ntz": (DATE_PATTERN, column),
        "double": (NUMBER_PATTERN, column),
        "int": (WHOLE_NUMBER_PATTERN, f"substring_index({column}, '.', 1)"),
    }[dtype]
    return f"if({column} RLIKE {literal(pattern)}, try_cast({cast_input} AS {dtype}), NULL)"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Append a ``parsed`` struct, in which unparseable values are null, and an ``error`` column.

    ``error`` is ``order_id`` if the id is missing, otherwise the name of the first column that
    failed to parse. It is null for a valid record.
    """
    cleaned_exprs = {
        f"_{name}": f"if(array_contains({literal(NULL_MARKERS)}, trim({name})), NULL, trim({name}))"
        for name in ORDERS.columns
    }
    parsed_exprs = (
        f"{_parse_cell(f'_{name}', dtype)} AS {name}"
        for name, dtype in ORDERS.columns.items()
    )
    error_clauses = " ".join(
        f"WHEN _{name} IS NOT NULL AND parsed.{name} IS NULL THEN '{name}'"
        for name, dtype in ORDERS.columns.items()
        if dtype != "string"
    )
    error_expr = f"CASE WHEN _order_id IS NULL THEN 'order_id' {error_clauses} END"
    return (
        uploads.select("*", *named_columns(**cleaned_exprs))
        .select("*", *named_columns(parsed=f"struct({', '.join(parsed_exprs)})"))
        .select(*uploads.columns, "parsed", *named_columns(error=error_expr))
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Return valid records as typed orders, with their ``record_id`` and ``received_at``."""
    return parsed.filter("error IS NULL").select("record_id", "received_at", "parsed.*")


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records exactly as they were uploaded, with their ``error``."""
    return parsed.filter("error IS NOT NULL").drop("parsed")


def latest_versions(records: DataFrame) -> DataFrame:
    """Return the last valid record received per order, breaking ties by highest ``record_id``."""
    value_columns = ", ".join(name for name in ORDERS.columns if name != "order_id")
    latest_expr = f"max(struct(received_at, record_id, {value_columns}))"
    return (
        records.groupBy("order_id")
        .agg(*named_columns(newest=latest_expr))
        .select("order_id", "newest.*")
    )
