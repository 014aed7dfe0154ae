"""Build columns, identifiers and literals from Python values and SQL strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def literal(value: str | bool | int | float | list | tuple | range) -> str:
    """Format a Python value as a SQL literal. Floats become doubles and sequences become arrays."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value).lower()
    return f"array({', '.join(literal(item) for item in value)})"
