"""Helpers for adding result columns to document DataFrames with arbitrary column names."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.operators.joins import lookup_join

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20
# Maximum number of entries (a few dozen bytes each) to broadcast in a join.
BROADCAST_ENTRIES = 500_000


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``rows`` as a top-level column."""
    temp_name = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({name: F.col(temp_name)[name] for name in fields}).drop(
        temp_name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than inside every Spark lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Return a 96-bit hash key of the id and text, so that ids may be null or duplicated."""
    id_and_text = F.concat_ws(
        "\0", text_or_empty(id_column), text_or_empty(text_column)
    )
    # A non-nullable key needs no null filters, so all joins on it can reuse one shuffle.
    return F.coalesce(F.unhex(F.substring(F.md5(id_and_text), 1, 24)), F.lit(b""))


def broadcast_if_small(table: DataFrame, n_entries: int) -> DataFrame:
    """Add a broadcast hint to ``table`` if ``n_entries`` is at most ``BROADCAST_ENTRIES``."""
    return F.broadcast(table) if n_entries <= BROADCAST_ENTRIES else table


def join_annotations(
    docs: DataFrame, key: Column, annotations_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``annotations_df`` (key, value) to ``docs``; also return the value column's name.

    Heavily duplicated rows create a hot key, so this join lets Spark split skewed partitions.
    """
    key_name = unique_column_name(docs, "key")
    value_name = unique_column_name(docs, "note")
    joined_df = lookup_join(
        docs.withColumn(key_name, key),
        annotations_df.toDF(key_name, value_name),
        key_name,
    )
    return joined_df.drop(key_name), value_name


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of at most ``size`` bytes, excluding each slice's last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(1)
    starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    kernel: Callable[..., dict], schema: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, plus any others, to a struct of ``schema``.

    ``kernel`` takes Arrow arrays with about ``size`` bytes of text and returns the fields by name.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(columns[0], size):
                fields = kernel(*(values[row_slice] for values in columns))
                yield pa.record_batch(fields).to_struct_array()
            # Workers are reused across tasks and would otherwise retain their peak batch memory.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or Spark would rerun the kernel for a filter on its result.
    return F.arrow_udf(apply_kernel, schema).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into about ``rows`` rows each, never splitting a key."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            chunk = batch.slice(start, rows)
            last_key = chunk[key][-1]
            split_index = chunk[key].index(last_key).as_py()
            if split_index or (pending and pending[-1][key][-1] != last_key):
                yield pa.concat_batches([*pending, chunk[:split_index]])
                pending = []
            pending.append(chunk[split_index:])
    if pending:
        yield pa.concat_batches(pending)
