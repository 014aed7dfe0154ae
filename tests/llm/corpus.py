"""Helpers for small test corpora. All texts are synthetic, and many are deliberately malformed."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import get_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "\0 \x1f \x7f",
    "É é ß İ K \N{KELVIN SIGN} 😞 日本語\N{NO-BREAK SPACE}x\N{LINE SEPARATOR}y",
    "x" * 100_000,
    "x" * 99_999 + "y",
    "again " * 3_000,
    "\n" * 1_000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    """Generate random words. Different seeds rarely overlap unless the vocabulary is small."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a DataFrame with the documents schema. IDs start at 0 unless ``ids`` is given."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def read_column(table_name: str, column: str = "text", scale: str = "sf0.001") -> list:
    """Read one column of a test table, sorted by the table's first (ID) column."""
    table = pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column].to_pylist()


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id``, as values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]
