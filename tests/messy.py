"""Test data generators: dirty copies of real tables, and small tables of edge-case values.

All injected data quality issues and edge-case values are synthetic.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
TABLES = {
    "shop_customers": (["customer_id"], False),
    "shop_products": (["product_id"], False),
    "shop_orders": (["order_id"], True),
    "shop_returns": (["order_id"], True),
    "order_uploads": (["record_id", "file_id", "received_at"], False),
    "market_customers": (["customer_id"], False),
    "market_products": (["product_id"], False),
    "market_orders": (["order_id", "customer_id"], False),
    "market_order_items": (["order_id", "order_item_id"], True),
    "market_reviews": (["review_id", "order_id"], True),
    "market_category_names": (
        ["product_category_name", "product_category_name_english"],
        False,
    ),
    "reason_lexicon": (["term", "kind", "weight"], False),
    "policy_rules": (["category"], False),
}

# Columns to skew in the messy copy by assigning one hot key to a third of the rows.
SKEWED_COLUMNS = {
    "shop_orders": ["product_id"],
    "shop_returns": ["order_id", "customer_id", "tracking_id"],
    "market_reviews": ["order_id"],
}


def _write_shuffled_table(
    table: pa.Table, output_dir: Path, table_name: str, rng: np.random.Generator
) -> None:
    """Write the rows to Parquet in random order, adding duplicates if the table allows them."""
    indices = rng.permutation(len(table))
    if TABLES[table_name][1]:
        indices = np.concatenate(
            [indices, indices[: len(indices) // 20], indices[:1].repeat(40)]
        )
    pq.write_table(table.take(indices), output_dir / f"{table_name}.parquet")


def _sample_by_group(
    group_ids: np.ndarray, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a row mask that samples whole groups, so that duplicate rows stay identical."""
    return (rng.random(group_ids.max() + 1) < fraction)[group_ids]


def write_messy_copy(source_dir: str, output_dir: Path) -> None:
    """Copy the tables in ``source_dir``, injecting nulls, NaNs, duplicates and hot keys."""
    rng = np.random.default_rng(5)
    for table_name, (required_columns, _) in TABLES.items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        group_ids = table.to_pandas().groupby(required_columns).ngroup().to_numpy()
        columns = {}
        for column, values in zip(table.column_names, table.columns):
            if column in SKEWED_COLUMNS.get(table_name, ()):
                values = pc.if_else(
                    _sample_by_group(group_ids, 1 / 3, rng),
                    values.drop_null()[0],
                    values,
                )
            if pa.types.is_floating(values.type):
                values = pc.if_else(
                    _sample_by_group(group_ids, 0.02, rng), np.nan, values
                )
            if column not in required_columns:
                values = pc.if_else(
                    _sample_by_group(group_ids, 0.03, rng), None, values
                )
            columns[column] = values
        _write_shuffled_table(pa.table(columns), output_dir, table_name, rng)


# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    " a\t\r\n",
    "é",
    "unknown",
    "all",
    "NaN",
    'o\'k, "x"\\',
    "ｚ",
    "😞",
]
EDGE_CASE_PHRASES = [
    "Empty box received",
    "Item used/worn",
    "worn, WORN worn",
    "box",
    "empty  BOX!",
]
EDGE_CASE_VALUES = {
    "customer_id": EDGE_CASE_STRINGS + [f"c{i}" for i in range(60)],
    "product_id": EDGE_CASE_STRINGS + [f"p{i}" for i in range(8)],
    "order_id": EDGE_CASE_STRINGS + [f"o{i}" for i in range(300)],
    "record_id": list(range(1_000)),
    "ip_address": EDGE_CASE_STRINGS + [f"host {i}" for i in range(700)],
    "shipping_address": EDGE_CASE_STRINGS + [f"HOST  {i}" for i in range(700)],
    "tracking_id": EDGE_CASE_STRINGS + [f"t{i}" for i in range(200)],
    "fraud_type": [
        "wardrobing",
        "empty_box",
        "excessive_returner",
        "Wardrobing",
        "",
        "No",
    ],
    "return_status": ["Approved", "Approved", "Rejected", "approved", ""],
    "return_reason": EDGE_CASE_STRINGS + EDGE_CASE_PHRASES,
    "order_status": ["canceled", "canceled ", "delivered"],
    "term": EDGE_CASE_STRINGS + EDGE_CASE_PHRASES + ["worn worn"],
    "kind": ["sentiment", "suspicious", "other"],
    pa.string(): EDGE_CASE_STRINGS,
    pa.bool_(): [True, False],
    pa.int32(): [-1, 0, 1, 2, 3],
    pa.int64(): [1, 2],
    pa.float64(): [np.nan, -0.0, 0.0, -3.5, 0.1, 0.25, 7.0, 14.0, 25.0, 30.5, 1234.56],
    pa.timestamp("us"): [
        start + timedelta(days=days, microseconds=offset_us)
        for start in (
            datetime(2024, 1, 1),
            datetime(2024, 3, 3, 2, 30),
            datetime(2024, 7, 1),
        )
        for days in (0, 7)
        for offset_us in (-1, 0)
    ],
}
RAW_UPLOAD_VALUES = {
    "order_date": ["2024-03-05", " 2024-03-05T02:30:00 ", "NaT", "2024-02-30"],
    "delivery_date": ["2024-03-10 02:30:00", ""],
    "quantity": ["1", "2.0", " -3 ", "1.5"],
    "total_amount": ["0", "19.99", "NaN", "1e3"],
}

# Composite deduplication keys for tables whose first required column is not unique.
_KEY_COLUMNS = {
    "shop_returns": ["order_id", "return_id", "return_date"],
    "market_order_items": ["order_id", "order_item_id"],
    "market_reviews": ["review_id", "order_id"],
}


def write_edge_case_tables(schema_dir: str, output_dir: Path, seed: int = 0) -> None:
    """Write up to 300 rows of random edge-case values per table, using the schemas in ``schema_dir``."""
    rng = np.random.default_rng(seed)
    for table_name, (required_columns, _) in TABLES.items():
        columns = {}
        for field in pq.read_schema(f"{schema_dir}/{table_name}.parquet"):
            value_pools = EDGE_CASE_VALUES | (
                RAW_UPLOAD_VALUES if table_name == "order_uploads" else {}
            )
            pool = pa.array(
                value_pools.get(field.name) or value_pools[field.type], field.type
            )
            null_mask = rng.random(300) < (0 if field.name in required_columns else 0.1)
            indices = pa.array(rng.integers(0, len(pool), 300), mask=null_mask)
            columns[field.name] = pool.take(indices)
        table = pa.table(columns)
        is_duplicate = (
            table.to_pandas()
            .duplicated(_KEY_COLUMNS.get(table_name, required_columns[:1]))
            .to_numpy()
        )
        _write_shuffled_table(
            table.filter(~is_duplicate & (rng.random(300) < 0.9)),
            output_dir,
            table_name,
            rng,
        )
