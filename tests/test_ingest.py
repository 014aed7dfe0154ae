"""Tests for ingesting order uploads and marketplace exports, using handwritten rows."""

from datetime import datetime

import pytest

from returnrisk.ingest import marketplace
from returnrisk.ingest.uploads import parse_uploads, valid_records
from returnrisk.jobs.orders import (
    merge_uploads,
    order_table,
    store_orders,
    validate_uploads,
)
from returnrisk.sources.schemas import (
    MARKET_ITEMS,
    MARKET_ORDERS,
    MARKET_REVIEWS,
    ORDER_UPLOADS,
    ORDERS,
)
from tests.helpers import NAN, assert_rows_equal, table

UNPARSEABLE = object()

# The malformed values are synthetic test data.
PARSING_CASES = {
    "order_date": {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 23:59:59": datetime(1, 1, 1, 23, 59, 59),
        "1582-10-10": datetime(1582, 10, 10),
        "NaT": None,
        **dict.fromkeys(
            ("2023-02-29", "0000-01-01", "2024-3-5", "45321", "nat"), UNPARSEABLE
        ),
        **dict.fromkeys(
            ("2024-03-05\n", "2024-03-05 24:00:00", "2024-03-05 10:00"), UNPARSEABLE
        ),
    },
    "quantity": {
        "2.00": 2,
        "-0": 0,
        "000000000000007": 7,
        "-2147483648": -(2**31),
        " NaN ": None,
        **dict.fromkeys(("2147483648", "1.5", "+1", "2.", "\t2", "٣"), UNPARSEABLE),
        "1.00000000000000000001": UNPARSEABLE,
    },
    "total_amount": {
        "-12.50": -12.5,
        "  ": None,
        **dict.fromkeys(("1e3", ".5", "1,5", "Infinity", "1d"), UNPARSEABLE),
    },
}


@pytest.mark.parametrize("column", PARSING_CASES)
def test_upload_values_are_parsed_strictly(spark, column):
    uploads = table(
        spark,
        ORDER_UPLOADS,
        f"order_id {column}",
        *(("O", raw) for raw in PARSING_CASES[column]),
    )
    expected = [
        (raw, None, column) if parsed is UNPARSEABLE else (raw, parsed, None)
        for raw, parsed in PARSING_CASES[column].items()
    ]
    assert_rows_equal(
        parse_uploads(uploads).select(column, f"parsed.{column}", "error"), expected
    )


def test_validation_splits_records_and_quarantines_raw_values(spark, tmp_path):
    records = [
        (1, " A ", "0001-01-01", "1"),
        (2, "NaN", "soon", "x"),
        (3, "B", " soon ", "x"),
    ]
    uploads = table(
        spark, ORDER_UPLOADS, "record_id order_id order_date quantity", *records
    )
    valid_df, quarantine_df = validate_uploads(uploads, str(tmp_path))
    assert_rows_equal(
        valid_df.select("record_id", "order_id", "order_date"),
        [(1, "A", datetime(1, 1, 1))],
    )
    assert_rows_equal(
        quarantine_df.select("record_id", "order_date", "error"),
        [(2, "soon", "order_id"), (3, " soon ", "order_date")],
    )


@pytest.mark.parametrize("files", [[1, 2, 3], [3, 2, 1, 2, 3]])
def test_merge_uploads_is_order_independent_and_idempotent(spark, tmp_path, files):
    uploads = table(
        spark,
        ORDER_UPLOADS,
        "record_id file_id received_at order_id customer_id quantity",
        (9, 1, "2025-01-01", "A", "older", "1"),
        (2, 2, "2025-01-02", "A", "same time", "2"),
        (3, 3, "2025-01-02", "A", None, "3"),
        (4, 3, "2025-01-02", "B", "invalid", "two"),
        (5, 1, "2025-01-01", "C", "new", "5"),
    )
    target_table = order_table(spark, str(tmp_path))
    existing_rows = [("A", "kept", 0), ("B", "kept", 0), ("B", "kept", 0)]
    store_orders(
        target_table,
        table(spark, ORDERS, "order_id customer_id quantity", *existing_rows),
    )
    for file_id in files:
        merge_uploads(
            target_table,
            valid_records(parse_uploads(uploads.filter(f"file_id = {file_id}"))),
        )
    assert_rows_equal(
        target_table.read().select(
            "order_id", "customer_id", "quantity", "source_record_id"
        ),
        [("A", None, 3, 3), ("B", "kept", 0, None), ("C", "new", 5, 5)],
    )


def test_first_item_per_order_takes_first_non_missing_value_per_column(spark):
    rows = [
        ("O", 4, "C", 9),
        ("O", 2, "A", NAN),
        ("O", 3, "B", 5),
        ("Q", 1, None, None),
    ]
    items = table(spark, MARKET_ITEMS, "order_id order_item_id product_id price", *rows)
    assert_rows_equal(
        marketplace.first_item_per_order(items),
        [("O", 2, "A", 5.0), ("Q", 1, None, None)],
    )


def test_return_candidates_prioritize_negative_review_over_cancellation(spark):
    statuses = [
        ("both", "canceled"),
        ("off", "canceled"),
        ("typo", "Canceled"),
        ("bad", None),
    ]
    orders = table(spark, MARKET_ORDERS, "order_id order_status", *statuses)
    review_scores = [
        ("both", 1),
        ("both", 2),
        ("off", 3),
        ("typo", None),
        ("bad", 2),
        ("bad", 5),
        ("?", 1),
    ]
    reviews = table(spark, MARKET_REVIEWS, "order_id review_score", *review_scores)
    assert_rows_equal(
        marketplace.return_candidates(orders, reviews).select(
            "order_id", "return_reason"
        ),
        [
            ("both", "Negative review"),
            ("off", "Order canceled"),
            ("bad", "Negative review"),
        ],
    )
