"""Tests for table discovery, reads and writes. The malformed files are synthetic test data."""

import gzip
import itertools
from datetime import date, datetime
from pathlib import Path

import pytest

from returnrisk.ingest.marketplace import category_translation
from returnrisk.sources.datasets import find_table, require_distinct_paths
from returnrisk.sources.files import (
    CSV,
    CsvDialect,
    publish,
    read_published_table,
    read_table,
    write_table,
)
from returnrisk.sources.keyed_table import KeyedTable
from returnrisk.sources.schemas import (
    CATEGORY_NAMES,
    CUSTOMERS,
    MARKET_ITEMS,
    MARKET_PRODUCTS,
    ORDERS,
    InputError,
)
from tests.helpers import NAN, assert_rows_equal, table

ORDER_HEADER = "order_id,customer_id,product_id,total_amount"


def read_table_from_text(spark, tmp_path, text: str, spec=ORDERS, dialect=CsvDialect()):
    path = tmp_path / "table.csv"
    path.write_bytes(text.encode())
    return read_table(spark, str(path), spec, dialect)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    tokens = [
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "é😞",
        "NaN",
        "\N{BYTE ORDER MARK}",
    ]
    texts = sorted(
        {"".join(parts) for parts in itertools.product(tokens, *[["", *tokens]] * 2)}
    )
    rows = [(text, text, text) for text in [*texts, "long " * 50_000]]
    orders_df = table(spark, ORDERS, "order_id shipping_address ip_address", *rows)
    assert_rows_equal(
        read_table(spark, write_table(orders_df, str(tmp_path), "t", CSV), ORDERS),
        orders_df,
    )
    assert_rows_equal(publish(orders_df, str(tmp_path), "t", CSV), orders_df)


def test_csv_round_trip_preserves_typed_values_and_converts_blanks_to_null(
    spark, tmp_path
):
    columns = "order_id order_date quantity total_amount ip_address"
    unchanged_rows = [
        ("1", "2024-03-10 02:30:00.000001", -(2**31), 0.1 + 0.2, None),
        ("2", "0001-01-01", None, 1e-300, None),
    ]
    source_df = table(spark, ORDERS, columns, *unchanged_rows, ("3", None, 1, NAN, ""))
    loaded_df = read_table(
        spark, write_table(source_df, str(tmp_path), "t", CSV), ORDERS
    )
    assert_rows_equal(publish(source_df, str(tmp_path), "t", CSV), loaded_df)
    assert loaded_df.dtypes == source_df.dtypes
    assert_rows_equal(
        loaded_df,
        table(spark, ORDERS, columns, *unchanged_rows, ("3", None, 1, None, None)),
    )


def test_csv_round_trip_preserves_empty_table(spark, tmp_path):
    empty_df = table(spark, ORDERS, "")
    loaded_df = read_table(
        spark, write_table(empty_df, str(tmp_path), "t", CSV), ORDERS
    )
    assert loaded_df.dtypes == empty_df.dtypes and loaded_df.isEmpty()


@pytest.mark.parametrize("multiline", [True, False])
def test_columns_resolve_by_name_and_extra_columns_pass_through(
    spark, tmp_path, multiline
):
    text = "total_amount,my.note,quantity,product_id,order_date,customer_id,order_id\n"
    text += "9.5,hi,2.0,P,2024-03-05T14:30:00,007,O\nnan,,NaN,P,NaT,C,O2\n"
    expected = [
        (9.5, "hi", 2, "P", datetime(2024, 3, 5, 14, 30), "007", "O"),
        (None, None, None, "P", None, "C", "O2"),
    ]
    assert_rows_equal(
        read_table_from_text(spark, tmp_path, text, dialect=CsvDialect(multiline)),
        expected,
    )


def test_parses_boolean_and_numeric_labels(spark, tmp_path):
    text = "customer_id,is_fraudster\na,True\nb,false\nc,1.0\nd,0.0\ne,\n"
    actual = read_table_from_text(spark, tmp_path, text, CUSTOMERS)
    assert_rows_equal(actual, zip("abcde", (True, False, True, False, None)))


@pytest.mark.parametrize(
    ("column", "cell"),
    [
        ("order_date", "soon"),
        ("order_date", "45321"),
        ("delivery_date", "2024-02-30"),
        ("quantity", "1.5"),
    ],
)
def test_parse_error_reports_table_column_and_value(spark, tmp_path, column, cell):
    with pytest.raises(InputError, match=f"'orders', column '{column}'.*{cell}"):
        read_table_from_text(
            spark, tmp_path, f"{ORDER_HEADER},{column}\nO,C,P,1,{cell}\n"
        )


@pytest.mark.parametrize(
    "record",
    [
        'O,"C,P,1,x',
        "O,C,P,1,250.00,x",
        "O,C,P",
        'O,C,P,1,"x',
        'O,C,P,1,"x\nO,C,P,1,"y"',
    ],
    ids=[
        "open_quote",
        "surplus_cell",
        "short_row",
        "open_last_cell",
        "quote_closed_by_another",
    ],
)
def test_rejects_malformed_records(spark, tmp_path, record):
    with pytest.raises(InputError, match="'orders'.*(5 cells|quote)"):
        read_table_from_text(
            spark, tmp_path, f"{ORDER_HEADER},note\nA,C,P,1,x\n{record}\nZ,C,P,1,x\n"
        )


@pytest.mark.parametrize(
    ("spec", "text", "cell"),
    [
        (
            MARKET_ITEMS,
            "order_id,order_item_id,product_id,price,unit_price\nO,1,P,2,",
            "R$ 2.50",
        ),
        (CUSTOMERS, "customer_id,is_fraud\nC,", "suspected"),
        (ORDERS, f"{ORDER_HEADER},unit_price\nO,C,P,1,", "R$ 2.50"),
        (ORDERS, f",{ORDER_HEADER},size (in)\n0,O,C,P,1,", 'a 5" disk'),
    ],
    ids=["items", "customers", "orders", "blank_heading"],
)
def test_extra_columns_do_not_fail_load(spark, tmp_path, spec, text, cell):
    assert read_table_from_text(spark, tmp_path, text + cell, spec).first()[-1] == cell


def test_csv_is_parsed_once_and_in_parallel(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    orders_df = read_table_from_text(
        spark, tmp_path, ORDER_HEADER + '\nO,"C, ""the first""",P,1' * 1_000
    )
    assert orders_df.count() == 1_000 and len(orders_df.inputFiles()) > 4
    assert all(path.endswith(".parquet") for path in orders_df.inputFiles())


def test_parses_custom_date_pattern(spark, tmp_path):
    text = f"{ORDER_HEADER},order_date\nO,C,P,1,12/31/2024\n"
    actual = read_table_from_text(
        spark, tmp_path, text, dialect=CsvDialect(date_pattern="M/d/yyyy")
    )
    assert actual.first().order_date == datetime(2024, 12, 31)


def test_errors_report_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="'orders' lacks.*total_amount"):
        read_table_from_text(spark, tmp_path, "order_id,customer_id,product_id\n")
    with pytest.raises(InputError, match="'orders' is missing"):
        read_table(spark, str(tmp_path / "nothing"), ORDERS)
    with pytest.raises(InputError, match="'orders' is missing"):
        find_table(spark, str(tmp_path), "orders")


def test_parquet_columns_are_cast_to_declared_types(spark, tmp_path):
    schema = "order_id long, customer_id int, product_id int, total_amount int, order_date date"
    row = (1, 2, 3, 4, date(2024, 1, 2), NAN)
    df = spark.createDataFrame([row], f"{schema}, quantity double")
    actual = read_table(spark, write_table(df, str(tmp_path), "t"), ORDERS)
    assert actual.collect() == [("1", "2", "3", 4.0, datetime(2024, 1, 2), None)]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("quote", ["", '"'])
def test_lookup_file_with_byte_order_mark_and_crlf(spark, tmp_path, quote, multiline):
    header = ",".join(f"{quote}{name}{quote}" for name in CATEGORY_NAMES.columns)
    text = f"\N{BYTE ORDER MARK}{header}\r\nbeleza,beauty\r\nmóveis,furniture"
    lookup_df = read_table_from_text(
        spark, tmp_path, text, CATEGORY_NAMES, CsvDialect(multiline)
    )
    product_rows = [("1", "beleza"), ("2", "móveis"), ("3", "Beleza")]
    products_df = table(
        spark, MARKET_PRODUCTS, "product_id product_category_name", *product_rows
    )
    actual = category_translation(products_df, lookup_df).select(
        "category_english", "translated"
    )
    assert_rows_equal(
        actual, [("beauty", True), ("furniture", True), ("Beleza", False)]
    )


def test_find_table_resolves_conventional_file_names(spark, tmp_path):
    files = [
        "shop_orders.csv",
        "orders.parquet",
        "acme_order_reviews_dataset.csv",
        "returns.csv",
    ]
    for name in [*files, "returns.parquet"]:
        (tmp_path / name).touch()
    input_dir = str(tmp_path)
    assert find_table(spark, input_dir, "orders", "shop_").endswith("/shop_orders.csv")
    assert find_table(spark, input_dir, "orders").endswith("/orders.parquet")
    assert find_table(spark, input_dir, "reviews").endswith(
        "/acme_order_reviews_dataset.csv"
    )
    with pytest.raises(InputError, match="ambiguous"):
        find_table(spark, input_dir, "returns")


def test_reads_compressed_csv(spark, tmp_path):
    (tmp_path / "orders.csv.gz").write_bytes(
        gzip.compress(f"{ORDER_HEADER}\nO,C,P,1\n".encode())
    )
    actual = read_table(spark, find_table(spark, str(tmp_path), "orders"), ORDERS)
    assert actual.collect() == [("O", "C", "P", 1.0)]


def test_rejects_output_path_that_overlaps_input(spark, tmp_path):
    for source in (f"{tmp_path}/./", {"orders": f"file:{tmp_path}/orders/part.csv"}):
        with pytest.raises(InputError, match="holds the input"):
            require_distinct_paths(spark, source, str(tmp_path))
    require_distinct_paths(spark, f"{tmp_path}/raw", str(tmp_path))


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "scores" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(InputError, match="no earlier output"):
        write_table(spark.range(1), str(tmp_path), "scores")
    assert unrelated_file.exists()


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_write_does_not_overwrite_externally_modified_table(spark, tmp_path, mode):
    path = f"{tmp_path}/orders"
    for _ in range(2):
        write_table(spark.range(1), str(tmp_path), "orders")
    spark.range(7, 8).write.parquet(path, mode=mode)
    with pytest.raises(InputError, match="no earlier output"):
        write_table(spark.range(1), str(tmp_path), "orders")
    assert (7,) in spark.read.parquet(path).collect()


def test_rerun_replaces_table_without_deleting_files(spark, tmp_path):
    previous_df = publish(spark.range(2), str(tmp_path), "scores")
    files_before = set(tmp_path.rglob("*"))
    publish(previous_df.selectExpr("id + 5 AS id"), str(tmp_path), "scores")
    assert_rows_equal(
        read_published_table(spark, str(tmp_path), "scores"), [(5,), (6,)]
    )
    assert_rows_equal(previous_df, [(0,), (1,)])
    assert files_before < set(tmp_path.rglob("*"))


def test_interrupted_rerun_leaves_table_unchanged(spark, tmp_path):
    def simulate_interrupted_write() -> None:
        Path(write_table(spark.range(9), str(tmp_path), "scores"), "_SUCCESS").unlink()

    simulate_interrupted_write()
    with pytest.raises(InputError, match="has been completed"):
        read_published_table(spark, str(tmp_path), "scores")
    write_table(spark.range(1), str(tmp_path), "scores")
    simulate_interrupted_write()
    assert_rows_equal(read_published_table(spark, str(tmp_path), "scores"), [(0,)])


class TestKeyedTable:
    @pytest.fixture
    def stored(self, spark, tmp_path) -> KeyedTable:
        keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
        keyed_table.replace(self.rows(spark, a=1, b=2))
        return keyed_table

    @staticmethod
    def rows(spark, **values):
        return spark.createDataFrame(list(values.items()), "k string, v int")

    def test_latest_upsert_wins_before_and_after_compaction(self, spark, stored):
        stored.upsert(self.rows(spark, b=None, c=3))
        stored.upsert(self.rows(spark, c=4))
        assert_rows_equal(stored.read(), [("a", 1), ("b", None), ("c", 4)])
        stored.compact()
        stored.compact()
        stored.upsert(self.rows(spark, a=5))
        assert_rows_equal(stored.read(), [("a", 5), ("b", None), ("c", 4)])
        assert_rows_equal(stored.read(before=2), [("a", 1), ("b", None), ("c", 3)])

    def test_uncommitted_write_is_ignored_and_can_be_retried(
        self, spark, stored, tmp_path
    ):
        stored.upsert(self.rows(spark, a=7, z=9))
        (tmp_path / "changes" / "version=1" / "edition-000001" / "_SUCCESS").unlink()
        assert_rows_equal(stored.read(), [("a", 1), ("b", 2)])
        stored.upsert(self.rows(spark, a=7))
        assert_rows_equal(stored.read(), [("a", 7), ("b", 2)])

    def test_replace_discards_previous_changes(self, spark, stored):
        stored.upsert(self.rows(spark, c=3))
        stored.replace(self.rows(spark, d=4))
        assert_rows_equal(stored.read(), [("d", 4)])
