"""Check that streaming jobs match batch results regardless of arrival order and restarts."""

import shutil
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from returnrisk.analytics.triage import suspicious_customers
from returnrisk.cli import build_parser
from returnrisk.features.customers import customer_features
from returnrisk.features.facts import nan_to_null
from returnrisk.jobs.models import fit_model, save_product_profiles
from returnrisk.plans.marketplace import marketplace_proxy_returns
from returnrisk.sources.datasets import read_marketplace, read_shop
from returnrisk.sources.keyed_table import VersionLog
from returnrisk.sources.schemas import (
    MARKET_ORDERS,
    MARKET_REVIEWS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    InputError,
)
from returnrisk.streaming import orders, returns
from returnrisk.streaming.runtime import (
    StreamConfig,
    StreamJob,
    pre_aggregate,
    read_parquet_stream,
)
from tests.helpers import NAN, assert_rows_equal, table

NUM_BATCHES = 3


class FileStreamFeeder:
    """Feed a file stream source by writing one Parquet file at a time to its directory."""

    def __init__(self, spark, source_dir: Path, spec, columns=None):
        source_dir.mkdir()
        self.folder = source_dir
        self.stream = read_parquet_stream(spark, str(source_dir), spec, 1, columns)

    def deliver(self, rows) -> None:
        """Write a hidden file and rename it, so the stream never reads a partial file."""
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        staging_path = self.folder / f"_{name}"
        pq.write_table(
            rows.toArrow() if isinstance(rows, DataFrame) else rows, staging_path
        )
        staging_path.rename(self.folder / name)


@pytest.fixture
def order_feed(spark, tmp_path) -> FileStreamFeeder:
    return FileStreamFeeder(spark, tmp_path / "orders", ORDERS)


@pytest.fixture
def return_feed(spark, tmp_path) -> FileStreamFeeder:
    return FileStreamFeeder(spark, tmp_path / "returns", RETURNS)


@pytest.fixture
def destination(tmp_path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "job"), state_partitions=3)


@pytest.fixture(scope="module")
def messy(spark, messy_folder):
    return read_shop(spark, messy_folder)


@pytest.fixture
def deliver_wave(messy_folder) -> Callable:
    """Deliver a random third of each named table, so duplicates and join matches span batches."""

    def deliver(batch_index: int, **feeds: FileStreamFeeder) -> None:
        for name, feed in feeds.items():
            rows = pq.read_table(f"{messy_folder}/{name}.parquet")
            batch_indices = np.random.default_rng(0).integers(
                NUM_BATCHES, size=len(rows)
            )
            feed.deliver(rows.filter(batch_indices == batch_index))

    return deliver


@pytest.fixture
def replay(deliver_wave, destination) -> Callable:
    """Run a job once per input batch, restarting with its last micro-batch written but uncommitted."""

    def run(
        start_job: Callable[[StreamConfig], StreamJob], **feeds: FileStreamFeeder
    ) -> DataFrame:
        for batch_index in range(NUM_BATCHES):
            for commits_dir in Path(destination.folder).glob("checkpoints/*/commits"):
                last_batch_id = max(
                    int(path.name) for path in commits_dir.glob("[0-9]*")
                )
                for path in [
                    *commits_dir.glob(str(last_batch_id)),
                    *commits_dir.glob(f".{last_batch_id}.crc"),
                ]:
                    path.unlink()
            deliver_wave(batch_index, **feeds)
            with start_job(destination) as job:
                result = job.catch_up()
        return result

    return run


def test_pre_aggregate_combines_hot_key_before_shuffle(spark):
    df = spark.range(0, 9_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, 'hot') AS k", "1L AS n"
    )
    assert_rows_equal(pre_aggregate(df, ["k"]), [("hot", 3_000), (None, 1_500)] * 2)


def test_order_ingest(spark, replay, order_feed, messy):
    original_conf = spark.conf.getAll
    actual = replay(
        partial(orders.start_order_ingest, order_feed.stream), shop_orders=order_feed
    )
    assert_rows_equal(actual, nan_to_null(messy.orders).distinct())
    assert spark.conf.getAll == original_conf


def test_unmatched_return_is_resolved_when_order_arrives(
    spark, order_feed, return_feed, destination
):
    columns = "order_id customer_id refund_amount"
    return_rows = [
        ("A", "Y", 99),
        ("B", "X", 11),
        ("B", None, 10),
        ("C", "X", NAN),
        ("D", "X", 1),
    ]
    order_rows = [(order_id, "X", 10) for order_id in "AABC"]
    orders_df = table(spark, ORDERS, "order_id customer_id total_amount", *order_rows)
    streams = (order_feed.stream, return_feed.stream)
    start_job = partial(orders.start_order_return_match, *streams, destination)

    return_feed.deliver(table(spark, RETURNS, columns, *return_rows[:2] * 2))
    with start_job() as job:
        assert_rows_equal(job.catch_up().select("finding"), [("no_order",)] * 2)
    order_feed.deliver(orders_df)
    with start_job() as job:
        assert_rows_equal(
            job.catch_up().select("finding"), [("other_customer",), ("overpaid",)]
        )
        order_feed.deliver(orders_df)
        return_feed.deliver(table(spark, RETURNS, columns, *return_rows))
        assert_rows_equal(
            job.catch_up().select("order_id", "total_amount", "finding"),
            [
                ("A", 10.0, "other_customer"),
                ("B", 10.0, "overpaid"),
                ("B", 10.0, "ok"),
                ("C", 10.0, "ok"),
                ("D", None, "no_order"),
            ],
        )


def test_daily_monitor_counts_late_returns_by_event_date_and_deduplicates(
    spark, return_feed, destination
):
    products_df = table(spark, PRODUCTS, "product_id category", ("P", "Toys"))
    columns = "product_id return_date return_status return_reason days_to_return refund_amount"
    first = ("P", "2020-01-01 23:59", "Rejected", "Item used/worn", 25, NAN)
    recent = ("Q", "2024-06-01", None, None, NAN, 2)
    return_feed.deliver(table(spark, RETURNS, columns, first, recent))
    late, undated = (("P", day, "rejected", "", 3, 5) for day in ("2020-01-01", None))
    return_feed.deliver(table(spark, RETURNS, columns, first, late, undated))
    with returns.start_daily_return_monitor(
        products_df, return_feed.stream, destination
    ) as job:
        assert_rows_equal(
            job.catch_up().selectExpr("string(return_day)", "* EXCEPT (return_day)"),
            [
                ("2020-01-01", "Toys", 2, 1, 1, 1, 5.0),
                ("2024-06-01", "unknown", 1, 0, 0, 0, 2.0),
            ],
        )


def test_proxy_returns(spark, replay, tmp_path, messy_folder):
    order_feed, review_feed = (
        FileStreamFeeder(spark, tmp_path / s.name, s)
        for s in (MARKET_ORDERS, MARKET_REVIEWS)
    )
    items_df = read_marketplace(spark, messy_folder).order_items
    start_job = partial(
        returns.start_proxy_returns, order_feed.stream, review_feed.stream, items_df
    )
    actual = replay(start_job, market_orders=order_feed, market_reviews=review_feed)
    assert_rows_equal(actual, marketplace_proxy_returns(spark, messy_folder))


def test_rejects_source_with_missing_column(spark, order_feed, destination, messy):
    order_feed.deliver(messy.orders.drop("total_amount"))
    with pytest.raises(InputError, match="'orders' lacks.*total_amount"):
        read_parquet_stream(spark, str(order_feed.folder), ORDERS)
    with orders.start_order_ingest(order_feed.stream, destination) as job:
        with pytest.raises(
            StreamingQueryException, match="lacks the column total_amount"
        ):
            job.catch_up()


def corrupt_files(files) -> None:
    """Overwrite files with invalid content so that any job still reading them fails."""
    assert (files := list(files))
    for path in files:
        path.write_text("made up to be unreadable")


def test_burst_alerts_read_only_periods_affected_by_batch(
    spark, return_feed, destination
):
    def make_events(*days: str) -> DataFrame:
        return table(
            spark,
            RETURNS,
            "customer_id order_id return_date",
            *(("C", d, d) for d in days),
        )

    with returns.start_return_burst_alerts(return_feed.stream, destination) as job:
        return_feed.deliver(
            make_events(*(f"2022-{month:02}-01" for month in range(1, 13)))
        )
        return_feed.deliver(make_events())
        job.catch_up()
        corrupt_files(Path(destination.path("return_events")).rglob("part-*.parquet"))
        return_feed.deliver(make_events("2020-01-04", "2020-01-08", "2024-01-01"))
        return_feed.deliver(make_events("2020-01-01", "2024-01-02"))
        actual = job.catch_up().selectExpr("string(return_date)", "returns_in_window")
    assert_rows_equal(actual, [("2020-01-08 00:00:00", 3)])


def test_proxy_returns_read_order_items_only_once(spark, tmp_path, destination):
    order_feed, review_feed = (
        FileStreamFeeder(spark, tmp_path / s.name, s)
        for s in (MARKET_ORDERS, MARKET_REVIEWS)
    )
    items_df = spark.sql(
        "SELECT 'O' order_id, 1 order_item_id, 'P' product_id, 1D price"
    )
    with returns.start_proxy_returns(
        order_feed.stream, review_feed.stream, items_df, destination
    ) as job:
        job.catch_up()
        corrupt_files(Path(destination.path("first_products")).rglob("part-*.parquet"))
        order_feed.deliver(
            table(spark, MARKET_ORDERS, "order_id order_status", ("O", "canceled"))
        )
        assert_rows_equal(job.catch_up().select("order_id", "product_id"), [("O", "P")])


def test_running_job_compacts_tables_and_propagates_query_failure(
    return_feed, destination, messy, monkeypatch
):
    return_feed.deliver(messy.returns)
    original_write = VersionLog.write

    def corrupt_source_after_compaction(
        log: VersionLog, rows: DataFrame, version: int
    ) -> DataFrame:
        written_df = original_write(log, rows, version)
        if log.folder.endswith("snapshots"):
            (return_feed.folder / "broken.parquet").write_text(
                "made up to be unreadable"
            )
        return written_df

    monkeypatch.setattr(VersionLog, "write", corrupt_source_after_compaction)
    with returns.start_daily_return_monitor(
        messy.products, return_feed.stream, destination
    ) as job:
        rows_before_compaction = job.catch_up().collect()
        with pytest.raises(StreamingQueryException):
            job.run(compact_every=0)
    assert all("/snapshots/" in path for path in job.result().inputFiles())
    assert_rows_equal(job.result(), rows_before_compaction)


def test_cli_catch_up_processes_backlog_and_stops(
    spark, order_feed, destination, messy_folder, capsys
):
    shutil.copy(f"{messy_folder}/shop_orders.parquet", order_feed.folder)
    command = (
        f"stream ingest --orders {order_feed.folder} --output-dir {destination.folder}"
    )
    args = build_parser().parse_args([*command.split(), "--catch-up"])
    args.run(spark, args)
    assert "ORD_" in capsys.readouterr().out and not spark.streams.active
