"""Streaming jobs for returns: daily counts, burst alerts and inferred marketplace returns."""

from datetime import timedelta

from pyspark.sql import DataFrame

from returnrisk.analytics.abuse import (
    BURST_SIZE,
    BURST_WINDOW,
    events_in_window,
    return_events,
)
from returnrisk.config import FeatureRules
from returnrisk.features.facts import with_category
from returnrisk.functions.columns import named_columns
from returnrisk.functions.numeric import known, total
from returnrisk.functions.risk import has_suspicious_reason, is_late, is_rejected
from returnrisk.functions.text import row_digest
from returnrisk.ingest.marketplace import (
    first_item_per_order,
    return_candidates,
    standardize_returns,
)
from returnrisk.operators.joins import lookup_join
from returnrisk.session import materialize
from returnrisk.sources import folders
from returnrisk.sources.keyed_table import VersionLog
from returnrisk.streaming.runtime import (
    StreamConfig,
    StreamJob,
    pre_aggregate,
    file_stream_reader,
)

# Number of days covered by each partition of the stored events table.
DAYS_PER_PARTITION = 32


def start_daily_return_monitor(
    products: DataFrame,
    returns: DataFrame,
    destination: StreamConfig,
    rules: FeatureRules = FeatureRules(),
) -> StreamJob:
    """Maintain ``daily_returns`` by day and category. Late rows count toward their event date."""
    table = destination.table(
        returns.sparkSession, "daily_returns", "return_day", "category"
    )
    metric_exprs = {
        "return_count": "1L",
        "rejected": f"bigint({is_rejected()})",
        "suspicious_reasons": f"bigint({has_suspicious_reason(rules)})",
        "late_returns": f"bigint({is_late(rules)})",
        "refunded": known("refund_amount"),
    }
    metrics_df = returns.filter("return_date IS NOT NULL").select(
        "product_id",
        *named_columns(
            fingerprint=row_digest(returns.columns),
            return_day="date(return_date)",
            **metric_exprs,
        ),
    )
    deduplicated_df = metrics_df.dropDuplicates(["fingerprint"]).drop("fingerprint")
    daily_df = (
        with_category(
            pre_aggregate(deduplicated_df, ["product_id", "return_day"]), products
        )
        .groupBy(*table.key)
        .agg(*named_columns(**{name: total(name) for name in metric_exprs}))
    )
    query = destination.for_each_batch(
        daily_df, "daily_returns", "update", table.upsert
    )
    return StreamJob([query], table.read, [table])


def start_return_burst_alerts(
    returns: DataFrame,
    destination: StreamConfig,
    size: int = BURST_SIZE,
    window: timedelta = BURST_WINDOW,
) -> StreamJob:
    """Maintain ``burst_alerts``: timestamps with at least ``size`` returns in the trailing window.

    A late return increases the count at every later timestamp within one window of it, so each
    batch recomputes only the affected time ranges for its customers. Events are appended to a
    partitioned table, of which only the affected partitions are read, because a very large account
    would outgrow per-customer state.
    """
    events_path = destination.path("return_events")
    alerts_table = destination.table(
        returns.sparkSession, "burst_alerts", "customer_id", "return_date"
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = materialize(
            batch_df.selectExpr(
                "*", f"{_date_bucket_expr(DAYS_PER_PARTITION)} AS folder"
            )
        )
        new_events_df.hint("rebalance", "folder").write.parquet(
            events_path, "append", partitionBy="folder"
        )
        # A replayed batch appends its events again; counting distinct orders keeps the result idempotent.
        timestamp_counts_df = (
            _filter_events_in_window(new_events_df, events_path, window)
            .unionByName(
                new_events_df.selectExpr("*", "true AS is_new"),
                allowMissingColumns=True,
            )
            .groupBy(*alerts_table.key)
            .agg(
                *named_columns(
                    returns_in_window="count(DISTINCT order_id)", new="count(is_new)"
                )
            )
        )
        window_counts_df = events_in_window(
            timestamp_counts_df, ["returns_in_window", "new"], window
        )
        changed_alerts_df = window_counts_df.filter(
            f"new > 0 AND returns_in_window >= {size}"
        )
        alerts_table.upsert(changed_alerts_df.drop("new"), batch_id)

    events_df = return_events(returns).dropDuplicates()
    query = destination.for_each_batch(
        events_df, "burst_alerts", "append", update_alerts
    )
    return StreamJob([query], alerts_table.read, [alerts_table])


def _date_bucket_expr(bucket_days: int, offset_days: int = 0) -> str:
    """Build SQL for the index of the date bucket containing the return date plus ``offset_days``."""
    return f"floor((unix_date(date(return_date)) + {offset_days}) / {bucket_days})"


def _filter_events_in_window(
    new_events_df: DataFrame, events_path: str, window: timedelta
) -> DataFrame:
    """Return a superset of the stored events within ``window`` of the same customer's new events."""
    spark = new_events_df.sparkSession
    margin_days = window.days + 1

    def explode_buckets(days: int) -> str:
        return f"explode(sequence({_date_bucket_expr(days, -margin_days)}, {_date_bucket_expr(days, margin_days)})) AS period"

    # Safe to collect: the result is bounded by the date range, regardless of batch size.
    partition_ids = (
        new_events_df.selectExpr(explode_buckets(DAYS_PER_PARTITION))
        .distinct()
        .collect()
    )
    paths = [
        path
        for (n,) in partition_ids
        for path in folders.glob_paths(spark, f"{events_path}/folder={n}")
    ]
    stored_df = spark.read.schema(new_events_df.drop("folder").schema).parquet(*paths)
    affected_keys_df = new_events_df.selectExpr(
        "customer_id", explode_buckets(margin_days)
    ).distinct()
    stored_df = stored_df.selectExpr("*", f"{_date_bucket_expr(margin_days)} AS period")
    return lookup_join(stored_df, affected_keys_df, "customer_id", "period", how="semi")


def _stream_first_products(items: DataFrame, destination: StreamConfig) -> DataFrame:
    """Return a stream that emits each order's first product once, even across job restarts."""
    emitted_log = VersionLog(items.sparkSession, destination.path("first_products"))
    products_df = first_item_per_order(items).select("order_id", "product_id")
    if existing_versions := emitted_log.versions():
        products_df = products_df.join(emitted_log.read(), "order_id", "anti")
    emitted_log.write(
        products_df.filter("product_id IS NOT NULL"),
        max(existing_versions, default=-1) + 1,
    )
    return (
        file_stream_reader(emitted_log.spark)
        .schema(products_df.schema)
        .parquet(emitted_log.all_writes)
    )


def start_proxy_returns(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, destination: StreamConfig
) -> StreamJob:
    """Maintain a marketplace's ``returns`` table, inferred from its order and review streams.

    ``items`` is read only at startup. After that, each order's product is held in streaming state.
    """
    table = destination.table(orders.sparkSession, "returns", "order_id")
    candidates_df = return_candidates(
        orders, reviews, _stream_first_products(items, destination)
    )
    query = destination.for_each_batch(
        standardize_returns(candidates_df), "returns", "update", table.upsert
    )
    return StreamJob([query], table.read, [table])
