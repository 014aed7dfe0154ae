"""Dataset row counts and data quality checks for issues that would distort the features."""

from functools import reduce

from pyspark.sql import DataFrame

from returnrisk.features.facts import distinct_orders
from returnrisk.features.labels import is_confirmed_fraudster
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.numeric import known, safe_divide, total
from returnrisk.operators.joins import lookup_join
from returnrisk.sources.datasets import Shop


def dataset_summary(shop: Shop) -> DataFrame:
    """Return one row with each table's row count, the return rate and the known fraudster count."""
    label_exprs = {"customers": is_confirmed_fraudster(shop.customers)}
    source_dfs = (
        rows.select(
            *named_columns(
                source=literal(name), is_fraudster=label_exprs.get(name, "false")
            )
        )
        for name, rows in shop._asdict().items()
    )
    order_rows = "count_if(source = 'orders')"
    return_rows = "count_if(source = 'returns')"
    return reduce(DataFrame.union, source_dfs).agg(
        *named_columns(
            customer_rows="count_if(source = 'customers')",
            product_rows="count_if(source = 'products')",
            order_rows=order_rows,
            return_rows=return_rows,
            return_rate=safe_divide(return_rows, order_rows),
            fraudsters="count_if(is_fraudster)",
        )
    )


def _run_checks(
    rows: DataFrame, checked_rows: str = "count(*)", **failure_aggs: str
) -> DataFrame:
    """Run several checks in a single aggregation and return one row per check."""
    counts = rows.agg(*named_columns(checked_rows=checked_rows, **failure_aggs))
    unpivoted = counts.unpivot(
        "checked_rows", list(failure_aggs), "check_name", "failing_rows"
    )
    return unpivoted.select("check_name", "failing_rows", "checked_rows")


def _check_foreign_key(
    orders: DataFrame, dim_df: DataFrame, key: str, check_name: str
) -> DataFrame:
    """Count order rows whose key is null or not in ``dim_df``. Each key is joined only once."""
    key_counts = orders.groupBy(key).agg(*named_columns(n="count(*)"))
    joined = key_counts.join(dim_df.selectExpr(key, "true AS is_listed"), key, "left")
    return _run_checks(
        joined, total("n"), **{check_name: total("n", "is_listed IS NULL")}
    )


def dataset_integrity_audit(shop: Shop) -> DataFrame:
    """Count duplicates, orphaned foreign keys and returns inconsistent with their order."""
    detail_cols = ("customer_id", "product_id", "delivery_date", "total_amount")
    order_details = distinct_orders(shop.orders, *detail_cols).selectExpr(
        "order_id", f"struct({', '.join(detail_cols)}) AS sale"
    )
    returned_orders = order_details.join(
        shop.returns.select("order_id").distinct(), "order_id"
    )
    checks = [
        _run_checks(
            shop.orders,
            order_repeated="count(*) - count(DISTINCT order_id)",
            order_delivered_early="count_if(delivery_date < order_date)",
        ),
        _check_foreign_key(
            shop.orders, shop.customers, "customer_id", "order_customer_unknown"
        ),
        _check_foreign_key(
            shop.orders, shop.products, "product_id", "order_product_unknown"
        ),
        _run_checks(
            lookup_join(shop.returns, returned_orders, "order_id"),
            return_id_missing="count_if(return_id IS NULL)",
            return_id_repeated="count(return_id) - count(DISTINCT return_id)",
            return_order_unknown="count_if(sale IS NULL)",
            return_customer_differs="count_if(customer_id != sale.customer_id)",
            return_product_differs="count_if(product_id != sale.product_id)",
            return_before_delivery="count_if(return_date < sale.delivery_date)",
            return_overpaid=f"count_if({known('refund_amount')} > {known('sale.total_amount')})",
        ),
    ]
    return reduce(DataFrame.union, checks)
