"""Row-level fact tables that join orders to their returns and products."""

from pyspark.sql import DataFrame

from returnrisk.config import UNKNOWN
from returnrisk.functions.columns import named_columns, quoted
from returnrisk.functions.dates import whole_days_between
from returnrisk.functions.numeric import known, total
from returnrisk.functions.text import row_digest
from returnrisk.operators.joins import lookup_join
from returnrisk.sources.schemas import require_columns


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.selectExpr(
        *(
            (
                f"{known(quoted(name))} AS {quoted(name)}"
                if dtype == "double"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders by ``order_id``, keeping the id and the given columns."""
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def distinct_returns(returns: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate returns on all columns and select the given ones.

    Return ids are not unique, so a hash of the whole row is the deduplication key. Hashing also
    keeps long reason strings out of the shuffle.
    """
    fingerprint = f"{row_digest(returns.columns)} AS _fingerprint"
    return returns.selectExpr(fingerprint, *columns).distinct().drop("_fingerprint")


def order_outcomes(orders: DataFrame, returns: DataFrame, *columns: str) -> DataFrame:
    """Return distinct orders with a non-null customer, flagging returned ones in ``came_back``."""
    returned = returns.selectExpr("order_id", "true AS came_back").distinct()
    unique_orders = distinct_orders(
        orders.filter("customer_id IS NOT NULL"), "customer_id", *columns
    )
    return unique_orders.join(returned, "order_id", "left").fillna(False, ["came_back"])


def order_refunds(returns: DataFrame) -> DataFrame:
    """Sum deduplicated returns into a non-null ``refund`` total per returned order."""
    by_order = distinct_returns(returns, "order_id", "refund_amount").groupBy(
        "order_id"
    )
    return by_order.agg(*named_columns(refund=total(known("refund_amount"))))


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's product, defaulting to 'unknown'."""
    categories = products.select("product_id", "category")
    return lookup_join(df.drop("category"), categories, "product_id").fillna(
        UNKNOWN, ["category"]
    )


def order_return_facts(
    products: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Left-join every order row to its product and its returns.

    ``customer_id`` and ``product_id`` come from the order; the return's values get the suffix
    ``_return``.
    """
    order_side = orders.select(
        "order_id", "customer_id", "product_id", "order_date", "total_amount"
    )
    return_side = returns.selectExpr(
        "order_id",
        "return_id",
        "customer_id AS customer_id_return",
        "product_id AS product_id_return",
        "return_date",
        "return_reason",
        "return_status",
        "refund_amount",
        "days_to_return",
    )
    enriched_orders = lookup_join(
        order_side, products.select("product_id", "category", "price"), "product_id"
    )
    facts = enriched_orders.join(return_side, "order_id", "left")
    return nan_to_null(
        facts.select(*order_side.columns, *return_side.columns[1:], "category", "price")
    )


def derive_days_to_return(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute whole days from order to return, for exports without ``days_to_return``."""
    require_columns(orders, "orders", ["order_date"])
    require_columns(returns, "returns", ["return_date"])
    joined = orders.select("order_id", "order_date").join(
        returns.select("order_id", "return_id", "return_date"), "order_id"
    )
    derived_columns = named_columns(
        days_to_return=whole_days_between("order_date", "return_date")
    )
    return joined.select(
        "order_id", "return_id", "order_date", "return_date", *derived_columns
    )
