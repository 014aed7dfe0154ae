"""Product attributes and return statistics used to compute customer features."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.config import FeatureRules
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.numeric import known, safe_divide, stable_sum
from returnrisk.operators.quantiles import exact_quantiles

CATEGORY_BITS = 256


def _price_threshold(products: DataFrame, rules: FeatureRules) -> DataFrame:
    return exact_quantiles(
        products, known("price"), {"threshold": rules.expensive_quantile}
    )


def build_catalogue(
    products: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Return each product's ``category`` and an ``is_expensive`` flag based on a price quantile."""
    is_expensive = F.expr(known("price")) >= _price_threshold(products, rules).scalar()
    return products.select("product_id", "category", is_expensive.alias("is_expensive"))


def distinct_categories(products: DataFrame) -> str:
    """Build a SQL aggregate that counts distinct ``category`` values among catalogue products.

    Up to ``CATEGORY_BITS`` categories are encoded as a bitmap and combined with ``bit_or``, which
    avoids the second shuffle of a distinct count. Higher cardinalities fall back to
    ``count(DISTINCT)`` without collecting the full list to the driver.
    """
    category_rows = (
        products.select("category")
        .dropna()
        .distinct()
        .limit(CATEGORY_BITS + 1)
        .collect()
    )
    if not 0 < len(category_rows) <= CATEGORY_BITS:
        return "count(DISTINCT category)"
    bit_positions = (
        f"nullif(array_position({literal(batch)}, category), 0)"
        for batch in itertools.batched(
            sorted(row.category for row in category_rows), 64
        )
    )
    return " + ".join(
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({position}) - 1))), 0L)"
        for position in bit_positions
    )


def expensive_threshold(
    products: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Return one row with the price threshold and the counts of priced and expensive products."""
    threshold = _price_threshold(products, rules).scalar()
    price = F.expr(known("price"))
    counts = products.agg(
        F.count(price).alias("priced_products"),
        F.count_if(price >= threshold).alias("expensive_products"),
    )
    return counts.select(threshold.alias("threshold"), "*")


def product_return_stats(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute order count, return count, return rate and mean refund per ordered product.

    Returns are attributed by their own ``product_id``. Both tables are unioned into a single
    aggregation, so partial aggregation reduces a hot product to one row per task before the
    shuffle.
    """
    events = orders.selectExpr("product_id", "true AS ordered").unionByName(
        returns.selectExpr(
            "product_id",
            "return_id IS NOT NULL AS returned",
            f"{known('refund_amount')} AS refund",
        ),
        allowMissingColumns=True,
    )
    aggregates = named_columns(
        order_count="count_if(ordered)",
        return_count="count_if(returned)",
        return_rate=safe_divide("count_if(returned)", "count_if(ordered)"),
        avg_refund=safe_divide(stable_sum("refund"), "count(refund)"),
    )
    by_product = events.filter("product_id IS NOT NULL").groupBy("product_id")
    return by_product.agg(*aggregates).filter("order_count > 0")


def product_profiles(
    products: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Combine the catalogue with return statistics, so that orders need only one product join."""
    return_stats = product_return_stats(orders, returns).drop(
        "order_count", "return_count"
    )
    return return_stats.join(build_catalogue(products, rules), "product_id", "full")
