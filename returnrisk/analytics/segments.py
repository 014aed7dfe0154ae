"""Return behaviour segmented by product category, location and fraud type."""

from pyspark.sql import DataFrame

from returnrisk.config import UNKNOWN
from returnrisk.features.facts import distinct_orders, order_refunds, with_category
from returnrisk.features.labels import is_confirmed_fraudster
from returnrisk.functions.columns import named_columns
from returnrisk.functions.numeric import known, safe_divide, total
from returnrisk.functions.text import normalize_text
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.quantiles import exact_quantiles
from returnrisk.operators.running import with_running_totals
from returnrisk.session import materialize

# Aggregations over labelled customers; null features do not contribute to the sums.
GROUP_TOTALS = {
    "fraudsters": "count_if(is_fraudster)",
    "total_orders": total("total_orders"),
    "total_returns": total("total_returns"),
    "total_refunded": total("total_refunded"),
}
GROUP_RETURN_RATE = safe_divide("sum(total_returns)", "sum(total_orders)")


def category_return_rates(
    products: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate deduplicated orders, returned orders, revenue and refunds per category."""
    refunds = order_refunds(returns)
    sales = distinct_orders(orders, "product_id", "total_amount").join(
        refunds, "order_id", "left"
    )
    return (
        with_category(sales, products)
        .groupBy("category")
        .agg(
            *named_columns(
                order_count="count(*)",
                returned_orders="count(refund)",
                return_rate="count(refund) / count(*)",
                revenue=total(known("total_amount")),
                refunded=total("refund"),
            )
        )
    )


def _with_location(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``is_fraudster`` and ``location``, normalized so that spelling variants match."""
    locations = customers.select(
        "customer_id",
        *named_columns(
            is_fraudster=is_confirmed_fraudster(customers),
            location=normalize_text("location"),
        ),
    )
    return features.join(locations, "customer_id", "left").fillna(UNKNOWN, ["location"])


def location_return_rates(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, confirmed fraudsters, orders, returns and refunds per location."""
    agg_exprs = named_columns(
        customers="count(*)", **GROUP_TOTALS, return_rate=GROUP_RETURN_RATE
    )
    return _with_location(features, customers).groupBy("location").agg(*agg_exprs)


def dynamic_thresholds(
    features: DataFrame, customers: DataFrame, percentile: int = 90
) -> DataFrame:
    """Compare each customer's return rate with their location's nearest-rank ``percentile``."""
    rates = materialize(
        _with_location(features, customers).select(
            "customer_id", "location", "return_rate"
        )
    )
    counts = rates.groupBy("location", "return_rate").agg(*named_columns(n="count(*)"))
    reaches_percentile = f"100 * (n_before + n) >= {percentile} * n_total"
    cutoffs = (
        with_running_totals(counts, ["location"], ["return_rate"], ["n"])
        .groupBy("location")
        .agg(
            *named_columns(
                peers="sum(n)",
                cutoff=f"min(if({reaches_percentile}, return_rate, NULL))",
            )
        )
    )
    return lookup_join(rates, cutoffs, "location").selectExpr(
        *rates.columns, "peers", "cutoff", "return_rate > cutoff AS above_cutoff"
    )


def return_rate_by_fraud_type(labelled: DataFrame) -> DataFrame:
    """Compute box-plot statistics of confirmed fraudsters' return rates, with 1.5 * IQR fences."""
    fraudsters = labelled.filter("is_fraudster AND fraud_type IS NOT NULL")
    rates = materialize(fraudsters.select("fraud_type", "return_rate"))
    quartiles = exact_quantiles(
        rates, "return_rate", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["fraud_type"]
    )
    # Rates are simple fractions that often fall exactly on a fence; the epsilon keeps
    # floating-point error from turning them into outliers.
    margin = "(1.5D * (q3 - q1) + 1e-9)"
    within_fences = f"return_rate BETWEEN q1 - {margin} AND q3 + {margin}"
    counts = rates.groupBy("fraud_type", "return_rate").agg(
        *named_columns(n="count(*)")
    )
    return (
        lookup_join(counts, quartiles, "fraud_type")
        .groupBy("fraud_type")
        .agg(
            *named_columns(
                customers="sum(n)",
                q1="min(q1)",
                median="min(median)",
                q3="min(q3)",
                lower_whisker=f"min(if({within_fences}, return_rate, NULL))",
                upper_whisker=f"max(if({within_fences}, return_rate, NULL))",
                outliers=total("n", f"NOT ({within_fences})"),
            )
        )
    )
