"""Fraud cases that combine the risk signals of each customer with returns, ranked for review."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.analytics import abuse, rings, triage
from returnrisk.config import Filters
from returnrisk.features.labels import attach_labels
from returnrisk.features.scaling import FeatureScaler
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.risk import is_flagged, label_status, risk_level
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.running import with_row_number
from returnrisk.session import run_concurrently, materialize
from returnrisk.sources.datasets import Shop


def abuse_patterns(shop: Shop) -> DataFrame:
    """Return (customer_id, patterns) for customers who match at least one abuse rule."""
    _, products, orders, returns = shop
    excessive_returners = abuse.excessive_returner_suspects(products, orders, returns)
    suspects = {
        "wardrobing": abuse.wardrobing_suspects(products, orders, returns),
        "empty_box": abuse.empty_box_suspects(orders, returns),
        "excessive_returner": excessive_returners.filter("is_excessive"),
        "fake_tracking": abuse.tracking_anomalies(returns).filter(
            "reused_tracking > 0"
        ),
    }
    bitmask_dfs = (
        df.selectExpr("customer_id", f"{1 << bit} AS mark")
        for bit, df in enumerate(suspects.values())
    )
    patterns_expr = (
        f"filter({literal(tuple(suspects))}, (name, bit) -> getbit(marks, bit) = 1)"
    )
    by_customer = reduce(DataFrame.union, bitmask_dfs).groupBy("customer_id")
    return by_customer.agg(*named_columns(marks="bit_or(mark)")).select(
        "customer_id", *named_columns(patterns=patterns_expr)
    )


def _top_factors(scored: DataFrame) -> DataFrame:
    factors = triage.risk_factor_breakdown(scored, FeatureScaler.fit(scored))
    sorted_features = "sort_array(collect_list(struct(position, feature))).feature"
    return factors.groupBy("customer_id").agg(
        *named_columns(top_factors=sorted_features)
    )


def _ring_stats(shop: Shop) -> DataFrame:
    accounts = attach_labels(
        rings.account_rings(shop.customers, shop.orders), shop.customers
    )
    accounts = materialize(accounts.selectExpr("*", "int(is_fraudster IS TRUE) AS own"))
    ring_totals = accounts.groupBy("ring_id").agg(*named_columns(fraudsters="sum(own)"))
    return lookup_join(accounts, ring_totals, "ring_id").selectExpr(
        "customer_id", "ring_id", "ring_size", "fraudsters - own AS linked_fraudsters"
    )


def fraud_cases(shop: Shop, scored: DataFrame) -> DataFrame:
    """Build one case per customer with returns: score, top risk factors, abuse patterns and ring.

    A case is open if the customer is flagged or matches a pattern. Open cases get a 1-based
    ``priority``, ordered by score, pattern count and customer ID. Labels never affect priority.
    """
    jobs = (
        partial(_top_factors, scored),
        partial(abuse_patterns, shop),
        partial(_ring_stats, shop),
    )
    factors, patterns, ring_stats = run_concurrently(scored.sparkSession, jobs)
    summaries = scored.filter("total_returns > 0").select(
        *("customer_id", "fraud_score"),
        *named_columns(risk_level=risk_level(), label_status=label_status()),
        *("total_returns", "total_refunded"),
    )
    cases = materialize(
        summaries.join(factors, "customer_id")
        .join(patterns, "customer_id", "left")
        .withColumn("patterns", F.expr("coalesce(patterns, array())"))
        .join(ring_stats, "customer_id")
    )
    # Open cases sort first, so their row numbers are contiguous.
    with_counts = cases.withColumn("pattern_count", F.size("patterns"))
    ranked = with_row_number(
        with_counts, [], [F.desc("fraud_score"), F.desc("pattern_count"), "customer_id"]
    )
    priority = (
        f"if({is_flagged(Filters())} OR pattern_count > 0, position, NULL) AS priority"
    )
    return ranked.selectExpr("customer_id", priority, *cases.columns[1:])
