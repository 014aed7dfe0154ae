"""Detect accounts linked by shared IP, shipping or return addresses.

Links are modelled as a bipartite account-address graph to avoid a pairwise self-join: a public
gateway with a million users produces a million rows rather than half a trillion pairs.
"""

from pyspark.sql import DataFrame

from returnrisk.analytics.segments import GROUP_RETURN_RATE, GROUP_TOTALS
from returnrisk.config import Filters
from returnrisk.features.facts import distinct_returns
from returnrisk.features.labels import attach_labels, is_confirmed_fraudster
from returnrisk.functions.columns import named_columns
from returnrisk.functions.numeric import known, total
from returnrisk.functions.risk import is_flagged
from returnrisk.functions.text import digest, normalize_text
from returnrisk.operators.graph import connected_components, hops_from_sources
from returnrisk.operators.joins import lookup_join
from returnrisk.session import materialize

_ACCOUNT_METRICS = ("total_orders", "total_returns", "total_refunded")


def _address_usage(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr("customer_id", f"'{column}' AS kind", f"{column} AS address")


def _filter_shared_addresses(usage: DataFrame, key_expr: str) -> DataFrame:
    """Return distinct (customer_id, address, first_account) rows for multi-account addresses.

    ``key_expr`` is a SQL expression that builds the address key from ``kind`` and the
    normalized ``address``.
    """
    links = materialize(
        usage.filter("customer_id IS NOT NULL AND address IS NOT NULL")
        .selectExpr("customer_id", "kind", f"{normalize_text('address')} AS address")
        .selectExpr("customer_id", f"{key_expr} AS address")
        .distinct()
    )
    shared = (
        links.groupBy("address")
        .agg(*named_columns(first_account="min(customer_id)", accounts="count(*)"))
        .filter("accounts > 1")
    )
    return lookup_join(links, shared.drop("accounts"), "address", how="inner")


def shared_ip_accounts(
    customers: DataFrame, orders: DataFrame, features: DataFrame
) -> DataFrame:
    """Aggregate account labels and totals for each IP address used by multiple accounts."""
    usage = _address_usage(customers, "ip_address").unionByName(
        _address_usage(orders, "ip_address")
    )
    metrics = features.select("customer_id", *_ACCOUNT_METRICS)
    members = attach_labels(
        lookup_join(_filter_shared_addresses(usage, "address"), metrics, "customer_id"),
        customers,
    )
    return members.groupBy(*named_columns(ip_address="address")).agg(
        *named_columns(accounts="count(*)", **GROUP_TOTALS)
    )


def shared_return_addresses(
    customers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """List the accounts on each shared return address and whether they shipped orders there."""
    address_expr = f"{normalize_text('return_address')} AS return_address"
    usage = (
        distinct_returns(returns, address_expr, "customer_id", "refund_amount")
        .dropna(subset=["return_address", "customer_id"])
        .groupBy("return_address", "customer_id")
        .agg(
            *named_columns(
                return_count="count(*)", refunded=total(known("refund_amount"))
            )
        )
    )
    usage = materialize(attach_labels(usage, customers).drop("fraud_type"))
    shared = (
        usage.groupBy("return_address")
        .agg(*named_columns(accounts="count(*)", fraudsters="count_if(is_fraudster)"))
        .filter("accounts > 1")
    )
    linked_accounts = materialize(
        lookup_join(usage, shared, "return_address", how="inner")
    )
    deliveries = (
        lookup_join(
            orders,
            linked_accounts.select("customer_id").distinct(),
            "customer_id",
            how="semi",
        )
        .selectExpr(
            f"{normalize_text('shipping_address')} AS return_address",
            "customer_id",
            "true AS sent",
        )
        .distinct()
    )
    return linked_accounts.join(
        deliveries, ["return_address", "customer_id"], "left"
    ).selectExpr(
        *(
            "return_address",
            "customer_id",
            "accounts",
            "fraudsters",
            "return_count",
            "refunded",
        ),
        "sent IS NOT NULL AS shipped_there",
    )


def _shared_addresses(customers: DataFrame, orders: DataFrame) -> DataFrame:
    usage = (
        _address_usage(customers, "ip_address")
        .unionByName(_address_usage(orders, "ip_address"))
        .unionByName(_address_usage(orders, "shipping_address"))
    )
    return _filter_shared_addresses(usage, digest("concat(kind, ':', address)"))


def _account_components(shared: DataFrame) -> DataFrame:
    """Return (customer_id, component) for every account that shares an address with another."""
    edges = shared.selectExpr("customer_id AS a", "first_account AS b").filter("a != b")
    return connected_components(edges).withColumnRenamed("node", "customer_id")


def _ring_members(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return _account_components(_shared_addresses(customers, orders))


def account_rings(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Assign each account to a ring, identified by the ring's minimum customer ID.

    An unlinked account forms its own ring of size 1.
    """
    members = _ring_members(customers, orders)
    rings = members.groupBy("component").agg(
        *named_columns(lowest="min(customer_id)", size="count(*)")
    )
    accounts = customers.select("customer_id").union(orders.select("customer_id"))
    return (
        accounts.filter("customer_id IS NOT NULL")
        .distinct()
        .join(lookup_join(members, rings, "component"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(lowest, customer_id) AS ring_id",
            "coalesce(size, 1) AS ring_size",
        )
    )


def ring_risk_summary(
    customers: DataFrame, orders: DataFrame, scored: DataFrame
) -> DataFrame:
    """Aggregate returns, refunds, labels and flags for each ring of two or more accounts."""
    metrics = scored.select("customer_id", *_ACCOUNT_METRICS, "fraud_score")
    members = _ring_members(customers, orders).join(metrics, "customer_id", "left")
    agg_exprs = named_columns(
        ring_id="min(customer_id)",
        accounts="count(*)",
        **GROUP_TOTALS,
        return_rate=GROUP_RETURN_RATE,
        flagged_accounts=f"count_if({is_flagged(Filters())})",
        max_score="coalesce(max(fraud_score), 0D)",
    )
    return (
        attach_labels(members, customers)
        .groupBy("component")
        .agg(*agg_exprs)
        .drop("component")
    )


def fraudster_link_distance(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find each account's nearest confirmed fraudster and the distance in shared-address hops.

    Accounts in rings with no confirmed fraudster are omitted.
    """
    confirmed = customers.filter(is_confirmed_fraudster(customers))
    fraudsters = confirmed.selectExpr("customer_id", "customer_id AS source")
    shared = materialize(_shared_addresses(customers, orders))
    accounts = _account_components(shared).join(fraudsters, "customer_id", "left")
    links = lookup_join(shared, accounts, "customer_id", how="inner").selectExpr(
        "component", "customer_id AS node", "address AS hub", "source"
    )
    distances = hops_from_sources(links).filter("hops > 0")
    return distances.union(fraudsters.selectExpr("customer_id", "0", "source")).toDF(
        "customer_id", "hops", "nearest_fraudster_id"
    )
