"""Tests for connected components, hop distances and account ring detection."""

import numpy as np
import pytest

from returnrisk.analytics import rings
from returnrisk.operators import graph
from returnrisk.sources.schemas import CUSTOMERS, ORDERS
from tests.brute_force import min_connected_nodes
from tests.helpers import assert_rows_equal, table


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("edges_per_merge", [100, 10**6])
def test_connected_components_on_chain_star_and_sparse_graphs(
    spark, monkeypatch, edges_per_merge
):
    monkeypatch.setattr(graph, "EDGES_PER_MERGE", edges_per_merge)
    rng = np.random.default_rng(4)
    chain = [f"chain{node}" for node in rng.permutation(1_500)]
    edges = list(zip(chain, chain[1:]))
    edges += [("hub", f"spoke{node}") for node in range(1_000)]
    edges += [(f"n{a}", f"n{b}") for a, b in rng.integers(0, 900, (500, 2))]
    edges += edges[:50] + [("alone", "alone")]

    edges_df = spark.createDataFrame(edges, "a string, b string")
    actual = graph.connected_components(edges_df).toPandas()
    min_nodes = actual.groupby("component").node.transform("min")
    assert actual.node.is_unique
    assert dict(zip(actual.node, min_nodes)) == min_connected_nodes(
        {n for e in edges for n in e}, edges
    )


def test_accounts_link_on_normalized_addresses_of_the_same_type(spark):
    customers = table(
        spark,
        CUSTOMERS,
        "customer_id ip_address",
        ("b", "AB::1"),
        ("blank1", " "),
        ("blank2", ""),
        ("ip", "same text"),
    )
    orders = table(
        spark,
        ORDERS,
        "order_id customer_id ip_address shipping_address",
        ("1", "c", " ab::1", "1 Main\r\nSt"),
        ("2", "a", None, "1  MAIN st "),
        ("3", "street", None, "same text"),
        ("4", None, "ab::1", "same text"),
    )
    singletons = [
        (account, account, 1) for account in ("blank1", "blank2", "ip", "street")
    ]
    expected = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), *singletons]
    assert_rows_equal(rings.account_rings(customers, orders), expected)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("links_per_task", [14, 10**6], ids=["by_steps", "in_tasks"])
def test_nearest_fraudster_distance_breaks_ties_by_lowest_id(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    chain = ["zed", "a1", "a2", "a3", "max", "t1", "t2", "t3", "t4", "t5", "t6", "t7"]
    addresses = [
        (account, f"home {i}") for i in range(11) for account in chain[i : i + 2]
    ]
    addresses += [("pair", "x"), ("mate", "x"), ("clean1", "y"), ("clean2", "y")]
    orders = table(spark, ORDERS, "customer_id shipping_address", *addresses)
    labels = [
        ("zed", True),
        ("max", True),
        ("pair", True),
        ("solo", True),
        ("a1", None),
    ]
    customers = table(spark, CUSTOMERS, "customer_id is_fraudster", *labels)

    expected = [(account, 0, account) for account in ("zed", "max", "pair", "solo")]
    expected += [
        ("a1", 1, "zed"),
        ("a2", 2, "max"),
        ("a3", 1, "max"),
        ("mate", 1, "pair"),
    ]
    expected += [(f"t{hops}", hops, "max") for hops in range(1, 8)]
    assert_rows_equal(rings.fraudster_link_distance(customers, orders), expected)
