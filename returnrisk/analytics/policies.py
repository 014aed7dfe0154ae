"""Simulate stricter return policies on historical data: refunds saved and customers affected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from returnrisk.config import APPROVED
from returnrisk.features.facts import distinct_returns, with_category
from returnrisk.features.labels import attach_labels
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.numeric import known, total
from returnrisk.operators.grids import aggregate_over_grid
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.running import with_row_number
from returnrisk.session import materialize

_IS_APPROVED = f"return_status = {literal(APPROVED)}"


def _approved_returns_with_category(
    products: DataFrame, returns: DataFrame
) -> DataFrame:
    columns = ("customer_id", "product_id", "days_to_return", "refund_amount")
    return with_category(
        distinct_returns(returns.filter(_IS_APPROVED), *columns), products
    )


def policy_window_impact(
    products: DataFrame, returns: DataFrame, windows: Sequence[int] = (7, 14, 21, 30)
) -> DataFrame:
    """Summarize approved returns that would have been late, per category and window in days."""
    is_refused = f"{known('days_to_return')} > window_days"
    return (
        _approved_returns_with_category(products, returns)
        .selectExpr("*", f"explode({literal(tuple(windows))}) AS window_days")
        .groupBy("category", "window_days")
        .agg(
            *named_columns(
                approved="count(*)",
                refused=f"count_if({is_refused})",
                refunds_saved=total(known("refund_amount"), is_refused),
                customers_affected=f"count(DISTINCT if({is_refused}, customer_id, NULL))",
            )
        )
    )


def policy_category_rules(
    customers: DataFrame, products: DataFrame, returns: DataFrame, rules: DataFrame
) -> DataFrame:
    """Summarize approved returns that each category's rule would refuse, and customers affected.

    ``rules`` has one (category, window_days, returnable) row per category. A rule refuses all
    returns if ``returnable`` is false, and otherwise only those made after the return window.
    """
    rule_cols = ("category", "window_days", "returnable")
    is_refused = f"(NOT returnable OR {known('days_to_return')} > window_days)"
    per_customer = materialize(
        lookup_join(
            _approved_returns_with_category(products, returns),
            rules.select(*rule_cols),
            "category",
        )
        .groupBy(
            *rule_cols,
            *named_columns(customer_id=f"if({is_refused}, customer_id, NULL)"),
        )
        .agg(
            *named_columns(
                approved="count(*)",
                refused=f"count_if({is_refused})",
                saved=total(known("refund_amount"), is_refused),
            )
        )
    )
    total_affected = per_customer.selectExpr("count(DISTINCT customer_id)").scalar()
    aggs = named_columns(
        approved="sum(approved)",
        refused="sum(refused)",
        refunds_saved="sum(saved)",
        customers_affected="count(customer_id)",
        fraudsters_affected="count_if(is_fraudster)",
        non_fraudsters_affected="count_if(NOT is_fraudster)",
    )
    by_category = attach_labels(per_customer, customers).groupBy(*rule_cols).agg(*aggs)
    return by_category.withColumn("customers_affected_overall", total_affected)


def policy_rejection_impact(
    customers: DataFrame,
    returns: DataFrame,
    allowances: Sequence[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Summarize approved returns that exceed each yearly allowance, and the customers affected."""
    approved = distinct_returns(
        returns.filter(
            f"{_IS_APPROVED} AND customer_id IS NOT NULL AND return_date IS NOT NULL"
        ),
        "customer_id",
        "year(return_date) AS year",
        "return_date",
        "order_id",
        f"coalesce({known('refund_amount')}, 0D) AS refund",
    )
    order_by = ["return_date", "order_id", "refund"]
    ranked = with_row_number(approved, ["customer_id", "year"], order_by)

    def sum_excess_by_allowance(value_expr: str) -> str:
        entries = (
            f"{limit}, {total(value_expr, f'position > {limit}')}"
            for limit in allowances
        )
        return f"map({', '.join(entries)})"

    per_customer = ranked.groupBy("customer_id").agg(
        *named_columns(
            made="count(*)",
            beyond=sum_excess_by_allowance("1"),
            saved=sum_excess_by_allowance("refund"),
        )
    )
    is_affected = "beyond[allowance] > 0"
    return aggregate_over_grid(
        attach_labels(per_customer, customers),
        {"allowance": allowances},
        approved=total("made"),
        refused=total("beyond[allowance]"),
        refunds_saved=total("saved[allowance]"),
        customers_affected=f"count_if({is_affected})",
        fraudsters_affected=f"count_if({is_affected} AND is_fraudster)",
        non_fraudsters_affected=f"count_if({is_affected} AND NOT is_fraudster)",
    )
