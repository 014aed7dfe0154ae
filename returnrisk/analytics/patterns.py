"""Compare flagged and unflagged customers' returns by month, category and days to return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.config import Filters
from returnrisk.features.facts import nan_to_null
from returnrisk.functions.columns import named_columns
from returnrisk.functions.dates import month
from returnrisk.functions.numeric import safe_divide, stable_sum
from returnrisk.functions.risk import is_flagged
from returnrisk.operators.grids import with_overall_aggregates
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.quantiles import exact_quantiles
from returnrisk.operators.running import with_row_number
from returnrisk.session import materialize

_RETURN_COLUMNS = (
    "return_id",
    "order_id",
    "customer_id",
    "product_id",
    "return_date",
    "days_to_return",
    "refund_amount",
    "category",
)


def returns_with_scores(
    scored: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    filters: Filters = Filters(),
) -> DataFrame:
    """Enrich scored customers' returns with category, score and the ``is_flagged`` prediction.

    Joins use the customer and product IDs on the return record. The result is the input to the
    other reports in this module.
    """
    if "category" not in returns.columns:
        returns = lookup_join(
            returns, products.select("product_id", "category"), "product_id"
        )
    tagged = lookup_join(
        nan_to_null(returns.select(*_RETURN_COLUMNS)),
        scored.select("customer_id", "fraud_score"),
        "customer_id",
        how="inner",
    )
    return tagged.select(
        *_RETURN_COLUMNS, "fraud_score", *named_columns(is_flagged=is_flagged(filters))
    )


def monthly_return_trend(tagged: DataFrame) -> DataFrame:
    """Count flagged and unflagged returns per calendar month, omitting months without returns."""
    return (
        tagged.filter("return_date IS NOT NULL")
        .groupBy(*named_columns(month=month("return_date")))
        .agg(
            *named_columns(
                flagged="count_if(is_flagged)",
                unflagged="count_if(NOT is_flagged)",
                return_count="count(*)",
            )
        )
    )


def seasonal_flagged_share(tagged: DataFrame) -> DataFrame:
    """Compute the flagged share of returns by month of year, and its ratio to the overall share."""
    monthly_counts = (
        tagged.filter("return_date IS NOT NULL")
        .groupBy(*named_columns(month_of_year="month(return_date)"))
        .agg(*named_columns(return_count="count(*)", flagged="count_if(is_flagged)"))
    )
    share = "flagged / return_count"
    return with_overall_aggregates(
        monthly_counts, overall="sum(flagged) / sum(return_count)"
    ).select(
        *monthly_counts.columns,
        *named_columns(
            flagged_share=share, seasonal_index=safe_divide(share, "overall")
        ),
    )


def flagged_returns_by_category(tagged: DataFrame) -> DataFrame:
    """Rank categories by the number of returns from flagged customers."""
    category_counts = (
        tagged.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*named_columns(flagged="count_if(is_flagged)", return_count="count(*)"))
        .filter("flagged > 0")
    )
    ranked = with_row_number(category_counts, [], [F.desc("flagged"), "category"])
    return ranked.selectExpr(*category_counts.columns, "int(position) AS position")


def return_timing_summary(tagged: DataFrame) -> DataFrame:
    """Summarize ``days_to_return``: count, mean, sample stddev, min, max and exact quartiles."""
    return_days = materialize(
        tagged.selectExpr("is_flagged", "days_to_return AS days").filter(
            "days IS NOT NULL"
        )
    )
    stats = return_days.groupBy("is_flagged").agg(
        *named_columns(
            return_count="count(*)",
            mean=f"{stable_sum('days')} / count(*)",
            std="stddev_samp(days)",
            min="min(days)",
            max="max(days)",
        )
    )
    quartiles = exact_quantiles(
        return_days, "days", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["is_flagged"]
    )
    # Round twice so that floating-point error from interpolation cannot affect half-even rounding.
    rounded_exprs = (
        f"bround(round({name}, 10), 2) AS {name}_days"
        for name in ("mean", "std", "min", "q1", "median", "q3", "max")
    )
    return stats.join(quartiles, "is_flagged").selectExpr(
        "is_flagged", "return_count", *rounded_exprs
    )
