"""Trailing performance metrics for associates and stores, and smoothed blends of the two.

Skewed keys are pre-aggregated by day before windowing, which limits their window partitions to one
row per calendar day. A trailing total is the difference of two exact cumulative sums, so a 32-week
window costs the same as a 2-week window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import (
    weighted_blend,
    flag,
    cast_to_money,
    ratio,
    ratio_or_zero,
)
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.settings import STORE, STORE_DAY_KEYS, TARGET_COLUMN
from salesfloor.workspace import materialize

TRAILING_WEEKS = (2, 4, 8, 16, 32)
# Prior strength: with this many hours of history, associate and store metrics are weighted equally.
PRIOR_HOURS = 40
# Skew threshold: an associate exceeds this row count only when keys are heavily duplicated.
ROWS_PER_ASSOCIATE = 20_000

# Associate-day columns required to compute the trailing metrics.
HISTORY_COLUMNS = (
    *STORE_DAY_KEYS,
    "sales_associate",
    "goal",
    "gross_sales",
    "goal_hours",
    TARGET_COLUMN,
)

# SQL expressions for an associate-day's contribution to each total.
_AMOUNT_EXPRS = {
    "_rows": "1",
    "_goals": flag("goal IS NOT NULL"),
    "_goal": "coalesce(goal, 0)",
    "_sales": "gross_sales",
    "_rate": TARGET_COLUMN,
    "_hours": "goal_hours",
}


def compute_associate_performance(
    base_df: DataFrame, weeks: Sequence[int] = TRAILING_WEEKS
) -> DataFrame:
    """Compute each associate's goal attainment, productivity and hours over the weeks before each day."""
    totals = _with_trailing_totals(
        _aggregate_daily_amounts(base_df, "sales_associate"), "sales_associate", weeks
    )
    return totals.selectExpr(
        "sales_associate", "business_date", *_associate_metric_exprs(weeks)
    )


def compute_store_performance(
    base_df: DataFrame, weeks: Sequence[int] = TRAILING_WEEKS
) -> DataFrame:
    """Compute each store's goal attainment and productivity over the weeks before each day."""
    totals = _with_trailing_totals(
        _aggregate_daily_amounts(base_df, "store_number"), "store_number", weeks
    )
    return totals.selectExpr(
        "store_number", "business_date", *_store_metric_exprs(weeks)
    )


def with_trailing_performance(
    base_df: DataFrame,
    stores: DataFrame | None = None,
    weeks: Sequence[int] = TRAILING_WEEKS,
    *,
    is_stored: bool = False,
) -> DataFrame:
    """Add associate, store and smoothed trailing metrics to each row.

    The input is read several times, so it is materialized unless ``is_stored`` is set: pass only the columns
    you need. The ``stores`` columns are joined with the store metrics, after the input's last shuffle.
    """
    base_df = base_df if is_stored else materialize(base_df)
    store_metrics = compute_store_performance(base_df, weeks)
    if stores is not None:
        store_metrics = store_metrics.join(stores, list(STORE), "left")
    df = _with_associate_metrics(base_df, weeks)
    return join_lookup(df, store_metrics, STORE_DAY_KEYS, nulls_match=True).selectExpr(
        "*", *_smoothed_metric_exprs(weeks)
    )


def _with_associate_metrics(base_df: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Add the :func:`compute_associate_performance` metrics with one shuffle and no join, unless a key is skewed."""
    has_keys = "sales_associate IS NOT NULL AND business_date IS NOT NULL"
    row_counts = aggregate(base_df, ["sales_associate"], n_rows="count(1)")
    if not row_counts.filter(f"n_rows > {ROWS_PER_ASSOCIATE}").isEmpty():
        return join_lookup(
            base_df,
            compute_associate_performance(base_df, weeks),
            ["sales_associate", "business_date"],
        )
    amounts = base_df.selectExpr(
        "*",
        *(
            f"if({has_keys}, {expr}, NULL) AS {name}"
            for name, expr in _AMOUNT_EXPRS.items()
        ),
    )
    return _with_trailing_totals(amounts, "sales_associate", weeks).selectExpr(
        *base_df.columns, *_associate_metric_exprs(weeks)
    )


def _aggregate_daily_amounts(base_df: DataFrame, key: str) -> DataFrame:
    sum_exprs = {name: f"sum({expr})" for name, expr in _AMOUNT_EXPRS.items()}
    return aggregate(base_df, [key, "business_date"], **sum_exprs)


def _with_trailing_totals(
    amounts: DataFrame, key: str, weeks: Sequence[int]
) -> DataFrame:
    """Add ``<amount>_<W>w`` columns: per-key totals over the preceding W weeks, excluding the current day."""
    cumulative_exprs = (
        f"sum({name}) OVER (PARTITION BY {key} ORDER BY business_date "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {7 * n_weeks + 1} PRECEDING) AS {name}_before_{n_weeks}w"
        for n_weeks in (0, *weeks)
        for name in _AMOUNT_EXPRS
    )
    trailing_exprs = (
        f"{name}_before_0w - coalesce({name}_before_{n_weeks}w, 0) AS {name}_{n_weeks}w"
        for n_weeks in weeks
        for name in _AMOUNT_EXPRS
    )
    return amounts.selectExpr("*", *cumulative_exprs).selectExpr("*", *trailing_exprs)


def _associate_metric_exprs(weeks: Sequence[int]) -> list[str]:
    exprs = []
    for n_weeks in weeks:
        hours = f"if(_rows_{n_weeks}w > 0, _hours_{n_weeks}w, NULL)"
        exprs += [
            f"{_attainment_expr(n_weeks)} AS goal_attain_{n_weeks}w",
            f"{_productivity_expr(n_weeks)} AS spgh_{n_weeks}w",
            f"{cast_to_money(hours)} AS exposure_hours_{n_weeks}w",
        ]
    return exprs


def _store_metric_exprs(weeks: Sequence[int]) -> list[str]:
    exprs = []
    for n_weeks in weeks:
        exprs += [
            f"{_attainment_expr(n_weeks)} AS goal_attain_{n_weeks}w_store",
            f"{_productivity_expr(n_weeks)} AS spgh_{n_weeks}w_store",
        ]
    return exprs


def _smoothed_metric_exprs(weeks: Sequence[int]) -> list[str]:
    exprs = []
    for n_weeks in weeks:
        hours = f"double(exposure_hours_{n_weeks}w)"
        weight = ratio_or_zero(hours, f"{hours} + {PRIOR_HOURS}")
        exprs.append(f"{weight} AS weight_{n_weeks}w")
        for metric in (f"spgh_{n_weeks}w", f"goal_attain_{n_weeks}w"):
            store_metric = f"{metric}_store"
            exprs.append(
                f"coalesce({weighted_blend(weight, metric, store_metric)}, {metric}, {store_metric}) AS {metric}_smooth"
            )
    return exprs


def _attainment_expr(n_weeks: int) -> str:
    sales_to_goal = ratio_or_zero(f"_sales_{n_weeks}w", f"_goal_{n_weeks}w")
    return f"if(_goals_{n_weeks}w > 0, {sales_to_goal} - 1, NULL)"


def _productivity_expr(n_weeks: int) -> str:
    return ratio(f"_rate_{n_weeks}w", f"_rows_{n_weeks}w")
