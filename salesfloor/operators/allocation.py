"""Allocate each store's daily goal among its associates.

Associates who start in the same hour of a store-day form an *hour group* (``_cell_*`` in column names).
Denominators are pre-aggregated per hour group, at most 25 per store-day, and then joined back, so no window
partition holds a large store's rows. The input is scanned twice, so pass a stored or materialized DataFrame.

``alpha`` is the weight of predicted productivity relative to scheduled hours. A zero denominator, a null
operand or a row outside any hour group yields null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.arithmetic import (
    all_not_null,
    weighted_blend,
    cast_to_money,
    money_sum,
    ratio,
)
from salesfloor.functions.literals import array_of, double_literal, quote_identifier
from salesfloor.operators.errors import rms_expr
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.settings import PREDICTION_COLUMN, STORE_DAY_KEYS

DEFAULT_ALPHA = 0.5
ALPHA_SWEEP_PCTS = (0, 25, 50, 75, 100)
BALANCE_TOLERANCE = 0.005

STORE_DAY_HOUR_KEYS = (*STORE_DAY_KEYS, "hours_since_open")

_HAS_START_HOUR = "hours_since_open IS NOT NULL"
_STORE_DAY_WINDOW = "OVER (PARTITION BY store_number, business_date)"
_STORE_HOUR_WINDOW = "OVER (PARTITION BY store_number, hours_since_open)"
_HOUR_GROUP_SALES_AGGS = {
    "_n_rows": "count(1)",
    "store_hourly_sales": cast_to_money("coalesce(sum(gross_sales), 0)"),
}
_DENOMINATOR_COLUMNS = (
    "_cell_predicted",
    "_cell_hours",
    "_day_hours",
    "_sharing_predicted",
    "_sharing_hours",
)


def compute_hour_weights(df: DataFrame) -> DataFrame:
    """Return each hour group's share of the daily goal, based on the hour's historical share of sales."""
    weighted_df = _with_hour_weights(
        _aggregate_hour_groups(df, **_HOUR_GROUP_SALES_AGGS)
    )
    return weighted_df.filter(_HAS_START_HOUR).drop("_n_rows")


def allocate_blended(
    df: DataFrame, alpha: float = DEFAULT_ALPHA, prediction_col: str = PREDICTION_COLUMN
) -> DataFrame:
    """Allocate the store goal across start hours and then associates, so the allocations sum to the goal."""
    totals_df = _with_denominators(
        df.drop("hour_weight"), prediction_col, weigh_hours=True
    )
    return _with_shares(
        totals_df, _blended_share_exprs(_validated_alpha_literal(alpha), prediction_col)
    )


def allocate_by_hour_group(
    df: DataFrame, alpha: float = DEFAULT_ALPHA, prediction_col: str = PREDICTION_COLUMN
) -> DataFrame:
    """Compute both shares within each hour group, so every group allocates the full store goal."""
    share_exprs = _unweighted_share_exprs(
        _validated_alpha_literal(alpha), prediction_col, "_cell_hours"
    )
    return _with_shares(_with_denominators(df, prediction_col), share_exprs)


def fill_missing_shares(
    df: DataFrame, alpha: float = DEFAULT_ALPHA, prediction_col: str = PREDICTION_COLUMN
) -> DataFrame:
    """Add any missing share and goal columns, reusing those already present.

    Hours are not weighted and the blend is not normalized, so allocations need not sum to the store goal.
    """
    share_exprs = _unweighted_share_exprs(
        _validated_alpha_literal(alpha), prediction_col, "_day_hours", given=df.columns
    )
    if "store_manager_goal" not in df.columns:
        del share_exprs["allocated_goal"]
    return _with_shares(_with_denominators(df, prediction_col), share_exprs)


def audit_allocation_balance(
    df: DataFrame, alpha: float = DEFAULT_ALPHA, prediction_col: str = PREDICTION_COLUMN
) -> DataFrame:
    """Return store-day totals for the assigned goals and each of the three allocation methods."""
    alpha_literal = _validated_alpha_literal(alpha)
    blended_expr = _blended_share_exprs(alpha_literal, prediction_col)["allocated_goal"]
    fallback_expr = _unweighted_share_exprs(
        alpha_literal, prediction_col, "_day_hours"
    )["allocated_goal"]
    hour_group_expr = _unweighted_share_exprs(
        alpha_literal, prediction_col, "_cell_hours"
    )["allocated_goal"]
    daily_totals = aggregate(
        _with_denominators(
            df.filter(all_not_null(STORE_DAY_KEYS)), prediction_col, weigh_hours=True
        ),
        STORE_DAY_KEYS,
        n_rows="count(1)",
        store_goal="max(store_manager_goal)",
        store_goal_values="count(DISTINCT store_manager_goal)",
        assigned_total=money_sum("goal"),
        blended_total=f"sum({blended_expr})",
        fallback_total=f"sum({fallback_expr})",
        hour_group_total=f"sum({hour_group_expr})",
        unallocated_rows=f"count_if({blended_expr} IS NULL)",
    )
    is_balanced = f"store_goal_values = 1 AND abs(blended_total - store_goal) <= {BALANCE_TOLERANCE}"
    return daily_totals.selectExpr(
        "*", f"coalesce({is_balanced}, false) AS is_balanced"
    )


def sweep_alpha(
    df: DataFrame,
    alpha_pcts: Sequence[int] = ALPHA_SWEEP_PCTS,
    prediction_col: str = PREDICTION_COLUMN,
) -> DataFrame:
    """Compute the blended allocation's error against actual sales for every alpha in a single pass."""
    eval_df = _with_denominators(df, prediction_col, weigh_hours=True).filter(
        "goal IS NOT NULL AND store_manager_goal > 0"
    )
    error_exprs, metric_exprs = [], []
    for pct in alpha_pcts:
        allocated_expr = _blended_share_exprs(
            _validated_alpha_literal(pct / 100), prediction_col
        )["allocated_goal"]
        error_col = f"miss_{pct}"
        error_exprs.append(f"gross_sales - {allocated_expr} AS {error_col}")
        paired_assigned_error = f"if({error_col} IS NULL, NULL, assigned_miss)"
        metric_exprs.append(f"""struct({pct} AS alpha_pct, count({error_col}) AS n_rows,
                {rms_expr(error_col)} AS rmse_allocated, avg(abs({error_col})) AS mae_allocated,
                {rms_expr(paired_assigned_error)} AS rmse_assigned)""")
    errors_df = eval_df.selectExpr(
        "double(gross_sales - goal) AS assigned_miss", *error_exprs
    )
    return aggregate(errors_df, [], results=array_of(metric_exprs)).selectExpr(
        "inline(results)"
    )


def _validated_alpha_literal(alpha: float) -> str:
    if not 0 <= alpha <= 1:
        raise ValueError(f"Alpha must lie between 0 and 1, not {alpha}")
    return double_literal(alpha)


def _aggregate_hour_groups(df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Aggregate by hour group (by store-day for rows without a shift) and repartition by store."""
    totals_df = aggregate(
        df.filter(all_not_null(STORE_DAY_KEYS)), STORE_DAY_HOUR_KEYS, **agg_exprs
    )
    return totals_df.repartition("store_number")


def _with_hour_weights(hour_groups: DataFrame) -> DataFrame:
    daily_share = f"if({_HAS_START_HOUR}, {ratio('store_hourly_sales', 'store_daily_sales')}, NULL)"
    historical_share = ratio(
        f"sum(pct_daily_sales * _n_rows) {_STORE_HOUR_WINDOW}",
        f"sum(if(pct_daily_sales IS NULL, 0, _n_rows)) {_STORE_HOUR_WINDOW}",
    )
    hour_weight = ratio("historical_pct", f"sum(historical_pct) {_STORE_DAY_WINDOW}")
    return (
        hour_groups.selectExpr(
            "*", f"sum(store_hourly_sales) {_STORE_DAY_WINDOW} AS store_daily_sales"
        )
        .selectExpr("*", f"{daily_share} AS pct_daily_sales")
        .selectExpr("*", f"{historical_share} AS historical_pct")
        .selectExpr("*", f"{hour_weight} AS hour_weight")
    )


def _with_denominators(
    df: DataFrame, prediction_col: str, weigh_hours: bool = False
) -> DataFrame:
    """Add hour-group and store-day totals. Only rows with both a prediction and hours get a blended share."""
    quoted_prediction = quote_identifier(prediction_col)
    hour_groups = _aggregate_hour_groups(
        df,
        _hours="sum(goal_hours)",
        _cell_predicted=f"sum({quoted_prediction}) FILTER (WHERE {_HAS_START_HOUR})",
        _cell_hours=f"sum(goal_hours) FILTER (WHERE {_HAS_START_HOUR})",
        _sharing_predicted=f"sum({quoted_prediction}) FILTER (WHERE goal_hours IS NOT NULL)",
        _sharing_hours=f"sum(goal_hours) FILTER (WHERE {quoted_prediction} IS NOT NULL)",
        **(_HOUR_GROUP_SALES_AGGS if weigh_hours else {}),
    ).selectExpr("*", f"sum(_hours) {_STORE_DAY_WINDOW} AS _day_hours")
    if weigh_hours:
        denominators = _with_hour_weights(hour_groups).selectExpr(
            *STORE_DAY_HOUR_KEYS, *_DENOMINATOR_COLUMNS, "hour_weight"
        )
    else:
        denominators = hour_groups.selectExpr(
            *STORE_DAY_HOUR_KEYS, *_DENOMINATOR_COLUMNS
        )
    return join_lookup(df, denominators, STORE_DAY_HOUR_KEYS, nulls_match=True)


def _with_shares(totals_df: DataFrame, share_exprs: dict[str, str]) -> DataFrame:
    return totals_df.withColumns(
        {name: F.expr(expr) for name, expr in share_exprs.items()}
    ).drop(*_DENOMINATOR_COLUMNS)


def _blended_share_exprs(alpha: str, prediction_col: str) -> dict[str, str]:
    predicted_share = ratio(quote_identifier(prediction_col), "_cell_predicted")
    hours_share = ratio("goal_hours", "_day_hours")
    # The blend is linear, so its sum over an hour group can be derived from the group's totals.
    group_total = weighted_blend(
        alpha,
        ratio("_sharing_predicted", "_cell_predicted"),
        ratio("_sharing_hours", "_day_hours"),
    )
    blended_share = ratio(
        weighted_blend(alpha, predicted_share, hours_share), group_total
    )
    return {
        "hourly_store_goal": "store_manager_goal * hour_weight",
        "pct_of_predicted": predicted_share,
        "pct_of_hours": hours_share,
        "pct_blended": blended_share,
        "allocated_goal": f"(store_manager_goal * hour_weight * {blended_share})",
    }


def _unweighted_share_exprs(
    alpha: str, prediction_col: str, total_hours_col: str, given: Sequence[str] = ()
) -> dict[str, str]:
    share_exprs = {}

    def register_expr(name: str, default_expr: str) -> str:
        share_exprs[name] = name if name in given else default_expr
        return share_exprs[name]

    predicted_share = register_expr(
        "pct_of_predicted", ratio(quote_identifier(prediction_col), "_cell_predicted")
    )
    hours_share = register_expr("pct_of_hours", ratio("goal_hours", total_hours_col))
    blended_share = register_expr(
        "pct_blended", weighted_blend(alpha, predicted_share, hours_share)
    )
    register_expr("allocated_goal", f"(store_manager_goal * {blended_share})")
    return share_exprs
