"""Comparison of assigned goals, allocated goals and actual sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import cast_to_money
from salesfloor.operators.allocation import fill_missing_shares
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    PREDICTION_COLUMN,
    ROW_ID_COLUMNS,
    TARGET_COLUMN,
)

# The model features that best explain an allocated goal to a manager.
KEY_FACTORS = (
    "chnl_desc",
    "region_desc",
    "tenure_bucket",
    "tenure_months_capped",
    "log_tenure_capped",
    "long_tenure_x_log_tenure",
    "hours_since_open",
    "is_holiday_season",
    "is_weekend",
    "is_long_tenure",
    "spgh_2w_smooth",
    "spgh_8w_smooth",
    "spgh_32w_smooth",
)

# Column groups whose product gives daily sales, in order of preference (most direct first).
_ACTUAL_SALES_SOURCES = (
    ("gross_sales",),
    ("net_sales",),
    (TARGET_COLUMN, "goal_hours"),
)
_SHARE_COLUMNS = ("pct_of_predicted", "pct_of_hours", "pct_blended", "allocated_goal")
_DIFFERENCE_OPERANDS = {
    "allocated_minus_goal": ("allocated_goal", "goal"),
    "actual_minus_goal": ("actual_sales", "goal"),
    "actual_minus_allocated": ("actual_sales", "allocated_goal"),
}
_LEADING_COLUMNS = (
    *ROW_ID_COLUMNS,
    *ASSOCIATE_DAY_KEYS,
    "goal",
    "actual_sales",
    "store_manager_goal",
    "hour_weight",
    "hourly_store_goal",
    *_SHARE_COLUMNS,
    PREDICTION_COLUMN,
    TARGET_COLUMN,
    *_DIFFERENCE_OPERANDS,
)


def with_actual_sales(df: DataFrame) -> DataFrame:
    """Add ``actual_sales`` from the first source present in the schema, using the same source for all rows."""
    available_sources = (
        source for source in _ACTUAL_SALES_SOURCES if set(source) <= set(df.columns)
    )
    return df.selectExpr(
        "*",
        f"{cast_to_money(' * '.join(next(available_sources, ['NULL'])))} AS actual_sales",
    )


def compare_goals(
    scored_df: DataFrame, factors: Sequence[str] = KEY_FACTORS
) -> DataFrame:
    """Select goals, actual sales, their differences and ``factors``, skipping unavailable columns."""
    if not set(_SHARE_COLUMNS) <= set(scored_df.columns):
        scored_df = fill_missing_shares(scored_df)
    df = with_actual_sales(scored_df)
    column_exprs = {name: name for name in df.columns}
    for name, (left_col, right_col) in _DIFFERENCE_OPERANDS.items():
        if left_col in column_exprs and right_col in column_exprs:
            column_exprs[name] = f"{left_col} - {right_col} AS {name}"
    output_cols = dict.fromkeys([*_LEADING_COLUMNS, *factors])
    return df.selectExpr(
        *(column_exprs[name] for name in output_cols if name in column_exprs)
    )
