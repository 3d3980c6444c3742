"""A historical baseline forecast, plus error metrics and residual diagnostics for any forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import ratio
from salesfloor.functions.literals import double_literal, quote_identifier
from salesfloor.functions.normal import normal_quantile
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.ordering import assign_row_numbers
from salesfloor.settings import PREDICTION_COLUMN, ROW_ID_COLUMNS, TARGET_COLUMN

BASELINE_WEEKS = 8
ERROR_COLUMNS = ("residual", "absolute_error", "percentage_error")


def rms_expr(error_expr: str) -> str:
    """Build a SQL aggregate for the root mean square of an expression, ignoring nulls."""
    return f"sqrt(avg(pow({error_expr}, 2)))"


def with_baseline_prediction(features_df: DataFrame) -> DataFrame:
    """Predict smoothed eight-week productivity, falling back to the manager-assigned rate and then to 0."""
    assigned_rate_expr = ratio("goal", "goals_scheduled_hours")
    forecast_expr = f"coalesce(spgh_{BASELINE_WEEKS}w_smooth, {assigned_rate_expr}, 0)"
    return features_df.selectExpr("*", f"{forecast_expr} AS {PREDICTION_COLUMN}")


def with_errors(df: DataFrame, prediction: str = PREDICTION_COLUMN) -> DataFrame:
    """Add residual, absolute error and percentage error columns if the target column is present."""
    if TARGET_COLUMN not in df.columns:
        return df
    residual_expr = _residual_expr(prediction)
    return df.drop(*ERROR_COLUMNS).selectExpr(
        "*",
        f"{residual_expr} AS residual",
        f"abs({residual_expr}) AS absolute_error",
        f"100 * {ratio(residual_expr, TARGET_COLUMN)} AS percentage_error",
    )


def compute_error_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    prediction: str = PREDICTION_COLUMN,
    **extra_aggs: str,
) -> DataFrame:
    """Compute MAE, RMSE, MAPE (over positive actuals) and R squared, overall or per group.

    ``extra_aggs`` adds named SQL aggregates over ``actual``, ``forecast`` and ``miss`` (the residual).
    """
    errors_df = df.selectExpr(
        *group_cols,
        f"double({TARGET_COLUMN}) AS actual",
        f"double({quote_identifier(prediction)}) AS forecast",
        f"{_residual_expr(prediction)} AS miss",
    )
    unexplained_variance_ratio = ratio("avg(miss * miss)", "var_pop(actual)")
    return aggregate(
        errors_df,
        group_cols,
        n_rows="count(1)",
        mean_actual="avg(actual)",
        mean_predicted="avg(forecast)",
        mae="avg(abs(miss))",
        rmse=rms_expr("miss"),
        mape_rows="count_if(actual > 0)",
        mape="100 * avg(if(actual > 0, abs(miss) / actual, NULL))",
        r_squared=f"if(min(actual) < max(actual), 1 - {unexplained_variance_ratio}, NULL)",
        **extra_aggs,
    )


def compute_residual_diagnostics(
    df: DataFrame, prediction: str = PREDICTION_COLUMN
) -> DataFrame:
    """Return fitted values with raw and standardized residuals. Scans the input twice."""
    residuals_df = df.selectExpr(
        *ROW_ID_COLUMNS,
        TARGET_COLUMN,
        quote_identifier(prediction),
        f"{_residual_expr(prediction)} AS residual",
    )
    stddev_expr = "if(min(residual) < max(residual), stddev_samp(residual), NULL)"
    (stddev,) = residuals_df.selectExpr(stddev_expr).first()
    standardized_expr = ratio("residual", double_literal(stddev))
    return residuals_df.selectExpr(
        "*",
        f"{standardized_expr} AS standardized_residual",
        f"sqrt(abs({standardized_expr})) AS scale_location",
    )


def compute_qq_points(df: DataFrame, prediction: str = PREDICTION_COLUMN) -> DataFrame:
    """Compute normal Q-Q plot points for the residuals, with a least-squares reference line.

    Plotting positions are the medians of the uniform order statistics (Filliben 1975).
    """
    residuals_df = df.selectExpr(
        f"{_residual_expr(prediction)} AS residual", *ROW_ID_COLUMNS
    )
    ranked = assign_row_numbers(
        residuals_df.filter("residual IS NOT NULL"), ["residual", *ROW_ID_COLUMNS]
    )
    n = max(ranked.count, 1)
    max_probability = double_literal(0.5 ** (1 / n))
    points_df = ranked.rows.selectExpr(
        "row_position AS rank_nbr",
        "residual",
        f"""CASE row_position WHEN {n} THEN {max_probability} WHEN 1 THEN 1 - {max_probability}
            ELSE (row_position - 0.3175D) / ({n} + 0.365D) END AS probability""",
    ).selectExpr("*", f"{normal_quantile('probability')} AS normal_quantile")
    intercept, slope = points_df.selectExpr(
        "regr_intercept(residual, normal_quantile)",
        "regr_slope(residual, normal_quantile)",
    ).first()
    line_expr = (
        f"{double_literal(intercept)} + {double_literal(slope)} * normal_quantile"
    )
    return points_df.selectExpr("*", f"{line_expr} AS line_value")


def _residual_expr(prediction: str) -> str:
    return f"(double({TARGET_COLUMN}) - {quote_identifier(prediction)})"
