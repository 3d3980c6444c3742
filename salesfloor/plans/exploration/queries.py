"""Queries for exploratory data analysis before modelling."""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.arithmetic import money_per_hour
from salesfloor.jobs.features import save_exploration_dataset
from salesfloor.operators import associate_days, distributions, features
from salesfloor.operators.sketches import compute_approx_quantiles
from salesfloor.settings import ASSOCIATE_DAY_KEYS, ROW_ID_COLUMNS, TARGET_COLUMN
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import materialize, create_scratch_folder

STORES_PER_CHANNEL = 50
SUMMARY_COLUMNS = (
    TARGET_COLUMN,
    "gross_sales",
    "goal_hours",
    "store_manager_goal",
    "tenure_months",
    "hours_since_open",
)
CATEGORICAL_COLUMNS = (
    "store_number",
    "sales_associate",
    "chnl_desc",
    "region_desc",
    "district_desc",
    "year_nbr",
    "month_nbr",
    "week_of_year",
    "day_of_week",
    "is_weekend",
    "is_holiday_season",
    "seasonal_hire",
)
CORRELATION_COLUMNS = (
    "hours_since_open",
    "is_holiday_season",
    "is_weekend",
    "ln_tenure",
    TARGET_COLUMN,
    "seasonal_hire",
    "store_manager_goal",
)


def exploration_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot and return the selling days of associates with a complete tenure history."""
    snapshot_path = (
        f"{create_scratch_folder(spark, 'exploration')}/selling_days.parquet"
    )
    return save_exploration_dataset(open_folder(spark, folder), snapshot_path)


def regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regression training data: selling days that pass the plausibility filters."""
    return features.select_regression_rows(
        associate_days.build_exploration_dataset(open_folder(spark, folder))
    )


def productivity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics, including quartiles, for the main measures of the regression rows."""
    df = materialize(regression_rows(spark, folder).select(*SUMMARY_COLUMNS))
    return distributions.compute_summary_stats(df, SUMMARY_COLUMNS)


def productivity_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of hours, sales and sales per hour for the regression rows."""
    rate_expr = f"{money_per_hour('gross_sales', 'goal_hours')} AS {TARGET_COLUMN}"
    df = materialize(
        regression_rows(spark, folder).selectExpr(
            "goal_hours", "gross_sales", rate_expr
        )
    )
    return distributions.compute_histograms(df, df.columns)


def category_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count regression rows per level of each categorical column to identify rare levels."""
    selling_days = associate_days.build_exploration_dataset(open_folder(spark, folder))
    df = features.select_regression_rows(
        selling_days, "month_nbr", "week_of_year", "region_desc", "district_desc"
    )
    return distributions.count_category_levels(
        df.selectExpr("*", "year(business_date) AS year_nbr"), CATEGORICAL_COLUMNS
    )


def predictor_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the regression predictors and the target."""
    return distributions.compute_correlations(
        regression_rows(spark, folder), CORRELATION_COLUMNS
    )


def productivity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return associate-days whose sales per goal hour is an outlier under the IQR rule."""
    df = _base(spark, folder).select(
        *ROW_ID_COLUMNS, *ASSOCIATE_DAY_KEYS, "goal_hours", TARGET_COLUMN
    )
    return distributions.find_iqr_outliers(materialize(df), TARGET_COLUMN)


def productivity_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles and extreme-value cutoffs of daily sales and sales per goal hour."""
    df = materialize(_base(spark, folder).select("gross_sales", TARGET_COLUMN))
    return compute_approx_quantiles(df, df.columns)


def log_tenure_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count days and associates in each log-tenure bin."""
    return distributions.count_by_log_tenure_bin(
        features.with_tenure_and_calendar(_base(spark, folder))
    )


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return associate_days.associate_day_base(open_folder(spark, folder))
