"""Queries that allocate associate goals from forecasts and compare them with the assigned goals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesfloor.jobs import scoring
from salesfloor.operators import allocation
from salesfloor.operators.associate_days import associate_day_base
from salesfloor.operators.gates import ALL_ROWS, Selection
from salesfloor.plans.shared import (
    ASSOCIATE_DAY_SCHEMA,
    ROW_ID_SCHEMA,
    build_baseline_rows,
    empty_on_insufficient_data,
    train_and_promote_model,
    build_scoring_features,
    materialize_scoring_features,
)
from salesfloor.settings import ASSOCIATE_DAY_KEYS, PREDICTION_COLUMN, ROW_ID_COLUMNS
from salesfloor.sources.stored import STORE_DAY_PARTITIONING, StoredTable
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import materialize, create_scratch_folder

FIRST_RUN_END_DATE = date(2026, 3, 31)

_SCORED_COLUMNS = (*ROW_ID_COLUMNS, *ASSOCIATE_DAY_KEYS, PREDICTION_COLUMN)
_SHARE_COLUMNS = (*_SCORED_COLUMNS, "pct_of_predicted", "pct_of_hours", "pct_blended")
_KEY_SCHEMA = f"{ROW_ID_SCHEMA}, {ASSOCIATE_DAY_SCHEMA}"
_ALLOCATION_SCHEMA = """
    hour_weight double, hourly_store_goal double, pct_of_predicted double, pct_of_hours double,
    pct_blended double, allocated_goal double"""
_SCORING_SCHEMA = f"""
    {_KEY_SCHEMA}, store_manager_goal decimal(18,2), hours_since_open int,
    goal_hours decimal(6,2), sales_per_goal_hour decimal(38,2), predicted double, residual double,
    absolute_error double, percentage_error double, {_ALLOCATION_SCHEMA}"""
_REPORT_SCHEMA = f"""
    {_KEY_SCHEMA}, goal decimal(18,2), actual_sales decimal(38,2),
    store_manager_goal decimal(18,2), {_ALLOCATION_SCHEMA}, predicted double,
    sales_per_goal_hour decimal(38,2), allocated_minus_goal double, actual_minus_goal decimal(38,2),
    actual_minus_allocated double, chnl_desc string, region_desc string, tenure_bucket string,
    tenure_months_capped int, log_tenure_capped double, long_tenure_x_log_tenure double,
    hours_since_open int, is_holiday_season int, is_weekend int, is_long_tenure int,
    spgh_2w_smooth double, spgh_8w_smooth double, spgh_32w_smooth double"""


def historical_hour_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each store-day's goal allocated to each shift start hour."""
    return allocation.compute_hour_weights(
        associate_day_base(open_folder(spark, folder))
    )


def blended_goal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate associate goals from the baseline forecast so that they sum to each store's goal."""
    allocated_df = allocation.allocate_blended(_materialize_baseline(spark, folder))
    return allocated_df.selectExpr(
        *_SHARE_COLUMNS, "hour_weight", "hourly_store_goal", "allocated_goal"
    )


def fallback_goal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fallback shares and goals that reports use when scored rows have none."""
    allocated_df = allocation.fill_missing_shares(_materialize_baseline(spark, folder))
    return allocated_df.selectExpr(*_SHARE_COLUMNS, "allocated_goal")


def hour_group_goal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate goals within groups of associates with the same start hour, as in-store scorers do."""
    allocated_df = allocation.allocate_by_hour_group(
        _materialize_baseline(spark, folder)
    )
    return allocated_df.selectExpr(*_SHARE_COLUMNS, "allocated_goal")


def allocation_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each store-day's assigned and allocated goals sum to the store's goal."""
    return allocation.audit_allocation_balance(_materialize_baseline(spark, folder))


def allocation_alpha_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep alpha to find the blend of forecast and scheduled hours whose goals best match actual sales."""
    return allocation.sweep_alpha(_materialize_baseline(spark, folder))


@empty_on_insufficient_data(_SCORING_SCHEMA)
def score_and_allocate(spark: SparkSession, folder: str) -> DataFrame:
    """Score each associate-day with the production model, allocate goals and write the result as CSV."""
    features_df = materialize_scoring_features(spark, folder)
    output_path = f"{create_scratch_folder(spark, 'scoring')}/goals.csv"
    return scoring.score_and_allocate(
        features_df, train_and_promote_model(features_df), output_path
    )


@empty_on_insufficient_data(_REPORT_SCHEMA)
def goal_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a CSV report comparing the manager's goal, the model's goal and actual sales."""
    features_df = materialize_scoring_features(spark, folder)
    output_path = f"{create_scratch_folder(spark, 'comparison')}/reports/goals.csv"
    return scoring.write_comparison_report(
        features_df, train_and_promote_model(features_df), output_path
    )


@empty_on_insufficient_data(f"{_KEY_SCHEMA}, run_nbr int, {PREDICTION_COLUMN} double")
def nightly_scoring(
    spark: SparkSession, folder: str, first_run_through: date = FIRST_RUN_END_DATE
) -> DataFrame:
    """Return the predictions table after three incremental runs: one up to a cutoff date, then two unfiltered."""
    features_table = StoredTable(
        spark, create_scratch_folder(spark, "features"), STORE_DAY_PARTITIONING
    )
    features_table.replace(build_scoring_features(spark, folder))
    model = train_and_promote_model(features_table.read())
    predictions_table = StoredTable(
        spark, create_scratch_folder(spark, "predictions"), STORE_DAY_PARTITIONING
    )
    for row_filter in (Selection(end=first_run_through), ALL_ROWS, ALL_ROWS):
        scoring.score_new_rows(features_table, model, predictions_table, row_filter)
    return predictions_table.read()


def _materialize_baseline(spark: SparkSession, folder: str) -> DataFrame:
    measure_columns = (
        "hours_since_open",
        "goal_hours",
        "gross_sales",
        "store_manager_goal",
        "goal",
    )
    return materialize(
        build_baseline_rows(spark, folder).selectExpr(
            *_SCORED_COLUMNS, *measure_columns
        )
    )
