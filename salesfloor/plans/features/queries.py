"""Queries that build the feature table in stages, persist it and refresh it incrementally."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesfloor.jobs.refresh import FeatureRefresh
from salesfloor.operators import associate_days, trailing
from salesfloor.operators.features import (
    build_feature_table,
    with_cyclical_dates,
    with_tenure_and_calendar,
)
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.sales import associate_daily_sales
from salesfloor.session import run_concurrently
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    ROW_ID_COLUMNS,
    TARGET_COLUMN,
)
from salesfloor.sources.snapshots import read_snapshot, write_snapshot
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import materialize, create_scratch_folder

FIRST_BUILD_AT = datetime(2026, 6, 1)


def goal_sales_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each daily goal to its line-item sales and reported sales."""
    tables = open_folder(spark, folder)
    daily_sales = associate_daily_sales(tables.pos_lines)
    return associate_days.join_goals_to_sales(
        tables.associate_goals, daily_sales, tables.reported_sales
    )


def associate_day_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return every associate-day with its shift, store, corrected hours and sales per goal hour."""
    return associate_days.associate_day_base(open_folder(spark, folder))


def associate_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full feature table: associate-days with tenure, calendar and trailing features."""
    return build_feature_table(open_folder(spark, folder))


def tenure_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tenure and calendar features of each associate-day."""
    base_df = associate_day_base(spark, folder)
    return _select_added_columns(base_df, with_tenure_and_calendar(base_df))


def cyclical_date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the optional features: cyclical date encodings and tenure in days."""
    base_df = associate_day_base(spark, folder)
    return _select_added_columns(base_df, with_cyclical_dates(base_df))


def rolling_associate_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each associate's trailing metrics over the 2 to 32 weeks before each working day."""
    return trailing.compute_associate_performance(associate_day_base(spark, folder))


def rolling_store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's trailing metrics over the 2 to 32 weeks before each day."""
    return trailing.compute_store_performance(associate_day_base(spark, folder))


def smoothed_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing metrics shrunk toward the store's, more strongly for associates with few hours."""
    column_templates = ("weight_{}w", "spgh_{}w_smooth", "goal_attain_{}w_smooth")
    columns = [
        template.format(n_weeks)
        for n_weeks in trailing.TRAILING_WEEKS
        for template in column_templates
    ]
    return build_feature_table(open_folder(spark, folder), carry=()).selectExpr(
        *ROW_ID_COLUMNS, *columns
    )


def incremental_feature_refresh(
    spark: SparkSession, folder: str, first_build_at: datetime = FIRST_BUILD_AT
) -> DataFrame:
    """Build the feature table, refresh it with line items loaded since, and include the previous gross sales."""
    tables = open_folder(spark, folder)
    refresh = FeatureRefresh(spark, create_scratch_folder(spark, "feature-refresh"))
    refresh.run(tables, loaded_before=first_build_at)
    previous_sales = refresh.features.read().selectExpr(
        *ROW_ID_COLUMNS, "gross_sales AS previous_gross_sales"
    )
    refresh.run(tables)
    return join_lookup(
        refresh.features.read(), previous_sales, ROW_ID_COLUMNS, nulls_match=True
    ).selectExpr(
        *ROW_ID_COLUMNS,
        *ASSOCIATE_DAY_KEYS,
        "previous_gross_sales",
        "gross_sales",
        "net_sales",
        "first_selling_date",
        "tenure_months",
        TARGET_COLUMN,
        *(f"spgh_{n_weeks}w_smooth" for n_weeks in trailing.TRAILING_WEEKS),
    )


def feature_snapshot_reload(
    spark: SparkSession,
    folder: str,
    condition: str = f"business_date >= '{PERIODS.holdout_start}'",
) -> DataFrame:
    """Write the features to CSV and Parquet snapshots, then read back the rows matching ``condition``."""
    features = materialize(associate_feature_table(spark, folder))
    snapshot_folder = create_scratch_folder(spark, "snapshots")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{snapshot_folder}/features.{file_format}"
        write_snapshot(features, path, compact=True)
        return read_snapshot(spark, path, condition, features.schema).selectExpr(
            f"'{file_format}' AS file_format",
            *ROW_ID_COLUMNS,
            *ASSOCIATE_DAY_KEYS,
            "goal",
            "gross_sales",
            "goal_hours",
            "hours_since_open",
            TARGET_COLUMN,
            "chnl_desc",
            "region_desc",
            "district_desc",
            "spgh_8w_smooth",
        )

    csv_df, parquet_df = run_concurrently(
        spark, partial(round_trip, "csv"), partial(round_trip, "parquet")
    )
    return csv_df.union(parquet_df)


def _select_added_columns(base_df: DataFrame, extended_df: DataFrame) -> DataFrame:
    return extended_df.selectExpr(
        *ROW_ID_COLUMNS, *extended_df.columns[len(base_df.columns) :]
    )
