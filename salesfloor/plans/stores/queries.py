"""Queries on stores, shifts and hourly sales patterns."""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.jobs.features import save_hourly_goals
from salesfloor.operators import hour_curves, shifts, stores
from salesfloor.operators.hourly_shares import (
    compute_hourly_shares,
    compute_share_profile,
)
from salesfloor.sources.tables import RetailTables, open_folder
from salesfloor.workspace import create_scratch_folder


def store_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's channel, region and district."""
    return stores.build_store_master(open_folder(spark, folder).staff_roster)


def store_usual_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's most frequent opening and closing hours."""
    return stores.usual_hours(open_folder(spark, folder).store_hours)


def latest_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the schedule, keeping the latest version of each shift."""
    return shifts.latest_shifts(open_folder(spark, folder).shift_schedule)


def shift_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shift's start and end relative to its store's opening hours."""
    tables = open_folder(spark, folder)
    return shifts.compute_shift_timing(tables.shift_schedule, tables.store_hours)


def hourly_share_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hour's share of its store-day's sales."""
    return compute_hourly_shares(open_folder(spark, folder)).drop(
        "open_hour", "usual_hours"
    )


def hourly_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average hourly sales profile per store."""
    return compute_share_profile(
        compute_hourly_shares(open_folder(spark, folder)), "store"
    )


def hourly_share_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average hourly sales profile per store and ISO week of the year."""
    return compute_share_profile(
        compute_hourly_shares(open_folder(spark, folder)), "week"
    )


def hourly_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average hourly sales profile per store and month to show seasonality."""
    return compute_share_profile(
        compute_hourly_shares(open_folder(spark, folder)), "month"
    )


def store_hour_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Build each store's cumulative sales curve over its usual opening hours."""
    return hour_curves.build_typical_day_slots(
        _build_curves(open_folder(spark, folder))
    )


def redistributed_hour_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale each store's sales curve to every day length observed in its opening hours."""
    tables = open_folder(spark, folder)
    return hour_curves.build_redistributed_slots(
        _build_curves(tables), tables.store_hours
    )


def store_hourly_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each store-day's goal across that day's opening hours and save the result as a table."""
    return save_hourly_goals(
        open_folder(spark, folder), create_scratch_folder(spark, "hourly-goals")
    ).read()


def shift_coverage_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of a typical day's sales that each shift covers."""
    tables = open_folder(spark, folder)
    shift_timing_df = shifts.compute_shift_timing(
        tables.shift_schedule, tables.store_hours
    )
    return hour_curves.compute_shift_coverage(_build_curves(tables), shift_timing_df)


def _build_curves(tables: RetailTables) -> DataFrame:
    return hour_curves.build_store_curves(compute_hourly_shares(tables))
