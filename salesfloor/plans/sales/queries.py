"""Queries that read only the POS line items."""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.operators import sales
from salesfloor.sources.tables import open_folder


def associate_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net and gross sales by associate, store and hour, excluding house accounts."""
    return sales.aggregate_associate_hourly_sales(open_folder(spark, folder).pos_lines)


def associate_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net and gross sales by associate, store and business date, excluding house accounts."""
    return sales.associate_daily_sales(open_folder(spark, folder).pos_lines)


def store_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net sales by physical store and hour."""
    return sales.store_hourly_sales(open_folder(spark, folder).pos_lines)


def first_selling_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each associate's first selling date, which marks the start of their tenure."""
    return sales.first_selling_dates(open_folder(spark, folder).pos_lines)


def selling_days_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of selling associates and associate-days, by month and overall."""
    return sales.estimate_selling_days(open_folder(spark, folder).pos_lines)
