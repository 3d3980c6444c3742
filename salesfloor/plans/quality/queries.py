"""Data quality queries that find duplicates, discrepancies and gaps in the exports."""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.operators import audits, duplicates, reconciliation
from salesfloor.operators.associate_days import (
    associate_day_base,
    build_exploration_dataset,
)
from salesfloor.operators.bootstrap import bootstrap_means
from salesfloor.operators.sales import associate_daily_sales
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    ROW_ID_COLUMNS,
    STORE,
    STORE_DAY_KEYS,
)
from salesfloor.sources.tables import RetailTables, open_folder
from salesfloor.workspace import materialize


def duplicate_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys in each export and in the associate-days derived from them."""
    tables = open_folder(spark, folder)
    return duplicates.summarise_duplicates_by_source(
        {
            "associate_goals": (tables.associate_goals, ASSOCIATE_DAY_KEYS),
            "reported_sales": (tables.reported_sales, ASSOCIATE_DAY_KEYS),
            "shift_schedule": (tables.shift_schedule, ASSOCIATE_DAY_KEYS),
            "associate_day_base": (associate_day_base(tables), ASSOCIATE_DAY_KEYS),
            "store_hours": (tables.store_hours, STORE_DAY_KEYS),
            "store_goals": (tables.store_goals, STORE_DAY_KEYS),
            "staff_roster": (tables.staff_roster, STORE),
        }
    )


def duplicate_schedule_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of the shifts that were exported more than once."""
    return duplicates.find_duplicate_shifts(open_folder(spark, folder).shift_schedule)


def duplicate_associate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the selling days that fan out on duplicate goal or reported sales rows."""
    days_df = build_exploration_dataset(open_folder(spark, folder)).selectExpr(
        *ASSOCIATE_DAY_KEYS,
        *ROW_ID_COLUMNS,
        "gross_sales",
        "goal",
        "reported_net_sales"
    )
    return duplicates.find_duplicate_rows(materialize(days_df), ASSOCIATE_DAY_KEYS)


def sales_reconciliation_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the differences between POS and reported sales by date."""
    return reconciliation.summarise_differences_by_date(
        _get_sales_differences(open_folder(spark, folder))
    )


def reconciliation_bootstrap_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily mean sales difference, with a bootstrap confidence band to allow for heavy tails."""
    bands_df = bootstrap_means(
        _get_sales_differences(open_folder(spark, folder)),
        "business_date",
        "difference",
    )
    return bands_df.withColumnsRenamed(
        {"n_values": "n_pairs", "mean_value": "mean_diff"}
    )


def store_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile reported and POS sales per store-day to reveal missing loads and house account sales."""
    tables = open_folder(spark, folder)
    return reconciliation.reconcile_store_days(tables.pos_lines, tables.reported_sales)


def unmatched_days_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count associate-days that have POS sales but no matching goal or reported sales, or vice versa."""
    tables = open_folder(spark, folder)
    daily_sales_df = associate_daily_sales(tables.pos_lines)
    return reconciliation.count_unmatched_days(
        daily_sales_df, tables.associate_goals, tables.reported_sales
    )


def store_goal_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the accuracy of the finance and manager goals against each store's actual sales."""
    tables = open_folder(spark, folder)
    return reconciliation.compute_store_goal_accuracy(
        tables.pos_lines, tables.store_goals
    )


def house_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales under house account IDs and which of those IDs have scheduled shifts."""
    tables = open_folder(spark, folder)
    return audits.audit_house_accounts(tables.pos_lines, tables.shift_schedule)


def store_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each store's days without POS line items and its longest consecutive gap."""
    tables = open_folder(spark, folder)
    return audits.find_coverage_gaps(
        tables.pos_lines, tables.associate_goals, tables.staff_roster
    )


def default_shift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly share of placeholder start times, which drops once actual schedules are recorded."""
    return audits.count_default_shift_starts(open_folder(spark, folder).shift_schedule)


def goal_hours_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Find goals whose hours exceed the associate's available selling hours."""
    return audits.find_goal_hours_overruns(
        associate_day_base(open_folder(spark, folder))
    )


def longest_goal_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 selling days by goal hours."""
    return audits.get_top_goal_hours(
        build_exploration_dataset(open_folder(spark, folder))
    )


def store_hours_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each store's days with missing, placeholder or unusual opening hours."""
    return audits.audit_opening_hours(open_folder(spark, folder).store_hours)


def _get_sales_differences(tables: RetailTables) -> DataFrame:
    daily_sales_df = associate_daily_sales(tables.pos_lines)
    return reconciliation.compute_sales_differences(
        daily_sales_df, tables.reported_sales
    )
