"""Data quality checks on the IDs, dates and hours in the source exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.functions.arithmetic import all_not_null, money_sum, ratio
from salesfloor.functions.literals import date_literal
from salesfloor.functions.text import parse_strictly
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.sales import IS_UNATTRIBUTED
from salesfloor.operators.shifts import latest_shifts
from salesfloor.operators.stores import deduplicate_store_hours, usual_hours
from salesfloor.settings import (
    ASSOCIATE_KEYS,
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    ROW_ID_COLUMNS,
    STORE,
    STORE_DAY_KEYS,
    Periods,
)

# Placeholder that the scheduling system writes when the start time is missing.
DEFAULT_SHIFT_START = "15:00:00"


def audit_house_accounts(pos_lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Summarize each seller ID excluded from associate sales. An ID with scheduled shifts is a real person."""
    seller_stats = aggregate(
        pos_lines.filter(IS_UNATTRIBUTED),
        ASSOCIATE_KEYS,
        n_lines="count(1)",
        net_sales=money_sum("usd_item_net_amt"),
        first_date="min(business_date)",
        last_date="max(business_date)",
        n_stores="count(DISTINCT store_number)",
    )
    scheduled_sellers = aggregate(
        schedule.filter(IS_UNATTRIBUTED), ASSOCIATE_KEYS, is_scheduled="true"
    )
    return seller_stats.join(scheduled_sellers, "sales_associate", "left").fillna(
        {"is_scheduled": False}
    )


def find_coverage_gaps(
    pos_lines: DataFrame,
    goals: DataFrame,
    roster: DataFrame,
    periods: Periods = PERIODS,
) -> DataFrame:
    """Report each rostered store's days without POS lines since the goal period began, and its first goal date.

    Each store gets a sentinel row on the day after the period, so a trailing gap is detected like
    any other: as the difference between two consecutive dates.
    """
    start_date = date_literal(periods.goal_start)
    selling_days = (
        pos_lines.filter(f"business_date >= {start_date}")
        .select(*STORE_DAY_KEYS)
        .distinct()
    )
    sentinel_date = selling_days.selectExpr(
        f"coalesce(max(business_date) + 1, {start_date})"
    ).scalar()
    sentinels = (
        roster.select(*STORE).distinct().withColumn("business_date", sentinel_date)
    )
    store_days = selling_days.selectExpr("*", "true AS sold").unionByName(
        sentinels, allowMissingColumns=True
    )

    previous_date = (
        "lag(business_date) OVER (PARTITION BY store_number ORDER BY business_date)"
    )
    gaps = (
        store_days.filter(all_not_null(STORE))
        .selectExpr("*", f"coalesce({previous_date} + 1, {start_date}) AS gap_start")
        .selectExpr("*", "datediff(business_date, gap_start) AS gap")
    )
    store_coverage = aggregate(
        gaps,
        STORE,
        is_rostered="bool_or(sold IS NULL)",
        selling_days="int(count(sold))",
        missing_days="int(sum(gap))",
        longest_gap="max(gap)",
        gap_start="min_by(gap_start, struct(-gap, gap_start)) FILTER (WHERE gap > 0)",
    )
    first_goal_dates = aggregate(
        goals.filter("goal > 0"), STORE, first_goal_date="min(business_date)"
    )
    return (
        store_coverage.filter("is_rostered")
        .drop("is_rostered")
        .join(first_goal_dates, "store_number", "left")
    )


def count_default_shift_starts(schedule: DataFrame) -> DataFrame:
    """Count, per month, the current shifts whose start time is unparseable or the default."""
    is_parseable = f"{parse_strictly('shift_start', 'timestamp_ntz')} IS NOT NULL"
    shifts = latest_shifts(schedule.filter("business_date IS NOT NULL")).selectExpr(
        "trunc(business_date, 'MONTH') AS month_start",
        f"if({is_parseable}, endswith(shift_start, '{DEFAULT_SHIFT_START}'), NULL) AS is_default",
    )
    return aggregate(
        shifts,
        ["month_start"],
        n_shifts="count(1)",
        n_unreadable="count_if(is_default IS NULL)",
        n_default="count_if(is_default)",
        default_share=ratio("count_if(is_default)", "count(is_default)"),
    )


def find_goal_hours_overruns(base_df: DataFrame) -> DataFrame:
    """Return associate-days whose goal hours exceed the shift, the opening hours or the time until closing."""
    hours_until_close = "max_possible_hours - hours_since_open"
    remaining_hours = f"if({hours_until_close} < 0, 0, {hours_until_close})"
    limits = {
        "exceeds_shift": "shift_duration",
        "exceeds_store_day": "max_possible_hours",
        "exceeds_remaining": remaining_hours,
    }
    return base_df.selectExpr(
        *ROW_ID_COLUMNS,
        *ASSOCIATE_DAY_KEYS,
        "goals_scheduled_hours",
        "goal_hours",
        f"{remaining_hours} AS remaining_hours",
        *(
            f"(goals_scheduled_hours > {limit}) IS TRUE AS {name}"
            for name, limit in limits.items()
        ),
    ).filter(" OR ".join(limits))


def get_top_goal_hours(df: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the ``top_n`` associate-days by scheduled goal hours, including their shift and store hours."""
    sort_keys = [F.desc("goals_scheduled_hours"), *ROW_ID_COLUMNS]
    top_df = (
        df.filter("goals_scheduled_hours IS NOT NULL").orderBy(*sort_keys).limit(top_n)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("rank_nbr"),
        *ROW_ID_COLUMNS,
        *ASSOCIATE_DAY_KEYS,
        "shift_type",
        "shift_start_hour",
        "shift_end_hour",
        "open_hour",
        "close_hour",
        "goals_scheduled_hours",
    )


def audit_opening_hours(store_hours: DataFrame) -> DataFrame:
    """Count, per store, the days with null, midnight, unusual or usual opening hours."""
    store_days = deduplicate_store_hours(store_hours).join(
        usual_hours(store_hours), "store_number"
    )
    classified_df = store_days.selectExpr(
        "*",
        """CASE WHEN day_open_hour IS NULL OR day_close_hour IS NULL THEN 'null'
                WHEN day_open_hour = 0 OR day_close_hour = 0 THEN 'midnight'
                WHEN day_open_hour != open_hour OR day_close_hour != close_hour THEN 'unusual'
                ELSE 'usual' END AS kind""",
    )
    categories = ("null", "midnight", "unusual", "usual")
    return aggregate(
        classified_df,
        STORE,
        n_rows="sum(n_rows)",
        n_days="count(1)",
        first_date="min(business_date)",
        last_date="max(business_date)",
        **{
            f"{category}_days": f"count_if(kind = '{category}')"
            for category in categories
        },
    )
