"""Hourly distribution of each store's daily sales."""

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import ratio
from salesfloor.functions.calendar import calendar_fields
from salesfloor.functions.literals import date_literal
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.sales import STORE_HOUR_KEYS, store_hourly_sales
from salesfloor.operators.stores import build_store_master, usual_hours
from salesfloor.settings import PERIODS, Periods
from salesfloor.sources.tables import RetailTables

# Additional calendar grouping columns for each profile level.
PROFILE_LEVELS = {"store": (), "week": ("week_of_year",), "month": ("month_nbr",)}


def compute_hourly_shares(
    tables: RetailTables, periods: Periods = PERIODS
) -> DataFrame:
    """Compute each hour's share of store-day net sales, for stores with known hours and attributes.

    ``open_slot`` is the 1-based index of the usual opening hour; sales before opening or after closing
    are clamped to the first or last slot. The output includes the store's ``open_hour`` and ``usual_hours``.
    """
    pos_lines_df = tables.pos_lines.filter(
        f"business_date > {date_literal(periods.analysis_start)}"
    )
    stores_df = (
        usual_hours(tables.store_hours)
        .join(build_store_master(tables.staff_roster), "store_number")
        .selectExpr(
            "store_number",
            "chnl_desc",
            "open_hour",
            "close_hour - open_hour AS usual_hours",
        )
    )
    # One row per store-hour means sales volume cannot skew partitions, so later steps can share one shuffle.
    hourly_sales_df = store_hourly_sales(pos_lines_df).repartition("store_number")
    daily_total_expr = "sum(net_sales) OVER (PARTITION BY store_number, business_date)"
    slot_expr = "hour(sales_hour) - open_hour + 1"
    return hourly_sales_df.join(stores_df, "store_number").selectExpr(
        *STORE_HOUR_KEYS,
        "hour(sales_hour) AS hour_of_day",
        *calendar_fields("business_date"),
        "net_sales",
        f"{ratio('net_sales', daily_total_expr)} AS pct_daily_sales",
        f"""CASE WHEN {slot_expr} <= 1 THEN 1
                 WHEN {slot_expr} >= usual_hours THEN usual_hours
                 ELSE {slot_expr} END AS open_slot""",
        "chnl_desc",
        "open_hour",
        "usual_hours",
    )


def compute_share_profile(shares_df: DataFrame, level: str = "store") -> DataFrame:
    """Compute the mean share, sales and slot per store and hour of day, overall or by week or month."""
    if level not in PROFILE_LEVELS:
        raise ValueError(
            f"The level must be one of {', '.join(PROFILE_LEVELS)}, not {level!r}"
        )
    return aggregate(
        shares_df,
        ["store_number", *PROFILE_LEVELS[level], "hour_of_day"],
        avg_pct_daily_sales="avg(pct_daily_sales)",
        avg_net_sales=ratio("sum(net_sales)", "count(net_sales)"),
        avg_open_slot="avg(open_slot)",
    )
