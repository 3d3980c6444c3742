"""Join goals, sales, shifts and store attributes into associate-day rows.

Duplicate keys in the source exports are not deduplicated: each combination of a goal row and a reported
sales row becomes a separate associate-day, identified by ``goal_row`` and ``report_row``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import cast_to_money, money_per_hour
from salesfloor.functions.calendar import calendar_fields, count_month_boundaries
from salesfloor.functions.literals import date_literal
from salesfloor.operators.joins import KeyJoinChain, join_lookup
from salesfloor.operators.sales import associate_daily_sales, first_selling_dates
from salesfloor.operators.shifts import extract_shift_hours, with_relative_shift_hours
from salesfloor.operators.stores import (
    STORE_ATTRIBUTES,
    build_store_master,
    usual_hours,
)
from salesfloor.settings import (
    ASSOCIATE_KEYS,
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    ROW_ID_COLUMNS,
    STORE,
    TARGET_COLUMN,
    Periods,
)
from salesfloor.sources.tables import RetailTables

GOAL_VALUE_COLUMNS = (
    "finance_team_goal",
    "store_manager_goal",
    "planned_hours",
    "goals_scheduled_hours",
    "goal",
)
_GOAL_SALES_COLUMNS = (
    *ROW_ID_COLUMNS,
    *ASSOCIATE_DAY_KEYS,
    *GOAL_VALUE_COLUMNS,
    "net_sales",
    "gross_sales",
    "reported_net_sales",
)
_SHIFT_COLUMNS = (
    "shift_type",
    "shift_start_hour",
    "shift_end_hour",
    "open_hour",
    "close_hour",
    "hours_since_open",
    "shift_duration",
    "max_possible_hours",
)
BASE_COLUMNS = (
    *_GOAL_SALES_COLUMNS,
    *_SHIFT_COLUMNS,
    *STORE_ATTRIBUTES,
    "first_selling_date",
    "is_long_tenure",
    "goal_hours",
    TARGET_COLUMN,
)

# Cap goal hours at the shift duration; if that cap does not apply, cap them at the store's opening hours.
_CORRECTED_GOAL_HOURS_EXPR = """
    CAST(CASE WHEN goals_scheduled_hours > shift_duration THEN shift_duration
              WHEN goals_scheduled_hours > max_possible_hours THEN max_possible_hours
              ELSE goals_scheduled_hours END AS DECIMAL(6,2))
"""


def join_goals_to_sales(
    goals: DataFrame,
    daily_sales: DataFrame,
    reported_sales: DataFrame,
    periods: Periods = PERIODS,
) -> DataFrame:
    """Join each goal that has scheduled hours to that day's POS sales and reported sales.

    A day without POS lines gets zero sales, whereas missing reported sales are unknown and stay null.
    """
    return _join_associate_day_tables(
        goals, reported_sales, [daily_sales], periods
    ).selectExpr(*_GOAL_SALES_COLUMNS)


def associate_day_base(
    tables: RetailTables, periods: Periods = PERIODS, *, described: bool = True
) -> DataFrame:
    """Return one row per goal on or after the associate's first selling date, with sales per goal hour.

    Store attributes can be long strings. Pass ``described=False`` to omit them and join them later.
    """
    pos_lines = tables.pos_lines
    sales_aggregates = associate_daily_sales(pos_lines, periods), first_selling_dates(
        pos_lines, periods
    )
    return build_base_from_aggregates(
        tables, *sales_aggregates, periods, described=described
    )


def build_base_from_aggregates(
    tables: RetailTables,
    daily_sales: DataFrame,
    first_sales: DataFrame,
    periods: Periods = PERIODS,
    *,
    described: bool = True,
) -> DataFrame:
    """Build :func:`associate_day_base` from precomputed aggregates, without scanning the POS lines."""
    shifts = extract_shift_hours(tables.shift_schedule, periods)
    df = _join_associate_day_tables(
        tables.associate_goals, tables.reported_sales, [daily_sales, shifts], periods
    )
    df = join_lookup(df, first_sales, ASSOCIATE_KEYS, "inner").filter(
        "business_date >= first_selling_date"
    )
    return (
        _with_store_attributes(df, tables, described)
        .selectExpr(
            "*", f"{money_per_hour('gross_sales', 'goal_hours')} AS {TARGET_COLUMN}"
        )
        .selectExpr(
            *(
                name
                for name in BASE_COLUMNS
                if described or name not in STORE_ATTRIBUTES
            )
        )
    )


def build_exploration_dataset(
    tables: RetailTables, periods: Periods = PERIODS
) -> DataFrame:
    """Return one row per selling day, with or without a goal, for associates whose full tenure is known."""
    pos_lines = tables.pos_lines
    goal_start = date_literal(periods.goal_start)
    goal_columns = ("store_manager_goal", "goals_scheduled_hours", "goal")
    goals = tables.associate_goals.filter(f"business_date >= {goal_start}")
    goals = goals.selectExpr(*ASSOCIATE_DAY_KEYS, "goal_row", *goal_columns)
    reported_sales = _rename_reported_sales(tables.reported_sales)
    shifts = extract_shift_hours(tables.shift_schedule, periods).filter(
        f"business_date > {goal_start}"
    )
    known_tenure_df = first_selling_dates(pos_lines, periods).filter(
        f"first_selling_date >= {date_literal(periods.tenure_start)}"
    )

    join_chain = KeyJoinChain(
        ASSOCIATE_DAY_KEYS, {"goal_row": goals, "report_row": reported_sales}
    )
    df = reduce(
        join_chain.left,
        [shifts, goals, reported_sales],
        associate_daily_sales(pos_lines, periods),
    )
    return _with_store_attributes(
        join_lookup(df, known_tenure_df, ASSOCIATE_KEYS, "inner"),
        tables,
        described=True,
    ).selectExpr(
        *ASSOCIATE_DAY_KEYS,
        *ROW_ID_COLUMNS,
        "net_sales",
        "gross_sales",
        *goal_columns,
        "reported_net_sales",
        *_SHIFT_COLUMNS,
        "time_of_day",
        *STORE_ATTRIBUTES,
        "first_selling_date",
        *calendar_fields("business_date"),
        f"{count_month_boundaries('first_selling_date', 'business_date')} AS tenure_months",
        "goal_hours",
    )


def _join_associate_day_tables(
    goals: DataFrame,
    reported_sales: DataFrame,
    daily_tables: Sequence[DataFrame],
    periods: Periods,
) -> DataFrame:
    """Left-join goals to tables that are unique per associate-day, then to reported sales, which can fan out."""
    period_filter = f"business_date >= {date_literal(periods.goal_start)}"
    goals = goals.filter(f"{period_filter} AND goals_scheduled_hours > 0")
    reported_sales = _rename_reported_sales(reported_sales).filter(period_filter)
    join_chain = KeyJoinChain(
        ASSOCIATE_DAY_KEYS, {"goal_row": goals, "report_row": reported_sales}
    )
    df = reduce(
        join_chain.left,
        [*(table.filter(period_filter) for table in daily_tables), reported_sales],
        goals,
    )
    return df.selectExpr(
        "* EXCEPT (net_sales, gross_sales)",
        *(
            f"{cast_to_money(f'coalesce({name}, 0)')} AS {name}"
            for name in ("net_sales", "gross_sales")
        ),
    )


def _with_store_attributes(
    df: DataFrame, tables: RetailTables, described: bool
) -> DataFrame:
    """Add all store-level columns in a single join, then derive the corrected goal hours."""
    stores = usual_hours(tables.store_hours)
    if described:
        stores = stores.join(
            build_store_master(tables.staff_roster), list(STORE), "full"
        )
    enriched_df = with_relative_shift_hours(join_lookup(df, stores, STORE))
    return enriched_df.selectExpr("*", f"{_CORRECTED_GOAL_HOURS_EXPR} AS goal_hours")


def _rename_reported_sales(reported_sales: DataFrame) -> DataFrame:
    return reported_sales.withColumnRenamed("net_sales_amount", "reported_net_sales")
