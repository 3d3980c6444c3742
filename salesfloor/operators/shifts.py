"""Shift deduplication and shift timing relative to store hours."""

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import bucketize
from salesfloor.functions.literals import date_literal
from salesfloor.functions.text import parse_strictly
from salesfloor.operators.grouping import deduplicate_by_rank, smallest
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.stores import usual_hours
from salesfloor.settings import ASSOCIATE_DAY_KEYS, PERIODS, STORE, Periods

SHIFT_DETAIL_COLUMNS = ("shift_start", "shift_end", "shift_type")
SHIFT_COLUMNS = (
    "shift_row",
    *ASSOCIATE_DAY_KEYS,
    *SHIFT_DETAIL_COLUMNS,
    "modified_date",
)
LATEST_VERSION_ORDER = ("modified_date", smallest("shift_row"))

# Inclusive upper bound of each daypart, in hours since opening; later starts are 'Closing'.
DAYPART_BUCKETS = ((3, "'Morning'"), (6, "'Midday'"), (9, "'Evening'"))


def latest_shifts(schedule: DataFrame) -> DataFrame:
    """Return the most recently modified version of each shift; ties go to the first exported row."""
    return deduplicate_by_rank(
        schedule.selectExpr(*SHIFT_COLUMNS), ASSOCIATE_DAY_KEYS, *LATEST_VERSION_ORDER
    )


def compute_shift_timing(
    schedule: DataFrame, store_hours: DataFrame, periods: Periods = PERIODS
) -> DataFrame:
    """Compute the start, end, duration and daypart of each current shift since ``periods.goal_start``.

    Unparseable timestamps produce null hours. A shift that starts before opening, or at an unknown time,
    is treated as starting when the store opens.
    """
    return with_relative_shift_hours(
        join_lookup(
            extract_shift_hours(schedule, periods), usual_hours(store_hours), STORE
        )
    )


def extract_shift_hours(schedule: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Extract the start and end hour of each current shift since ``periods.goal_start``."""
    recent_shifts = schedule.filter(
        f"business_date >= {date_literal(periods.goal_start)}"
    )
    return latest_shifts(recent_shifts).selectExpr(
        "shift_row",
        *ASSOCIATE_DAY_KEYS,
        "shift_type",
        f"hour({parse_strictly('shift_start', 'timestamp_ntz')}) AS shift_start_hour",
        f"hour({parse_strictly('shift_end', 'timestamp_ntz')}) AS shift_end_hour",
    )


def with_relative_shift_hours(df: DataFrame) -> DataFrame:
    """Add shift timing relative to the store's usual hours. Both are null for rows without a shift."""
    hours_since_open = "greatest(shift_start_hour - open_hour, 0)"
    column_exprs = {
        "open_hour": "open_hour",
        "close_hour": "close_hour",
        "hours_since_open": hours_since_open,
        "shift_duration": "pmod(shift_end_hour - shift_start_hour, 24)",
        "max_possible_hours": "close_hour - open_hour",
        "time_of_day": bucketize(hours_since_open, DAYPART_BUCKETS, "'Closing'"),
    }
    return df.selectExpr(
        "* EXCEPT (open_hour, close_hour)",
        *(
            f"if(shift_row IS NULL, NULL, {expr}) AS {name}"
            for name, expr in column_exprs.items()
        ),
    )
