"""Store reference data: attributes, opening hours and daily goals."""

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import all_not_null
from salesfloor.operators.grouping import aggregate, deduplicate_keep_first
from salesfloor.settings import STORE, STORE_DAY_KEYS

STORE_ATTRIBUTES = ("chnl_desc", "region_desc", "district_desc")

# The source uses midnight as a sentinel for unknown store hours; these defaults replace it.
DEFAULT_OPEN_HOUR = 10
DEFAULT_CLOSE_HOUR = 20


def build_store_master(roster: DataFrame) -> DataFrame:
    """Return each store's channel, region and district from its first roster row."""
    stores = roster.filter(all_not_null(STORE)).selectExpr(
        "roster_row", *STORE, *STORE_ATTRIBUTES
    )
    return deduplicate_keep_first(stores, STORE, "roster_row").drop("roster_row")


def deduplicate_store_hours(store_hours: DataFrame) -> DataFrame:
    """Return the first opening and closing hour of each store-day, with its source row count."""
    return aggregate(
        store_hours.filter(all_not_null(STORE)),
        STORE_DAY_KEYS,
        day_open_hour="min_by(hour(open_time), hours_row)",
        day_close_hour="min_by(hour(close_time), hours_row)",
        n_rows="count(1)",
    )


def usual_hours(store_hours: DataFrame) -> DataFrame:
    """Return each store's most frequent opening and closing hour; ties go to the earlier hour."""
    modal_hours = aggregate(
        deduplicate_store_hours(store_hours),
        STORE,
        open_hour="mode(day_open_hour, true)",
        close_hour="mode(day_close_hour, true)",
    )
    return modal_hours.selectExpr(
        "store_number",
        f"if(open_hour = 0, {DEFAULT_OPEN_HOUR}, open_hour) AS open_hour",
        f"if(close_hour = 0, {DEFAULT_CLOSE_HOUR}, close_hour) AS close_hour",
    )


def deduplicate_store_goals(store_goals: DataFrame) -> DataFrame:
    """Keep the first goal row for each store-day, dropping rows with null keys."""
    valid_goals = store_goals.filter(all_not_null(STORE_DAY_KEYS))
    return deduplicate_keep_first(valid_goals, STORE_DAY_KEYS, "store_goal_row").drop(
        "store_goal_row"
    )
