"""Cumulative sales curves over a store's opening hours, and the goals and shares derived from them.

A curve is one row per store whose ``cumulative`` array holds the share of daily sales after 0, 1,
... ``usual_hours`` hours. Rescaling it to another day length therefore needs only row-level arithmetic.
"""

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import weighted_blend
from salesfloor.functions.literals import array_of
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.stores import deduplicate_store_goals, deduplicate_store_hours
from salesfloor.settings import ASSOCIATE_DAY_KEYS, STORE, STORE_DAY_KEYS

_MAX_OPEN_HOURS = 23
# Treat a sum of shares as zero within this fraction of their absolute sum, to allow for floating-point error.
_ZERO_SUM_TOLERANCE = 1e-13


def build_store_curves(shares_df: DataFrame) -> DataFrame:
    """Build one curve per store that is open at least an hour and whose hourly shares have a non-zero sum."""
    valid_df = shares_df.filter("usual_hours >= 1 AND open_slot IS NOT NULL")
    slot_totals_expr = array_of(
        f"coalesce(sum(pct_daily_sales) FILTER (WHERE open_slot = {slot}), 0)"
        for slot in range(1, _MAX_OPEN_HOURS + 1)
    )
    totals_df = aggregate(
        valid_df,
        ["store_number", "open_hour", "usual_hours"],
        by_slot=slot_totals_expr,
        total="sum(pct_daily_sales)",
        size="sum(abs(pct_daily_sales))",
    )
    cumulative_share_expr = (
        "aggregate(slice(by_slot, 1, slot), 0D, (sold, part) -> sold + part) / total"
    )
    return totals_df.filter(f"abs(total) > {_ZERO_SUM_TOLERANCE} * size").selectExpr(
        "store_number",
        "open_hour",
        "usual_hours",
        f"transform(sequence(0, usual_hours), slot -> if(slot = usual_hours, 1, {cumulative_share_expr}))"
        " AS cumulative",
    )


def build_typical_day_slots(curves_df: DataFrame) -> DataFrame:
    """Return one row per store and usual opening hour, with its hourly and cumulative sales shares."""
    slots_df = _explode_hour_slots(
        curves_df.selectExpr("*", "usual_hours AS day_hours")
    )
    return slots_df.selectExpr(
        *STORE, "open_slot", "usual_hours", "slot_share", "cumulative_share"
    )


def build_redistributed_slots(
    curves_df: DataFrame, store_hours_df: DataFrame
) -> DataFrame:
    """Return each store's hourly shares for its usual day length and every other observed day length."""
    day_lengths_df = aggregate(
        _get_valid_store_days(store_hours_df), STORE, lengths="collect_set(known_hours)"
    )
    all_lengths_expr = "array_union(coalesce(lengths, array()), array(usual_hours))"
    joined_df = curves_df.join(day_lengths_df, "store_number", "left")
    slots_df = _explode_hour_slots(
        joined_df.selectExpr("*", f"explode({all_lengths_expr}) AS day_hours")
    )
    return slots_df.selectExpr(
        *STORE, "day_hours", "open_slot", "slot_share", "cumulative_share"
    )


def hourly_goals(
    curves_df: DataFrame, store_goals_df: DataFrame, store_hours_df: DataFrame
) -> DataFrame:
    """Allocate each store-day's goal across its actual opening hours, falling back to the usual hours."""
    store_days_df = (
        deduplicate_store_goals(store_goals_df)
        .join(_get_valid_store_days(store_hours_df), list(STORE_DAY_KEYS), "left")
        .join(curves_df, "store_number")
        .selectExpr("*", "coalesce(known_hours, usual_hours) AS day_hours")
    )
    return _explode_hour_slots(store_days_df).selectExpr(
        "store_number",
        "business_date",
        "open_slot",
        "day_hours",
        "coalesce(day_open_hour, open_hour) + open_slot - 1 AS hour_of_day",
        "slot_share",
        "store_manager_goal * slot_share AS hourly_goal",
    )


def compute_shift_coverage(
    curves_df: DataFrame, timed_shifts_df: DataFrame
) -> DataFrame:
    """Compute the share of a store's typical daily sales made before, by the end of and during each shift."""

    def cumulative_share_expr(hour_expr: str) -> str:
        return f"cumulative[greatest(0, least({hour_expr} - open_hour, usual_hours))]"

    start = cumulative_share_expr("shift_start_hour")
    end = cumulative_share_expr("shift_start_hour + shift_duration")
    shifts_df = timed_shifts_df.filter("shift_duration IS NOT NULL").drop("open_hour")
    return join_lookup(shifts_df, curves_df, STORE, "inner").selectExpr(
        "shift_row",
        *ASSOCIATE_DAY_KEYS,
        f"{start} AS share_before",
        f"{end} AS share_through",
        f"{end} - {start} AS coverage_share",
    )


def _get_valid_store_days(store_hours_df: DataFrame) -> DataFrame:
    store_days_df = deduplicate_store_hours(
        store_hours_df.filter("business_date IS NOT NULL")
    )
    return store_days_df.selectExpr(
        *STORE_DAY_KEYS,
        "day_open_hour",
        "day_close_hour - day_open_hour AS known_hours",
    ).filter("known_hours >= 1")


def _explode_hour_slots(df: DataFrame) -> DataFrame:
    """Explode rows with a curve and ``day_hours`` into one row per opening hour."""
    end = _interpolated_curve_expr("open_slot")
    start = _interpolated_curve_expr("(open_slot - 1)")
    return df.selectExpr(
        "*", "explode(sequence(1, day_hours)) AS open_slot"
    ).selectExpr("*", f"{end} - {start} AS slot_share", f"{end} AS cumulative_share")


def _interpolated_curve_expr(elapsed_hours: str) -> str:
    """Build SQL that linearly interpolates the usual curve at ``elapsed_hours / day_hours`` of the day."""
    index = f"{elapsed_hours} * usual_hours DIV day_hours"
    fraction = f"{elapsed_hours} * usual_hours % day_hours / day_hours"
    return weighted_blend(
        fraction, f"cumulative[least({index} + 1, usual_hours)]", f"cumulative[{index}]"
    )
