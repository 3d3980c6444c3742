"""Date and time expressions for the retail calendar."""

from salesfloor.functions.arithmetic import flag

# The retail weekend: Sunday, Friday and Saturday.
WEEKEND_DAYS = (0, 5, 6)
# November and December.
HOLIDAY_MONTHS = (11, 12)


def day_of_week(date_expr: str) -> str:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({date_expr}) - 1)"


def calendar_fields(date_expr: str) -> list[str]:
    """Return aliased expressions for the month, day of week and ISO week of a date."""
    return [
        f"month({date_expr}) AS month_nbr",
        f"{day_of_week(date_expr)} AS day_of_week",
        f"weekofyear({date_expr}) AS week_of_year",
    ]


def weekend_flag(date_expr: str) -> str:
    """Return 1 if the date falls on the retail weekend, else 0."""
    return flag(f"{day_of_week(date_expr)} IN {WEEKEND_DAYS}")


def holiday_flag(date_expr: str) -> str:
    """Return 1 if the date falls in the holiday season, else 0."""
    return flag(f"month({date_expr}) IN {HOLIDAY_MONTHS}")


def count_month_boundaries(start: str, end: str) -> str:
    """Count the month boundaries between ``start`` and ``end``; January 31 to February 1 counts as one."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def truncate_to_hour(timestamp_ntz: str) -> str:
    """Truncate a wall-clock timestamp to the hour, independent of the session time zone and DST.

    A tumbling window uses plain integer arithmetic, but would drop rows with a null timestamp.
    """
    hour_start = (
        f"window(coalesce({timestamp_ntz}, TIMESTAMP_NTZ '1970-01-01'), '1 hour').start"
    )
    return f"if({timestamp_ntz} IS NULL, NULL, {hour_start})"
