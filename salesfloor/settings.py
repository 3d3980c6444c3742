"""Business dates, keys and defaults shared by all jobs."""

from dataclasses import dataclass
from datetime import date

STORE = ("store_number",)
ASSOCIATE_KEYS = ("sales_associate",)
STORE_DAY_KEYS = ("business_date", "store_number")
ASSOCIATE_DAY_KEYS = ("business_date", "store_number", "sales_associate")

# Business keys are not unique in the exports, so a feature row is identified by its source row IDs.
ROW_ID_COLUMNS = ("goal_row", "report_row")

TARGET_COLUMN = "sales_per_goal_hour"
PREDICTION_COLUMN = "predicted"
SEED = 42


@dataclass(frozen=True)
class Periods:
    """Start dates of the analysis, tenure, goal and holdout periods.

    Attributes:
        analysis_start: Sales before this date are excluded from the analysis.
        tenure_start: Tenure is fully known only for associates whose first sale is on or after this date.
        goal_start: Goals and schedules are reliable from this date onward.
        holdout_start: Models are trained on data before this date and tested on the rest.
    """

    analysis_start: date = date(2023, 1, 1)
    tenure_start: date = date(2020, 1, 1)
    goal_start: date = date(2025, 11, 1)
    holdout_start: date = date(2026, 1, 1)


PERIODS = Periods()
