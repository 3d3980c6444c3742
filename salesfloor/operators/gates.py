"""Filters that select associate-days for training and reporting."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from salesfloor.functions.literals import date_literal, text_literal
from salesfloor.settings import PERIODS, Periods

# SQL predicates, keyed by the column they check.
VALID_DAY_FILTERS = {
    "goal_hours": "goal_hours BETWEEN 4 AND 9",
    "store_manager_goal": "store_manager_goal > 0",
    "hours_since_open": "hours_since_open IS NOT NULL",
}
TRAINING_FILTERS = {**VALID_DAY_FILTERS, "chnl_desc": "chnl_desc IS NOT NULL"}

IS_TRAIN = "data_split = 'train'"
IS_TEST = "data_split = 'test'"


def apply_training_filters(features_df: DataFrame) -> DataFrame:
    """Apply each training filter whose column is present in the schema."""
    conditions = [
        condition
        for column, condition in TRAINING_FILTERS.items()
        if column in features_df.columns
    ]
    return features_df.filter(" AND ".join(conditions)) if conditions else features_df


def with_data_split(df: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Add ``data_split``: 'train' before the holdout start date and 'test' otherwise."""
    is_before_holdout = f"business_date < {date_literal(periods.holdout_start)}"
    return df.selectExpr("*", f"if({is_before_holdout}, 'train', 'test') AS data_split")


@dataclass(frozen=True)
class Selection:
    """Optional filters on an inclusive date range, stores and associates."""

    start: date | None = None
    end: date | None = None
    stores: tuple[str, ...] = ()
    associates: tuple[str, ...] = ()

    def conditions(self) -> list[str]:
        """Return one SQL predicate for each field that is set."""
        date_bounds = ((">=", self.start), ("<=", self.end))
        id_filters = (
            ("store_number", self.stores),
            ("sales_associate", self.associates),
        )
        return [
            *(
                f"business_date {op} {date_literal(bound)}"
                for op, bound in date_bounds
                if bound
            ),
            *(
                f"{column} IN ({', '.join(map(text_literal, ids))})"
                for column, ids in id_filters
                if ids
            ),
        ]

    def condition(self) -> str:
        """Return the combined SQL predicate, ignoring unset or empty fields."""
        return " AND ".join(self.conditions()) or "true"

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the filter."""
        return df.filter(self.condition())


ALL_ROWS = Selection()


def id_list(text: str) -> tuple[str, ...]:
    """Parse a comma-separated list of IDs, trimming whitespace and dropping blank entries."""
    return tuple(filter(None, map(str.strip, text.split(","))))
