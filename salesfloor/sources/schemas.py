"""Source table schemas and the standard names of their key columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(18,2)"
HOURS_TYPE = "decimal(6,2)"

# Each source system uses its own column names for the store, the associate and the business date.
STANDARD_COLUMN_NAMES = {
    "store_nbr": "store_number",
    "store_num": "store_number",
    "mst_location_code": "store_number",
    "employee_num": "sales_associate",
    "emp_id": "sales_associate",
    "txn_date": "business_date",
    "cal_date": "business_date",
}


@dataclass(frozen=True)
class SourceTable:
    """A source table definition: its name and a mapping of column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def standardise(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, renaming key columns to their standard names."""
        return df.selectExpr(
            *(f"{name} AS {standardize_column_name(name)}" for name in self.columns)
        )


def standardize_column_name(column: str) -> str:
    """Return the standard name of a source column, or its original name if it has no mapping."""
    return STANDARD_COLUMN_NAMES.get(column, column)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], purpose: str
) -> None:
    """Raise ``ValueError`` if ``df`` is missing required columns, listing them in sorted order."""
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise ValueError(f"Missing {purpose} columns: {', '.join(missing)}")


POS_LINES = SourceTable(
    "pos_lines",
    {
        "txn_id": "bigint",
        "line_nbr": "int",
        "txn_datetime": "timestamp_ntz",
        "txn_date": "date",
        "store_nbr": "string",
        "sales_associate": "string",
        "sale_credit_code": "string",
        "usd_item_net_amt": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
)
ASSOCIATE_GOALS = SourceTable(
    "associate_goals",
    {
        "goal_row": "bigint",
        "store_num": "string",
        "employee_num": "string",
        "business_date": "date",
        "finance_team_goal": MONEY_TYPE,
        "store_manager_goal": MONEY_TYPE,
        "planned_hours": HOURS_TYPE,
        "goals_scheduled_hours": HOURS_TYPE,
        "goal": MONEY_TYPE,
    },
)
REPORTED_SALES = SourceTable(
    "reported_sales",
    {
        "report_row": "bigint",
        "store_number": "string",
        "employee_num": "string",
        "business_date": "date",
        "net_sales_amount": MONEY_TYPE,
    },
)
SHIFT_SCHEDULE = SourceTable(
    "shift_schedule",
    {
        "shift_row": "bigint",
        "store_num": "string",
        "employee_num": "string",
        "business_date": "date",
        "shift_start": "string",
        "shift_end": "string",
        "shift_type": "string",
        "modified_date": "string",
    },
)
STORE_HOURS = SourceTable(
    "store_hours",
    {
        "hours_row": "bigint",
        "store_num": "string",
        "business_date": "date",
        "open_time": "timestamp_ntz",
        "close_time": "timestamp_ntz",
    },
)
STORE_GOALS = SourceTable(
    "store_goals",
    {
        "store_goal_row": "bigint",
        "store_num": "string",
        "business_date": "date",
        "finance_team_goal": MONEY_TYPE,
        "store_manager_goal": MONEY_TYPE,
    },
)
STAFF_ROSTER = SourceTable(
    "staff_roster",
    {
        "roster_row": "bigint",
        "mst_location_code": "string",
        "emp_id": "string",
        "cal_date": "date",
        "chnl_desc": "string",
        "region_desc": "string",
        "district_desc": "string",
    },
)
DROP_FILES = SourceTable(
    "drop_files",
    {
        "file_id": "bigint",
        "folder_name": "string",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "file_text": "string",
    },
)

SOURCE_TABLES = (
    POS_LINES,
    ASSOCIATE_GOALS,
    REPORTED_SALES,
    SHIFT_SCHEDULE,
    STORE_HOURS,
    STORE_GOALS,
    STAFF_ROSTER,
    DROP_FILES,
)
