"""The single source of truth for model input names, types and encodings."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from salesfloor.operators.gates import (
    ALL_ROWS,
    TRAINING_FILTERS,
    Selection,
    apply_training_filters,
    with_data_split,
)
from salesfloor.operators.trailing import TRAILING_WEEKS
from salesfloor.settings import PERIODS, ROW_ID_COLUMNS, TARGET_COLUMN, Periods
from salesfloor.sources.schemas import require_columns


@dataclass(frozen=True)
class ModelInput:
    """A column of the feature table, with its type in the model and its encoding.

    A 'target' input is replaced by its category's smoothed mean target. A 'one_hot' input becomes
    one indicator ``<prefix>_<level>`` for each of its ``levels``.
    """

    name: str
    sql_type: str = "double"
    encoding: Literal["numeric", "target", "one_hot"] = "numeric"
    prefix: str = ""
    levels: tuple[str, ...] = ()

    @property
    def typed(self) -> str:
        """The SQL expression that casts the column to its type in the model."""
        return f"CAST({self.name} AS {self.sql_type})"


MODEL_INPUTS = (
    ModelInput("sales_associate", "string", "target"),
    ModelInput("store_number", "string", "target"),
    ModelInput("chnl_desc", "string", "target"),
    ModelInput("region_desc", "string", "target"),
    ModelInput("tenure_bucket", "string", "target"),
    ModelInput("day_of_week", "string", "one_hot", "dow", tuple("0123456")),
    ModelInput("tenure_months_capped"),
    ModelInput("long_tenure_x_log_tenure"),
    ModelInput("log_tenure_capped"),
    ModelInput("hours_since_open"),
    ModelInput("store_manager_goal"),
    ModelInput("is_holiday_season", "boolean"),
    ModelInput("is_weekend", "boolean"),
    ModelInput("is_long_tenure", "boolean"),
    *(ModelInput(f"spgh_{weeks}w_smooth") for weeks in TRAILING_WEEKS),
)
INPUT_NAMES = tuple(model_input.name for model_input in MODEL_INPUTS)

# Number of training rows saved with a model as an input example.
EXAMPLE_ROWS = 10


def prepare_model_rows(features: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Apply the training filters, assign the data split by date, and cast the target and inputs."""
    required_columns = [
        *ROW_ID_COLUMNS,
        "business_date",
        TARGET_COLUMN,
        *TRAINING_FILTERS,
        *INPUT_NAMES,
    ]
    require_columns(features, required_columns, "model")
    return with_data_split(apply_training_filters(features), periods).selectExpr(
        *ROW_ID_COLUMNS,
        "business_date",
        "data_split",
        f"double({TARGET_COLUMN}) AS {TARGET_COLUMN}",
        *(f"{model_input.typed} AS {model_input.name}" for model_input in MODEL_INPUTS),
    )


def select_inference_rows(
    features: DataFrame, row_filter: Selection = ALL_ROWS
) -> DataFrame:
    """Apply ``row_filter`` and the training filters whose columns are present, leaving all columns unchanged."""
    require_columns(features, ["business_date", *INPUT_NAMES], "model input")
    return row_filter.apply(apply_training_filters(features))
