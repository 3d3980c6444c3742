"""Steps that queries of several areas begin with."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from salesfloor.models import NothingToLearn
from salesfloor.models.inputs import INPUT_NAMES, prepare_model_rows
from salesfloor.models.productivity import ProductivityModel, fit_model
from salesfloor.models.registry import PRODUCTION, ModelRegistry
from salesfloor.operators.errors import BASELINE_WEEKS, with_baseline_prediction
from salesfloor.operators.features import build_feature_table
from salesfloor.operators.gates import TRAINING_FILTERS
from salesfloor.operators.trailing import HISTORY_COLUMNS
from salesfloor.session import create_local_df
from salesfloor.settings import ROW_ID_COLUMNS
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)

Query = Callable[..., DataFrame]

ROW_ID_SCHEMA = "goal_row bigint, report_row bigint"
ASSOCIATE_DAY_SCHEMA = "business_date date, store_number string, sales_associate string"


def empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Let a query answer with no rows, and a warning, where the data allow no model."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, folder: str, **options: object) -> DataFrame:
            try:
                return query(spark, folder, **options)
            except NothingToLearn as reason:
                log.warning("%s has no rows: %s", query.__name__, reason)
                return create_local_df(spark, [], schema)

        return run

    return decorate


def build_baseline_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Associate-days with the history-only forecast and what gates and allocations read."""
    carry = (*TRAINING_FILTERS, "goals_scheduled_hours")
    features = build_feature_table(
        open_folder(spark, folder), carry=carry, weeks=[BASELINE_WEEKS]
    )
    return with_baseline_prediction(features)


def build_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """All feature rows, with the columns that training and scoring read."""
    columns = dict.fromkeys([*ROW_ID_COLUMNS, *HISTORY_COLUMNS, *INPUT_NAMES])
    return build_feature_table(open_folder(spark, folder), carry=columns).selectExpr(
        *columns
    )


def materialize_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """The :func:`scoring_features`, materialized."""
    return materialize(build_scoring_features(spark, folder))


def create_temp_registry(spark: SparkSession) -> ModelRegistry:
    """An empty model registry."""
    return ModelRegistry(spark, create_scratch_folder(spark, "models"))


def train_and_promote_model(features: DataFrame) -> ProductivityModel:
    """Train the standard model, promote it to production and load it from there."""
    registry = create_temp_registry(features.sparkSession)
    registry.register(fit_model(prepare_model_rows(features)), PRODUCTION)
    return registry.load(PRODUCTION)
