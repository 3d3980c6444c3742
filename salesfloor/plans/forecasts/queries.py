"""Queries that train, evaluate and explain forecasts of sales per goal hour."""

from dataclasses import replace
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from salesfloor.jobs.scoring import explain_rows
from salesfloor.models import shapley
from salesfloor.models.encoding import get_encoded_names
from salesfloor.models.folds import number_train_rows_by_time
from salesfloor.models.inputs import INPUT_NAMES, prepare_model_rows
from salesfloor.models.registry import PRODUCTION, STAGING
from salesfloor.models.tweedie import POWER
from salesfloor.operators import errors
from salesfloor.operators.features import build_feature_table
from salesfloor.operators.gates import (
    IS_TEST,
    Selection,
    apply_training_filters,
    with_data_split,
)
from salesfloor.plans.shared import (
    ASSOCIATE_DAY_SCHEMA,
    ROW_ID_SCHEMA,
    build_baseline_rows,
    empty_on_insufficient_data,
    train_and_promote_model,
    create_temp_registry,
    materialize_scoring_features,
)
from salesfloor.session import run_concurrently, create_local_df
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    PREDICTION_COLUMN,
    ROW_ID_COLUMNS,
    TARGET_COLUMN,
)
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import materialize, create_scratch_folder

_HOLDOUT_SCHEMA = f"{ROW_ID_SCHEMA}, {TARGET_COLUMN} double, {PREDICTION_COLUMN} double"


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline forecast, based only on trailing history, and its error per associate-day."""
    baseline_df = build_baseline_rows(spark, folder).select(
        *ROW_ID_COLUMNS, "business_date", TARGET_COLUMN, PREDICTION_COLUMN
    )
    return errors.with_errors(baseline_df)


def prediction_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline forecast's error metrics on the train and test splits."""
    return errors.compute_error_metrics(
        with_data_split(apply_training_filters(build_baseline_rows(spark, folder))),
        ["data_split"],
    )


def residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the data for the baseline's residual and scale-location plots on the holdout set."""
    return errors.compute_residual_diagnostics(
        materialize(_get_baseline_holdout(spark, folder))
    )


def residual_normal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the data for a normal Q-Q plot of the baseline's residuals on the holdout set."""
    return errors.compute_qq_points(_get_baseline_holdout(spark, folder))


_FOLD_SCHEMA = (
    "fold_nbr int, train_rows bigint, validation_rows bigint, "
    "mean_only_rmse double, rmse double, mean_cv_rmse double"
)


@empty_on_insufficient_data(
    f"{ROW_ID_SCHEMA}, {ASSOCIATE_DAY_SCHEMA}, {PREDICTION_COLUMN} double, base_value double, "
    "rank_nbr int, feature string, contribution double"
)
def holdout_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the saved model's feature contributions by magnitude for each associate-day in the holdout period."""
    features_df = materialize_scoring_features(spark, folder)
    return explain_rows(
        features_df,
        train_and_promote_model(features_df),
        Selection(start=PERIODS.holdout_start),
    )


def _build_features(spark: SparkSession, folder: str) -> DataFrame:
    return build_feature_table(open_folder(spark, folder), carry=INPUT_NAMES)


def _materialize_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(prepare_model_rows(_build_features(spark, folder)))


def _get_baseline_holdout(spark: SparkSession, folder: str) -> DataFrame:
    baseline_df = with_data_split(
        apply_training_filters(build_baseline_rows(spark, folder))
    )
    return baseline_df.filter(IS_TEST).select(
        *ROW_ID_COLUMNS, TARGET_COLUMN, PREDICTION_COLUMN
    )
