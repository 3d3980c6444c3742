"""Queries that expose each step of preparing the training data for the gradient-boosted trees."""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.models import encoding, inputs
from salesfloor.models.folds import number_train_rows_by_time, with_validation_fold
from salesfloor.operators.associate_days import associate_day_base
from salesfloor.operators.features import build_feature_table, with_tenure_and_calendar
from salesfloor.operators.gates import (
    IS_TRAIN,
    TRAINING_FILTERS,
    apply_training_filters,
    with_data_split,
)
from salesfloor.settings import ASSOCIATE_DAY_KEYS, ROW_ID_COLUMNS, TARGET_COLUMN
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import materialize

_CATEGORICAL_INPUTS = [
    model_input
    for model_input in inputs.MODEL_INPUTS
    if model_input.encoding == "target"
]
_CATEGORICAL_INPUT_NAMES = [model_input.name for model_input in _CATEGORICAL_INPUTS]
_TARGET_AS_DOUBLE = f"double({TARGET_COLUMN}) AS {TARGET_COLUMN}"


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the associate-days that pass the training filters, with typed inputs and a train/test split."""
    return inputs.prepare_model_rows(
        build_feature_table(open_folder(spark, folder), carry=inputs.INPUT_NAMES)
    )


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training row's chronological position and validation fold."""
    train_df = number_train_rows_by_time(
        materialize(_get_filtered_days(spark, folder, *ASSOCIATE_DAY_KEYS))
    )
    return with_validation_fold(train_df).select(
        *ROW_ID_COLUMNS, "business_date", "row_position", "validation_fold"
    )


def target_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target encoding learned for each category of the five categorical inputs."""
    train_df = _get_filtered_days(
        spark, folder, _TARGET_AS_DOUBLE, *_CATEGORICAL_INPUT_NAMES
    ).filter(IS_TRAIN)
    return encoding.fit_plain_encoder(
        materialize(train_df), _CATEGORICAL_INPUTS
    ).category_levels()


def cross_fitted_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training row's out-of-fold target encodings, fitted only on the other blocks of rows."""
    days_df = _get_filtered_days(
        spark, folder, "business_date", _TARGET_AS_DOUBLE, *_CATEGORICAL_INPUT_NAMES
    )
    train_df = number_train_rows_by_time(materialize(days_df))
    encoder = encoding.fit_encoder(train_df, _CATEGORICAL_INPUTS)
    encoded_columns = encoder.named_columns()
    return encoder.encode_training_rows(train_df).selectExpr(
        *ROW_ID_COLUMNS, "block_nbr", *encoded_columns
    )


def model_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded train and test rows as passed to the model, with 25 numeric features each."""
    model_df = materialize(model_rows(spark, folder))
    train_df = number_train_rows_by_time(model_df)
    encoder = encoding.fit_encoder(train_df)
    columns = (*ROW_ID_COLUMNS, "data_split", TARGET_COLUMN, *encoder.named_columns())
    test_df = encoder.encode(model_df.filter(f"NOT {IS_TRAIN}")).selectExpr(*columns)
    return encoder.encode_training_rows(train_df).selectExpr(*columns).union(test_df)


def count_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of training rows for each row's associate and store."""
    count_column_by_key = {
        "sales_associate": "associate_count",
        "store_number": "store_count",
    }
    days_df = materialize(_get_filtered_days(spark, folder, *count_column_by_key))
    return encoding.with_training_counts(
        days_df, days_df.filter(IS_TRAIN), count_column_by_key
    ).drop(*count_column_by_key)


def associate_encoding_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find associates whose target encoding is an outlier, so that their goals can be reviewed."""
    base_df = associate_day_base(open_folder(spark, folder))
    days_df = materialize(
        base_df.selectExpr(
            "business_date", "sales_associate", _TARGET_AS_DOUBLE, *TRAINING_FILTERS
        )
    )
    train_df = with_data_split(apply_training_filters(days_df)).filter(IS_TRAIN)
    associate_inputs = [
        model_input
        for model_input in _CATEGORICAL_INPUTS
        if model_input.name == "sales_associate"
    ]
    return encoding.find_outlier_associate_levels(
        days_df, encoding.fit_plain_encoder(train_df, associate_inputs)
    )


def _get_filtered_days(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Select model row columns that do not depend on trailing features, to avoid computing those features."""
    days_df = with_tenure_and_calendar(
        apply_training_filters(associate_day_base(open_folder(spark, folder)))
    )
    return with_data_split(days_df).selectExpr(*ROW_ID_COLUMNS, "data_split", *columns)
