"""Expanding-window time series cross-validation, in which validation rows always follow the training rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import bucketize
from salesfloor.operators.gates import IS_TRAIN
from salesfloor.operators.ordering import NumberedRows, assign_row_numbers
from salesfloor.settings import ASSOCIATE_DAY_KEYS, ROW_ID_COLUMNS

N_FOLDS = 3


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold: its training rows and the validation block that follows them."""

    number: int
    train: NumberedRows
    validation: DataFrame
    validation_rows: int


def number_train_rows_by_time(rows: DataFrame) -> NumberedRows:
    """Assign row numbers to the train split, ordered by date, store, associate and row id."""
    return assign_row_numbers(
        rows.filter(IS_TRAIN), [*ASSOCIATE_DAY_KEYS, *ROW_ID_COLUMNS]
    )


def build_time_series_folds(train: NumberedRows, n_folds: int = N_FOLDS) -> list[Fold]:
    """Split the last rows into ``n_folds`` equal validation blocks; each fold trains on all preceding rows."""
    validation_size = train.count // (n_folds + 1)
    folds = []
    for number in range(1, n_folds + 1):
        train_size = train.count - (n_folds - number + 1) * validation_size
        validation = train.rows.filter(
            f"row_position BETWEEN {train_size + 1} AND {train_size + validation_size}"
        )
        folds.append(Fold(number, train.first(train_size), validation, validation_size))
    return folds


def with_validation_fold(train: NumberedRows, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``validation_fold``: the number of the fold that validates on the row, or 0 for training-only rows."""
    edges = [
        (fold.train.count, str(fold.number - 1))
        for fold in build_time_series_folds(train, n_folds)
    ]
    return train.rows.selectExpr(
        "*", f"{bucketize('row_position', edges, str(n_folds))} AS validation_fold"
    )
