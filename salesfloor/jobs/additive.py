"""Jobs that fit, compare, save and diagnose additive models on an exploration dataset."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from salesfloor.models.additive import CANDIDATE_FORMS, AdditiveModel, ModelForm
from salesfloor.models.additive_checks import (
    compute_fit_statistics,
    compute_residual_diagnostics,
    residual_histogram,
)
from salesfloor.models.additive_fit import fit_additive_model, materialize_usable_rows
from salesfloor.models.tweedie import POWER
from salesfloor.operators.features import select_regression_rows
from salesfloor.session import run_concurrently, create_local_df
from salesfloor.settings import ROW_ID_COLUMNS
from salesfloor.sources.stored import StoredTable

log = logging.getLogger(__name__)

STATISTICS_SCHEMA = (
    "n_rows bigint, tweedie_power double, effective_df double, deviance double, "
    "null_deviance double, adjusted_r_squared double, aic double"
)
SELECTION_SCHEMA = f"candidate string, {STATISTICS_SCHEMA}, is_best boolean"


def prepare_additive_rows(exploration_df: DataFrame) -> DataFrame:
    """Select and materialize the input rows for the additive model jobs."""
    return materialize_usable_rows(
        select_regression_rows(exploration_df), *ROW_ID_COLUMNS
    )


def train_additive_model(
    df: DataFrame, path: str, power: float | None = POWER
) -> AdditiveModel:
    """Fit a model, save it with its fit statistics and reload it. If ``power`` is None, it is estimated."""
    model = fit_additive_model(df, power)
    metadata = _build_model_metadata(model, df)
    model.save(path, **metadata)
    log.info("Saved the additive model to %s: %s", path, metadata["statistics"])
    return AdditiveModel.load(df.sparkSession, path)


def select_additive_model(
    df: DataFrame,
    path: str,
    power: float = POWER,
    forms: Mapping[str, ModelForm] = CANDIDATE_FORMS,
) -> DataFrame:
    """Fit each form from scratch and save the lowest-AIC model with all candidates' terms and statistics."""
    fit_tasks = (
        partial(fit_additive_model, df, power, form) for form in forms.values()
    )
    models = dict(
        zip(forms, run_concurrently(df.sparkSession, *fit_tasks), strict=True)
    )
    candidates = {
        name: _build_model_metadata(model, df) for name, model in models.items()
    }
    statistics = {name: metadata["statistics"] for name, metadata in candidates.items()}
    best_name = min(
        forms,
        key=lambda name: (
            statistics[name]["aic"] is None,
            statistics[name]["aic"] or 0,
            name,
        ),
    )
    models[best_name].save(
        path, **candidates[best_name], chosen=best_name, candidates=candidates
    )
    summary_rows = [
        (name, *metrics.values(), name == best_name)
        for name, metrics in statistics.items()
    ]
    return create_local_df(df.sparkSession, summary_rows, SELECTION_SCHEMA)


def check_additive_model(df: DataFrame, path: str, histogram_path: str) -> DataFrame:
    """Return a saved model's residual diagnostics and write the histogram of its deviance residuals."""
    model = AdditiveModel.load(df.sparkSession, path)
    diagnostics_df = compute_residual_diagnostics(model, model.predict(df))
    StoredTable(df.sparkSession, histogram_path).replace(
        residual_histogram(diagnostics_df)
    )
    return diagnostics_df


def _build_model_metadata(model: AdditiveModel, df: DataFrame) -> dict:
    statistics = compute_fit_statistics(model, model.predict(df)).first().asDict()
    return {"terms": list(model.degrees_of_freedom), "statistics": statistics}
