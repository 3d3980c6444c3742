"""Queries for the additive Tweedie model and simpler related models."""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.literals import double_literal
from salesfloor.jobs import additive as jobs
from salesfloor.models import NothingToLearn, additive_checks, additive_curves
from salesfloor.models.additive import EFFECT_COLUMNS, AdditiveModel
from salesfloor.models.additive_fit import fit_additive_model, materialize_usable_rows
from salesfloor.models.crossed_effects import fit_store_and_associate_effects
from salesfloor.models.tweedie_density import with_log_likelihood
from salesfloor.models.tweedie_regression import fit_linear_terms
from salesfloor.plans.exploration.queries import exploration_dataset, regression_rows
from salesfloor.plans.shared import ROW_ID_SCHEMA, empty_on_insufficient_data
from salesfloor.session import run_concurrently
from salesfloor.settings import ROW_ID_COLUMNS, TARGET_COLUMN
from salesfloor.workspace import create_scratch_folder

_FIT_COLUMNS = (TARGET_COLUMN, "fitted", "intercept", *EFFECT_COLUMNS)
_FITTED_SCHEMA = (
    f"{ROW_ID_SCHEMA}, {TARGET_COLUMN} double, fitted double, tweedie_power double"
)
_INTERVAL_SCHEMA = "fitted double, lower_95 double, upper_95 double"


@empty_on_insufficient_data(
    f"{ROW_ID_SCHEMA}, {', '.join(f'{c} double' for c in _FIT_COLUMNS)}"
)
def additive_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, and return each row's fitted productivity decomposed into effects."""
    df = _load_additive_rows(spark, folder)
    return (
        jobs.train_additive_model(df, _create_model_path(spark))
        .predict(df)
        .selectExpr(*ROW_ID_COLUMNS, *_FIT_COLUMNS)
    )


@empty_on_insufficient_data(jobs.SELECTION_SCHEMA)
def additive_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare tenure specifications (smooth, per-weekday or per-associate slopes) and save the best model."""
    return jobs.select_additive_model(
        _load_additive_rows(spark, folder), _create_model_path(spark)
    )


@empty_on_insufficient_data(
    f"{_FITTED_SCHEMA}, dispersion double, log_likelihood double"
)
def additive_power_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the Tweedie power and dispersion, and return each row's log-likelihood under them."""
    df = _load_additive_rows(spark, folder)
    model = jobs.train_additive_model(df, _create_model_path(spark), power=None)
    estimate_exprs = (
        f"{double_literal(model.power)} AS tweedie_power",
        f"{double_literal(model.dispersion)} AS dispersion",
    )
    fitted_df = model.predict(df).selectExpr(
        *ROW_ID_COLUMNS, TARGET_COLUMN, "fitted", *estimate_exprs
    )
    return with_log_likelihood(fitted_df, model.power, model.dispersion)


@empty_on_insufficient_data(
    f"{_FITTED_SCHEMA}, linear_predictor double, residual double, deviance_residual double, "
    "rank_nbr bigint, normal_quantile double, rmse double, mape double"
)
def additive_residual_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return residual and normal Q-Q plot data for the saved model, and write the residual histogram."""
    df = _load_additive_rows(spark, folder)
    model_path = _create_model_path(spark)
    jobs.train_additive_model(df, model_path)
    return jobs.check_additive_model(
        df, model_path, create_scratch_folder(spark, "residual-histogram")
    )


@empty_on_insufficient_data(
    "grid_nbr int, ln_tenure double, partial_effect double, std_error double, lower_95 double, upper_95 double"
)
def tenure_partial_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's partial effect of tenure on log productivity, with a confidence band."""
    df = _load_additive_rows(spark, folder)
    return additive_curves.partial_effect(
        jobs.train_additive_model(df, _create_model_path(spark)), df
    )


def additive_goal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the model's goals and the managers' goals against actual sales."""
    passthrough_columns = ("business_date", "gross_sales", "goal", "goal_hours")
    df = materialize_usable_rows(regression_rows(spark, folder), *passthrough_columns)
    try:
        fitted_df = fit_additive_model(df).predict(df)
    except NothingToLearn:
        fitted_df = df.limit(0).selectExpr("*", "double(NULL) AS fitted")
    return additive_checks.backtest_goals(fitted_df)


@empty_on_insufficient_data(jobs.STATISTICS_SCHEMA)
def additive_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return goodness-of-fit statistics for the additive productivity model."""
    return additive_checks.compute_fit_statistics(*_fit_and_predict(spark, folder))


@empty_on_insufficient_data(
    "band_nbr int, n_rows bigint, mean_fitted double, mean_actual double, "
    "scaled_variance double, zero_share double, expected_zero_share double"
)
def additive_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the observed and expected mean, variance and share of zeros by fitted-value bin."""
    return additive_checks.compute_calibration(*_fit_and_predict(spark, folder))


@empty_on_insufficient_data(
    "term string, n_coefficients bigint, effective_df double, chi_square double, p_value double"
)
def additive_term_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run Wald significance tests on the terms of the additive model."""
    return additive_checks.compute_wald_tests(
        fit_additive_model(materialize_usable_rows(regression_rows(spark, folder)))
    )


@empty_on_insufficient_data(
    "term string, other_term string, observed double, worst double"
)
def additive_concurvity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise concurvity to identify terms whose effects are hard to separate."""
    return additive_checks.compute_concurvity(*_fit_and_predict(spark, folder))


@empty_on_insufficient_data(
    f"grid_nbr int, ln_tenure double, tenure_effect double, {_INTERVAL_SCHEMA}"
)
def tenure_effect_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tenure effect curve for a typical associate, with a confidence band."""
    return additive_curves.compute_effect_curve(
        *_fit_model_and_typical_day(spark, folder), "tenure"
    )


@empty_on_insufficient_data(
    f"grid_nbr int, hours_since_open double, start_effect double, {_INTERVAL_SCHEMA}"
)
def start_effect_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shift start time effect curve for a typical associate, with a confidence band."""
    return additive_curves.compute_effect_curve(
        *_fit_model_and_typical_day(spark, folder), "start"
    )


@empty_on_insufficient_data(
    "draw_nbr int, grid_nbr int, ln_tenure double, tenure_effect double, fitted double"
)
def tenure_curve_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ten tenure effect curves from the model's posterior."""
    return additive_curves.sample_posterior_curves(
        *_fit_model_and_typical_day(spark, folder)
    )


def tweedie_regression_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return coefficients and standard errors of the model with linear terms and no store or associate effects."""
    return fit_linear_terms(regression_rows(spark, folder))


def store_associate_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate crossed store and associate effects, in dollars per hour."""
    return fit_store_and_associate_effects(regression_rows(spark, folder))


def _load_additive_rows(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.prepare_additive_rows(exploration_dataset(spark, folder))


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'additive')}/model"


def _fit_and_predict(
    spark: SparkSession, folder: str
) -> tuple[AdditiveModel, DataFrame]:
    df = materialize_usable_rows(regression_rows(spark, folder))
    model = fit_additive_model(df)
    return model, model.predict(df)


def _fit_model_and_typical_day(spark: SparkSession, folder: str) -> list:
    df = materialize_usable_rows(regression_rows(spark, folder))
    return run_concurrently(
        spark,
        lambda: fit_additive_model(df),
        lambda: additive_curves.compute_reference_values(df),
    )
