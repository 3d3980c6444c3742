"""Tweedie generalised linear model (GLM) of productivity, fitted to convergence by Newton's method.

Each iteration is one pass over the data. Unlike MLlib's generalised linear regression, the fit drops
collinear terms and detects data for which no finite estimate exists.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import flag, linear_combination
from salesfloor.functions.literals import array_of, double_literal
from salesfloor.models import ConvergenceError
from salesfloor.models.moments import cross_products
from salesfloor.models.tweedie import POWER, Tweedie
from salesfloor.operators.grouping import aggregate
from salesfloor.session import create_local_df
from salesfloor.settings import TARGET_COLUMN
from salesfloor.workspace import materialize

# Sunday is the reference category.
WEEKDAY_TERMS = {f"dow_{day}": flag(f"day_of_week = {day}") for day in range(1, 7)}
LINEAR_TERMS = {
    "ln_tenure": "ln_tenure",
    "hours_since_open": "hours_since_open",
    "store_manager_goal": "store_manager_goal",
    "is_holiday_season": "is_holiday_season",
    **WEEKDAY_TERMS,
}

_MAX_ITERATIONS = 200
# Convergence is quadratic, so the remaining error is roughly the square of this step size.
_CONVERGENCE_TOLERANCE = 1e-6
_COLLINEARITY_TOLERANCE = 1e-11


def fit_linear_terms(
    df: DataFrame, terms: Mapping[str, str] = LINEAR_TERMS, power: float = POWER
) -> DataFrame:
    """Return the coefficient, standard error and t value of the intercept and each named SQL term.

    Rows with a negative target are skipped. Dropped terms get nulls. All terms get nulls if there
    is no finite estimate or the row count does not exceed the number of fitted terms.
    """
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in terms.items())
    train_df = materialize(
        df.filter(f"{TARGET_COLUMN} >= 0")
        .selectExpr(TARGET_COLUMN, *feature_exprs)
        .dropna()
    )
    estimates = _fit_standardized(train_df, list(terms), Tweedie(power))
    records = [
        (name, *estimates.get(name, (None, None))) for name in ("intercept", *terms)
    ]
    estimates_df = create_local_df(
        df.sparkSession, records, "term string, coefficient double, std_error double"
    )
    return estimates_df.selectExpr("*", "try_divide(coefficient, std_error) AS t_value")


def _fit_standardized(
    df: DataFrame, feature_names: Sequence[str], loss: Tweedie
) -> dict[str, tuple[float, float]]:
    """Fit on standardized features to keep the equations well conditioned."""
    summary = aggregate(
        df,
        [],
        n_rows="count(1)",
        mean_target=f"avg({TARGET_COLUMN})",
        centres=array_of(f"avg({name})" for name in feature_names),
        spreads=array_of(
            f"if(min({name}) < max({name}), stddev_pop({name}), 0)"
            for name in feature_names
        ),
    ).first()
    if not summary.mean_target:
        return {}
    feature_stats = {
        name: (mean, stddev)
        for name, mean, stddev in zip(
            feature_names, summary.centres, summary.spreads, strict=True
        )
        if stddev
    }
    design = {"intercept": "1"} | {
        name: f"({name} - {double_literal(mean)}) / {double_literal(stddev)}"
        for name, (mean, stddev) in feature_stats.items()
    }
    design = _drop_collinear_terms(df, design)
    if summary.n_rows <= len(design):
        return {}
    terms = list(design.values())
    scaled_coefs = _minimise_deviance(df, terms, loss, summary.mean_target)
    if scaled_coefs is None:
        return {}

    back_transform = np.eye(len(design))
    for index, name in enumerate(list(design)[1:], 1):
        mean, stddev = feature_stats[name]
        back_transform[[0, index], index] = -mean / stddev, 1 / stddev
    covariance = (
        back_transform
        @ _estimate_covariance(df, terms, loss, scaled_coefs, summary.n_rows)
        @ back_transform.T
    )
    estimates = zip(
        back_transform @ scaled_coefs, np.sqrt(covariance.diagonal()), strict=True
    )
    return dict(zip(design, estimates, strict=True))


def _drop_collinear_terms(df: DataFrame, design: Mapping[str, str]) -> dict[str, str]:
    """Drop each term that is a linear combination of earlier ones."""
    residual_gram = cross_products(df, list(design.values()))
    squared_norms = residual_gram.diagonal().copy()
    independent_terms = {}
    for index, (name, term) in enumerate(design.items()):
        if residual_gram[index, index] > _COLLINEARITY_TOLERANCE * squared_norms[index]:
            independent_terms[name] = term
            residual_gram -= (
                np.outer(residual_gram[index], residual_gram[index])
                / residual_gram[index, index]
            )
    return independent_terms


def _minimise_deviance(
    df: DataFrame, terms: Sequence[str], loss: Tweedie, mean_target: float
) -> np.ndarray | None:
    """Return the coefficients that minimise the deviance, or ``None`` if they diverge."""
    n_terms = len(terms)
    weight = loss.newton_weight(TARGET_COLUMN, "fitted")
    loss_exprs = [
        loss.newton_step(TARGET_COLUMN, "fitted"),
        f"{loss.deviance(TARGET_COLUMN, 'fitted')} / {weight}",
    ]
    best_coefs = np.zeros(n_terms)
    min_deviance = math.inf
    step = np.eye(n_terms)[0] * math.log(mean_target)
    for _ in range(_MAX_ITERATIONS):
        gram = cross_products(
            _with_fitted(df, terms, best_coefs + step), [*terms, *loss_exprs], weight
        )
        hessian = gram[:n_terms, :n_terms]
        gradient = gram[:n_terms, -2]
        deviance = gram[0, -1]
        if not deviance <= min_deviance + _COLLINEARITY_TOLERANCE * hessian[0, 0]:
            step /= 2
            continue
        if np.linalg.cond(hessian) > 1 / _COLLINEARITY_TOLERANCE:
            return None
        best_coefs = best_coefs + step
        min_deviance = deviance
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return best_coefs + step
    raise ConvergenceError(
        f"The coefficients had not settled after {_MAX_ITERATIONS} passes"
    )


def _estimate_covariance(
    df: DataFrame,
    terms: Sequence[str],
    loss: Tweedie,
    coefficients: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Return the inverse Fisher information scaled by the Pearson estimate of the dispersion."""
    fitted_df = _with_fitted(df, terms, coefficients)
    relative_error = f"{TARGET_COLUMN} / fitted - 1"
    gram = cross_products(
        fitted_df, [*terms, relative_error], loss.expected_weight("fitted")
    )
    return np.linalg.inv(gram[:-1, :-1]) * gram[-1, -1] / (n_rows - len(terms))


def _with_fitted(
    df: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> DataFrame:
    return df.selectExpr(
        "*", f"exp({linear_combination(coefficients, terms)}) AS fitted"
    )
