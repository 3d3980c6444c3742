"""Diagnostics for the additive model: goodness of fit, term significance, concurvity and goal backtesting.

``fitted`` is always the output of :meth:`AdditiveModel.predict` on the training data.
"""

import math
from functools import partial
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import flag
from salesfloor.functions.literals import double_literal
from salesfloor.functions.normal import normal_quantile
from salesfloor.models.additive import EFFECTS, AdditiveModel
from salesfloor.models.additive_fit import INPUTS
from salesfloor.models.crossed_effects import ID_COLUMNS
from salesfloor.models.moments import cross_products
from salesfloor.models.tweedie import Tweedie
from salesfloor.operators.errors import compute_error_metrics, rms_expr
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.ordering import compute_exact_quantiles, assign_row_numbers
from salesfloor.session import run_concurrently, create_local_df
from salesfloor.settings import ASSOCIATE_DAY_KEYS, ROW_ID_COLUMNS, TARGET_COLUMN
from salesfloor.workspace import materialize, materialize_as_table

_ZERO_TOLERANCE = 1e-10


def compute_fit_statistics(model: AdditiveModel, fitted: DataFrame) -> DataFrame:
    """Return a single row with the deviance, adjusted R squared and AIC (from the saddlepoint likelihood)."""
    power = double_literal(model.power)
    exponent = double_literal(2 - model.power)
    dof = double_literal(sum(model.degrees_of_freedom.values()))
    dispersion = double_literal(max(model.dispersion, _ZERO_TOLERANCE))
    deviance = f"sum({Tweedie(model.power).deviance(TARGET_COLUMN, 'fitted')})"
    # The null model predicts the mean, so the deviance terms that are linear in the target have a closed-form sum.
    null_numerator = f"count(1) * pow(avg({TARGET_COLUMN}), {exponent}) - sum(pow({TARGET_COLUMN}, {exponent}))"
    residual_variance = f"sum(pow({TARGET_COLUMN} - fitted, 2)) / (count(1) - {dof})"
    is_r2_defined = f"count(1) > {dof} AND min({TARGET_COLUMN}) < max({TARGET_COLUMN})"
    log_variance_term = (
        f"sum(ln(2 * pi() * {dispersion} * pow({TARGET_COLUMN}, {power})))"
    )
    return aggregate(
        fitted,
        [],
        n_rows="count(1)",
        tweedie_power=power,
        effective_df=dof,
        deviance=deviance,
        null_deviance=f"greatest(0, 2 * ({null_numerator}) / (({power} - 1) * {exponent}))",
        adjusted_r_squared=f"if({is_r2_defined}, 1 - {residual_variance} / var_samp({TARGET_COLUMN}), NULL)",
        aic=f"2 * {dof} + {deviance} / {dispersion} + {log_variance_term}",
    )


def compute_residual_diagnostics(model: AdditiveModel, fitted: DataFrame) -> DataFrame:
    """Return each row's deviance residual with its rank and normal quantile, plus the overall RMSE and MAPE."""
    deviance = Tweedie(model.power).deviance(TARGET_COLUMN, "fitted")
    residuals_df = fitted.selectExpr(
        *ROW_ID_COLUMNS,
        TARGET_COLUMN,
        "fitted",
        f"{double_literal(model.power)} AS tweedie_power",
        "ln(fitted) AS linear_predictor",
        f"{TARGET_COLUMN} - fitted AS residual",
        f"sign({TARGET_COLUMN} - fitted) * sqrt({deviance}) AS deviance_residual",
    )
    ranked = assign_row_numbers(
        materialize(residuals_df), ["deviance_residual", *ROW_ID_COLUMNS]
    )
    metrics = compute_error_metrics(ranked.rows, prediction="fitted").first()
    probability = f"((row_position - 0.5D) / {ranked.count})"
    return ranked.rows.selectExpr(
        *residuals_df.columns,
        "row_position AS rank_nbr",
        f"{normal_quantile(probability)} AS normal_quantile",
        *(f"{double_literal(metrics[name])} AS {name}" for name in ("rmse", "mape")),
    )


def residual_histogram(diagnostics_df: DataFrame, bins: int = 50) -> DataFrame:
    """Count the deviance residuals from :func:`compute_residual_diagnostics` in equal-width bins."""
    min_value, max_value = diagnostics_df.selectExpr(
        "min(deviance_residual)", "max(deviance_residual)"
    ).first()
    low = double_literal(min_value)
    width = double_literal((max_value - min_value) / bins or 1.0)
    bin_nbr = f"int(least({bins}, 1 + floor((deviance_residual - {low}) / {width}))) AS bin_nbr"
    edges = {
        "bin_start": f"{low} + (bin_nbr - 1) * {width}",
        "bin_end": f"{low} + bin_nbr * {width}",
    }
    return aggregate(
        diagnostics_df.selectExpr(bin_nbr), ["bin_nbr"], **edges, n_rows="count(1)"
    )


def backtest_goals(fitted: DataFrame) -> DataFrame:
    """Return a single row with the RMSE of the assigned goals and the model's goals against actual daily sales."""
    daily_df = aggregate(
        fitted,
        ASSOCIATE_DAY_KEYS,
        has_goals="bool_and(goal IS NOT NULL)",
        old_miss="sum(gross_sales) - sum(goal)",
        new_miss="sum(gross_sales) - sum(fitted * goal_hours)",
    )
    return aggregate(
        daily_df.filter("has_goals"),
        [],
        associate_days="count(1)",
        rmse_old=rms_expr("old_miss"),
        rmse_new=rms_expr("new_miss"),
    )


def compute_calibration(
    model: AdditiveModel, fitted: DataFrame, bands: int = 10
) -> DataFrame:
    """Compare observed and expected statistics within quantile bands of the fitted values.

    If the Tweedie power is correctly specified, ``scaled_variance`` is close to 1 in every band.
    """
    edges = compute_exact_quantiles(
        fitted, ["fitted"], [n / bands for n in range(1, bands)]
    )["fitted"]
    band_nbr = " + ".join(
        ["1", *(flag(f"fitted > {double_literal(edge)}") for edge in edges)]
    )
    dispersion = double_literal(max(model.dispersion, _ZERO_TOLERANCE))
    loss = Tweedie(model.power)
    return aggregate(
        fitted.selectExpr(f"{band_nbr} AS band_nbr", "fitted", TARGET_COLUMN),
        ["band_nbr"],
        n_rows="count(1)",
        mean_fitted="avg(fitted)",
        mean_actual=f"avg({TARGET_COLUMN})",
        scaled_variance=f"avg({loss.pearson(TARGET_COLUMN, 'fitted')}) / {dispersion}",
        zero_share=f"avg({flag(f'{TARGET_COLUMN} = 0')})",
        expected_zero_share=f"avg(exp(-{loss.deviance('0', 'fitted')} / (2 * {dispersion})))",
    )


def compute_wald_tests(model: AdditiveModel) -> DataFrame:
    """Run an approximate Wald test for each term, with the null hypothesis that the term is zero.

    Under the null, a random-effect term's statistic is a sum of chi-square variables, each weighted by the
    fraction of its effect that remains after shrinkage. Its distribution is approximated by a scaled
    chi-square with the same mean and variance (Satterthwaite 1946).
    """
    tests = {}
    for term, term_slice in model.design.places.items():
        coefs = model.coefficients[term_slice]
        statistic = (
            coefs
            @ np.linalg.pinv(model.covariance[term_slice, term_slice], hermitian=True)
            @ coefs
        )
        tests[term] = (len(coefs), float(statistic))
    id_stats_df = aggregate(
        model.id_effects,
        ["entity_kind"],
        size="count(1)",
        statistic="coalesce(sum(try_divide(effect * effect, variance)), 0)",
    )
    tests |= {
        kind: (n_coefs, statistic) for kind, n_coefs, statistic in id_stats_df.collect()
    }

    rows = []
    for term in EFFECTS:
        (n_coefs, statistic), dof = tests[term], model.degrees_of_freedom[term]
        scale = (
            model.squared_leverages[term] / dof
            if model.squared_leverages.get(term)
            else 1.0
        )
        p_value = chi_square_tail(statistic / scale, max(dof / scale, 1))
        rows.append((term, n_coefs, dof, statistic, p_value))
    schema = "term string, n_coefficients bigint, effective_df double, chi_square double, p_value double"
    return create_local_df(model.id_effects.sparkSession, rows, schema)


def compute_concurvity(model: AdditiveModel, fitted: DataFrame) -> DataFrame:
    """Compute, for each ordered pair of terms, the fraction of ``term``'s variance explained by ``other_term``.

    ``observed`` is that fraction for the fitted effect. ``worst`` is the maximum over all possible
    coefficients of the term; it is null between stores and associates, which have too many columns
    to compute it. Both are null for a term with zero variance.
    """
    id_effect_columns = [f"{kind}_effect" for kind in ID_COLUMNS]
    columns, fitted = [*model.design.columns, *id_effect_columns], materialize_as_table(
        fitted.select(*INPUTS, *id_effect_columns)
    )
    total_products, *group_products = run_concurrently(
        fitted.sparkSession,
        partial(cross_products, fitted, columns),
        *(
            partial(_between_group_cross_products, fitted, columns, key)
            for key in ID_COLUMNS.values()
        ),
    )
    covariance = _covariance_from_cross_products(total_products)
    identity = np.eye(len(columns))
    coefficients = np.append(model.coefficients, np.ones(len(ID_COLUMNS)))
    id_indices = {
        kind: [len(model.coefficients) + i] for i, kind in enumerate(ID_COLUMNS)
    }
    term_indices = model.design.places | id_indices

    # For each term, the covariance of the least-squares projections of all columns onto that term.
    explained_cov = dict(
        zip(
            ID_COLUMNS,
            map(_covariance_from_cross_products, group_products),
            strict=True,
        )
    )
    for term, term_slice in model.design.places.items():
        projected = covariance @ _whiten(identity[:, term_slice], covariance)
        explained_cov[term] = projected @ projected.T

    def max_r_squared(directions: np.ndarray, predictor_term: str) -> float | None:
        whitened = _whiten(directions, covariance)
        eigenvalues = np.linalg.eigvalsh(
            whitened.T @ explained_cov[predictor_term] @ whitened
        )
        return float(np.clip(eigenvalues.max(), 0, 1)) if eigenvalues.size else None

    rows = []
    for term, other_term in permutations(EFFECTS, 2):
        effect = (
            identity[:, term_indices[term]] @ coefficients[term_indices[term], None]
        )
        # Worst-case concurvity is symmetric, so compute it from the low-dimensional term.
        narrow, wide = (other_term, term) if term in ID_COLUMNS else (term, other_term)
        worst = (
            None
            if narrow in ID_COLUMNS
            else max_r_squared(identity[:, term_indices[narrow]], wide)
        )
        rows.append((term, other_term, max_r_squared(effect, other_term), worst))
    schema = "term string, other_term string, observed double, worst double"
    return create_local_df(fitted.sparkSession, rows, schema)


def chi_square_tail(statistic: float, dof: float) -> float:
    """Return the chi-square upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    z = ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z / math.sqrt(2)) / 2


def _between_group_cross_products(
    rows: DataFrame, columns: list[str], key: str
) -> np.ndarray:
    """Compute cross products with each value replaced by its group mean."""
    means = {f"mean_{i}": f"avg({column})" for i, column in enumerate(columns)}
    return cross_products(
        aggregate(rows, [key], n_rows="count(1)", **means), list(means), "n_rows"
    )


def _covariance_from_cross_products(products: np.ndarray) -> np.ndarray:
    """Compute the covariance matrix from cross products whose first column is the constant 1."""
    means = products[0] / products[0, 0]
    return products / products[0, 0] - np.outer(means, means)


def _whiten(directions: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Return uncorrelated, unit-variance combinations of ``directions``, dropping zero-variance components."""
    eigenvalues, eigenvectors = np.linalg.eigh(directions.T @ covariance @ directions)
    is_nonzero = eigenvalues > _ZERO_TOLERANCE
    return directions @ eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
