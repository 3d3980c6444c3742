"""Effect curves of the additive model and their uncertainty, with other inputs held at reference values."""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import weighted_blend, linear_combination
from salesfloor.functions.literals import array_of, double_literal
from salesfloor.models.additive import CURVE_INPUTS, AdditiveModel
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.ordering import compute_exact_quantiles
from salesfloor.session import run_concurrently
from salesfloor.settings import SEED

# Grids begin at 0. Tenure covers a fixed range; start time uses quarter-hour steps up to the latest start.
TENURE_GRID = (4, 2000)
START_POINTS_PER_HOUR = 4
PARTIAL_EFFECT_POINTS = 100
N_DRAWS = 10

_Z_95 = NormalDist().inv_cdf(0.975)
_NUMERIC_INPUTS = (*CURVE_INPUTS.values(), "store_manager_goal")
_CATEGORICAL_INPUTS = ("day_of_week", "is_holiday_season")


def compute_reference_values(df: DataFrame) -> dict[str, float]:
    """Return the median of each numeric input and the mode of each categorical input."""
    numeric_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in _NUMERIC_INPUTS)
    )
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: compute_exact_quantiles(numeric_df, _NUMERIC_INPUTS, [0.5]),
        aggregate(
            df, [], **{name: f"mode({name}, true)" for name in _CATEGORICAL_INPUTS}
        ).first,
    )
    return {name: float(median) for name, (median,) in medians.items()} | modes.asDict()


def compute_effect_curve(
    model: AdditiveModel, ref_values: dict[str, float], term: str = "tenure"
) -> DataFrame:
    """Return a term's effect curve and the predicted productivity at an average store, with a 95% interval."""
    grid_df, columns = _build_prediction_grid(model, ref_values, term)
    variance = " + ".join(
        f"pow({linear_combination(row, columns)}, 2)"
        for row in _matrix_sqrt(model.covariance)
    )
    return grid_df.selectExpr(
        "grid_nbr",
        CURVE_INPUTS[term],
        f"{model.effect(term)} AS {term}_effect",
        f"exp({linear_combination(model.coefficients, columns)}) AS fitted",
        f"exp({double_literal(_Z_95)} * sqrt({variance})) AS margin",
    ).selectExpr(
        "* EXCEPT (margin)",
        "fitted / margin AS lower_95",
        "fitted * margin AS upper_95",
    )


def partial_effect(
    model: AdditiveModel, df: DataFrame, term: str = "tenure"
) -> DataFrame:
    """Return a term's mean-centred partial effect on the log scale over its range in ``df``, with a 95% interval.

    The standard error accounts for the estimation of all other terms but excludes uncertainty in the overall mean.
    """
    column = CURVE_INPUTS[term]
    basis = model.design.terms[term]
    term_slice = model.design.places[term]
    x_min, x_max, *means = df.selectExpr(
        f"min({column})", f"max({column})", *(f"avg({b})" for b in basis)
    ).first()
    centred_basis = [
        f"{expr} - {double_literal(mean)}"
        for expr, mean in zip(basis, means, strict=True)
    ]
    cov_sqrt = _matrix_sqrt(model.covariance[term_slice, term_slice])
    variance = " + ".join(
        f"pow({linear_combination(row, centred_basis)}, 2)" for row in cov_sqrt
    )
    grid_value = weighted_blend(
        f"id / {PARTIAL_EFFECT_POINTS - 1}",
        double_literal(x_max),
        double_literal(x_min),
    )
    margin = f"{double_literal(_Z_95)} * std_error"
    return (
        df.sparkSession.range(0, PARTIAL_EFFECT_POINTS, 1, 1)
        .selectExpr("int(id + 1) AS grid_nbr", f"{grid_value} AS {column}")
        .selectExpr(
            "*",
            f"{linear_combination(model.coefficients[term_slice], centred_basis)} AS partial_effect",
            f"sqrt({variance}) AS std_error",
        )
        .selectExpr(
            "*",
            f"partial_effect - {margin} AS lower_95",
            f"partial_effect + {margin} AS upper_95",
        )
    )


def sample_posterior_curves(
    model: AdditiveModel,
    ref_values: dict[str, float],
    term: str = "tenure",
    n_draws: int = N_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample effect curves from the posterior distribution of the coefficients."""
    grid_df, columns = _build_prediction_grid(model, ref_values, term)
    term_slice = model.design.places[term]
    noise = np.random.default_rng(seed).standard_normal((n_draws, len(columns)))
    draws = array_of(
        f"""struct({draw_nbr} AS draw_nbr,
            {linear_combination(coefs[term_slice], columns[term_slice])} AS {term}_effect,
            exp({linear_combination(coefs, columns)}) AS fitted)"""
        for draw_nbr, coefs in enumerate(
            model.coefficients + noise @ _matrix_sqrt(model.covariance), 1
        )
    )
    return grid_df.selectExpr("*", f"inline({draws})").select(
        "draw_nbr", "grid_nbr", CURVE_INPUTS[term], f"{term}_effect", "fitted"
    )


def _build_prediction_grid(
    model: AdditiveModel, ref_values: dict[str, float], term: str
) -> tuple[DataFrame, list[str]]:
    """Return a grid over the term's input, with other inputs at reference values, and its design column names."""
    x_max, n_points = TENURE_GRID
    if term == "start":
        x_max = math.ceil(
            model.design.curves[term].low + model.design.curves[term].span
        )
        n_points = START_POINTS_PER_HOUR * x_max + 1
    inputs = {name: double_literal(value) for name, value in ref_values.items()}
    inputs[CURVE_INPUTS[term]] = f"{x_max} * id / {n_points - 1}"
    grid_df = model.id_effects.sparkSession.range(0, n_points, 1, 1).selectExpr(
        "int(id + 1) AS grid_nbr",
        *(f"{value} AS {name}" for name, value in inputs.items()),
    )
    design = {f"x{j}": column for j, column in enumerate(model.design.columns)}
    return grid_df.selectExpr(
        "*", *(f"{c} AS {name}" for name, c in design.items())
    ), list(design)


def _matrix_sqrt(covariance: np.ndarray) -> np.ndarray:
    """Return the symmetric square root of a covariance matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.sqrt(np.maximum(eigenvalues, 0)) @ eigenvectors.T
