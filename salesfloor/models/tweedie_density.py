"""Exact Tweedie likelihood and maximum likelihood estimation of the power and dispersion.

The density of a positive value is a series over the number of sales that sum to it (Dunn and Smyth
2005). The terms are unimodal, so the series is evaluated at a fixed number of evenly spaced points around the mode.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.operators.grouping import aggregate
from salesfloor.session import register_pickle_by_value
from salesfloor.settings import TARGET_COLUMN

register_pickle_by_value(__name__)

POWER_RANGE = (1.01, 1.99)

_MIN_DISPERSION = 1e-8
# With a stride of 0.25 to 0.5 standard deviations, this covers at least six on each side of the mode.
_TERMS_PER_SIDE = 24
# Initial pattern search step sizes for the power and log variance, and the number of times they are halved.
_INITIAL_STEP_SIZES = (0.064, 0.16)
_N_STEP_HALVINGS = 5
_BINS_PER_LOG_UNIT = 1000

_Point = tuple[float, float]
_Likelihood = Callable[[list[_Point]], np.ndarray]


def with_log_likelihood(
    fitted: DataFrame, power: float, dispersion: float
) -> DataFrame:
    """Add a ``log_likelihood`` column: the log density, or the log probability of zero for a zero target."""

    @F.arrow_udf("double")
    def log_density_udf(targets: pa.Array, means: pa.Array) -> pa.Array:
        return pa.array(
            log_density(targets.to_numpy(), means.to_numpy(), power, dispersion)
        )

    return fitted.withColumn(
        "log_likelihood", log_density_udf(F.col(TARGET_COLUMN).cast("double"), "fitted")
    )


def estimate_power_and_dispersion(
    fitted: DataFrame, power: float, dispersion: float
) -> tuple[float, float]:
    """Return the maximum likelihood power and dispersion for materialized rows of target and ``fitted`` mean.

    Runs a pattern search from the given values, scoring a point and its neighbours at each step. It searches
    over the variance at the mean target, which, unlike the dispersion, is nearly independent of the power.

    The search uses fine-grained histograms of all rows, then verifies the optimum with one exact per-row
    pass. If verification fails, the search is rerun with an exact pass at every step.
    """
    (mean,) = fitted.selectExpr("avg(fitted)").first()
    start = (power, math.log(max(dispersion, _MIN_DISPERSION) * mean**power))
    min_scale = 2**-_N_STEP_HALVINGS

    def to_parameters(power: float, log_variance: float) -> _Point:
        return power, max(math.exp(log_variance) / mean**power, _MIN_DISPERSION)

    def find_better_neighbour(
        score_fn: _Likelihood, point: _Point, scale: float
    ) -> _Point | None:
        steps = ([0, -scale * step, scale * step] for step in _INITIAL_STEP_SIZES)
        points = [
            (float(np.clip(point[0] + d_power, *POWER_RANGE)), point[1] + d_log_var)
            for d_power, d_log_var in product(*steps)
        ]
        scores = score_fn([to_parameters(*neighbour) for neighbour in points])
        return (
            None
            if math.isclose(scores.max(), scores[0], rel_tol=1e-12)
            else points[scores.argmax()]
        )

    def run_pattern_search(score_fn: _Likelihood) -> _Point:
        point, scale = start, 1.0
        while scale >= min_scale:
            if next_point := find_better_neighbour(score_fn, point, scale):
                point = next_point
            else:
                scale /= 2
        return point

    exact_score_fn = partial(_log_likelihoods, fitted)
    optimum = run_pattern_search(_binned_likelihood(fitted))
    return to_parameters(
        *(
            run_pattern_search(exact_score_fn)
            if find_better_neighbour(exact_score_fn, optimum, min_scale)
            else optimum
        )
    )


def log_density(
    y: np.ndarray, mean: np.ndarray, power: float, dispersion: float
) -> np.ndarray:
    """Return the Tweedie log density of each ``y``, or the log probability of zero where ``y`` is zero."""
    result = (
        y * mean ** (1 - power) / (1 - power) - mean ** (2 - power) / (2 - power)
    ) / dispersion
    result[y > 0] += _log_series(y[y > 0], power, dispersion)
    return result


def _log_series(y: np.ndarray, power: float, dispersion: float) -> np.ndarray:
    """Return the part of a positive value's log density that does not depend on the mean."""
    shape = (2 - power) / (power - 1)
    mode = y ** (2 - power) / (dispersion * (2 - power))
    stride = np.maximum(1, np.floor(np.sqrt(mode * (power - 1)) / 2))
    first_count = np.maximum(1, np.round(mode) - _TERMS_PER_SIDE * stride)
    # Most values sum over the same counts, so evaluate log-gamma once per distinct (first_count, stride).
    grids, grid_index = np.unique(first_count + 1j * stride, return_inverse=True)
    counts = grids.real[:, None] + grids.imag[:, None] * np.arange(
        2 * _TERMS_PER_SIDE + 1
    )
    log_factor = shape * np.log(y / (dispersion * (power - 1))) - math.log(
        dispersion * (2 - power)
    )
    log_terms = counts[grid_index] * log_factor[:, None]
    log_terms -= (_log_gamma(counts + 1) + _log_gamma(counts * shape))[grid_index]
    max_log_term = log_terms.max(axis=1)
    log_terms -= max_log_term[:, None]
    return max_log_term + np.log(
        np.exp(log_terms, out=log_terms).sum(axis=1) * stride / y
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma to about 1e-8, using Stirling's series after four steps of the recurrence."""
    z = x + 4
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - np.log(x * (x + 1) * (x + 2) * (x + 3))
    )


def _binned_likelihood(fitted: DataFrame) -> _Likelihood:
    """Return a function that approximates the total log-likelihood from histograms.

    The total has three parts, each a weighted sum of a smooth function of only the target or only the mean.
    Histogram size is bounded by the range of the values.
    """
    y = f"double({TARGET_COLUMN})"
    stack_expr = f"stack(3, 'target', {y}, double({y} > 0), 'mean', fitted, 1D, 'sold', fitted, {y})"
    stacked_df = fitted.selectExpr(f"{stack_expr} AS (part, value, weight)").filter(
        "weight > 0"
    )
    bins = aggregate(
        stacked_df.selectExpr("*", f"floor(ln(value) * {_BINS_PER_LOG_UNIT}) AS bin"),
        ["part", "bin"],
        centre="sum(weight * value) / sum(weight)",
        total="sum(weight)",
    ).toArrow()

    def get_histogram(part: str) -> tuple[np.ndarray, np.ndarray]:
        part_bins = bins.filter(pc.field("part") == part).sort_by("bin")
        return part_bins["centre"].to_numpy(), part_bins["total"].to_numpy()

    (targets, n_targets), (means, n_means), (weighted_means, target_sums) = map(
        get_histogram, ("target", "mean", "sold")
    )

    def total_log_likelihood(power: float, dispersion: float) -> float:
        mean_terms = target_sums @ weighted_means ** (1 - power) / (
            1 - power
        ) - n_means @ means ** (2 - power) / (2 - power)
        return mean_terms / dispersion + n_targets @ _log_series(
            targets, power, dispersion
        )

    return lambda candidates: np.array(
        [total_log_likelihood(*candidate) for candidate in candidates]
    )


def _log_likelihoods(fitted: DataFrame, candidates: list[_Point]) -> np.ndarray:
    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, mean = (column.to_numpy() for column in batch.columns)
            totals = [
                log_density(y, mean, *candidate).sum() for candidate in candidates
            ]
            yield pa.record_batch(
                {"candidate": np.arange(len(totals)), "total": totals}
            )

    partial_sums = fitted.selectExpr(f"double({TARGET_COLUMN})", "fitted").mapInArrow(
        sum_batches, "candidate bigint, total double"
    )
    return np.array(
        [
            total
            for _, total in sorted(
                partial_sums.groupBy("candidate").sum("total").collect()
            )
        ]
    )
