"""Fit the additive model by penalised iteratively reweighted least squares (IRLS).

Each iteration aggregates the rows into one small Gram matrix and into totals per store-associate pair.
The random effects are solved for all design columns at once, warm-started from the previous solution,
and eliminated from the matrix, which leaves a Newton step in about fifteen unknowns. The penalties on
the random effects and on spline curvature are estimated in the same loop, by Fisher scoring of the
restricted likelihood (Harville 1977).
"""

import math
from collections import defaultdict
from contextlib import closing
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import all_not_null, linear_combination
from salesfloor.functions.literals import double_literal
from salesfloor.models import ConvergenceError, NothingToLearn
from salesfloor.models.additive import (
    BASE_FORM,
    CURVE_INPUTS,
    AdditiveModel,
    DesignSpec,
    ModelForm,
)
from salesfloor.models.crossed_effects import ENTITY_KEY, PAIR_KEY, SLOPE, CrossedSystem
from salesfloor.models.moments import cross_products
from salesfloor.models.paired_rows import PairPartitionedRows
from salesfloor.models.splines import Spline, roughness_penalty_matrix
from salesfloor.models.tweedie import POWER, Tweedie
from salesfloor.models.tweedie_density import estimate_power_and_dispersion
from salesfloor.operators.grouping import aggregate
from salesfloor.session import run_concurrently
from salesfloor.settings import TARGET_COLUMN
from salesfloor.workspace import LoopState, materialize

INPUTS = (
    *PAIR_KEY,
    *CURVE_INPUTS.values(),
    "day_of_week",
    "is_holiday_season",
    "store_manager_goal",
)

MAX_ITERATIONS = 200

# Variances on the log scale: initial values for the penalised terms, and a weak prior on all other
# coefficients that keeps them finite when, for example, a weekday has no rows or no sales.
_INITIAL_VARIANCES = {
    "store": 0.05,
    "associate": 0.05,
    SLOPE: 0.005,
    "tenure": 10.0,
    "start": 10.0,
}
_WEAK_PRIOR_VARIANCE = 9.0
# Penalties are clipped to these multiples of the average row weight, and change by at most this factor per update.
_PENALTY_RANGE = (1e-4, 1e8)
_MAX_PENALTY_STEP = 30.0
# A penalty has converged if its next update changes its term's degrees of freedom by less than this.
_SETTLED_FREEDOM, _SETTLED_SHARE = 0.1, 0.01
# The coefficients have converged if a step improves twice the log-likelihood by less than this (fixed + per row).
_SETTLED_GAIN, _SETTLED_GAIN_PER_ROW = 0.01, 1e-7
_POWER_TOLERANCE = 0.005
_PERFECT_FIT_TOLERANCE = 1e-10


def materialize_usable_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the rows with a non-negative target and non-null inputs, keeping any ``extra_columns``."""
    usable = rows.filter(f"{TARGET_COLUMN} >= 0 AND {all_not_null(INPUTS)}")
    return materialize(usable.selectExpr(*extra_columns, *INPUTS, TARGET_COLUMN))


def fit_additive_model(
    rows: DataFrame,
    power: float | None = POWER,
    form: ModelForm = BASE_FORM,
    max_iterations: int = MAX_ITERATIONS,
) -> AdditiveModel:
    """Fit the model on the output of :func:`materialize_usable_rows`.

    If ``power`` is None, the Tweedie power and the dispersion are also estimated, by maximum likelihood.
    Raises ``ConvergenceError`` if the coefficients and penalties do not converge.
    """
    with closing(_Problem(rows, form)) as problem:
        return _fit_until_converged(problem, power, max_iterations)


def _fit_until_converged(
    problem: "_Problem", power: float | None, max_iterations: int
) -> AdditiveModel:
    state = problem.first_guess(POWER if power is None else power)
    damping = _Damping()
    for _ in range(max_iterations):
        step = _NewtonStep(problem, state)
        next_state, converged = step.next_estimate(damping)
        if converged and power is not None:
            return step.model()
        if converged:
            model = step.model()
            fitted = materialize(
                model.predict(problem.rows).select(TARGET_COLUMN, "fitted")
            )
            mle_power, dispersion = estimate_power_and_dispersion(
                fitted, model.power, model.dispersion
            )
            # Rescale so that variances, and therefore weights and penalties, are unchanged at the mean target.
            rescaling = problem.summary.mean_target ** (model.power - mle_power)
            if abs(mle_power - model.power) <= _POWER_TOLERANCE:
                return replace(model, dispersion=dispersion / rescaling)
            penalties = {
                name: penalty * rescaling
                for name, penalty in next_state.penalties.items()
            }
            next_state = replace(
                next_state, loss=Tweedie(mle_power), penalties=penalties
            )
        state = next_state
    raise ConvergenceError(
        f"The additive model had not settled after {max_iterations} iterations"
    )


@dataclass(frozen=True)
class _FitState:
    """The starting point of a Newton step, with the loss and penalties used for that step.

    ``ids`` holds each entity's random ``effect`` and, in ``effects``, the solver's warm start.
    ``id_squares`` holds the sum of squared effects for each entity kind.
    """

    loss: Tweedie
    coefficients: np.ndarray
    ids: DataFrame | None
    id_squares: dict[str, float]
    penalties: dict[str, float]


@dataclass(frozen=True)
class _RandomEffectSums:
    """Sums over the random effects of one kind. Leverage is the fraction of an effect retained after shrinkage."""

    leverage: float
    squared_leverage: float
    explained: np.ndarray
    squares: np.ndarray


@dataclass(frozen=True)
class _SufficientStatistics:
    """The aggregates needed for a Newton step. The matrices cover the design columns and their working residual."""

    products: np.ndarray
    misfit: float
    pearson: float
    solved: DataFrame
    id_sums: dict[str, _RandomEffectSums]


@dataclass(frozen=True)
class _ShrinkageStatistics:
    """Fit statistics of a penalised term. Under the correct prior variance, ``size`` has expectation ``freedom``."""

    size: float
    freedom: float
    squared_leverage: float

    def move(self) -> float:
        """Return the log of the factor by which Fisher scoring updates the prior variance."""
        factor = (
            1 + (self.size - self.freedom) / self.squared_leverage
            if self.squared_leverage > 0
            else 1
        )
        return math.log(min(max(factor, 1 / _MAX_PENALTY_STEP), _MAX_PENALTY_STEP))

    def is_settled(self, log_step: float) -> bool:
        """Return whether an update would leave the degrees of freedom approximately unchanged."""
        if self.freedom <= 0:
            return True
        leverage = self.squared_leverage / self.freedom
        factor = math.exp(log_step)
        new_dof = self.freedom * factor / (1 - leverage + factor * leverage)
        keeps_growing = new_dof > 2 * self.freedom
        return (
            not keeps_growing
            and abs(new_dof - self.freedom)
            <= _SETTLED_FREEDOM + _SETTLED_SHARE * self.freedom
        )


class _Damping:
    """Damps a penalty's updates when they change sign, to prevent endless oscillation."""

    def __init__(self) -> None:
        self._last = defaultdict(float)
        self._scale = defaultdict(lambda: 1.0)

    def __call__(self, term: str, log_step: float) -> float:
        is_oscillating = log_step * self._last[term] < 0 and 2 * abs(log_step) > abs(
            self._last[term]
        )
        self._scale[term] = (
            self._scale[term] / 2
            if is_oscillating
            else min(1.0, 1.25 * self._scale[term])
        )
        self._last[term] = log_step
        return log_step * self._scale[term]


class _Problem:
    """Holds the training rows and the design, and runs the Spark jobs that aggregate them."""

    def __init__(self, rows: DataFrame, form: ModelForm):
        self.rows = rows
        self._solutions = [LoopState(), LoopState()]
        self.summary = summary = aggregate(
            rows,
            [],
            n_rows="count(1)",
            mean_target=f"avg({TARGET_COLUMN})",
            target_variance=f"var_pop({TARGET_COLUMN})",
            goal_mean="avg(double(store_manager_goal))",
            goal_spread="greatest(stddev_pop(store_manager_goal), 1)",
            tenure_mean="avg(ln_tenure)",
            **{
                name: f"array(double(min({c})), max({c}))"
                for name, c in CURVE_INPUTS.items()
            },
        ).first()
        if not summary.mean_target:
            raise NothingToLearn("The additive model needs a positive target")
        curves = {
            name: Spline.over(column, *summary[name])
            for name, column in CURVE_INPUTS.items()
        }
        curves["tenure"] = replace(curves["tenure"], bends=form.curved_tenure)
        self.design = DesignSpec(
            curves, summary.goal_mean, summary.goal_spread, summary.tenure_mean, form
        )
        self._paired = PairPartitionedRows(rows, summary.n_rows)

    def close(self) -> None:
        """Release the partitioned rows read by each iteration."""
        self._paired.release()

    def first_guess(self, power: float) -> _FitState:
        """Return an intercept-only initial state that predicts the mean target for every row."""
        coefficients = np.eye(len(self.design.columns))[0] * math.log(
            self.summary.mean_target
        )
        dispersion = self.summary.target_variance / self.summary.mean_target**power
        variances = {**_INITIAL_VARIANCES, "weak": _WEAK_PRIOR_VARIANCE}
        penalties = {
            name: self.bounded(dispersion / variance, power)
            for name, variance in variances.items()
        }
        return _FitState(Tweedie(power), coefficients, None, {}, penalties)

    def bounded(self, penalty: float, power: float) -> float:
        """Clip a penalty to the range that keeps the equations well conditioned."""
        lower, upper = (
            multiple * self.summary.mean_target ** (2 - power)
            for multiple in _PENALTY_RANGE
        )
        return min(max(penalty, lower), upper)

    def reduce(self, state: _FitState) -> _SufficientStatistics:
        """Linearise the loss at ``state`` and aggregate the rows into sufficient statistics."""
        names = [f"x{j}" for j in range(len(state.coefficients))]
        loss = state.loss
        rows, random_effects = self._paired.rows, "0"
        if state.ids is not None:
            pair_coefficients = self.design.with_id_coefficients(
                self._paired.pairs, state.ids
            )
            rows = self.design.apply_id_coefficients(
                self._paired.with_values(pair_coefficients)
            )
            random_effects = " + ".join(
                f"{kind}_effect" for kind in self.design.id_kinds
            )
        columns = zip(self.design.columns, names, strict=True)
        working = (
            rows.selectExpr("*", *(f"{column} AS {name}" for column, name in columns))
            .selectExpr(
                "*",
                f"exp({linear_combination(state.coefficients, names)} + {random_effects}) AS fitted",
            )
            .selectExpr(
                "*",
                f"{loss.newton_weight(TARGET_COLUMN, 'fitted')} AS weight",
                f"{loss.newton_step(TARGET_COLUMN, 'fitted')} AS step",
            )
        )
        terms = [*names, f"({random_effects} + step)"]
        error_terms = [
            "step * step",
            f"{loss.pearson(TARGET_COLUMN, 'fitted')} / weight",
        ]
        system = CrossedSystem(
            working, "weight", terms, state.penalties, self.design.associate_slope
        )
        products, (solution, id_sums) = run_concurrently(
            rows.sparkSession,
            lambda: cross_products(working, [*terms, *error_terms], "weight"),
            lambda: self._solve_ids(system, state.ids),
        )
        return _SufficientStatistics(
            products[:-2, :-2], *products[0, -2:], solution, id_sums
        )

    def _solve_ids(
        self, system: CrossedSystem, start: DataFrame | None
    ) -> tuple[DataFrame, dict[str, _RandomEffectSums]]:
        """Solve for the random effects and aggregate them by entity kind.

        A loose tolerance is enough: the next solve warm-starts from this one, and the error is second order.
        """
        # Alternate between two tables, because the concurrent pass over the rows still reads the previous solution.
        self._solutions.reverse()
        solution = system.solve(0.02, start, self._solutions[0])

        # Aggregate all entity kinds in one pass, each in its own block of the matrix.
        columns = range(len(system.responses))
        shared_terms = [
            *(f"totals[{j}] + residual[{j}]" for j in columns),
            *(f"effects[{j}]" for j in columns),
        ]
        terms_by_kind = [
            f"if(entity_kind = '{kind}', {value}, 0)"
            for kind in system.kinds
            for value in (
                "1",
                f"1 - {double_literal(system.penalties[kind])} * variance",
                *shared_terms,
            )
        ]
        blocks = cross_products(solution, terms_by_kind)
        block_size = 2 + len(shared_terms)
        totals = slice(2, 2 + len(columns))
        effects = slice(2 + len(columns), block_size)
        id_sums = {}
        for index, kind in enumerate(system.kinds):
            block = blocks[index * block_size :, index * block_size :]
            id_sums[kind] = _RandomEffectSums(
                block[0, 1],
                block[1, 1],
                block[totals, effects],
                block[effects, effects],
            )
        return solution, id_sums


class _NewtonStep:
    """The solution of the penalised least-squares problem at a given fit state.

    The spline penalties only affect the small Gram matrix, so they are iterated to convergence on the driver.
    """

    def __init__(self, problem: _Problem, start: _FitState):
        self._problem = problem
        self._start = start
        self._penalties = dict(start.penalties)
        self._rows = stats = problem.reduce(start)
        self._places = term_slices = problem.design.places
        nonlinear_terms = (
            name for name, curve in problem.design.curves.items() if curve.bends
        )
        self._bends = {
            name: slice(term_slices[name].start + 1, term_slices[name].stop)
            for name in nonlinear_terms
        }
        schur_complement = stats.products - sum(
            sums.explained for sums in stats.id_sums.values()
        )
        self._without_ids = (schur_complement + schur_complement.T) / 2

        damping = _Damping()
        for _ in range(MAX_ITERATIONS):
            self._solve()
            updates = self._moved_penalties(self._curve_evidence(), damping)
            if self._is_perfect or not updates:
                return
            self._penalties |= updates
        raise ConvergenceError("The smoothness of the curves did not settle")

    def next_estimate(self, damping: _Damping) -> tuple[_FitState, bool]:
        """Return the next state, with updated random-effect penalties, and whether the fit has converged."""
        updates = self._moved_penalties(self._id_evidence(), damping)
        weak_penalty = self._problem.bounded(
            self._dispersion / _WEAK_PRIOR_VARIANCE, self._start.loss.power
        )
        design_effects = f"slice(effects, 1, {len(self._coefficients)})"
        ids = self._with_effect().selectExpr(
            *ENTITY_KEY, "effect", f"array_append({design_effects}, effect) AS effects"
        )
        penalties = self._penalties | updates | {"weak": weak_penalty}
        state = _FitState(
            self._start.loss, self._coefficients, ids, self._id_squares, penalties
        )
        tolerance = self._dispersion * (
            _SETTLED_GAIN + _SETTLED_GAIN_PER_ROW * self._problem.summary.n_rows
        )
        return state, self._is_perfect or (not updates and self._gain <= tolerance)

    def model(self) -> AdditiveModel:
        """Build the fitted model, centring each spline by moving its mean into the intercept."""
        design = self._problem.design
        means = self._rows.products[0, :-1] / self._rows.products[0, 0]
        centring, curves = np.eye(len(means)), {}
        for name, curve in design.curves.items():
            term_slice = self._places[name]
            centring[0, term_slice] = means[term_slice]
            curves[name] = replace(curve, offsets=means[term_slice].tolist())
        variance = f"variance * {double_literal(self._dispersion)} AS variance"
        return AdditiveModel(
            replace(design, curves=curves),
            centring @ self._coefficients,
            centring @ self._inverse @ centring.T * self._dispersion,
            self._start.loss.power,
            self._dispersion,
            self._freedom,
            {
                kind: stats.squared_leverage
                for kind, stats in self._id_evidence().items()
            },
            self._with_effect().selectExpr(*ENTITY_KEY, "effect", variance),
        )

    def _solve(self) -> None:
        stats, gram = self._rows, self._without_ids
        penalty = np.eye(len(gram) - 1) * self._penalties["weak"]
        penalty[0, 0] = 0.0
        for name, term_slice in self._bends.items():
            penalty[term_slice, term_slice] = (
                self._penalties[name] * roughness_penalty_matrix()[1:, 1:]
            )
        self._penalty, self._inverse = penalty, np.linalg.inv(gram[:-1, :-1] + penalty)
        delta = self._inverse @ (gram[:-1, -1] - penalty @ self._start.coefficients)
        self._coefficients = self._start.coefficients + delta
        # An entity's effect is its effect on the response minus its effects on the design columns, weighted by delta.
        self._mix = np.append(-delta, 1.0)
        self._id_squares = {
            kind: self._mix @ sums.squares @ self._mix
            for kind, sums in stats.id_sums.items()
        }

        def ridge_penalty(squares: dict[str, float]) -> float:
            return sum(
                self._penalties[kind] * sum_of_squares
                for kind, sum_of_squares in squares.items()
            )

        rss = max(self._mix @ gram @ self._mix - ridge_penalty(self._id_squares), 0.0)
        start = self._start
        old_objective = (
            stats.misfit
            + ridge_penalty(start.id_squares)
            + start.coefficients @ penalty @ start.coefficients
        )
        self._gain = (
            old_objective
            - self._mix @ gram @ self._mix
            - self._coefficients @ penalty @ self._coefficients
        )
        self._is_perfect = stats.misfit <= _PERFECT_FIT_TOLERANCE * stats.products[0, 0]
        self._misfit_kept = 1.0 if self._is_perfect else rss / stats.misfit
        leverage = 1 - (self._inverse @ penalty).diagonal()
        self._freedom = {
            name: float(leverage[term_slice].sum())
            for name, term_slice in self._places.items()
        }
        for kind, sums in stats.id_sums.items():
            absorbed_dof = self._penalties[kind] * np.trace(
                self._inverse @ sums.squares[:-1, :-1]
            )
            self._freedom[kind] = max(float(sums.leverage - absorbed_dof), 0.0)
        residual_dof = max(
            self._problem.summary.n_rows - sum(self._freedom.values()), 1
        )
        self._dispersion = float(stats.pearson * self._misfit_kept / residual_dof)

    def _curve_evidence(self) -> dict[str, _ShrinkageStatistics]:
        stats_by_term = {}
        for name, term_slice in self._bends.items():
            penalty = self._penalty[term_slice, term_slice]
            coefficients = self._coefficients[term_slice]
            leverage = (
                np.eye(len(coefficients))
                - self._inverse[term_slice, term_slice] @ penalty
            )
            roughness = self._scaled(coefficients @ penalty @ coefficients)
            stats_by_term[name] = _ShrinkageStatistics(
                roughness, leverage.trace(), (leverage @ leverage).trace()
            )
        return stats_by_term

    def _id_evidence(self) -> dict[str, _ShrinkageStatistics]:
        stats_by_term = {}
        for kind, sums in self._rows.id_sums.items():
            dof = self._freedom[kind]
            squared_leverage = (
                float(sums.squared_leverage * dof / sums.leverage) if dof else 0.0
            )
            stats_by_term[kind] = _ShrinkageStatistics(
                self._scaled(self._penalties[kind] * self._id_squares[kind]),
                dof,
                squared_leverage,
            )
        return stats_by_term

    def _moved_penalties(
        self, stats_by_term: dict[str, _ShrinkageStatistics], damping: _Damping
    ) -> dict[str, float]:
        """Return updated values for the penalties that have not converged."""
        updates = {}
        for name, stats in stats_by_term.items():
            old = self._penalties[name]
            new = self._problem.bounded(
                old / math.exp(damping(name, stats.move())), self._start.loss.power
            )
            if not stats.is_settled(math.log(old / new)):
                updates[name] = new
        return updates

    def _scaled(self, sum_of_squares: float) -> float:
        return sum_of_squares / self._dispersion if self._dispersion else 0.0

    def _with_effect(self) -> DataFrame:
        effect = linear_combination(
            self._mix, (f"effects[{j}]" for j in range(len(self._mix)))
        )
        return self._rows.solved.selectExpr("*", f"{effect} AS effect")
