"""Test the regression models against dense reference solutions on simulated data."""

import math
from functools import partial
from statistics import NormalDist
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from salesfloor.jobs.additive import check_additive_model, select_additive_model
from salesfloor.models import (
    ConvergenceError,
    NothingToLearn,
    additive_checks,
    additive_curves,
)
from salesfloor.models.additive import EFFECT_COLUMNS, AdditiveModel
from salesfloor.models.additive_fit import fit_additive_model, materialize_usable_rows
from salesfloor.models.crossed_effects import (
    ID_COLUMNS,
    SLOPE,
    CrossedSystem,
    fit_store_and_associate_effects,
)
from salesfloor.models.splines import roughness_penalty_matrix
from salesfloor.models.tweedie_density import log_density, with_log_likelihood
from salesfloor.models.tweedie_regression import fit_linear_terms
from salesfloor.session import run_concurrently
from salesfloor.settings import ASSOCIATE_DAY_KEYS, TARGET_COLUMN
from salesfloor.sources.stored import StoredTable
from salesfloor.workspace import materialize
from tests.comparing import assert_rows_equal

N_ROWS, N_STORES, N_ASSOCIATES = 3000, 5, 40


def learning_curve(ln_tenure):
    return 0.8 * (1 - np.exp(-ln_tenure))


def sample_tweedie_sales(rng, mean):
    return rng.gamma(rng.poisson(np.sqrt(mean) / 3), 3 * np.sqrt(mean))


@pytest.fixture(scope="module")
def days() -> pd.DataFrame:
    """Simulate compound Poisson sales (Tweedie power 1.5) that do not depend on shift start time."""
    rng = np.random.default_rng(11)
    associate = rng.integers(N_ASSOCIATES, size=N_ROWS)
    store = np.where(
        rng.random(N_ROWS) < 0.9,
        associate % N_STORES,
        rng.integers(N_STORES, size=N_ROWS),
    )
    pdf = pd.DataFrame(
        {
            "row": np.arange(N_ROWS),
            "business_date": rng.integers(200, size=N_ROWS),
            "store_number": store.astype(str),
            "sales_associate": associate.astype(str),
            "ln_tenure": np.log1p(associate // 2 * 2 + rng.integers(9, size=N_ROWS)),
            "hours_since_open": rng.integers(8, size=N_ROWS),
            "day_of_week": rng.integers(7, size=N_ROWS),
            "is_holiday_season": (rng.random(N_ROWS) < 0.3).astype(int),
            "store_manager_goal": rng.uniform(2000, 9000, N_ROWS) + 1000 * store,
            "goal_hours": rng.integers(4, 10, size=N_ROWS),
            "goal": rng.uniform(500, 1500, N_ROWS),
        }
    )
    id_effects = (
        rng.normal(0, 0.3, N_STORES)[store]
        + rng.normal(0, 0.2, N_ASSOCIATES)[associate]
    )
    fixed_effects = (
        0.3 * pdf.is_holiday_season
        + 0.2 * (pdf.day_of_week == 6)
        + pdf.store_manager_goal / 3e4
    )
    pdf["truth"] = np.exp(
        4 + learning_curve(pdf.ln_tenure) + id_effects + fixed_effects
    )
    pdf[TARGET_COLUMN] = sample_tweedie_sales(rng, pdf.truth)
    pdf["gross_sales"] = pdf[TARGET_COLUMN] * pdf.goal_hours
    return pdf


@pytest.fixture(scope="module")
def rows(spark, days):
    return materialize(spark.createDataFrame(days).repartition(2))


@pytest.fixture(scope="module")
def model(rows):
    return fit_additive_model(materialize_usable_rows(rows))


@pytest.fixture(scope="module")
def fitted(model, rows):
    return materialize(model.predict(rows))


def one_hot_encode(column: pd.Series) -> pd.DataFrame:
    return pd.get_dummies(column, dtype=float)


def deviance(y, mean):
    return np.sum(4 * (np.sqrt(y) - np.sqrt(mean)) ** 2 / np.sqrt(mean))


def test_store_and_associate_effects_match_dense_ridge_solution(rows, days):
    design = pd.concat(
        {kind: one_hot_encode(days[column]) for kind, column in ID_COLUMNS.items()},
        axis=1,
    )
    xtw = design.T.to_numpy() * days.goal_hours.to_numpy()
    centred_y = days[TARGET_COLUMN] - np.average(
        days[TARGET_COLUMN], weights=days.goal_hours
    )
    expected = np.linalg.solve(
        xtw @ design.to_numpy() + 40 * np.eye(design.shape[1]), xtw @ centred_y
    )
    actual = {row[:2]: row for row in fit_store_and_associate_effects(rows).collect()}
    assert [actual[entity].effect for entity in design.columns] == pytest.approx(
        expected, abs=1e-4
    )
    assert [actual[entity].total_hours for entity in design.columns] == list(
        xtw.sum(axis=1)
    )


def test_solver_with_slopes_and_warm_start_matches_dense_solution(rows, days):
    penalties = {"store": 2.0, "associate": 7.0, SLOPE: 3.0}
    blocks = {kind: one_hot_encode(days[column]) for kind, column in ID_COLUMNS.items()}
    design = pd.concat(
        {**blocks, SLOPE: blocks["associate"].mul(days.ln_tenure - 3, axis=0)}, axis=1
    )
    xtw = design.T.to_numpy() * days.goal_hours.to_numpy()
    normal_matrix = xtw @ design.to_numpy() + np.diag(
        [penalties[kind] for kind, _ in design.columns]
    )
    rhs = xtw @ np.column_stack(
        [days[TARGET_COLUMN], days.hours_since_open, np.zeros(N_ROWS)]
    )

    def to_array(solution_df, name):
        values_by_entity = {row[:2]: row[name] for row in solution_df.collect()}
        return np.array([values_by_entity[entity] for entity in design.columns])

    system = CrossedSystem(
        rows,
        "goal_hours",
        [TARGET_COLUMN, "hours_since_open", "0"],
        penalties,
        "ln_tenure - 3",
    )
    coarse_df = system.solve(0.5)
    np.testing.assert_allclose(to_array(coarse_df, "totals"), rhs, atol=1e-6)
    np.testing.assert_allclose(
        to_array(coarse_df, "residual"),
        rhs - normal_matrix @ to_array(coarse_df, "effects"),
        atol=1e-6,
    )
    expected = np.linalg.solve(normal_matrix, rhs)
    np.testing.assert_allclose(
        to_array(system.solve(1e-7, coarse_df), "effects"), expected, atol=1e-5
    )


def test_linear_terms_match_dense_irls(rows, days):
    numeric_features = days[
        ["ln_tenure", "hours_since_open", "store_manager_goal", "is_holiday_season"]
    ]
    design = np.column_stack(
        [
            np.ones(N_ROWS),
            numeric_features,
            one_hot_encode(days.day_of_week).iloc[:, 1:],
        ]
    )
    y = days[TARGET_COLUMN].to_numpy()
    mean = np.full(N_ROWS, days[TARGET_COLUMN].mean())
    for _ in range(40):
        information = design.T * np.sqrt(mean) @ design
        coefficients = np.linalg.solve(
            information, design.T * np.sqrt(mean) @ (np.log(mean) + y / mean - 1)
        )
        mean = np.exp(design @ coefficients)
    dispersion = np.sum((y - mean) ** 2 / mean**1.5) / (N_ROWS - 11)
    std_errors = np.sqrt(dispersion * np.linalg.inv(information).diagonal())

    negative_target_df = rows.limit(3).selectExpr(
        f"* EXCEPT ({TARGET_COLUMN})", f"-1D AS {TARGET_COLUMN}"
    )
    actual = np.array(
        [
            row[1:]
            for row in fit_linear_terms(rows.unionByName(negative_target_df)).collect()
        ]
    )
    np.testing.assert_allclose(
        actual.T, [coefficients, std_errors, coefficients / std_errors], rtol=1e-7
    )


def test_collinear_terms_have_null_coefficients(rows):
    terms = fit_linear_terms(
        rows.where("is_holiday_season = 1 AND day_of_week NOT IN (0, 3)")
    ).collect()
    assert [row.term for row in terms if row.coefficient is None] == [
        "is_holiday_season",
        "dow_3",
        "dow_6",
    ]


def test_estimates_are_null_for_separated_or_insufficient_data(rows):
    zero_monday_sales_df = rows.selectExpr(
        "day_of_week", f"if(day_of_week = 1, 0, {TARGET_COLUMN}) AS {TARGET_COLUMN}"
    )
    separated_terms_df = fit_linear_terms(
        zero_monday_sales_df, {"monday": "int(day_of_week = 1)"}
    )
    for terms_df in (separated_terms_df, fit_linear_terms(rows.limit(4))):
        assert {row[1:] for row in terms_df.collect()} == {(None, None, None)}


def test_additive_model_recovers_simulated_effects(model, fitted):
    pdf = fitted.toPandas()
    assert np.std(np.log(pdf.fitted / pdf.truth)) < 0.11
    assert pdf.fitted.mean() == pytest.approx(pdf[TARGET_COLUMN].mean(), rel=0.01)
    assert model.dispersion == pytest.approx(6, rel=0.1)
    np.testing.assert_allclose(
        np.exp(pdf[["intercept", *EFFECT_COLUMNS]].sum(axis=1)), pdf.fitted
    )


def test_additive_fit_approximates_dense_reml(model, fitted):
    pdf = fitted.toPandas()
    fixed_design = fitted.selectExpr(*model.design.columns).toPandas()
    design = np.column_stack(
        [
            fixed_design,
            one_hot_encode(pdf.store_number),
            one_hot_encode(pdf.sales_associate),
        ]
    )
    y = pdf[TARGET_COLUMN].to_numpy()
    n_columns = design.shape[1]
    blocks = {
        1: roughness_penalty_matrix(),
        4: roughness_penalty_matrix(),
        15: np.eye(N_STORES),
        15 + N_STORES: np.eye(N_ASSOCIATES),
    }
    penalty_matrices = np.array(
        [
            np.pad(block, (offset, n_columns - offset - len(block)))
            for offset, block in blocks.items()
        ]
    )

    def fit_dense(penalty_weights) -> tuple[float, np.ndarray]:
        penalty = np.tensordot(penalty_weights, penalty_matrices, 1)
        mean = np.full(N_ROWS, y.mean())
        for _ in range(8):
            hessian = design.T * np.sqrt(mean) @ design + penalty
            effects = np.linalg.solve(
                hessian, design.T * np.sqrt(mean) @ (np.log(mean) + y / mean - 1)
            )
            mean = np.exp(design @ effects)
        penalised_deviance = (
            deviance(y, mean) + effects @ penalty @ effects
        ) / model.dispersion
        penalty_log_det = np.log(penalty_weights) @ [2, 2, N_STORES, N_ASSOCIATES]
        return (
            penalised_deviance + np.linalg.slogdet(hessian)[1] - penalty_log_det,
            effects,
        )

    best_weights = np.array([1.0, 1.0, 50.0, 50.0])
    for factor in (10, 3, 1.5, 1.1):
        for unit_vector in np.eye(4):
            candidates = [
                best_weights * factor ** (n * unit_vector) for n in range(-2, 3)
            ]
            best_weights = min(
                candidates, key=lambda penalty_weights: fit_dense(penalty_weights)[0]
            )
    _, effects = fit_dense(best_weights)
    np.testing.assert_allclose(
        pdf.tenure_effect, design[:, 1:4] @ effects[1:4], atol=0.04
    )
    np.testing.assert_allclose(np.log(pdf.fitted), design @ effects, atol=0.04)


def test_additive_fit_is_stationary_point_of_penalised_deviance(fitted):
    pdf = fitted.toPandas()
    pdf["gradient"] = (pdf[TARGET_COLUMN] - pdf.fitted) / np.sqrt(pdf.fitted)
    assert pdf.gradient.mean() == pytest.approx(0, abs=1e-4)
    for kind, column in ID_COLUMNS.items():
        by_id = pdf.groupby(column).agg(
            pull=("gradient", "sum"), effect=(f"{kind}_effect", "first")
        )
        penalty = (by_id.pull / by_id.effect).median()
        assert penalty > 0
        np.testing.assert_allclose(by_id.pull, penalty * by_id.effect, atol=0.01)


def test_loaded_model_matches_predictions_and_gives_unseen_ids_zero_effect(
    spark, tmp_path, model, rows, fitted
):
    model.save(str(tmp_path))
    loaded_model = AdditiveModel.load(spark, str(tmp_path))
    assert_rows_equal(loaded_model.predict(rows), fitted)
    unseen_associate_df = rows.selectExpr(
        "* EXCEPT (sales_associate)", "'new' AS sales_associate"
    )
    assert loaded_model.predict(unseen_associate_df).first().associate_effect == 0


def test_fit_statistics_match_reference_formulas(model, fitted):
    pdf = fitted.toPandas()
    stats = additive_checks.compute_fit_statistics(model, fitted).first()
    y = pdf[TARGET_COLUMN]
    assert 15 < stats.effective_df < 15 + N_STORES + N_ASSOCIATES
    assert stats.deviance == pytest.approx(deviance(y, pdf.fitted))
    assert stats.null_deviance == pytest.approx(deviance(y, y.mean()))
    unexplained_fraction = (
        np.sum((y - pdf.fitted) ** 2) / (N_ROWS - stats.effective_df) / y.var()
    )
    assert stats.adjusted_r_squared == pytest.approx(1 - unexplained_fraction)
    saddlepoint_term = np.log(2 * np.pi * model.dispersion * y[y > 0] ** 1.5).sum()
    assert stats.aic == pytest.approx(
        2 * stats.effective_df + stats.deviance / model.dispersion + saddlepoint_term
    )
    exact_log_likelihood = log_density(
        y.to_numpy(), pdf.fitted.to_numpy(), 1.5, model.dispersion
    ).sum()
    assert stats.aic == pytest.approx(
        2 * stats.effective_df - 2 * exact_log_likelihood, rel=0.01
    )


def test_fit_raises_when_not_converged(rows):
    with pytest.raises(ConvergenceError):
        fit_additive_model(materialize_usable_rows(rows), max_iterations=1)


@pytest.mark.parametrize(
    ("power", "dispersion"),
    [(1.01, 2.0), (1.3, 40.0), (1.5, 6.0), (1.7, 0.01), (1.99, 0.5)],
)
def test_tweedie_density_matches_poisson_gamma_mixture(power, dispersion):
    mean, y = 90.0, np.array([0, 0.01, 3, 88.5, 700])
    rate = mean ** (2 - power) / (dispersion * (2 - power))
    shape = (2 - power) / (power - 1)
    scale = mean / (rate * shape)

    def log_term(value, n):
        gamma_log_pdf = (
            n * shape * math.log(value / scale)
            - value / scale
            - math.lgamma(n * shape)
            - math.log(value)
        )
        return n * math.log(rate) - rate - math.lgamma(n + 1) + gamma_log_pdf

    expected = [
        (
            np.logaddexp.reduce([log_term(value, n) for n in range(1, 5000)])
            if value
            else -rate
        )
        for value in y
    ]
    np.testing.assert_allclose(
        log_density(y, np.full(5, mean), power, dispersion), expected, atol=1e-5
    )


def test_estimated_power_matches_simulation_and_maximises_likelihood(spark, days):
    rng = np.random.default_rng(3)
    power = 1.3
    dispersion = 15.0
    sale_counts = rng.poisson(days.truth ** (2 - power) / (dispersion * (2 - power)))
    y = rng.gamma(
        sale_counts * (2 - power) / (power - 1),
        dispersion * (power - 1) * days.truth ** (power - 1),
    )
    train_df = materialize_usable_rows(
        spark.createDataFrame(days.assign(**{TARGET_COLUMN: y})).repartition(2)
    )
    model = fit_additive_model(train_df, power=None)
    assert model.power == pytest.approx(power, abs=0.04)

    pdf = with_log_likelihood(
        model.predict(train_df), model.power, model.dispersion
    ).toPandas()
    y_and_mean = pdf[TARGET_COLUMN].to_numpy(), pdf.fitted.to_numpy()
    for power_offset, dispersion_factor in (
        (0.02, 0.9),
        (-0.02, 1.1),
        (0, 1.05),
        (0, 0.95),
    ):
        perturbed_log_density = log_density(
            *y_and_mean,
            model.power + power_offset,
            model.dispersion * dispersion_factor,
        )
        assert perturbed_log_density.sum() < pdf.log_likelihood.sum()


def test_model_selection_detects_associate_slopes_and_saves_best_model(
    spark, tmp_path, days
):
    rng = np.random.default_rng(5)
    ln_tenure = rng.uniform(0, 4, N_ROWS)
    associate_slopes = rng.normal(0, 0.2, N_ASSOCIATES)[
        days.sales_associate.astype(int)
    ]
    mean = np.exp(4 + learning_curve(ln_tenure) + associate_slopes * (ln_tenure - 2))
    simulated_pdf = days.assign(
        ln_tenure=ln_tenure,
        truth=mean,
        **{TARGET_COLUMN: sample_tweedie_sales(rng, mean)},
    )
    train_df = materialize_usable_rows(
        spark.createDataFrame(simulated_pdf).repartition(2), "truth"
    )

    results = {
        row.candidate: row
        for row in select_additive_model(train_df, str(tmp_path)).collect()
    }
    assert [name for name, row in results.items() if row.is_best] == [
        "associate_slopes"
    ]
    assert results["base"].aic < results["linear_tenure"].aic
    assert results["weekday_slopes"].effective_df - results[
        "base"
    ].effective_df == pytest.approx(6, abs=1.5)
    pdf = AdditiveModel.load(spark, str(tmp_path)).predict(train_df).toPandas()
    assert deviance(pdf[TARGET_COLUMN], pdf.fitted) == pytest.approx(
        results["associate_slopes"].deviance
    )
    assert np.std(np.log(pdf.fitted / pdf.truth)) < 0.12


def test_residual_diagnostics_match_reference_formulas(spark, tmp_path, model, rows):
    model.save(str(tmp_path / "model"))
    keyed_df = rows.selectExpr("*", "row AS goal_row", "bigint(NULL) AS report_row")
    pdf = (
        check_additive_model(keyed_df, str(tmp_path / "model"), str(tmp_path / "bins"))
        .orderBy("rank_nbr")
        .toPandas()
    )
    y = pdf[TARGET_COLUMN]
    residuals = pdf.deviance_residual
    assert (
        residuals.is_monotonic_increasing
        and (np.sign(residuals) == np.sign(y - pdf.fitted)).all()
    )
    assert np.sum(residuals**2) == pytest.approx(deviance(y, pdf.fitted))
    np.testing.assert_allclose(
        pdf.normal_quantile,
        [NormalDist().inv_cdf((n + 0.5) / N_ROWS) for n in range(N_ROWS)],
    )
    np.testing.assert_allclose(pdf.rmse, np.sqrt(np.mean((y - pdf.fitted) ** 2)))
    np.testing.assert_allclose(
        pdf.mape, 100 * np.mean(np.abs(1 - pdf.fitted[y > 0] / y[y > 0]))
    )
    bin_counts = {
        row.bin_nbr: row.n_rows
        for row in StoredTable(spark, str(tmp_path / "bins")).read().collect()
    }
    assert [bin_counts.get(bin_nbr, 0) for bin_nbr in range(1, 51)] == list(
        np.histogram(residuals, 50)[0]
    )


def test_partial_effect_is_centred_and_confidence_band_covers_true_curve(
    model, rows, fitted
):
    pdf = fitted.orderBy("ln_tenure").toPandas()
    curve = additive_curves.partial_effect(model, rows).toPandas()
    endpoints = [0, -1]
    centred_effect = pdf.tenure_effect - pdf.tenure_effect.mean()
    np.testing.assert_allclose(
        curve.ln_tenure, np.linspace(*pdf.ln_tenure.iloc[endpoints], 100)
    )
    np.testing.assert_allclose(
        curve.partial_effect.iloc[endpoints], centred_effect.iloc[endpoints]
    )
    basis = (
        fitted.orderBy("ln_tenure").selectExpr(*model.design.terms["tenure"]).toPandas()
    )
    last_basis_row = (basis - basis.mean()).iloc[-1].to_numpy()
    assert curve.std_error.iloc[-1] ** 2 == pytest.approx(
        last_basis_row @ model.covariance[1:4, 1:4] @ last_basis_row
    )
    true_effect = learning_curve(curve.ln_tenure) - learning_curve(pdf.ln_tenure).mean()
    assert true_effect.between(curve.lower_95, curve.upper_95).mean() > 0.8


def test_start_curve_matches_fitted_effect_up_to_latest_shift_start(
    model, rows, fitted
):
    curve_df = additive_curves.compute_effect_curve(
        model, additive_curves.compute_reference_values(rows), "start"
    )
    expected_df = fitted.selectExpr(
        "double(hours_since_open) AS hours_since_open", "start_effect"
    ).distinct()
    assert curve_df.count() == 4 * 7 + 1
    assert_rows_equal(
        curve_df.where("hours_since_open % 1 = 0").select(expected_df.columns),
        expected_df,
    )


def test_backtest_sums_duplicate_keys_and_skips_days_with_null_goal(fitted):
    with_null_goals_df = fitted.selectExpr(
        "* EXCEPT (goal)", "if(row % 9 = 0, NULL, goal) AS goal"
    )
    pdf = with_null_goals_df.toPandas().eval("new_goal = fitted * goal_hours")
    totals = pdf.groupby(list(ASSOCIATE_DAY_KEYS))[["gross_sales", "goal", "new_goal"]]
    totals = totals.agg(lambda values: values.sum(skipna=False)).dropna()
    rmses = [
        np.sqrt(np.mean((totals.gross_sales - totals[goal_col]) ** 2))
        for goal_col in ("goal", "new_goal")
    ]
    assert tuple(
        additive_checks.backtest_goals(with_null_goals_df).first()
    ) == pytest.approx((len(totals), *rmses))


def test_correctly_specified_model_is_calibrated(model, fitted):
    bands = additive_checks.compute_calibration(model, fitted, bands=3).collect()
    assert [band.n_rows for band in bands] == [N_ROWS // 3] * 3
    for band in bands:
        assert band.mean_actual == pytest.approx(band.mean_fitted, rel=0.06)
        assert band.scaled_variance == pytest.approx(1, abs=0.15)
        assert band.zero_share == pytest.approx(band.expected_zero_share, abs=0.02)


def test_wald_tests_distinguish_real_from_null_effects(model):
    p_values = {
        row.term: row.p_value
        for row in additive_checks.compute_wald_tests(model).collect()
    }
    assert p_values.pop("start") > 0.05
    assert max(p_values.values()) < 0.05


def test_p_values_for_weak_and_null_id_effects_match_permutation_test(spark, days):
    def compute_p_values(effect_std: float, seed: int) -> tuple[float, float]:
        rng = np.random.default_rng(seed)
        associate = np.arange(N_ROWS) % 750
        y = sample_tweedie_sales(
            rng, np.exp(5 + rng.normal(0, effect_std, 750)[associate])
        )
        df = spark.createDataFrame(
            days.assign(sales_associate=associate.astype(str), **{TARGET_COLUMN: y})
        )
        wald_df = additive_checks.compute_wald_tests(
            fit_additive_model(materialize_usable_rows(df.repartition(2)))
        )
        samples = [y, *(rng.permutation(y) for _ in range(4000))]
        observed, *permuted = (
            np.var(np.bincount(associate, sample)) for sample in samples
        )
        return wald_df.where("term = 'associate'").first().p_value, np.mean(
            np.array(permuted) >= observed
        )

    weak_p, null_p = run_concurrently(
        spark, partial(compute_p_values, 0.15, 3), partial(compute_p_values, 0.0, 2)
    )
    assert weak_p[1] < 0.05 and weak_p[0] == pytest.approx(weak_p[1], abs=0.01)
    assert null_p[1] > 0.1 and null_p[0] == pytest.approx(null_p[1], abs=0.15)


@pytest.mark.parametrize(
    ("statistic", "freedom"), [(3.841, 1), (5.991, 2), (18.307, 10), (1074.679, 1000)]
)
def test_chi_square_tail_matches_tabulated_critical_values(statistic, freedom):
    assert additive_checks.chi_square_tail(statistic, freedom) == pytest.approx(
        0.05, abs=0.003
    )


def test_concurvity_matches_dense_projections(model, fitted):
    pdf = fitted.toPandas()
    bases = {
        name: fitted.selectExpr(*columns).toPandas()
        for name, columns in model.design.terms.items()
    }
    bases |= {
        "store": one_hot_encode(pdf.store_number),
        "associate": one_hot_encode(pdf.sales_associate),
    }

    def orthonormalise(matrix) -> np.ndarray:
        left_vectors, singular_values, _ = np.linalg.svd(
            matrix - matrix.mean(), full_matrices=False
        )
        return left_vectors[:, singular_values > 1e-8]

    def dense_concurvity(left, right) -> float:
        return np.linalg.norm(orthonormalise(left).T @ orthonormalise(right), 2) ** 2

    results = additive_checks.compute_concurvity(model, fitted).collect()
    assert len(results) == 30
    for term, other_term, observed, worst in results:
        assert observed == pytest.approx(
            dense_concurvity(pdf[[f"{term}_effect"]], bases[other_term]), abs=1e-6
        )
        if {term, other_term} != {"store", "associate"}:
            assert worst == pytest.approx(
                dense_concurvity(bases[term], bases[other_term]), abs=1e-6
            )


def test_concurvity_reuses_materialized_predictions_across_passes(model, rows):
    with mock.patch.object(
        additive_checks, "cross_products", wraps=additive_checks.cross_products
    ) as spy:
        additive_checks.compute_concurvity(model, model.predict(rows))
    (input_files,) = {
        frozenset(call.args[0].inputFiles()) for call in spy.call_args_list
    }
    assert input_files.isdisjoint(model.id_effects.inputFiles())


def test_effect_curve_matches_reference_prediction_and_band_matches_posterior_draws(
    model, rows, days
):
    reference_values = additive_curves.compute_reference_values(rows)
    assert reference_values["store_manager_goal"] == pytest.approx(
        days.store_manager_goal.median()
    )
    assert reference_values["day_of_week"] == days.day_of_week.mode()[0]

    curve_df = additive_curves.compute_effect_curve(model, reference_values)
    constant_exprs = (
        f"{value}D AS {name}"
        for name, value in reference_values.items()
        if name != "ln_tenure"
    )
    grid_df = curve_df.selectExpr(
        "grid_nbr",
        "ln_tenure",
        "'' AS store_number",
        "'' AS sales_associate",
        *constant_exprs,
    )
    common_columns = ["grid_nbr", "tenure_effect", "fitted"]
    assert_rows_equal(
        curve_df.select(common_columns), model.predict(grid_df).select(common_columns)
    )

    point = curve_df.where("grid_nbr = 2000").first()
    draws = (
        additive_curves.sample_posterior_curves(model, reference_values, n_draws=100)
        .where("grid_nbr = 2000")
        .toPandas()
    )
    assert point.ln_tenure == 4 and point.lower_95 < point.fitted < point.upper_95
    margin = math.log(point.upper_95 / point.fitted)
    assert 1.96 * np.log(draws.fitted).std() == pytest.approx(margin, rel=0.25)


def test_fit_is_finite_on_single_row_and_raises_on_all_zero_sales(rows):
    single_row_df = materialize_usable_rows(rows.where(f"{TARGET_COLUMN} > 0").limit(1))
    single_row_model = fit_additive_model(single_row_df)
    assert single_row_model.predict(single_row_df).first().fitted == pytest.approx(
        single_row_df.first()[TARGET_COLUMN]
    )
    curve = additive_curves.compute_effect_curve(
        single_row_model, additive_curves.compute_reference_values(single_row_df)
    ).toPandas()
    assert np.isfinite(curve.to_numpy()).all()
    with pytest.raises(NothingToLearn):
        fit_additive_model(materialize_usable_rows(rows.where(f"{TARGET_COLUMN} = 0")))
