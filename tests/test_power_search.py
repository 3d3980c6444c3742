"""Tests for Tweedie power parameter estimation on simulated data."""

from functools import partial
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from salesfloor.models import tweedie_density
from salesfloor.settings import TARGET_COLUMN


@pytest.fixture(scope="module")
def days() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    mean = rng.lognormal(4.5, 0.4, 5000)
    sale_counts = rng.poisson(mean**0.7 / (15 * 0.7))
    return pd.DataFrame(
        {
            TARGET_COLUMN: rng.gamma(sale_counts * 0.7 / 0.3, 15 * 0.3 * mean**0.3),
            "fitted": mean,
        }
    )


def row_by_row(days, candidates):
    observed_and_fitted = days[TARGET_COLUMN].to_numpy(), days.fitted.to_numpy()
    return np.array(
        [
            tweedie_density.log_density(*observed_and_fitted, *candidate).sum()
            for candidate in candidates
        ]
    )


def estimate_power_with_surrogate(surrogate_pdf, df):
    with mock.patch.object(
        tweedie_density,
        "_binned_likelihood",
        return_value=partial(row_by_row, surrogate_pdf),
    ):
        return tweedie_density.estimate_power_and_dispersion(df, 1.5, 6.0)


def test_single_likelihood_pass_matches_row_level_search(spark, days):
    df = spark.createDataFrame(days).coalesce(2)
    with mock.patch.object(
        tweedie_density, "_log_likelihoods", wraps=tweedie_density._log_likelihoods
    ) as likelihood_spy:
        estimate = tweedie_density.estimate_power_and_dispersion(df, 1.5, 6.0)
    assert likelihood_spy.call_count == 1
    assert estimate == pytest.approx(estimate_power_with_surrogate(days, df), rel=1e-12)


def test_search_is_repeated_when_surrogate_optimum_fails_verification(spark, days):
    df = spark.createDataFrame(days).coalesce(2)
    assert estimate_power_with_surrogate(
        days.assign(fitted=2 * days.fitted), df
    ) == pytest.approx(estimate_power_with_surrogate(days, df), rel=1e-12)
