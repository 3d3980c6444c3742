"""Tests comparing sketches, bootstrap confidence intervals and Q-Q points with reference values."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from salesfloor.operators.bootstrap import bootstrap_means
from salesfloor.operators.errors import compute_qq_points
from salesfloor.operators.sales import estimate_selling_days
from salesfloor.operators.sketches import compute_approx_quantiles
from salesfloor.session import create_local_df
from tests.comparing import assert_rows_equal


def test_approx_quantiles_are_within_rank_error(spark):
    df = spark.range(0, 600_000, 1, 5).selectExpr(
        "exp(randn(1)) AS skewed", "least(id % 100, 7) AS tied"
    )
    sorted_values = {
        name: np.sort(column) for name, column in df.toArrow().to_pandas().items()
    }
    estimates = compute_approx_quantiles(df, df.columns).collect()
    assert len(estimates) == 8
    for row in estimates:
        left, right = (
            np.searchsorted(sorted_values[row.measure], row.approx_value, s)
            for s in ("left", "right")
        )
        rank_tolerance = (
            0.000005 if row.quantile_name == "cutoff" else 0.001
        ) * row.n_values + 1
        assert left < right
        assert (
            left + 1 - rank_tolerance
            <= row.probability * row.n_values
            <= right + rank_tolerance
        )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(120_000).selectExpr(
        "DATE '2026-01-30' + int(id DIV 40000) AS business_date",
        "string(id % 40000) AS sales_associate",
    )
    excluded_df = spark.sql(
        "SELECT * FROM VALUES (NULL, '1'), (DATE '2026-01-30', '999900000')"
    )
    baseline_df = estimate_selling_days(lines_df.union(excluded_df))
    assert {row.sales_month: row.n_lines for row in baseline_df.collect()} == {
        "2026-01": 80_000,
        "2026-02": 40_000,
        "all": 120_000,
    }
    for row in baseline_df.collect():
        assert row.approx_associates == pytest.approx(40_000, rel=0.03)
        assert row.approx_selling_days == pytest.approx(row.n_lines, rel=0.03)
    with_duplicates_df = estimate_selling_days(lines_df.union(lines_df).repartition(3))
    assert_rows_equal(baseline_df.drop("n_lines"), with_duplicates_df.drop("n_lines"))


@pytest.mark.parametrize("values_per_shard", [4096, 16])
def test_bootstrap_intervals_match_numpy_resampling(spark, values_per_shard):
    rng = np.random.default_rng(3)
    groups = {
        "skewed": rng.exponential(10, 300).round(2),
        "mostly zero": np.append(np.zeros(150), rng.normal(0, 50, 50).round(2)),
        "single": np.array([4.25]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_df(
        spark, [*rows, ("single", None), (None, 1.0)], "name string, amount double"
    )
    intervals = bootstrap_means(
        df, "name", "amount", values_per_shard=values_per_shard
    ).toArrow()
    assert sorted(intervals["name"].to_pylist()) == sorted(groups)
    for interval in intervals.to_pylist():
        values = groups[interval["name"]]
        expected_bounds = np.quantile(
            rng.choice(values, (20_000, len(values))).mean(axis=1), [0.025, 0.975]
        )
        standard_error = values.std() / math.sqrt(len(values))
        assert [interval["band_low"], interval["band_high"]] == pytest.approx(
            expected_bounds, abs=0.4 * standard_error
        )
        assert (interval["n_values"], interval["mean_value"]) == pytest.approx(
            (len(values), values.mean())
        )
    repartitioned_df = bootstrap_means(
        df.repartition(4), "name", "amount", values_per_shard=values_per_shard
    )
    assert_rows_equal(repartitioned_df, intervals)


@pytest.mark.parametrize(
    "residuals", [[3.0], [2.0, -1.0], [0.0, 5.0, 0.0, -2.5, 40.0, 1.0, 0.0]]
)
def test_qq_points_match_reference_formula(spark, residuals):
    rows = [
        (row_id, None, 10.0 + residual, 10.0)
        for row_id, residual in enumerate(residuals)
    ]
    schema = "goal_row bigint, report_row bigint, sales_per_goal_hour double, `my forecast` double"
    points = sorted(
        compute_qq_points(create_local_df(spark, rows, schema), "my forecast").collect()
    )

    n = len(residuals)
    positions = [(rank - 0.3175) / (n + 0.365) for rank in range(1, n + 1)]
    positions[0], positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    quantiles = [NormalDist().inv_cdf(position) for position in positions]
    fitted_line = (
        list(np.polyval(np.polyfit(quantiles, sorted(residuals), 1), quantiles))
        if n > 1
        else [None]
    )
    expected = zip(
        range(1, n + 1),
        sorted(residuals),
        positions,
        quantiles,
        fitted_line,
        strict=True,
    )
    assert [tuple(point) for point in points] == [
        pytest.approx(point) for point in expected
    ]
