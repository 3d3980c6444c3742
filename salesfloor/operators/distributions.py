"""Distribution analysis: summary statistics, histograms, outliers and correlations.

Most of these functions scan their input more than once, so pass a stored or materialized DataFrame.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import bucketize
from salesfloor.functions.literals import array_of, double_literal
from salesfloor.operators.grouping import aggregate, unpivot_columns
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.ordering import QUARTILES, compute_exact_quantiles
from salesfloor.workspace import materialize

# Sales at or above this quantile are bulk orders and booking errors rather than regular sales.
EXTREME_QUANTILE = 0.99999
IQR_MULTIPLIER = Fraction(3, 2)

# Upper edges and labels of the log10 tenure bins. The last bin is unbounded, so it has a label but no edge.
LOG_TENURE_BIN_EDGES = (0.25, 0.5, 0.75, 1.0, 1.25)
LOG_TENURE_BIN_LABELS = (
    "<0.25",
    "0.25-0.50",
    "0.50-0.75",
    "0.75-1.00",
    "1.00-1.25",
    ">1.25",
)


@dataclass(frozen=True)
class BoxPlot:
    """Exact quartiles and the IQR fences used for outlier detection."""

    q1: Fraction
    median: Fraction
    q3: Fraction

    @classmethod
    def of(cls, df: DataFrame, column: str, repeats: str = "1") -> "BoxPlot":
        """Compute a column's quartiles. They default to 0 if it has no values, and hence no outliers."""
        quartiles = compute_exact_quantiles(df, [column], QUARTILES, repeats)
        return cls(*quartiles.get(column, [Fraction()] * 3))

    @property
    def lower_fence(self) -> Fraction:
        """Lower outlier bound, ``Q1 - 1.5 * IQR``."""
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper_fence(self) -> Fraction:
        """Upper outlier bound, ``Q3 + 1.5 * IQR``."""
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)

    def fence_columns(self) -> list[str]:
        """Return the lower and upper fences as aliased SQL literals."""
        return [
            f"{double_literal(self.lower_fence)} AS lower_fence",
            f"{double_literal(self.upper_fence)} AS upper_fence",
        ]


def filter_below_quantile(
    df: DataFrame, amount_col: str, probability: float
) -> DataFrame:
    """Keep rows where the monetary column ``amount_col`` is strictly below its exact quantile."""
    (cutoff,) = compute_exact_quantiles(df, [amount_col], [probability]).get(
        amount_col, [Fraction()]
    )
    return df.filter(_cents_below_expr(amount_col, cutoff))


def find_iqr_outliers(df: DataFrame, amount_col: str) -> DataFrame:
    """Return rows where the monetary column ``amount_col`` is an outlier, adding the quartiles and fences."""
    box_plot = BoxPlot.of(df, amount_col)
    is_low_outlier = _cents_below_expr(amount_col, box_plot.lower_fence)
    is_high_outlier = _cents_below_expr(f"-{amount_col}", -box_plot.upper_fence)
    return df.filter(f"{is_low_outlier} OR {is_high_outlier}").selectExpr(
        "*",
        f"{double_literal(box_plot.q1)} AS q1_value",
        f"{double_literal(box_plot.median)} AS median_value",
        f"{double_literal(box_plot.q3)} AS q3_value",
        *box_plot.fence_columns(),
    )


def compute_summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    values_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    quartiles = compute_exact_quantiles(values_df, columns, QUARTILES)

    def summary_expr(name: str) -> str:
        q1, median, q3 = map(double_literal, quartiles.get(name, [None] * 3))
        return f"""struct(
            '{name}' AS measure, count({name}) AS n_values, avg({name}) AS mean_value,
            stddev_samp({name}) AS stddev_value, min({name}) AS min_value, {q1} AS q1_value,
            {median} AS median_value, {q3} AS q3_value, max({name}) AS max_value)"""

    summary_df = aggregate(
        values_df, [], summaries=array_of(map(summary_expr, columns))
    )
    return summary_df.selectExpr("inline(summaries)")


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Compute equal-width histograms of two-decimal columns from min to max, including empty bins.

    Binning is exact: a value on an edge falls in the upper bin, and the maximum falls in the last bin.
    """
    decimal_df = df.selectExpr(
        *(f"CAST({name} AS DECIMAL(28,2)) AS {name}" for name in columns)
    )
    values_df = unpivot_columns(decimal_df, columns).filter("value IS NOT NULL")
    bounds_df = aggregate(
        values_df, ["measure"], low="min(value)", span="max(value) - min(value)"
    )
    broadcast_bounds_df = bounds_df.hint("broadcast")

    bin_expr = f"if(span = 0, {num_bins}, least((value - low) * {num_bins} DIV span + 1, {num_bins}))"
    binned_df = values_df.join(broadcast_bounds_df, "measure").selectExpr(
        "*", f"int({bin_expr}) AS bin_nbr"
    )
    counts_df = aggregate(binned_df, ["measure", "bin_nbr"], n_rows="count(1)")
    all_bins_df = bounds_df.selectExpr(
        "*", f"explode(sequence(1, {num_bins})) AS bin_nbr"
    )
    return all_bins_df.join(counts_df, ["measure", "bin_nbr"], "left").selectExpr(
        "measure",
        "bin_nbr",
        f"double(low * {num_bins} + span * (bin_nbr - 1)) / {num_bins} AS bin_low",
        f"double(low * {num_bins} + span * bin_nbr) / {num_bins} AS bin_high",
        "coalesce(n_rows, 0) AS n_rows",
    )


def count_category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``feature`` and ``category``, including null, and add each feature's non-null cardinality."""
    long_df = unpivot_columns(
        df.selectExpr(*(f"string({name}) AS {name}" for name in columns)), columns
    )
    counts_df = materialize(
        aggregate(
            long_df.toDF("feature", "category"),
            ["feature", "category"],
            n_rows="count(1)",
        )
    )
    return join_lookup(
        counts_df,
        aggregate(counts_df, ["feature"], n_levels="count(category)"),
        ["feature"],
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over complete rows; null if either column is constant."""
    values_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    ).dropna()

    def correlation_expr(a: str, b: str) -> str:
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        pearson_expr = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        return f"""struct('{a}' AS column_a, '{b}' AS column_b, count(1) AS n_rows,
            if({both_vary}, greatest(-1, least(1, {pearson_expr})), NULL) AS correlation)"""

    pairs_expr = array_of(
        correlation_expr(a, b) for a, b in combinations(sorted(columns), 2)
    )
    return aggregate(values_df, [], pairs=pairs_expr).selectExpr("inline(pairs)")


def count_by_log_tenure_bin(features_df: DataFrame) -> DataFrame:
    """Count associate-days and distinct associates per log tenure bin, including empty bins."""
    bin_ids = [str(bin_id) for bin_id in range(1, len(LOG_TENURE_BIN_LABELS) + 1)]
    bin_expr = bucketize(
        "log_tenure", zip(LOG_TENURE_BIN_EDGES, bin_ids[:-1], strict=True), bin_ids[-1]
    )
    binned_df = features_df.selectExpr(
        f"{bin_expr} AS band_nbr", "sales_associate", "1 AS is_row"
    )
    all_bins_df = features_df.sparkSession.sql(
        f"SELECT explode({array_of(bin_ids)}) AS band_nbr"
    )
    counts_df = aggregate(
        binned_df.unionByName(all_bins_df, allowMissingColumns=True),
        ["band_nbr"],
        n_rows="count(is_row)",
        n_associates="count(DISTINCT sales_associate)",
    )
    labels_expr = array_of(f"'{label}'" for label in LOG_TENURE_BIN_LABELS)
    return counts_df.selectExpr(
        "band_nbr", f"{labels_expr}[band_nbr - 1] AS band", "n_rows", "n_associates"
    )


def _cents_below_expr(amount_expr: str, threshold: Fraction) -> str:
    """Build an exact less-than predicate between a whole-cent amount and a threshold of any precision."""
    return f"{amount_expr} < {Decimal(math.ceil(threshold * 100)).scaleb(-2):f}BD"
