"""Approximate quantiles for tables where a distributed sort is too expensive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from salesfloor.functions.literals import array_of, double_literal
from salesfloor.operators.distributions import EXTREME_QUANTILE
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.ordering import QUARTILES

QUARTILE_NAMES = ("q1", "median", "q3")
# Maximum rank error of a sketch, as a fraction of its input values.
RANK_ERROR = 0.0004

_TAIL_START = 0.999
_TAIL_STEPS = 1000


def compute_approx_quantiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the quartiles and extreme-value cutoff of each column using small mergeable sketches.

    A single sketch accurate enough for the cutoff would take megabytes per task. Instead, the first pass
    finds the quartiles and the 99.9th percentile, and the second sketches only the values above that
    percentile, which gives the cutoff a relative rank error of about 1e-6.
    """
    values_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    first_pass = values_df.approxQuantile(
        list(columns), [*QUARTILES, _TAIL_START], RANK_ERROR
    )

    estimate_exprs = []
    for name, quantiles in zip(columns, first_pass, strict=True):
        *quartiles, tail_start = map(double_literal, quantiles or [None] * 4)
        build_struct = partial(_quantile_struct_expr, name)
        estimate_exprs += map(build_struct, QUARTILE_NAMES, QUARTILES, quartiles)
        estimate_exprs.append(
            build_struct(
                "cutoff", EXTREME_QUANTILE, _tail_cutoff_expr(name, tail_start)
            )
        )
    second_pass = aggregate(values_df, [], estimates=array_of(estimate_exprs))
    return second_pass.selectExpr("inline(estimates)").filter("n_values > 0")


def _quantile_struct_expr(
    column: str, quantile_name: str, probability: float, value: str
) -> str:
    return f"""struct('{column}' AS measure, '{quantile_name}' AS quantile_name,
        {probability}D AS probability, count({column}) AS n_values, {value} AS approx_value)"""


def _tail_cutoff_expr(column: str, tail_start: str) -> str:
    """Build SQL that selects the cutoff from evenly spaced quantiles of the values above ``tail_start``."""
    tail_filter = f"FILTER (WHERE {column} > {tail_start})"
    probabilities = array_of(
        f"{step / _TAIL_STEPS}D" for step in range(_TAIL_STEPS + 1)
    )
    tail_quantiles = f"percentile_approx({column}, {probabilities}, {int(1 / RANK_ERROR)}) {tail_filter}"
    fraction_above = f"try_divide((1 - {EXTREME_QUANTILE}D) * count({column}), count(1) {tail_filter})"
    cutoff_index = f"int(floor((1 - {fraction_above}) * {_TAIL_STEPS}))"
    return f"if({fraction_above} < 1, {tail_quantiles}[{cutoff_index}], {tail_start})"
