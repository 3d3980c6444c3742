"""Ratios and sums with explicit handling of nulls and division by zero."""

from collections.abc import Iterable

from salesfloor.functions.literals import double_literal


def cast_to_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def money_sum(amount: str) -> str:
    """Return the exact sum of an amount, or null if there are no non-null values."""
    return cast_to_money(f"sum({amount})")


def fast_money_sum(amount: str) -> str:
    """Return the same total as :func:`money_sum`, optimized for high-volume line items.

    Spark sums decimals with precision up to 8 as primitive integers, and wider ones as objects at
    several times the cost. Whole millions, which are rare, are therefore summed separately.
    """
    narrow_amount = f"try_cast({amount} AS DECIMAL(8,2))"
    remainder = f"coalesce({narrow_amount}, CAST({amount} % 1000000 AS DECIMAL(8,2)))"
    millions = f"if({narrow_amount} IS NULL, {amount} DIV 1000000, 0)"
    return cast_to_money(f"sum({remainder}) + sum({millions}) * 1000000BD")


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null for a zero denominator."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 for a zero denominator and null if either operand is null."""
    is_division_by_zero = f"({denominator}) = 0 AND ({numerator}) IS NOT NULL"
    return f"if({is_division_by_zero}, 0D, {ratio(numerator, denominator)})"


def money_per_hour(amount: str, hours: str) -> str:
    """Return the hourly rate rounded to cents (half away from zero), or 0 for zero hours.

    The amount is downcast first so that the quotient keeps enough scale to avoid double rounding.
    """
    return cast_to_money(
        f"if({hours} = 0, 0, CAST({amount} AS DECIMAL(28,2)) / {hours})"
    )


def weighted_blend(weight: str, first: str, second: str) -> str:
    """Return the weighted average ``weight * first + (1 - weight) * second``."""
    return f"(({weight}) * ({first}) + (1 - ({weight})) * ({second}))"


def linear_combination(coefficients: Iterable[float], terms: Iterable[str]) -> str:
    """Return the sum of the terms, each multiplied by its coefficient."""
    pairs = zip(coefficients, terms, strict=True)
    return (
        "("
        + " + ".join(
            f"{double_literal(coefficient)} * ({term})" for coefficient, term in pairs
        )
        + ")"
    )


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def all_not_null(columns: Iterable[str]) -> str:
    """Return a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def bucketize(
    value: str, upper_bounds: Iterable[tuple[float, str]], default: str
) -> str:
    """Return the result of the first inclusive upper bound that covers the value, else ``default``."""
    cases = " ".join(
        f"WHEN {value} <= {bound} THEN {result}" for bound, result in upper_bounds
    )
    return f"CASE {cases} ELSE {default} END"
