"""Detection of duplicate business keys, which cause fan-out in downstream joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import all_not_null
from salesfloor.functions.literals import text_literal
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.shifts import (
    LATEST_VERSION_ORDER,
    SHIFT_COLUMNS,
    SHIFT_DETAIL_COLUMNS,
)
from salesfloor.settings import ASSOCIATE_DAY_KEYS


def summarise_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with counts of all rows, rows with a null key column, duplicate keys and surplus rows."""
    keys_not_null = all_not_null(keys)
    return aggregate(
        aggregate(df, keys, n_copies="count(1)"),
        [],
        n_rows="coalesce(sum(n_copies), 0)",
        null_key_rows=f"coalesce(sum(n_copies) FILTER (WHERE NOT {keys_not_null}), 0)",
        duplicate_keys=f"count_if({keys_not_null} AND n_copies > 1)",
        surplus_rows=f"coalesce(sum(n_copies - 1) FILTER (WHERE {keys_not_null}), 0)",
    )


def summarise_duplicates_by_source(
    sources: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Run :func:`summarise_duplicate_keys` on each named ``(df, keys)`` pair and union the results."""
    summary_dfs = (
        summarise_duplicate_keys(df, keys).selectExpr(
            f"{text_literal(name)} AS source_name", "*"
        )
        for name, (df, keys) in sources.items()
    )
    return reduce(DataFrame.union, summary_dfs)


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a duplicate, fully non-null key, adding ``n_copies``. Scans the input twice."""
    duplicate_keys_df = aggregate(df, keys, n_copies="count(1)").filter("n_copies > 1")
    return join_lookup(df, duplicate_keys_df, keys, "inner")


def find_duplicate_shifts(schedule_df: DataFrame) -> DataFrame:
    """Return all versions of duplicate shifts, with the distinct variant count and a flag on the retained row."""
    recency_expr = f"struct({', '.join(LATEST_VERSION_ORDER)}, shift_row)"
    variants_df = aggregate(
        schedule_df,
        [*ASSOCIATE_DAY_KEYS, *SHIFT_DETAIL_COLUMNS],
        n_copies="count(1)",
        latest=f"max({recency_expr})",
    )
    duplicates_df = aggregate(
        variants_df,
        ASSOCIATE_DAY_KEYS,
        n_copies="sum(n_copies)",
        n_variants="count(1)",
        kept_row="max(latest).shift_row",
    ).filter("n_copies > 1")
    return join_lookup(
        schedule_df, duplicates_df, ASSOCIATE_DAY_KEYS, "inner", nulls_match=True
    ).selectExpr(
        *SHIFT_COLUMNS, "n_copies", "n_variants", "shift_row = kept_row AS is_kept"
    )
