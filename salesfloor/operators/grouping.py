"""Aggregation and deduplication. Both use partial aggregation to reduce data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.literals import quote_identifier


def aggregate(df: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute each named SQL aggregate. With no keys, return exactly one row."""
    agg_cols = [
        F.expr(f"{expr} AS {quote_identifier(name)}")
        for name, expr in agg_exprs.items()
    ]
    return df.groupBy(*keys).agg(*agg_cols)


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], *rank_exprs: str
) -> DataFrame:
    """Keep the row with the highest ``rank_exprs`` values for each key; nulls rank last.

    Null keys compare equal. End the ranking with a unique tiebreaker column to make the result
    deterministic. Partial aggregation reduces even a hot key to one row per input partition.
    """
    columns = df.columns
    value_cols_sql = ", ".join(name for name in columns if name not in keys)
    deduplicated_df = aggregate(
        df,
        keys,
        _best=f"max_by(struct({value_cols_sql}), struct({', '.join(rank_exprs)}))",
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"_best.{name}" for name in columns)
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Keep the first row for each key, in ascending order of the integer ``order_cols``."""
    return deduplicate_by_rank(df, keys, *map(smallest, order_cols))


def smallest(int_expr: str) -> str:
    """Rank the smallest integer highest using bitwise NOT, which unlike negation cannot overflow."""
    return f"~{int_expr}"


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot columns of a common type into rows of ``measure`` (the column name) and ``value``."""
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    return df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (measure, value)", *passthrough_cols
    )
