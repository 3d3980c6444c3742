"""Joins that handle data skew caused by a hot store, associate or duplicate key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.arithmetic import all_not_null
from salesfloor.operators.grouping import aggregate
from salesfloor.workspace import materialize_as_table

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
# Target rows per salt bucket. Joining a bucket from each side gives a task about a million rows at a time.
ROWS_PER_SLICE = 1000

_ROW_OVERHEAD_BYTES = 96
_SAMPLED_ROWS_PER_SLICE = 20


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys``, adding its non-key columns.

    Spark broadcasts the lookup table if it measures it as small. Otherwise, adaptive query execution
    (AQE) splits the skewed keys of ``df`` across tasks, but only if both sides come directly from a
    shuffle, which a table just grouped by the same keys does not. Null-safe equality (``<=>``)
    forces that shuffle, so it is used even when null keys must not match.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def table_size_expr(key_col: str) -> str:
    """Build a SQL aggregate estimating the in-memory bytes of a table with a string key and a few numeric columns."""
    return f"coalesce(sum(coalesce(octet_length({key_col}), 0) + {_ROW_OVERHEAD_BYTES}), 0)"


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast ``df`` if it is within the threshold, avoiding a shuffle when Spark cannot tell it is small."""
    return F.broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df


class KeyJoinChain:
    """A chain of left joins on one business key that should be unique but may have duplicates.

    Normally these are plain joins, which share one shuffle with each other and with any aggregation
    on the same key. Heavily duplicated keys are salted on both sides, so each left bucket is joined
    to each right bucket. AQE cannot handle this skew: it never splits the right side of a left join,
    and it detects skew from input size, whereas the output size is the product of both sides.
    """

    def __init__(
        self,
        keys: Sequence[str],
        sources: Mapping[str, DataFrame],
        rows_per_slice: int = ROWS_PER_SLICE,
    ):
        """Detect skewed keys in ``sources``, the tables with duplicate keys, keyed by row ID column name.

        Detection uses a deterministic sample, which affects only partitioning and not the join result.
        """
        self._keys = list(keys)
        self._row_ids = list(sources)
        stride = max(1, rows_per_slice // _SAMPLED_ROWS_PER_SLICE)
        sample_dfs = (
            df.filter(f"pmod(hash({row_id}), {stride}) = 0").selectExpr(
                *keys, f"'{row_id}' AS source"
            )
            for row_id, df in sources.items()
        )
        salt_count_exprs = {
            f"_slices_{row_id}": f"greatest(1, ceil(count_if(source = '{row_id}') * {stride} / {rows_per_slice}))"
            for row_id in sources
        }
        salt_counts_df = aggregate(
            reduce(lambda acc, df: acc.union(df), sample_dfs), keys, **salt_count_exprs
        )
        skewed_keys_df = salt_counts_df.filter(
            " OR ".join(f"{name} > 1" for name in salt_count_exprs)
        )
        self._heavy = (
            None if skewed_keys_df.isEmpty() else materialize_as_table(skewed_keys_df)
        )

    def left(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Left join ``right_df``, adding its non-key columns with one row per match. Null keys never match."""
        output_cols = [
            *left_df.columns,
            *(name for name in right_df.columns if name not in self._keys),
        ]
        if self._heavy is None:
            return left_df.join(right_df, self._keys, "left").selectExpr(*output_cols)

        def get_row_id_cols(df: DataFrame) -> list[str]:
            return [name for name in self._row_ids if name in df.columns]

        def salt_count_expr(df: DataFrame) -> str:
            return " * ".join(
                ["1L", *(f"_slices_{name}" for name in get_row_id_cols(df))]
            )

        n_right = f"if({all_not_null(self._keys)}, {salt_count_expr(right_df)}, 1)"
        skew_df = self._heavy.selectExpr(
            *self._keys,
            f"{salt_count_expr(left_df)} AS _n_down",
            f"{n_right} AS _n_across",
        )

        def add_salt(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
            return join_lookup(df, skew_df, self._keys, nulls_match=True).selectExpr(
                "*",
                f"pmod(xxhash64({', '.join(['0', *get_row_id_cols(df)])}), coalesce(_n_{hash_axis}, 1)) AS _{hash_axis}",
                f"explode(sequence(0, coalesce(_n_{explode_axis}, 1) - 1)) AS _{explode_axis}",
            )

        salted_df = add_salt(right_df, "across", "down").selectExpr(
            "* EXCEPT (_n_down, _n_across)", "true AS _found"
        )
        joined_df = add_salt(left_df, "down", "across").join(
            salted_df, [*self._keys, "_down", "_across"], "left"
        )
        # A key salted on the right side matches in at least one bucket, so drop its unmatched left replicas.
        return joined_df.filter("_found OR coalesce(_n_across, 1) = 1").selectExpr(
            *output_cols
        )
