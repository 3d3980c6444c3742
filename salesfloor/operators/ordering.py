"""Global row numbers and exact quantiles without a single-partition sort.

Rows are range-partitioned and each partition is sorted independently. Only the partition sizes are
collected to the driver, where they provide the offsets between local and global positions.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from salesfloor.functions.literals import array_of
from salesfloor.operators.grouping import aggregate, unpivot_columns
from salesfloor.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame whose ``row_position`` runs from 1 to ``count`` without gaps."""

    rows: DataFrame
    count: int

    def first(self, n: int) -> "NumberedRows":
        """Return the first ``n`` rows by position."""
        return NumberedRows(
            self.rows.filter(f"row_position <= {n}"), min(n, self.count)
        )


def assign_row_numbers(df: DataFrame, order_cols: Sequence[str]) -> NumberedRows:
    """Assign global row numbers in ascending order of ``order_cols``, nulls first.

    End with unique tiebreaker columns: they make the order deterministic and let a skewed value span partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS _place",
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(pid, 0)
        for pid in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, row_count = accumulate(ordered_sizes, initial=0)
    numbered_df = partitioned_df.selectExpr(
        "*", f"{array_of(offsets)}[_range] + _place + 1 AS row_position"
    )
    return NumberedRows(numbered_df.drop("_range", "_place"), row_count)


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    repeats: str = "1",
) -> dict[str, list[Fraction]]:
    """Compute each column's quantiles as fractions, interpolating linearly at position ``p * (n - 1)``.

    The columns must share a numeric type. Nulls are ignored, and columns with no values are omitted
    from the result. ``repeats`` is a SQL expression for each row's frequency weight.
    """
    values_df = unpivot_columns(df, columns, f"{repeats} AS repeats").filter(
        "value IS NOT NULL"
    )
    partitioned_df = materialize(
        aggregate(values_df, ["measure", "value"], repeats="sum(repeats)")
        .repartitionByRange("measure", "value")
        .selectExpr("*", "spark_partition_id() AS _range")
    )
    partition_sizes = defaultdict(dict)
    for measure, pid, size in (
        partitioned_df.groupBy("measure", "_range").sum("repeats").collect()
    ):
        partition_sizes[measure][pid] = size

    quantile_positions = {
        measure: [Fraction(str(p)) * (sum(sizes.values()) - 1) for p in probabilities]
        for measure, sizes in partition_sizes.items()
    }
    rank_locations = {
        (measure, rank): _locate_rank(rank, partition_sizes[measure])
        for measure, positions in quantile_positions.items()
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }
    values_by_rank = _fetch_values_at_positions(partitioned_df, rank_locations)

    def interpolate(measure: str, position: Fraction) -> Fraction:
        lower = values_by_rank[measure, math.floor(position)]
        upper = values_by_rank[measure, math.ceil(position)]
        return lower + position % 1 * (upper - lower)

    return {
        name: [interpolate(name, pos) for pos in positions]
        for name, positions in quantile_positions.items()
    }


def _locate_rank(rank: int, partition_sizes: dict[int, int]) -> tuple[int, int]:
    """Convert a zero-based global rank to a partition ID and the rank within that partition."""
    for pid, size in sorted(partition_sizes.items()):
        if rank < size:
            return pid, rank
        rank -= size
    raise IndexError("The rank lies beyond the last value")


def _fetch_values_at_positions(
    partitioned_df: DataFrame, rank_locations: dict[tuple[str, int], tuple[int, int]]
) -> dict[tuple[str, int], Fraction]:
    """Fetch the value at each rank location, sorting only the partitions that contain one."""
    if not rank_locations:
        return {}
    partition_ids_sql = ", ".join(
        str(pid) for pid in sorted({pid for pid, _ in rank_locations.values()})
    )
    cumulative_df = partitioned_df.filter(
        f"_range IN ({partition_ids_sql})"
    ).selectExpr(
        "*",
        "sum(repeats) OVER (PARTITION BY measure, _range ORDER BY value) AS through",
    )
    value_exprs = (
        f"min(value) FILTER (WHERE measure = '{measure}' AND _range = {pid} AND through > {local_rank})"
        for (measure, _), (pid, local_rank) in rank_locations.items()
    )
    (values,) = cumulative_df.selectExpr(array_of(value_exprs)).first()
    return dict(zip(rank_locations, map(Fraction, values), strict=True))
