"""Cached, pre-partitioned rows that a fit joins to updated store and associate effects without reshuffling."""

from pyspark.sql import DataFrame

from salesfloor.models.crossed_effects import PAIR_KEY
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.workspace import materialize_as_table

ROWS_PER_SLICE = 50_000

_LEAST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 500_000
_PARTITION_KEY = [*PAIR_KEY, "_slice"]


class PairPartitionedRows:
    """Materialized rows, partitioned once by store and associate and cached until :meth:`release`.

    Skewed pairs are salted into multiple slices. ``pairs`` has one row per slice.
    """

    def __init__(
        self, df: DataFrame, n_rows: int, rows_per_slice: int = ROWS_PER_SLICE
    ):
        slice_counts = materialize_as_table(
            aggregate(df, PAIR_KEY, _slices=f"ceil(count(1) / {rows_per_slice})")
        )
        self.pairs = slice_counts.selectExpr(
            *PAIR_KEY, "explode(sequence(0L, _slices - 1)) AS _slice"
        )
        skewed_pairs = materialize_as_table(slice_counts.filter("_slices > 1")).hint(
            "broadcast"
        )
        salt_expr = "pmod(xxhash64(*), coalesce(_slices, 1)) AS _slice"
        salted_df = join_lookup(df, skewed_pairs, PAIR_KEY).selectExpr(
            *df.columns, salt_expr
        )
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            n_rows // _LEAST_ROWS_PER_TASK,
        )
        self.rows = salted_df.repartition(
            max(2, parallelism, n_rows // _MOST_ROWS_PER_TASK), *_PARTITION_KEY
        ).persist()
        # Populate the cache: Spark only knows a cached DataFrame's partitioning once it has been computed.
        self.rows.count()

    def with_values(self, pair_values: DataFrame) -> DataFrame:
        """Join the cached rows to ``pair_values`` (``pairs`` plus extra columns), shuffling only that side."""
        return self.rows.join(pair_values.hint("shuffle_hash"), _PARTITION_KEY)

    def release(self) -> None:
        """Unpersist the cached rows."""
        self.rows.unpersist()
