"""Bootstrap confidence intervals for group means, for groups of any size.

Resampling a group is a multinomial draw over its distinct values, made in two stages. The first splits
the sample size across shards of the group's values, and the second samples values within each shard
independently. This is equivalent to the standard bootstrap, but no task has to hold an entire large group.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.arithmetic import ratio
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.session import register_pickle_by_value, repartition_evenly
from salesfloor.settings import SEED
from salesfloor.workspace import materialize

N_RESAMPLES = 1000
CI_PERCENTILES = (0.025, 0.975)
VALUES_PER_SHARD = 4096

register_pickle_by_value(__name__)


def bootstrap_means(
    df: DataFrame,
    group_col: str,
    value_expr: str,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return each group's ``n_values``, ``mean_value`` and 95% confidence interval (``band_low``, ``band_high``)."""
    values_df = df.selectExpr(group_col, f"{value_expr} AS value").dropna()
    value_counts = materialize(
        aggregate(values_df, [group_col, "value"], repeats="count(1)")
    )
    group_stats = aggregate(
        value_counts,
        [group_col],
        n_values="sum(repeats)",
        mean_value=ratio("sum(value * repeats)", "sum(repeats)"),
        lowest="double(min(value))",
        highest="double(max(value))",
        n_shards=f"ceil(count(1) / {values_per_shard})",
    )
    sharded_df = join_lookup(value_counts, group_stats, [group_col]).selectExpr(
        group_col,
        "pmod(xxhash64(value), n_shards) AS shard",
        "double(value) AS value",
        "repeats",
    )
    shard_sums = _compute_resample_sums(sharded_df, group_col, n_resamples, seed)
    resample_totals = aggregate(shard_sums, [group_col, "resample"], total="sum(total)")
    ci_bounds = aggregate(
        resample_totals, [group_col], limits=f"percentile(total, array{CI_PERCENTILES})"
    )
    return group_stats.join(ci_bounds, group_col).selectExpr(
        group_col,
        "n_values",
        "mean_value",
        "greatest(lowest, least(highest, limits[0] / n_values)) AS band_low",
        "greatest(lowest, least(highest, limits[1] / n_values)) AS band_high",
    )


def _compute_resample_sums(
    sharded_df: DataFrame, group_col: str, n_resamples: int, seed: int
) -> DataFrame:
    """Return the sum of the sampled values for each shard and resample."""
    shard_sizes = aggregate(
        aggregate(sharded_df, [group_col, "shard"], size="sum(repeats)"),
        [group_col],
        shards="sort_array(collect_list(struct(shard, size)))",
    )
    shard_values = aggregate(
        sharded_df,
        [group_col, "shard"],
        content="sort_array(collect_list(struct(value, repeats)))",
    )
    shards_df = repartition_evenly(join_lookup(shard_values, shard_sizes, [group_col]))

    @F.pandas_udf("array<double>")
    def resample_udf(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_resample_shard(shard, n_resamples) for shard in batch.itertuples()]
        )

    shard_struct = F.expr(
        f"""struct(content.value AS amounts, content.repeats AS repeats, shards.size AS sizes,
            array_position(shards.shard, shard) - 1 AS place,
            shiftrightunsigned(xxhash64({seed}, {group_col}), 1) AS seed)"""
    )
    return shards_df.select(
        group_col, F.posexplode(resample_udf(shard_struct)).alias("resample", "total")
    )


def _resample_shard(shard: tuple, n_resamples: int) -> np.ndarray:
    """Return the sum of this shard's sampled values for each resample.

    All shards of a group use the same seed for the first-stage draw, so their sample sizes sum to the group size.
    """
    group_size = shard.sizes.sum()
    draws_per_shard = np.random.default_rng(shard.seed).multinomial(
        group_size, shard.sizes / group_size, n_resamples
    )
    shard_rng = np.random.default_rng([shard.seed, shard.place + 1])
    draws_per_value = shard_rng.multinomial(
        draws_per_shard[:, shard.place], shard.repeats / shard.repeats.sum()
    )
    return (draws_per_value * shard.amounts).sum(axis=1)
