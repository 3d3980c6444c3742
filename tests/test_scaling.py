"""Tests that the distributed, skew-tolerant operators give exact results and the expected query plans."""

import os
import random
import re
from fractions import Fraction
from functools import reduce
from urllib.parse import urlparse

import numpy as np
import pytest

from salesfloor.operators.associate_days import associate_day_base
from salesfloor.operators.features import build_feature_table
from salesfloor.operators.grouping import aggregate, deduplicate_by_rank, smallest
from salesfloor.operators.joins import KeyJoinChain, join_lookup
from salesfloor.operators.ordering import compute_exact_quantiles, assign_row_numbers
from salesfloor.session import create_local_df
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import LoopState, create_scratch_folder
from tests.comparing import assert_rows_equal

# Make Spark plan a few thousand rows the way it would plan billions on a cluster.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def cluster(spark):
    original_conf = {name: spark.conf.get(name) for name in CLUSTER_LIKE_CONF}
    for name, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_applies_when_lookup_is_aggregated_by_join_key(cluster, capsys):
    df = cluster.range(0, 30_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 2 = 0, 1, id), 3) AS store"
    )
    joined_df = join_lookup(df, aggregate(df, ["store"], n="count(1)"), ["store"])
    assert sum(row.n == 15_001 for row in joined_df.collect()) == 15_001
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_null_keys_match_only_in_null_safe_join(spark):
    df = create_local_df(spark, [("a",), (None,)], "key string")
    lookup_df = create_local_df(
        spark, [("a", 1), (None, 2), ("", 3)], "key string, found int"
    )
    assert dict(join_lookup(df, lookup_df, ["key"]).collect()) == {"a": 1, None: None}
    assert dict(join_lookup(df, lookup_df, ["key"], nulls_match=True).collect()) == {
        "a": 1,
        None: 2,
    }


@pytest.mark.parametrize(
    "rows_per_slice", [20, 1], ids=["every tile is used", "some stay empty"]
)
def test_many_to_many_hot_key_is_salted_and_matches_plain_join(cluster, rows_per_slice):
    left_df = cluster.range(200).selectExpr(
        "id AS left_id", "nullif(if(id < 150, id DIV 50, id % 30), 1) AS key"
    )
    right_df = cluster.range(400).selectExpr(
        "id", "if(id < 200, 0, if(id < 300, NULL, 3 + id % 20)) AS key"
    )
    lookup_df = cluster.range(0, 30, 2).selectExpr("id AS key", "-id AS value")
    join_chain = KeyJoinChain(
        ["key"], {"left_id": left_df, "id": right_df}, rows_per_slice
    )
    joined_df = reduce(join_chain.left, [lookup_df, right_df], left_df)
    assert_rows_equal(
        joined_df,
        left_df.join(lookup_df, "key", "left")
        .join(right_df, "key", "left")
        .select(joined_df.columns),
    )
    partition_counts_df = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 50 * 200 / 4


def test_associate_day_joins_share_shuffles(cluster, small_folder, capsys):
    plan = get_query_plan(
        associate_day_base(open_folder(cluster, small_folder)), capsys
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 12


def test_store_descriptions_are_joined_to_features_last(cluster, small_folder, capsys):
    plan = get_query_plan(
        build_feature_table(open_folder(cluster, small_folder)), capsys
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (?:Exchange|Scan ExistingRDD)\n.*", plan, re.MULTILINE
    )
    assert any("goal_row" in node for node in plan_nodes)
    assert not any(
        "goal_row" in node and "district_desc" in node for node in plan_nodes
    )


def test_feature_build_pushes_down_filters_and_prunes_columns(
    spark, small_folder, capsys
):
    plan = get_query_plan(associate_day_base(open_folder(spark, small_folder)), capsys)
    assert "GreaterThanOrEqual(txn_date,2025-11-01)" in plan
    assert "LessThan(sales_associate,999900000)" in plan
    for forbidden in (
        "loaded_at",
        "txn_id",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Python",
        "Window",
    ):
        assert forbidden not in plan


def test_deduplication_keeps_entire_top_ranked_row_with_nulls_last(spark):
    versions = [(None, 1, None, "x"), (None, 3, "a", "y"), (None, -(2**63), "a", None)]
    df = create_local_df(
        spark, versions, "key string, row bigint, saved string, note string"
    )
    assert (
        deduplicate_by_rank(df, ["key"], "saved", smallest("row")).collect()
        == versions[2:]
    )


def test_row_numbers_are_consecutive_across_range_partitions(cluster):
    df = cluster.range(5000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(hash(id) % 50, 0)) AS value"
    )
    numbered = assign_row_numbers(df, ["value", "id"])
    sorted_rows = sorted(
        numbered.rows.collect(),
        key=lambda row: (row.value is not None, row.value or 0, row.id),
    )
    assert [row.row_position for row in sorted_rows] == list(range(1, 5001))
    assert numbered.count == 5000
    assert numbered.rows.rdd.getNumPartitions() == 16


@pytest.mark.parametrize("size", [1, 2, 2001])
def test_exact_quantiles_match_numpy(cluster, size):
    rng = random.Random(size)
    half_tied = [rng.choice([5.0, rng.gauss(0, 9)]) for _ in range(size)]
    rows = [(tied, rng.random(), None, rng.randint(1, 3)) for tied in half_tied]
    df = create_local_df(
        cluster, rows, "tied double, spread double, absent double, copies int"
    )
    probabilities = [0, 0.25, 0.5, 0.99999, 1]
    quantiles = compute_exact_quantiles(
        df, ["tied", "spread", "absent"], probabilities, repeats="copies"
    )
    assert sorted(quantiles) == ["spread", "tied"]
    for index, name in enumerate(["tied", "spread"]):
        repeated_values = np.repeat(
            [row[index] for row in rows], [row[3] for row in rows]
        )
        assert all(isinstance(quantile, Fraction) for quantile in quantiles[name])
        assert list(map(float, quantiles[name])) == pytest.approx(
            np.quantile(repeated_values, probabilities)
        )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_folder(
        spark, "anything"
    )


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState()
    first_df = state.store(spark.range(3))
    first_files = [urlparse(file).path for file in first_df.inputFiles()]
    second_df = state.store(first_df.selectExpr("id + 1 AS id"))
    assert first_files and not any(map(os.path.exists, first_files))
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]
