"""Test the defining properties of the Hilbert curve, and verify shards by reading back their files."""

import random
from itertools import groupby, product

import numpy as np
import pytest

from salesfloor.llm.sharding import (
    assign_shards,
    build_file_manifest,
    hilbert_index,
    write_shards,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, sort_rows


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    sources = [*["hot"] * 8, None, *(f"site {n:02}" for n in range(15))]
    rows = [
        (
            n,
            "é" * rng.randint(0, 400),
            rng.choice([None, *"abcdefg"]),
            rng.choice(sources),
        )
        for n in range(4000)
    ]
    return documents(
        spark, [*rows, *rows[:3], *((None, text) for text in EDGE_CASE_TEXTS)]
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_is_bijective_continuous_and_preserves_locality(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    ordered_points = points[np.argsort(index)]
    assert (np.abs(np.diff(ordered_points, axis=0)).sum(axis=1) == 1).all()
    for level in range(1, bits):
        blocks = (ordered_points >> level).reshape(
            -1, 2 ** (level * dimensions), dimensions
        )
        assert (blocks == blocks[:, :1]).all()


def test_shards_are_balanced_hilbert_ranges_and_support_file_pruning(docs, tmp_path):
    written_df = write_shards(
        assign_shards(docs, 16, file_bytes=30_000), str(tmp_path / "shards")
    )
    rows = sorted(written_df.collect(), key=lambda row: (row.shard, row.slot))
    assert sort_rows(row[: len(docs.columns)] for row in rows) == sort_rows(
        docs.collect()
    )
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)

    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    sizes = [len((row.text or "").encode()) + 1 for row in rows]
    assert [row.size for row in rows] == sizes and len(shards) == 16
    for shard in shards:
        assert [row.slot for row in shard] == list(range(len(shard)))
        assert abs(sum(row.size for row in shard) - sum(sizes) / 16) <= max(sizes)

    files = build_file_manifest(written_df).collect()
    assert len(files) == 64
    for name, value in (("lang", "f"), ("source", "site 09"), ("size", 100)):
        scanned_files = [
            f
            for f in files
            if f[f"min_{name}"] and f[f"min_{name}"] <= value <= f[f"max_{name}"]
        ]
        assert len(scanned_files) < 0.55 * len(files)


def test_shard_assignment_is_independent_of_input_partitioning(docs):
    baseline_df, repartitioned_df = (
        assign_shards(df, 3).select("doc_id", "shard", "slot")
        for df in (docs, docs.repartition(5))
    )
    assert sort_rows(baseline_df.collect()) == sort_rows(repartitioned_df.collect())


def test_single_cell_is_split_by_id_and_oversized_document_leaves_empty_shards(spark):
    same_cell_df = documents(
        spark, [(n, "x", None, None) for n in range(8)]
    ).selectExpr("*", "'old' AS shard", "0 AS size")
    actual = (
        assign_shards(same_cell_df, 4)
        .select("doc_id", "size", "shard", "slot")
        .collect()
    )
    assert sorted(actual) == [(n, 2, n // 2, n % 2) for n in range(8)]

    skewed_df = assign_shards(
        documents(spark, [(1, "x"), (2, "x" * 3_000_000)]), 16, ["size"]
    )
    assert sorted(skewed_df.select("doc_id", "shard", "slot").collect()) == [
        (1, 0, 0),
        (2, 8, 0),
    ]
    with pytest.raises(ValueError, match="a shard or more"):
        assign_shards(same_cell_df, 0)
