"""A hierarchical index for exact Hamming-distance search over 64-bit fingerprints.

Fingerprints sorted in Gray code order share many bits with their neighbours. Each node of a tree over
that order stores the bits common to all its descendants as a mask and a pattern. Masks only gain bits
towards the leaves, so the distance between two nodes is a lower bound for their descendants, and the
pair of subtrees is pruned once it exceeds the threshold (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Spark sorts the fingerprints and splits them into pages. A task builds the tree for one page, or for a
pair of pages whose patterns matched in the same search one level up. To keep matches close in sort
order, each fingerprint is indexed ``max_distance + 1`` times, each with a different block of bits
rotated to the front. Near-duplicate fingerprints agree in at least one block, which is their bucket.
A bucket may span any number of pages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.operators.joins import join_lookup
from salesfloor.session import register_pickle_by_value, repartition_evenly
from salesfloor.workspace import materialize_as_table

register_pickle_by_value(__name__)

PAGE_SIZE = 65_536

_PAIR_BATCH_SIZE = 32_768
_PAGE_ARROW_SCHEMA = pa.schema(
    {
        "turn": pa.int32(),
        "bucket": pa.int64(),
        "mask": pa.int64(),
        "pattern": pa.int64(),
        "codes": pa.binary(),
    }
)
_PAGE_SCHEMA = "turn int, bucket long, mask long, pattern long, codes binary"


class Nodes(NamedTuple):
    """One level of a tree. All descendants of a node match its pattern on the bits set in its mask."""

    masks: np.ndarray
    patterns: np.ndarray

    @classmethod
    def leaves(cls, codes: np.ndarray) -> "Nodes":
        """Create leaf nodes from fingerprints, with all mask bits set."""
        return cls(np.full(len(codes), 2**64 - 1, np.uint64), codes)

    def parents(self) -> "Nodes":
        """Build the parent level from the bits shared by each pair of siblings."""
        left = np.arange(0, len(self.masks), 2)
        right = np.minimum(left + 1, len(self.masks) - 1)
        matching_bits = ~(self.patterns[left] ^ self.patterns[right])
        return Nodes(
            self.masks[left] & self.masks[right] & matching_bits, self.patterns[left]
        )


@dataclass(frozen=True)
class GrayIndex:
    """An index for finding fingerprints that differ in at most ``max_distance`` bits."""

    max_distance: int
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 64 or self.page_size < 1:
            raise ValueError(
                "The distance must be 0 to 63 bits, and a page must hold a fingerprint"
            )

    @property
    def bucket_bits(self) -> int:
        """The number of leading bits used as the bucket key."""
        return 64 // max(2, self.max_distance + 1)

    def near_pairs(
        self, left: Nodes, right: Nodes | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of nodes that may share a bucket and be within ``max_distance``.

        If ``right`` is omitted, ``left`` is self-joined. Both trees are traversed together, depth first,
        in bounded batches of pairs.
        """
        levels = [(left, left if right is None else right)]
        while any(len(side.masks) > 1 for side in levels[-1]):
            levels.append(tuple(side.parents() for side in levels[-1]))
        stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, i, j = stack.pop()
            left_nodes, right_nodes = levels[level]
            is_valid = (i < len(left_nodes.masks)) & (j < len(right_nodes.masks))
            if right is None:
                is_valid &= i <= j if level else i < j
            i, j = i[is_valid], j[is_valid]
            diff_bits = (
                (left_nodes.patterns[i] ^ right_nodes.patterns[j])
                & left_nodes.masks[i]
                & right_nodes.masks[j]
            )
            is_candidate = np.bitwise_count(diff_bits) <= self.max_distance
            is_candidate &= diff_bits >> (64 - self.bucket_bits) == 0
            i, j = i[is_candidate], j[is_candidate]
            if level == 0:
                yield i, j
                continue
            for start in range(0, len(i), _PAIR_BATCH_SIZE):
                batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
                children = (
                    2 * i[batch_slice, None] + (0, 0, 1, 1),
                    2 * j[batch_slice, None] + (0, 1, 0, 1),
                )
                stack.append((level - 1, *(side.ravel() for side in children)))

    def cut_pages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split sorted codes into pages.

        A page holds either complete buckets or a single ``bucket`` that may continue in other pages.
        """
        for table in _rebatch(batches, self.page_size):
            rotations, codes = table["turn"].to_numpy(), table["code"].to_numpy()
            buckets = codes >> (64 - self.bucket_bits)
            rotation_starts = np.flatnonzero(np.diff(rotations)) + 1
            bucket_starts = np.union1d(
                np.flatnonzero(np.diff(buckets)) + 1, rotation_starts
            )
            boundaries = sorted(
                {
                    0,
                    *bucket_starts[:1],
                    *rotation_starts,
                    *bucket_starts[-1:],
                    len(codes),
                }
            )
            pages = [
                {
                    "turn": rotations[start],
                    "bucket": (
                        buckets[start] if start == 0 or stop == len(codes) else None
                    ),
                    "mask": ~np.bitwise_or.reduce(codes[start:stop] ^ codes[start]),
                    "pattern": codes[start],
                    "codes": codes[start:stop].tobytes(),
                }
                for start, stop in pairwise(boundaries)
            ]
            yield pa.RecordBatch.from_pylist(pages, _PAGE_ARROW_SCHEMA)

    def near_pages(self, summaries: pa.Table) -> pa.Table:
        """Find candidate page pairs in a bucket by searching a tree whose leaves are the page patterns."""
        summaries = summaries.sort_by("page")
        nodes = Nodes(
            *(
                summaries[name].to_numpy().view(np.uint64)
                for name in ("mask", "pattern")
            )
        )
        i, j = map(np.concatenate, zip(*self.near_pairs(nodes), strict=True))
        return pa.table(
            {"page": summaries["page"].take(i), "other": summaries["page"].take(j)}
        )

    def search_pages(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Cluster the matches in each page or page pair, yielding edges from cluster members to their root."""
        for batch in batches:
            for rotation, *sides in zip(*batch.columns, strict=True):
                pages = [
                    np.frombuffer(side.as_py(), np.uint64)
                    for side in sides
                    if side.is_valid
                ]
                codes = np.concatenate(pages).view(np.int64)
                roots = np.arange(len(codes))
                for i, j in self.near_pairs(*map(Nodes.leaves, pages)):
                    _union_sets(roots, i, j + len(codes) - len(pages[-1]))
                non_roots = np.flatnonzero(roots != np.arange(len(codes)))
                endpoints = {"a": codes[non_roots], "b": codes[roots[non_roots]]}
                yield pa.record_batch(
                    {"turn": pa.repeat(rotation, len(non_roots)), **endpoints}
                )


def find_near_duplicate_edges(fingerprints: DataFrame, index: GrayIndex) -> DataFrame:
    """Return edges (``a``, ``b``) that connect near-duplicates among the distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of matching pairs. Each task merges its
    pairs with union-find and links every member to its root, so the edge count of a dense cluster is
    linear in its size rather than quadratic.
    """
    sorted_pages = _build_sorted_rotations(fingerprints, index).mapInArrow(
        index.cut_pages, _PAGE_SCHEMA
    )
    pages = materialize_as_table(
        sorted_pages.withColumn("page", F.monotonically_increasing_id())
    )

    summaries = (
        pages.filter("bucket IS NOT NULL").drop("codes").groupBy("turn", "bucket")
    )
    page_pairs = summaries.applyInArrow(
        lambda table: index.near_pages(table), "page long, other long"
    )
    with_left_codes = join_lookup(
        page_pairs, pages.select("page", "turn", "codes"), ["page"], "inner"
    )
    with_both_codes = join_lookup(
        with_left_codes,
        pages.selectExpr("page AS other", "codes AS others"),
        ["other"],
        "inner",
    )
    search_inputs = pages.select("turn", "codes").unionByName(
        with_both_codes.select("turn", "codes", "others"), allowMissingColumns=True
    )
    rotated_edges = repartition_evenly(search_inputs).mapInArrow(
        index.search_pages, "turn int, a long, b long"
    )
    return rotated_edges.select(
        *(_rotate_left(endpoint, "64 - turn").alias(endpoint) for endpoint in "ab")
    )


def _build_sorted_rotations(fingerprints: DataFrame, index: GrayIndex) -> DataFrame:
    """Return each fingerprint's block rotations, sorted by rotation offset (``turn``) and Gray rank."""
    rotations = F.lit(
        [block * index.bucket_bits for block in range(index.max_distance + 1)]
    )
    exploded = fingerprints.select("fingerprint", F.explode(rotations).alias("turn"))
    codes = exploded.select("turn", _rotate_left("fingerprint", "turn").alias("code"))
    codes = codes.withColumn("rank", F.col("code"))
    for width in (1, 2, 4, 8, 16, 32):
        codes = codes.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {width})")
        )
    # The Gray code is cyclic, so sorting its ranks as signed numbers only moves the starting point.
    sorted_codes = codes.repartitionByRange("turn", "rank").sortWithinPartitions(
        "turn", "rank"
    )
    return sorted_codes.select("turn", "code")


def _rotate_left(value: str, num_bits: str) -> Column:
    return F.expr(
        f"shiftleft({value}, {num_bits}) | shiftrightunsigned({value}, 64 - ({num_bits}))"
    )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        aligned_length = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size)
            for start in range(0, aligned_length, batch_size)
        )
        buffered = [
            remainder
            for remainder in table.slice(aligned_length).to_batches()
            if len(remainder)
        ]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _union_sets(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every entry of ``roots`` at its set's smallest index."""
    while (is_disjoint := roots[i] != roots[j]).any():
        i = roots[i[is_disjoint]]
        j = roots[j[is_disjoint]]
        np.minimum.at(roots, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
