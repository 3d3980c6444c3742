"""Split a corpus into equally sized shards that support file pruning on multiple columns.

Each metadata dimension is quantized into cells with roughly equal row counts. Documents are ordered
along a Hilbert curve through these cells, which preserves locality in every dimension, and then split
into ranges of equal byte size, one per file. Range boundaries are computed from metadata alone, so
the text is shuffled only once, directly into its output partitions.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.literals import array_of, quote_identifier
from salesfloor.llm.documents import text_or_empty
from salesfloor.operators.grouping import aggregate
from salesfloor.session import run_concurrently, register_pickle_by_value
from salesfloor.workspace import materialize_as_table

register_pickle_by_value(__name__)

DIMENSIONS = ("lang", "source", "size")
TARGET_FILE_BYTES = 128 * 1024 * 1024

_INDEX_BITS = 63
_MAX_CELL_BITS = 8
# ``monotonically_increasing_id`` stores the row number within a partition in its low 33 bits.
_ROW_MASK = 2**33 - 1


class _RangeBoundary(NamedTuple):
    """The start of a range of sorted rows: its index, first key and row offset."""

    part: int
    first: tuple
    rows_before: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Add ``size``, ``curve_index``, ``shard`` and ``slot`` to ``docs``, with one partition per output file.

    ``size`` is the text's length in UTF-8 bytes plus 1, so null and empty texts have nonzero weight. Each
    shard's total size differs from the mean by at most the largest document. A shard is empty only if
    documents are too few or too large to fill every shard. Slots are numbered from 0 in curve order.

    Nulls sort first in every dimension. Ties on the curve are broken by ``doc_id``, nulls first, and rows
    that still tie go to the same file. Existing columns with the four names above are replaced, and all
    others are passed through. Empty input produces empty output.
    """
    if num_shards < 1 or not 1 <= len(dimensions) <= _INDEX_BITS:
        raise ValueError(
            f"Sharding needs a shard or more, and 1 to {_INDEX_BITS} dimensions"
        )
    bits = min(_MAX_CELL_BITS, _INDEX_BITS // len(dimensions))
    axis_cols = [f"axis_{i}" for i in range(len(dimensions))]
    sized = docs.withColumn("size", F.octet_length(text_or_empty()).cast("long") + 1)
    with_metadata = sized.select(
        F.struct("*").dropFields("curve_index", "shard", "slot").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("tie"),
        "size",
        *(
            F.col(quote_identifier(name)).alias(axis)
            for name, axis in zip(dimensions, axis_cols, strict=True)
        ),
    )
    metadata = materialize_as_table(with_metadata.drop("document"))
    total_size, *cell_boundaries = run_concurrently(
        docs.sparkSession,
        lambda: metadata.agg(F.sum("size")).first()[0] or 0,
        *(
            partial(_compute_balanced_boundaries, metadata, [axis], "1", 2**bits)
            for axis in axis_cols
        ),
    )
    curve_index = _compute_curve_index(axis_cols, cell_boundaries, bits)

    files_per_shard = max(1, math.ceil(total_size / num_shards / file_bytes))
    num_files = num_shards * files_per_shard
    curve_keys = materialize_as_table(
        metadata.select(curve_index.alias("curve_index"), "tie", "size")
    )
    file_boundaries = _compute_balanced_boundaries(
        curve_keys, ["curve_index", "tie"], "size", num_files
    )
    assigned = with_metadata.withColumn("curve_index", curve_index).withColumn(
        "run", _lookup_file_assignment(file_boundaries, files_per_shard)
    )
    sorted_docs = (
        assigned.select("document", "curve_index", "tie", "run.*")
        .repartitionById(num_files, "file")
        .sortWithinPartitions("shard", "curve_index", "tie", "document.text")
    )
    slot = F.col("first_slot") + F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    return sorted_docs.select("document.*", "curve_index", "shard", slot.alias("slot"))


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard, and read it back.

    ``output_dir`` must not already exist. Per-file column statistics enable data skipping for filters
    on any of the dimensions.
    """
    sharded_docs.write.option("compression", "zstd").partitionBy("shard").parquet(
        output_dir
    )
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )


def build_file_manifest(
    written_docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the row count, byte count and per-dimension min/max of each written shard file."""
    min_max_aggs = {
        f"{agg}_{name}": f"{agg}({quote_identifier(name)})"
        for name in dimensions
        for agg in ("min", "max")
    }
    with_file_name = written_docs.withColumn("file", F.input_file_name())
    return aggregate(
        with_file_name,
        ["shard", "file"],
        n_rows="count(1)",
        n_bytes="sum(size)",
        **min_max_aggs,
    )


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert curve index of points whose coordinates have ``bits`` bits.

    This is a vectorized version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [np.array(values, np.int64) for values in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _compute_balanced_boundaries(
    rows: DataFrame, sort_cols: Sequence[str], weight: str, parts: int
) -> list[_RangeBoundary]:
    """Split the sorted rows into equal-weight ranges without sampling, and collect one boundary per range.

    Each key is assigned to the range containing the midpoint of its weight. Empty ranges are omitted.
    """
    key_weights = aggregate(rows, sort_cols, weight=f"sum({weight})", n_rows="count(1)")
    partitioned = materialize_as_table(
        key_weights.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = {
        partition_id: sums
        for partition_id, *sums in partitioned.groupBy("range")
        .sum("weight", "n_rows")
        .collect()
    }
    if not totals:
        return []
    weights, counts = zip(
        *(totals.get(partition_id, (0, 0)) for partition_id in range(max(totals) + 1)),
        strict=True,
    )

    def build_exclusive_prefix_sum(column: str, partition_totals: Sequence[int]) -> str:
        running_sum = (
            f"sum({column}) OVER (PARTITION BY range ORDER BY {', '.join(sort_cols)})"
        )
        return f"{array_of(accumulate(partition_totals, initial=0))}[range] + {running_sum} - {column}"

    doubled_midpoint = f"cast(2 * ({build_exclusive_prefix_sum('weight', weights)}) + weight AS decimal(20))"
    assigned = partitioned.selectExpr(
        f"{doubled_midpoint} * {parts} DIV {2 * sum(weights)} AS part",
        f"struct({', '.join(sort_cols)}) AS key",
        f"{build_exclusive_prefix_sum('n_rows', counts)} AS rows_before",
    )
    boundaries = aggregate(
        assigned, ["part"], first="min(key)", rows_before="min(rows_before)"
    ).toArrow()
    return sorted(
        _RangeBoundary(row["part"], tuple(row["first"].values()), row["rows_before"])
        for row in boundaries.to_pylist()
    )


def _compute_curve_index(
    axis_cols: Sequence[str],
    cell_boundaries: Sequence[Sequence[_RangeBoundary]],
    bits: int,
) -> Column:
    """Map each axis value to its cell by binary search, and return the Hilbert index of those cells."""
    axis_lookups = []
    for boundaries in cell_boundaries:
        split_points = [boundary.first[0] for boundary in boundaries[1:]]
        axis_lookups.append(
            (
                split_points,
                np.array([boundary.part for boundary in boundaries], np.int64),
            )
        )

    @F.arrow_udf("long")
    def curve_index_udf(*columns: pa.Array) -> pa.Array:
        cells = []
        for values, (split_points, cell_ids) in zip(columns, axis_lookups, strict=True):
            bounds, non_null = (
                a.to_numpy(False)
                for a in (pa.array(split_points, values.type), values.drop_null())
            )
            indices = np.zeros(len(values), np.int64)
            indices[values.is_valid().to_numpy(False)] = np.searchsorted(
                bounds, non_null, side="right"
            )
            cells.append(cell_ids[indices])
        return pa.array(hilbert_index(cells, bits))

    return curve_index_udf(*axis_cols)


def _lookup_file_assignment(
    boundaries: Sequence[_RangeBoundary], files_per_shard: int
) -> Column:
    """Return a struct with the ``file``, ``shard`` and ``first_slot`` of the range containing each row."""
    key_dtype = np.dtype([("curve_index", np.int64), ("tie", np.int64)])
    start_keys = np.array([boundary.first for boundary in boundaries], key_dtype)
    file_ids = np.array([boundary.part for boundary in boundaries], np.int32)
    shard_ids = file_ids // files_per_shard
    rows_before = np.array([boundary.rows_before for boundary in boundaries], np.int64)
    first_slots = rows_before - rows_before[np.searchsorted(shard_ids, shard_ids)]
    assignments = pa.StructArray.from_arrays(
        [file_ids, shard_ids, first_slots], ["file", "shard", "first_slot"]
    )

    @F.arrow_udf("file int, shard int, first_slot long")
    def file_assignment_udf(curve_index: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        keys = np.rec.fromarrays(
            [curve_index.to_numpy(), tiebreaker.to_numpy()], dtype=key_dtype
        )
        return assignments.take(np.searchsorted(start_keys, keys, side="right") - 1)

    return file_assignment_udf("curve_index", "tie")
