"""Pack documents into training sequences of several allowed lengths with little padding.

Only documents longer than the maximum sequence length are split (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). The resulting pieces are hash-partitioned into groups of bounded
size in a single shuffle, and each group is packed with best-fit decreasing:

1. Assign each piece to the open sequence, of any capacity, with the tightest fit.
2. If none has room, open a sequence of the capacity with the lowest cost per expected token.
3. Finally, downsize each sequence to the cheapest capacity that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.documents import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    document_id,
    text_or_empty,
    split_words,
)
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.session import (
    register_pickle_by_value,
    repartition_evenly,
    get_parallelism,
)
from salesfloor.workspace import materialize_as_table

register_pickle_by_value(__name__)

CAPACITIES = (512, 1024, 2048, 4096, 8192)
GROUP_BYTES = 16 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 128
_SEQUENCES_PER_GROUP = 2**32
# Duplicates of a row are salted once their total size exceeds this fraction of a group.
_DUPLICATE_SKEW_FRACTION = 1 / 16


def compute_training_costs(
    capacities: Sequence[int] = CAPACITIES,
    overhead: float = 64,
    attention_parity: float = 49_152,
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each capacity, regardless of padding.

    The cost is a fixed ``overhead`` plus a linear token term and a quadratic attention term. The two
    terms are equal at a length of ``attention_parity``, about twelve times the model's hidden size.
    """
    return {
        capacity: overhead + capacity + capacity**2 / attention_parity
        for capacity in capacities
    }


def pack_texts(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack texts into sequences, tokenizing on ASCII whitespace.

    ``costs`` maps each allowed capacity to its cost. The output has one row per piece: ``doc_id``,
    ``piece``, ``start`` (within the document), ``n_tokens``, ``sequence_id``, ``capacity``, ``offset``
    (within the sequence) and ``text``. Concatenating a document's pieces reproduces its text exactly.

    A document with no tokens, including null text, yields one piece with null sequence ID, capacity and
    offset. Pieces of equal length are ordered by ID. Duplicate rows are all packed, across multiple
    groups if necessary. Other columns are ignored, and empty input produces empty output. The result
    does not depend on the input partitioning.
    """
    costs = _validate_costs(costs)
    max_capacity = max(costs)
    text = F.col("text")
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    salted, num_groups = _plan_groups(texts, F.octet_length(text), group_bytes)
    piece_pattern = f"(?!\\z){WHITESPACE_PATTERN}*+(?:{NON_WHITESPACE_PATTERN}++{WHITESPACE_PATTERN}*+){{0,{max_capacity}}}+"
    is_short_text = F.octet_length(text) <= 2 * max_capacity
    chunks = F.when(is_short_text, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(piece_pattern), 0)
    )
    pieces = salted.select(
        "doc_id", "copy", F.posexplode(chunks).alias("piece", "text")
    )
    with_token_counts = pieces.withColumn(
        "n_tokens", F.size(split_words(F.col("text")))
    )
    return _pack(with_token_counts, "text", costs, num_groups)


def pack_token_ids(
    encoded_docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack a table of ``doc_id`` and ``token_ids`` in the same way as :func:`pack_texts`.

    The input is read twice, so it should be materialized.
    """
    costs = _validate_costs(costs)
    max_capacity = max(costs)
    tokenized = encoded_docs.select(
        document_id(), F.expr("coalesce(token_ids, array()) AS token_ids")
    )
    salted, num_groups = _plan_groups(
        tokenized, F.expr("4L * size(token_ids)"), group_bytes
    )
    starts_sql = f"sequence(1, greatest(size(token_ids), 1), {max_capacity})"
    chunks = F.expr(
        f"transform({starts_sql}, start -> slice(token_ids, start, {max_capacity}))"
    )
    pieces = salted.select(
        "doc_id", "copy", F.posexplode(chunks).alias("piece", "token_ids")
    )
    with_token_counts = pieces.withColumn("n_tokens", F.size("token_ids"))
    return _pack(with_token_counts, "token_ids", costs, num_groups)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's sequence index, final capacity and offset.

    ``lengths`` must be positive and sorted in descending order.
    """
    sequence_ids, offsets, used_tokens = [], [], []
    gaps: list[int] = []
    sequences_by_gap: dict[int, list[int]] = {}
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(gaps, length)
        if best_fit_index < len(gaps):
            gap = gaps[best_fit_index]
            sequence_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del sequences_by_gap[gap], gaps[best_fit_index]
        else:
            _, gap = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        remaining_tokens -= length
        if remaining_gap := gap - length:
            if remaining_gap not in sequences_by_gap:
                insort(gaps, remaining_gap)
            sequences_by_gap.setdefault(remaining_gap, []).append(sequence_id)

    capacities_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    final_capacities = [
        next(size for size in capacities_by_cost if size >= used)
        for used in used_tokens
    ]
    return (
        sequence_ids,
        [final_capacities[sequence_id] for sequence_id in sequence_ids],
        offsets,
    )


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = compute_training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Packing needs at least one capacity, and capacities and costs above zero"
        )
    return costs


def _plan_groups(
    df: DataFrame, content_bytes: Column, group_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a ``copy`` salt column for even hashing, and the number of groups needed.

    Identical rows would all hash to one group, so duplicates with a large total size each get their own
    ``copy`` number. It is null for all other rows. Skew detection shuffles only a digest and a size.
    """
    row_bytes = content_bytes.cast("long") + _ROW_OVERHEAD_BYTES
    sized = df.withColumns({"digest": F.xxhash64(*df.columns), "size": row_bytes})
    digest_sizes = aggregate(
        sized, ["digest"], n_rows="count(1)", n_bytes="sum(size)"
    ).selectExpr(
        f"if(n_rows > 1 AND n_bytes > {int(group_bytes * _DUPLICATE_SKEW_FRACTION)}, digest, NULL) AS digest",
        "n_bytes",
    )
    totals = materialize_as_table(
        aggregate(digest_sizes, ["digest"], n_bytes="sum(n_bytes)")
    )
    total_bytes, num_skewed_keys = totals.selectExpr(
        "sum(n_bytes)", "count(digest)"
    ).first()
    num_groups = math.ceil((total_bytes or 1) / group_bytes)
    if not num_skewed_keys:
        return df.withColumn("copy", F.lit(None).cast("long")), num_groups
    skewed, unskewed = (
        join_lookup(sized, totals.select("digest"), ["digest"], how)
        for how in ("left_semi", "left_anti")
    )
    return (
        unskewed.unionByName(
            _number_duplicate_rows(skewed, group_bytes), allowMissingColumns=True
        ),
        num_groups,
    )


def _number_duplicate_rows(df: DataFrame, batch_bytes: int) -> DataFrame:
    """Collapse duplicates to counts before the shuffle, then expand them in batches with ``copy`` numbers."""
    row_counts = aggregate(
        df, df.columns, n_rows="count(1)", step=f"greatest(1, {batch_bytes} DIV size)"
    )
    batches = repartition_evenly(
        row_counts.selectExpr(
            "*", "explode(sequence(0L, n_rows - 1, step)) AS first_copy"
        )
    )
    copy_numbers_sql = "sequence(first_copy, least(first_copy + step, n_rows) - 1)"
    return batches.selectExpr(*df.columns, f"explode({copy_numbers_sql}) AS copy")


def _pack(
    pieces: DataFrame, content_col: str, costs: dict[int, float], num_groups: int
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "draw")),
        ]
        group = group.sort_by(sort_keys)
        lengths = group["n_tokens"].to_numpy()
        local_ids, capacities, offsets = pack_best_fit(
            lengths[lengths > 0].tolist(), costs
        )
        global_ids = (
            np.array(local_ids, np.int64)
            + group["group"][0].as_py() * _SEQUENCES_PER_GROUP
        ).tolist()
        null_padding = [None] * (len(group) - len(global_ids))
        for name, values in (
            ("sequence_id", global_ids),
            ("capacity", capacities),
            ("offset", offsets),
        ):
            group = group.append_column(
                name, pa.array(values + null_padding, pa.int64())
            )
        return group

    hashed = pieces.withColumn(
        "draw", F.xxhash64("doc_id", "piece", content_col, "copy")
    ).drop("copy")
    bucketed = hashed.withColumn("group", F.pmod("draw", F.lit(num_groups)).cast("int"))
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in bucketed.dtypes)
    grouped = bucketed.repartitionById(
        min(num_groups, get_parallelism(pieces.sparkSession)), "group"
    ).groupBy("group")
    return grouped.applyInArrow(
        pack_group, f"{schema_ddl}, sequence_id long, capacity long, offset long"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max(costs)}L AS start",
        "bigint(n_tokens) AS n_tokens",
        "sequence_id",
        "capacity",
        "offset",
        content_col,
    )
