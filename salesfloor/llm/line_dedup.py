"""Cross-document line deduplication using only built-in DataFrame functions.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so
the occurrence to keep precedes its duplicates. The result is a compact bitmap per document, which
can be applied to the text wherever it is needed.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.llm.documents import (
    WHITESPACE,
    row_key,
    text_or_empty,
    apply_text_updates,
    with_row_key,
)
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.session import get_parallelism
from salesfloor.workspace import materialize_as_table

_HASH_BYTES = 16
_SAMPLED_ROWS_PER_RANGE = 50


def compute_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``row_key``, ``n_dropped`` and ``keep_bitmap`` for each document with lines to drop.

    Text is split on ``\\n``, and lines are normalized by trimming whitespace and lowercasing A-Z.
    A normalized line with at least ``min_length`` code points that occurs in at least ``min_documents``
    documents is kept only in the document with the largest ``doc_id``, including any repeats there.

    The bitmap maps ``line DIV 64`` to a 64-bit word whose bit ``line % 64`` is set if the line is kept.
    Words with no dropped lines are omitted. ``num_partitions`` sets the number of range partitions for
    the sort and does not affect the result.

    Null or empty text is treated as one empty line. Rows with the same ID count as one document, and
    a null ID sorts lowest. Other columns are ignored. Empty input produces empty output.
    """
    num_partitions = num_partitions or get_parallelism(docs.sparkSession)
    lines = materialize_as_table(_hash_lines(docs, min_length))
    dropped_lines = _find_duplicate_lines(
        _salt_skewed_lines(lines, num_partitions), min_documents, num_partitions
    )
    bitmap_words = aggregate(
        dropped_lines.repartition("row_key").withColumn(
            "word", F.shiftright("position", 6)
        ),
        ["row_key", "word"],
        dropped_bits="bit_or(shiftleft(1L, position & 63))",
    )
    return aggregate(
        bitmap_words,
        ["row_key"],
        n_dropped="sum(bit_count(dropped_bits))",
        keep_bitmap="map_from_entries(sort_array(collect_list(struct(word, ~dropped_bits))))",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, with ``n_lines``, ``n_dropped`` and ``kept_text``."""
    joined = join_lookup(with_row_key(docs), materialize_as_table(bitmaps), ["row_key"])
    text = F.coalesce(F.col("document.text"), F.lit(""))
    kept_text = F.array_join(
        F.filter(F.split(text, "\n"), lambda _, line_index: _is_line_kept(line_index)),
        "\n",
    )
    return joined.select(
        "document",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(F.col("keep_bitmap").isNull(), text)
        .otherwise(kept_text)
        .alias("kept_text"),
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the duplicate lines found by :func:`compute_keep_bitmaps`, preserving all rows and columns."""
    deduplicated = apply_bitmaps(
        docs, compute_keep_bitmaps(docs, min_length, min_documents)
    )
    return apply_text_updates(
        deduplicated, F.when(F.col("n_dropped") > 0, F.col("kept_text"))
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_docs = docs.select(row_key(), F.split(text_or_empty(), "\n").alias("lines"))
    lines = keyed_docs.select(
        "row_key", F.posexplode("lines").alias("position", "line")
    )
    trimmed = F.btrim(F.col("line"), F.lit(WHITESPACE))
    normalized = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    line_hash = F.unhex(F.substring(F.sha2(normalized, 256), 1, 2 * _HASH_BYTES))
    long_lines = lines.filter(F.length(trimmed) >= min_length)
    return long_lines.select(line_hash.alias("line_hash"), "row_key.*", "position")


def _salt_skewed_lines(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Salt lines too frequent for one partition into ``n_slices`` buckets by document ID.

    Skew is estimated from a sample, which affects only the partitioning and not the result. There are
    fewer skewed lines than partitions, so they can be broadcast.
    """
    stride = max(1, lines.count() // (num_partitions * _SAMPLED_ROWS_PER_RANGE))
    sample = lines.filter(f"pmod(xxhash64(doc_id, digest, position), {stride}) = 0")
    rows_per_partition = max(_SAMPLED_ROWS_PER_RANGE, sample.count() / num_partitions)
    salt_counts = aggregate(
        sample, ["line_hash"], n_slices=f"ceil(count(1) / {rows_per_partition})"
    )
    joined = lines.join(
        F.broadcast(salt_counts.filter("n_slices > 1")), "line_hash", "left"
    )
    return joined.withColumn(
        "slice", F.expr("pmod(xxhash64(doc_id), coalesce(n_slices, 1))")
    )


def _find_duplicate_lines(
    lines: DataFrame, min_documents: int, num_partitions: int
) -> DataFrame:
    """Return the ``row_key`` and ``position`` of every line to drop."""
    partition_cols = ("line_hash", "slice")
    sort_cols = (F.desc_nulls_last("doc_id"), F.asc("position"))
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_row = F.row_number().over(window) == 1
    is_new_document = is_first_row | ~F.col("doc_id").eqNullSafe(
        F.lag("doc_id").over(window)
    )
    windowed = (
        lines.repartitionByRange(num_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .withColumns({"leads": is_first_row, "opens_document": is_new_document})
        .withColumn("first_doc_id", F.first("doc_id").over(window))
        .withColumn("n_documents", F.count_if("opens_document").over(unbounded_window))
    )
    drop_condition = f"n_documents >= {min_documents} AND NOT doc_id <=> first_doc_id"
    candidates = materialize_as_table(
        windowed.filter(f"n_slices > 1 OR ({drop_condition})")
    )

    # Merge the partial results of each salted line using the first row of each salt bucket.
    # There are fewer salted lines than partitions, so the totals can be broadcast.
    salted_totals = aggregate(
        candidates.filter("n_slices > 1 AND leads"),
        ["line_hash"],
        first_of_all="max(first_doc_id)",
        n_in_all="sum(n_documents)",
    )
    merged = candidates.join(
        F.broadcast(salted_totals), "line_hash", "left"
    ).withColumns(
        {
            "first_doc_id": F.coalesce("first_of_all", "first_doc_id"),
            "n_documents": F.coalesce("n_in_all", "n_documents"),
        }
    )
    return merged.filter(drop_condition).select(
        F.struct("doc_id", "digest").alias("row_key"), "position"
    )


def _is_line_kept(line_index: Column) -> Column:
    bitmap_word = F.coalesce(
        F.try_element_at("keep_bitmap", F.shiftright(line_index, 6)), F.lit(-1)
    )
    return F.getbit(bitmap_word, line_index % 64) == 1
