"""Exact text deduplication using content-defined chunking.

Chunk boundaries depend on content, so identical passages produce identical chunks regardless of their
offset. Chunks share an id only after a byte-for-byte comparison, so a hash collision cannot merge two
texts. Each document is represented by its recipe, an ordered list of chunk ids; equal recipes mean
equal texts.

Finding duplicates never shuffles whole documents. Each distinct chunk in a batch is shuffled once, no
matter how many documents contain it, and all later steps shuffle only ids.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.llm.documents import (
    ROW_KEY_TYPE,
    select_unique_by_row_key,
    row_key,
    text_or_empty,
)
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.session import register_pickle_by_value
from salesfloor.workspace import LoopState, materialize_as_table

register_pickle_by_value(__name__)

# The gear hash (Xia et al., "FastCDC", 2016) adds a fixed random number per byte and shifts left, so
# the 32-bit hash depends only on the last 32 bytes.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_GEAR_WINDOW = 32
_HASHED_AT_ONCE = 1024 * 1024

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_CHUNK_SCHEMA = f"content binary, uses array<struct<row: long, row_key: {ROW_KEY_TYPE}, place: int>>"


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk size limits in bytes, and the average ``spacing`` between candidate boundaries."""

    shortest: int = 512
    spacing: int = 1536
    longest: int = 8192


@dataclass(frozen=True)
class ChunkedCorpus:
    """The distinct ``chunks`` (``chunk_id``, ``content``) and each row's ``recipe`` of chunk ids.

    ``release_chunks`` frees the chunks' storage in the shared directory; the recipes remain available.
    """

    chunks: DataFrame
    recipes: DataFrame
    release_chunks: Callable[[], None]

    def texts(self) -> DataFrame:
        """Return each row's ``doc_id`` and normalized ``text``, reconstructed from its chunks."""
        chunk_refs = self.recipes.select(
            "row", "row_key", F.posexplode("recipe").alias("place", "chunk_id")
        )
        ordered_chunks = "sort_array(collect_list(struct(place, string(content) AS content))).content"
        joined = join_lookup(chunk_refs, self.chunks, ["chunk_id"], "inner")
        return aggregate(
            joined, ["row", "row_key"], text=f"array_join({ordered_chunks}, '')"
        ).select("row_key.doc_id", "text")


def find_exact_duplicates(
    docs: DataFrame, sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``keep_id``, ``group_size`` and a ``kept`` flag for each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated as
    empty. Each duplicate group keeps exactly one row, the one with the smallest id (nulls last).
    Repeated rows count as duplicates too. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    corpus = chunk_corpus(docs, sizes)
    corpus.release_chunks()
    recipes = corpus.recipes.select("row", "row_key", "row_key.doc_id", "recipe")
    groups = aggregate(
        recipes,
        ["recipe"],
        keep_id="min(doc_id)",
        keep_row="min_by(row, struct(doc_id IS NULL, row_key, row))",
        group_size="count(1)",
    )
    duplicate_groups = materialize_as_table(groups.filter("group_size > 1"))
    return join_lookup(recipes, duplicate_groups, ["recipe"]).selectExpr(
        "doc_id",
        "row_key",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(row = keep_row, true) AS kept",
    )


def drop_copies(docs: DataFrame, sizes: ChunkSizes = ChunkSizes()) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return select_unique_by_row_key(
        docs, find_exact_duplicates(docs, sizes).filter("kept")
    )


def chunk_corpus(docs: DataFrame, sizes: ChunkSizes = ChunkSizes()) -> ChunkedCorpus:
    """Split the normalized texts into chunks and assign identical chunks the same id.

    Chunk ids and ``row`` numbers are materialized to keep them stable, and are valid only within this result.
    """
    if not 1 <= sizes.shortest <= sizes.longest or sizes.spacing < 2:
        raise ValueError(f"No chunks can be cut with {sizes}")

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _deduplicate_batch_chunks(batch, sizes) for batch in batches if len(batch)
        )

    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"),
        row_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    chunked = numbered.mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    chunk_store = LoopState()
    staged_chunks = chunk_store.store(
        chunked.withColumn("draft_id", F.monotonically_increasing_id())
    )

    # The hash only speeds up the sort; rows share a window partition only if their bytes are equal.
    content_window = Window.partitionBy(F.xxhash64("content"), "content")
    canonical_ids = staged_chunks.select(
        "draft_id", F.min("draft_id").over(content_window).alias("chunk_id")
    )
    remapped_ids = materialize_as_table(canonical_ids.filter("chunk_id <> draft_id"))

    chunk_refs = join_lookup(
        staged_chunks.select("draft_id", F.inline("uses")), remapped_ids, ["draft_id"]
    )
    recipe_expr = (
        "sort_array(collect_list(struct(place, coalesce(chunk_id, draft_id) AS id))).id"
    )
    return ChunkedCorpus(
        chunks=staged_chunks.join(remapped_ids, "draft_id", "left_anti").selectExpr(
            "draft_id AS chunk_id", "content"
        ),
        recipes=materialize_as_table(
            aggregate(chunk_refs, ["row", "row_key"], recipe=recipe_expr)
        ),
        release_chunks=chunk_store.release,
    )


def split_into_chunks(text: bytes, sizes: ChunkSizes) -> Iterator[bytes]:
    """Split ``text`` into content-defined chunks. Empty text yields one empty chunk."""
    boundaries = (
        [*_find_chunk_boundaries(text, sizes.spacing), len(text)]
        if len(text) > sizes.shortest
        else []
    )
    start = 0
    while len(text) - start > sizes.shortest:
        stop = min(
            boundaries[bisect_left(boundaries, start + sizes.shortest)],
            start + sizes.longest,
        )
        yield text[start:stop]
        start = stop
    if start < len(text) or not text:
        yield text[start:]


def _find_chunk_boundaries(text: bytes, spacing: int) -> Iterator[int]:
    """Yield the offset after each byte where the gear hash is below the boundary threshold.

    The window doubles on each pass, so five passes cover all 32 bytes.
    """
    content = np.frombuffer(text, np.uint8)
    for start in range(0, len(text), _HASHED_AT_ONCE):
        overlap = min(start, _GEAR_WINDOW)
        hashes = _GEAR_TABLE.take(content[start - overlap : start + _HASHED_AT_ONCE])
        for width in (1, 2, 4, 8, 16):
            hashes[width:] += hashes[:-width] << width
        yield from (
            np.flatnonzero(hashes[overlap:] < 2**32 // spacing) + start + 1
        ).tolist()


def _normalize_whitespace(text: bytes) -> bytes:
    text = text.translate(_WHITESPACE_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _deduplicate_batch_chunks(
    batch: pa.RecordBatch, sizes: ChunkSizes
) -> pa.RecordBatch:
    """Return each distinct chunk in a batch with the rows and positions where it occurs."""
    refs_by_chunk = defaultdict(list)
    for row_index, text in enumerate(batch["text"]):
        for position, chunk in enumerate(
            split_into_chunks(_normalize_whitespace(text.as_py()), sizes)
        ):
            refs_by_chunk[chunk].append((row_index, position))
    row_indices, positions = np.array(
        [ref for refs in refs_by_chunk.values() for ref in refs], np.int32
    ).T
    fields = {
        "row": batch["row"].take(row_indices),
        "row_key": batch["row_key"].take(row_indices),
        "place": positions,
    }
    offsets = np.cumsum([0, *map(len, refs_by_chunk.values())], dtype=np.int32)
    ref_lists = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    return pa.record_batch(
        {"content": pa.array(list(refs_by_chunk), pa.binary()), "uses": ref_lists}
    )
