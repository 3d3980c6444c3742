"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Text is read only once, to compute fingerprints. These are deduplicated before the search, so any
number of identical fingerprints takes one index entry. Matches are grouped into connected components.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from salesfloor.llm.components import connected_components
from salesfloor.llm.documents import (
    ROW_KEY_TYPE,
    select_unique_by_row_key,
    row_key,
    text_or_empty,
)
from salesfloor.llm.gray_index import PAGE_SIZE, GrayIndex, find_near_duplicate_edges
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.session import register_pickle_by_value
from salesfloor.workspace import materialize_as_table

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 32_768


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is the
    smallest ID in the connected component, with nulls last, and that document is kept. Texts with no
    words, including null, have fingerprint zero and are matched like any other. Duplicate rows get
    identical results, other columns are ignored, and empty input produces empty output. ``page_size``
    does not affect the result.
    """
    index = GrayIndex(max_distance, page_size)
    fingerprints = materialize_as_table(compute_fingerprints(docs, shingle_words))
    sort_key = "struct(row_key.doc_id IS NULL AS unnamed, row_key)"
    nodes = materialize_as_table(
        aggregate(fingerprints, ["fingerprint"], first=f"min({sort_key})", n="count(1)")
    )

    roots = connected_components(
        find_near_duplicate_edges(nodes, index)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = join_lookup(nodes, roots, ["fingerprint"]).selectExpr(
        "coalesce(root, fingerprint) AS root", "first", "n"
    )
    duplicate_groups = (
        aggregate(with_roots, ["root"], leader="min(first).row_key", n="sum(n)")
        .filter("n > 1")
        .drop("n")
    )
    representatives = materialize_as_table(duplicate_groups)
    members = join_lookup(roots, representatives, ["root"], "inner").select(
        "fingerprint", "leader"
    )
    representative_lookup = materialize_as_table(
        members.union(representatives.select("root", "leader"))
    )
    return join_lookup(fingerprints, representative_lookup, ["fingerprint"]).selectExpr(
        "row_key.doc_id",
        "row_key",
        "fingerprint",
        "coalesce(leader, row_key).doc_id AS component_id",
        "coalesce(leader, row_key) = row_key AS kept",
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component found by :func:`find_near_duplicates`, preserving all columns."""
    return select_unique_by_row_key(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``row_key`` and its 64-bit SimHash ``fingerprint`` as a long."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(
        fingerprint_batches, f"row_key {ROW_KEY_TYPE}, fingerprint long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of all shingle hashes, including duplicates. Tied bits are unset.

    On bytes, ``lower`` and ``split`` handle only ASCII. Text shorter than a shingle forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )
