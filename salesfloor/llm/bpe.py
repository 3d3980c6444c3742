"""Byte-pair encoding and decoding of whole documents, without a shuffle.

Each word starts as a doubly linked list of its bytes. A priority queue holds the merge rank of every
adjacent pair. Entries invalidated by an earlier merge are skipped when popped (lazy deletion), so
encoding a word of ``n`` bytes takes ``O(n log n)`` time.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.documents import (
    document_id,
    slice_batches_by_text_size,
    text_or_empty,
)
from salesfloor.llm.vocabulary import BARE_WORD_PATTERN, Vocabulary
from salesfloor.session import register_pickle_by_value

register_pickle_by_value(__name__)

# These limits keep each task's cache of segment token ids to about 100 MB.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 32

_SEGMENT_BOUNDARY_PATTERN = re.compile(r"(?= \S)")
_NO_SYMBOL = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``docs``, returning ``doc_id`` and ``token_ids`` for every row, including duplicates.

    No tokens are truncated, padded or added. Null or empty text yields no tokens, a special token's
    text maps to its id, and invalid UTF-8 is replaced with U+FFFD. Ties in merge rank go to the
    leftmost pair. Extra columns are ignored, and an empty input produces an empty result.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in slice_batches_by_text_size(batches):
            packed = [encoder.packed_ids(text) for text in batch["text"].to_pylist()]
            ids = np.frombuffer(b"".join(packed), np.int32)
            offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
            token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    texts_df = docs.select(
        document_id(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(encode_batches, "doc_id long, token_ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids`` with the decoded ``text``.

    Special tokens are kept. Null and unknown ids are skipped, a null list decodes to an empty string,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = pa.array(vocabulary.token_bytes, pa.binary())
    separator = vocabulary.separator

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = batch["token_ids"]
            ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
            in_vocabulary = (ids >= 0) & (ids < len(token_bytes))
            input_offsets = np.append(
                0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
            )
            offsets = input_offsets - np.searchsorted(
                np.flatnonzero(~in_vocabulary), input_offsets
            )
            token_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), token_bytes.take(ids[in_vocabulary])
            )
            yield batch.append_column(
                "text", pc.binary_join(token_lists, pa.scalar(separator))
            )

    ids_df = encoded_df.select(document_id(), F.col("token_ids").cast("array<int>"))
    decoded_df = ids_df.mapInArrow(
        decode_batches, "doc_id long, token_ids array<int>, text binary"
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


class TextEncoder(dict[str, bytes]):
    """A per-task encoder that caches the token ids of text segments, packed as 32-bit integers.

    Text is first split into segments at spaces that no word can span, so the expensive
    pre-tokenization regex only runs on cache misses.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._words = regex.compile(vocabulary.word_pattern)
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def packed_ids(self, text: str) -> bytes:
        """Encode the full text and return its packed token ids."""
        parts = self._special.split(text)
        parts[::2] = map(self._ordinary_ids, parts[::2])
        parts[1::2] = (
            array("i", [self._vocabulary.special_ids[token]]) for token in parts[1::2]
        )
        return b"".join(parts)

    def _ordinary_ids(self, text: str) -> bytes:
        for normalize in self._vocabulary.normalizers:
            text = normalize(text)
        drops_spaces = self._vocabulary.word_pattern == BARE_WORD_PATTERN
        segments = (
            text.split(" ") if drops_spaces else _SEGMENT_BOUNDARY_PATTERN.split(text)
        )
        return b"".join(map(self.__getitem__, segments))

    def __missing__(self, segment: str) -> bytes:
        words = self._words.findall(segment)
        if words == [segment]:
            packed = array(
                "i", encode_word(segment.encode(), self._vocabulary)
            ).tobytes()
        else:
            packed = b"".join(map(self.__getitem__, words))
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[segment] = packed
        return packed


def encode_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Return the token ids of a single non-empty word."""
    get_rank = vocabulary.merge_ranks.get
    merged_ids = vocabulary.merged_ids
    # The trailing sentinel serves both ends of the list, since the first symbol links back to index -1.
    symbols = [*map(vocabulary.byte_ids.__getitem__, word), _NO_SYMBOL]
    symbols[-2] = vocabulary.last_byte_ids[word[-1]]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 2))

    ranks = map(get_rank, zip(symbols, symbols[1:]))
    queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
    heapify(queue)
    while queue:
        rank, pos = heappop(queue)
        right_pos = next_links[pos]
        if get_rank((symbols[pos], symbols[right_pos])) != rank:
            continue
        symbols[pos] = merged_id = merged_ids[rank]
        symbols[right_pos] = _NO_SYMBOL
        prev_pos = prev_links[pos]
        next_pos = next_links[right_pos]
        next_links[pos], prev_links[next_pos] = next_pos, pos
        if (rank := get_rank((symbols[prev_pos], merged_id))) is not None:
            heappush(queue, (rank, prev_pos))
        if (rank := get_rank((merged_id, symbols[next_pos]))) is not None:
            heappush(queue, (rank, pos))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]
