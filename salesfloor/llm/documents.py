"""Shared helpers for the corpus operators: word splitting, row keys, and document filtering and updates."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.session import register_pickle_by_value

register_pickle_by_value(__name__)

# ASCII whitespace as literal characters, a regex character class, and the negated class.
WHITESPACE = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

ROW_KEY_TYPE = "struct<doc_id: long, digest: long>"

_BYTES_PER_SLICE = 2 * 1024 * 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element re-evaluation inside a lambda."""
    return F.transform(F.array(value), func)[0]


def row_key(*extra_cols: str) -> Column:
    """Build a row's join key from its id and a hash of its text and ``extra_cols``.

    The hash distinguishes rows with duplicate or null ids. The key is never null.
    """
    hash_inputs = [
        expr for name in extra_cols for expr in (F.col(name), F.col(name).isNull())
    ]
    # Match the nullable type of stored keys, so joins need no cast and can reuse a shuffle on the key.
    return (
        F.struct(document_id(), F.xxhash64(text_or_empty(), *hash_inputs))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def with_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's key, with its columns nested in a ``document`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("document"))


def select_unique_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in ``keys``. The text is shuffled once.

    Duplicate rows are pruned before the shuffle. If they differ in other columns, a hash of those
    columns breaks the tie deterministically.
    """
    key_window = Window.partitionBy("row_key").orderBy("choice")
    tiebreaker = F.xxhash64(
        F.to_json(F.col("document").withField("text", F.col("document.text").isNull()))
    )
    ranked = (
        with_row_key(docs)
        .withColumn("choice", tiebreaker)
        .withColumn("nth", F.row_number().over(key_window))
    )
    return (
        ranked.filter("nth = 1")
        .join(keys.select("row_key").distinct(), "row_key")
        .select("document.*")
    )


def apply_text_updates(docs: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text wherever ``new_text`` is not null.

    If there is an ``n_chars`` column, it is recomputed for the updated documents.
    """
    document = F.col("document").withField(
        "text", F.coalesce(new_text, F.col("document.text"))
    )
    schema = docs.schema["document"].dataType
    if "n_chars" in schema.names:
        new_length = F.length(new_text).cast(schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.coalesce(new_length, F.col("document.n_chars"))
        )
    return docs.select(document.alias("document")).select("document.*")


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes of ``text`` each to bound Python memory usage."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = np.cumsum(text_sizes, dtype=np.int64) // _BYTES_PER_SLICE
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
