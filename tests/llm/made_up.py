"""Synthetic documents and shared test helpers. All text is fictional."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.session import create_local_df

COLUMNS = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_key document digest position line lines words tie run file choice nth row recipe fingerprint "
    "kept n_words n_dropped kept_text keep_bitmap spans piece group draw token_ids _lookup_row_key a.b `c`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\v\f\r\n",
    "\0",
    "one",
    "One  TWO",
    "  \x1c\x85",
    "😀 İ ΟΔΟΣ é",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words of two or three syllables. Repeated word trigrams are rare."""
    syllables = ("an", "be", "co", "dé", "er", "fu", "gi", "ho", "ja", "ki", "lo", "mü")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding ``n_chars`` and conflicting columns."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs = create_local_df(spark, padded_rows, COLUMNS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> list:
    """Assert that ``result`` has the schema of ``docs`` and unchanged conflicting columns, then return its rows."""
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(
        list(row[-len(CONFLICTING_COLUMN_NAMES) :]) == CONFLICTING_COLUMN_NAMES
        for row in rows
    )
    return rows
