"""Test chunk-based exact deduplication against grouping by full text, and check exact round trips."""

import random
import re

import pytest
from hypothesis import given, settings, strategies

from salesfloor.llm import exact_dedup
from salesfloor.llm.documents import select_unique_by_row_key, row_key
from salesfloor.llm.exact_dedup import (
    ChunkSizes,
    chunk_corpus,
    split_into_chunks,
    drop_copies,
    find_exact_duplicates,
)
from salesfloor.workspace import materialize_as_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)

TINY_CHUNK_SIZES = ChunkSizes(shortest=2, spacing=4, longest=9)


def normalise_whitespace(text):
    return re.sub("[ \t-\r]+", " ", text or "")


def make_edge_case_rows():
    rng = random.Random(9)
    first = generate_text(rng, 900)
    second = generate_text(rng, 900)
    long_text = generate_text(rng, 6000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\n\t b",
        " a b",
        "a b ",
        "A b",
        "a b",
        first + second,
        second + first,
    ]
    texts += [
        first,
        first * 2,
        long_text,
        long_text.replace(" ", "\r\n"),
        long_text + ".",
        *[second] * 40,
    ]
    duplicate_and_null_id_rows = [
        (1, "twice"),
        (1, "twice"),
        (1, "a b"),
        (None, "a b"),
        (None, "z"),
    ]
    return [
        *((100 - n, text) for n, text in enumerate(texts)),
        *duplicate_and_null_id_rows,
    ]


@pytest.mark.parametrize(
    "sizes", [ChunkSizes(), TINY_CHUNK_SIZES], ids=["usual", "tiny"]
)
def test_duplicate_groups_match_grouping_by_full_text(spark, sizes):
    rows, groups = make_edge_case_rows(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups.setdefault(normalise_whitespace(text), []).append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), n == 0)
        for ids in groups.values()
        for n, doc_id in enumerate(ids)
    ]
    actual_df = find_exact_duplicates(
        documents(spark, rows).repartition(5), sizes
    ).drop("row_key")
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    rows = make_edge_case_rows()
    rows_by_id_desc = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    docs = documents(spark, rows)
    actual = assert_columns_preserved(drop_copies(docs), docs)
    expected = {
        normalise_whitespace(text): (doc_id, text) for doc_id, text in rows_by_id_desc
    }
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected.values())


def test_select_unique_by_row_key_shuffles_text_once(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents(session, [(1, "a")]).write.parquet(str(tmp_path / "docs"))
    docs = session.read.parquet(str(tmp_path / "docs"))
    select_unique_by_row_key(
        docs, materialize_as_table(docs.select(row_key()))
    ).explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\n.*", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        sum("document#" in exchange or "text#" in exchange for exchange in exchanges)
        == 1
    )


def test_reconstructs_all_texts_from_deduplicated_chunks(spark):
    rows = [*make_edge_case_rows(), (0, generate_text(random.Random(1), 400_000))]
    corpus = chunk_corpus(documents(spark, rows).repartition(5))
    assert sort_rows(corpus.texts().collect()) == sort_rows(
        (i, normalise_whitespace(text)) for i, text in rows
    )
    contents = [bytes(row.content) for row in corpus.chunks.collect()]
    assert len(set(contents)) == len(contents)


@settings(max_examples=200, deadline=None, database=None)
@given(strategies.binary(max_size=80))
def test_chunks_concatenate_to_input_and_respect_size_limits(text):
    *chunks, last_chunk = split_into_chunks(text, TINY_CHUNK_SIZES)
    assert (
        b"".join([*chunks, last_chunk]) == text
        and len(last_chunk) <= TINY_CHUNK_SIZES.longest
    )
    assert all(
        TINY_CHUNK_SIZES.shortest <= len(chunk) <= TINY_CHUNK_SIZES.longest
        for chunk in chunks
    )


def test_chunk_boundaries_are_content_defined(monkeypatch):
    text = generate_text(random.Random(2), 50_000).encode()
    chunks = list(split_into_chunks(text, ChunkSizes()))
    monkeypatch.setattr(exact_dedup, "_HASHED_AT_ONCE", 1000)
    assert list(split_into_chunks(text, ChunkSizes())) == chunks
    assert (
        len(chunks) > 100
        and len(set(chunks) - set(split_into_chunks(b"preface " + text, ChunkSizes())))
        <= 3
    )
