"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from salesfloor.llm import line_dedup
from salesfloor.llm.line_dedup import drop_shared_lines, compute_keep_bitmaps
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)

FOOTER = "All rights reserved by nobody in particular, É."


def reference_line_dedup(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(-(2**63) if doc_id is None else doc_id)

    def should_keep(doc_id, line):
        return (
            len(normalise(line)) < 40
            or len(doc_ids_by_line[normalise(line)]) < 5
            or doc_id == max(doc_ids_by_line[normalise(line)])
        )

    return [
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    ]


def make_edge_case_rows():
    rng = random.Random(3)
    shared_lines = ["é" * 39, "é" * 40, *(generate_text(rng, 9) for _ in range(150))]
    footers = [FOOTER, f" \t{FOOTER.upper()}\r", FOOTER.lower(), f" {FOOTER}"]
    rows = [
        (
            n,
            "\n".join(
                [
                    generate_text(rng, 8),
                    *rng.choices(shared_lines, k=2),
                    "",
                    *rng.choices(footers, k=2),
                ]
            ),
        )
        for n in range(400)
    ]
    long_text = "\n".join(
        rng.choice([FOOTER, generate_text(rng, 3)]) for _ in range(5000)
    )
    edge_case_rows = [
        (-n, text) for n, text in enumerate([*EDGE_CASE_TEXTS, FOOTER, long_text], 1)
    ]
    threshold_rows = [(500 + n, "\n".join(shared_lines[:2])) for n in range(5)]
    return [
        *rows,
        *edge_case_rows,
        *threshold_rows,
        rows[7],
        rows[-1],
        (7, f"x\n{FOOTER}"),
        (None, FOOTER),
        (None, f"\n{FOOTER}\n"),
    ]


@pytest.mark.parametrize("partitions", [1, 40])
def test_matches_reference_regardless_of_partition_count(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = make_edge_case_rows()
    docs = documents(session, rows)
    actual = assert_columns_preserved(drop_shared_lines(docs), docs)
    assert sort_rows(row[:2] for row in actual) == sort_rows(reference_line_dedup(rows))
    assert all(
        row.n_chars == (row.text if row.text is None else len(row.text))
        for row in actual
    )


def test_salting_splits_skewed_lines(spark):
    lines_df = line_dedup._hash_lines(documents(spark, make_edge_case_rows()[:400]), 40)
    salted_groups = (
        line_dedup._salt_skewed_lines(lines_df, 20)
        .groupBy("line_hash", "slice")
        .count()
        .collect()
    )
    assert max(group["count"] for group in salted_groups) < 2 * lines_df.count() / 20


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = ["short"] * 200
    lines[63] = lines[130] = FOOTER
    docs = documents(spark, [(1, "\n".join(lines)), (2, f"{FOOTER}\n{FOOTER}")])
    (bitmap,) = compute_keep_bitmaps(docs, min_documents=2).collect()
    assert (bitmap.row_key.doc_id, bitmap.n_dropped, bitmap.keep_bitmap) == (
        1,
        2,
        {0: 2**63 - 1, 2: ~4},
    )
