"""Test quality metrics against a reference implementation, and thresholds against exact quantiles."""

import random
from collections import Counter

import numpy as np
import pytest

from salesfloor.llm.quality import (
    SKETCH_ERROR,
    QualityPolicy,
    QualityRule,
    assess_quality,
    filter_by_quality,
    build_quantile_sketches,
    compute_thresholds,
)
from salesfloor.session import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)


def reference_quality_metrics(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(4)
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a",
            "a a a a",
            "a b c a b c 1",
            "a\n a\na\n\n\n \n \na\r\na",
            "#*$%&|<>^!é",
            "a\x01 b c a b c",
        ),
        *(
            " ".join(words)
            for words in (
                unique_words[:49],
                unique_words[:50],
                unique_words[:45] + unique_words[:15],
            )
        ),
        *(
            "".join(
                rng.choices(
                    ["a", "b", "1", "😀", " ", " ", "\n"], k=rng.randint(0, 300)
                )
            )
            for _ in range(200)
        ),
        generate_text(rng, 100_000) * 2,
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = sorted(
        assess_quality(documents(spark, enumerate(texts)))
        .select("doc_id", *columns, "kept")
        .collect()
    )
    assert [row[1:-1] for row in actual] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual)


def test_thresholds_adapt_to_language_and_source(spark):
    rng = random.Random(6)

    def generate_code():
        return generate_text(rng, 80).replace(" ", "$ ", 40)

    def generate_compound_words():
        return " ".join(generate_text(rng, 3).replace(" ", "") for _ in range(80))

    high_quality = [
        *(
            (generate_text(rng, rng.randint(50, 400)), "en", source)
            for source in ["web", "web", "web", None] * 150
        ),
        *((generate_code(), "en", "code") for _ in range(120)),
        *((generate_compound_words(), "fi", "web") for _ in range(120)),
        (generate_compound_words(), "fi", "rare source"),
        (generate_text(rng, 30_000), None, None),
    ]
    low_quality = [
        (generate_code(), "en", "web"),
        (generate_code(), "en", None),
        (generate_compound_words(), "en", "web"),
        (generate_code(), "xx", "rare"),
    ]
    low_quality += [
        (generate_text(rng, 80), "fi", "web"),
        (generate_text(rng, 10), "en", "web"),
        (None, "en", "web"),
    ]
    rows = [(n, *row) for n, row in enumerate(high_quality + low_quality)]
    expected = [*rows[: len(high_quality)], rows[0], (None, *high_quality[1])]
    docs = documents(
        spark,
        [
            *expected,
            *rows[len(high_quality) :],
            (None, "too short"),
            (*rows[600][:3], "web"),
        ],
    )
    actual = assert_columns_preserved(filter_by_quality(docs), docs)
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)


def test_sketches_are_mergeable_and_quartiles_are_within_error_bound(spark):
    values = np.random.default_rng(2).lognormal(0, 2, 3000)
    rows = [
        (n, "en", "big" if n else "small", float(value))
        for n, value in enumerate(values)
    ]
    metrics_df = create_local_df(
        spark, rows, "n long, lang string, source string, x double"
    )
    policy = QualityPolicy([QualityRule("x", "x", 0.0, two_sided=True)], reach=0.0)
    partial_sketches_df = build_quantile_sketches(
        metrics_df.filter("n % 2 = 0"), policy.rules
    ).union(build_quantile_sketches(metrics_df.filter("n % 2 = 1"), policy.rules))

    big_group, small_group = sorted(
        compute_thresholds(partial_sketches_df, policy).collect()
    )
    assert [big_group, small_group] == sorted(
        compute_thresholds(
            build_quantile_sketches(metrics_df, policy.rules), policy
        ).collect()
    )
    assert (big_group.level, small_group.level) == (0, 1)
    exact_quartiles = np.quantile(values[1:], [0.25, 0.75], method="inverted_cdf")
    assert (big_group.low, big_group.high) == pytest.approx(
        tuple(exact_quartiles), rel=SKETCH_ERROR
    )
