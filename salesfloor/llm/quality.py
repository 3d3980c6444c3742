"""Quality filtering with adaptive thresholds per language and source, using only DataFrame functions.

A fixed cutoff on symbols or word length would discard code and languages with many compound words.
Instead, each group's metrics are summarized in quantile sketches, and a document fails a rule when it
is an outlier relative to its own group's quartiles.

The sketch follows Masson, Rim and Lee, "DDSketch" (2019), which counts values in logarithmic buckets.
It is stored as a table, merges by summing counts, and is independent of row order and partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.literals import double_literal, text_literal
from salesfloor.llm.documents import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    row_key,
    text_or_empty,
    with_row_key,
    split_words,
)
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.workspace import materialize_as_table

GROUP_COLUMNS = ("lang", "source")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

# Maximum relative error of a quantile estimate.
SKETCH_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)
# A bucket index low enough that its value underflows to zero.
_ZERO_BUCKET = -1_000_000


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a ratio of metrics. High outliers fail, as do low ones if ``two_sided``.

    ``least_spread`` is a lower bound on the interquartile range (IQR). It prevents, for example, a
    single symbol from failing a document in a group where symbols are rare.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.8, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.04),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.2),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.15),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the settings used to derive their thresholds.

    ``reach`` is the IQR multiplier: a value fails if it is more than this many IQRs beyond a quartile.
    ``min_documents`` is the minimum number of documents a group needs to get its own thresholds.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_documents: int = 100


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's metrics from :func:`measure`, plus ``base_failed``, ``failed_rules`` and ``kept``.

    A document fails the base check if it has fewer than 50 words, as null and empty texts do, or if more
    than half of its words are in repeated n-grams. A value exactly on a threshold passes. A null language
    or source is treated as a regular group value. Duplicate rows are each counted and assessed. Other
    columns are ignored, and empty input produces empty output.
    """
    metrics = materialize_as_table(measure(docs))
    thresholds = compute_thresholds(
        materialize_as_table(build_quantile_sketches(metrics, policy.rules)), policy
    )
    group_limits = aggregate(
        thresholds,
        GROUP_COLUMNS,
        limits="map_from_entries(collect_list(struct(rule, struct(low, high))))",
    )
    joined = join_lookup(
        metrics, materialize_as_table(group_limits), GROUP_COLUMNS, nulls_match=True
    )

    def get_name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col("limits")[rule.name]
        return F.when(~F.expr(rule.ratio).between(bounds.low, bounds.high), rule.name)

    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    failed_rules = F.array_compact(F.array(*map(get_name_if_failed, policy.rules)))
    assessed = joined.withColumns(
        {"base_failed": F.expr(base_failed_sql), "failed_rules": failed_rules}
    ).drop("limits")
    return assessed.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns and any duplicates."""
    rejected_keys = materialize_as_table(
        assess_quality(docs, policy).filter("NOT kept").select("row_key").distinct()
    )
    return join_lookup(
        with_row_key(docs, *GROUP_COLUMNS), rejected_keys, ["row_key"], "left_anti"
    ).select("document.*")


def measure(docs: DataFrame) -> DataFrame:
    """Compute the per-row metrics used by the quality rules, without a shuffle.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram
    that occurs more than once.
    """
    text = text_or_empty()
    tokenized = docs.select(
        row_key(*GROUP_COLUMNS),
        *GROUP_COLUMNS,
        split_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ).alias("lines"),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, f"[{SYMBOLS}]", ""))
        ).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind_once(F.col("words"), _count_words_in_repeated_ngrams),
    }
    metric_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("row_key.doc_id", "row_key", *GROUP_COLUMNS, *metric_cols)


def build_quantile_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch for each group and rule, stored as ``n_documents`` per ``bucket``."""
    stack_args = ", ".join(
        f"{text_literal(rule.name)}, double({rule.ratio})" for rule in rules
    )
    unpivoted = metrics.selectExpr(
        *GROUP_COLUMNS, f"stack({len(rules)}, {stack_args}) AS (rule, value)"
    )
    bucket = F.expr(
        f"if(value > 0, ceil(log({double_literal(_BUCKET_GROWTH_FACTOR)}, value)), {_ZERO_BUCKET})"
    )
    bucketed = unpivoted.filter("value IS NOT NULL").withColumn("bucket", bucket)
    return aggregate(
        bucketed, [*GROUP_COLUMNS, "rule", "bucket"], n_documents="count(1)"
    )


def compute_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per group and rule from a sketch table or a union of them.

    ``level`` is 0 when a group uses its own sketch. A group with too few documents falls back to the
    merged sketches of its language (level 1), and then to those of the whole corpus (level 2).
    """
    rollup_keys = ["level", "pool_lang", "pool_source", "rule"]
    expanded = sketches.selectExpr("*", "explode(array(0, 1, 2)) AS level").selectExpr(
        "*",
        "if(level < 2, lang, NULL) AS pool_lang",
        "if(level < 1, source, NULL) AS pool_source",
    )
    merged = aggregate(
        expanded, [*rollup_keys, "bucket"], n_documents="sum(n_documents)"
    ).selectExpr(
        "*",
        f"2 * power({double_literal(_BUCKET_GROWTH_FACTOR)}, bucket) / {double_literal(_BUCKET_GROWTH_FACTOR + 1)} AS value",
        f"sum(n_documents) OVER (PARTITION BY {', '.join(rollup_keys)} ORDER BY bucket) AS n_up_to",
        f"sum(n_documents) OVER (PARTITION BY {', '.join(rollup_keys)}) AS n_all",
    )
    quartiles = aggregate(
        merged.filter(f"n_all >= {policy.min_documents} OR level = 2"),
        rollup_keys,
        lower="min(value) FILTER (WHERE 4 * n_up_to >= n_all)",
        upper="min(value) FILTER (WHERE 4 * n_up_to >= 3 * n_all)",
    )
    candidates = join_lookup(
        expanded.select(*GROUP_COLUMNS, *rollup_keys).distinct(),
        quartiles,
        rollup_keys,
        "inner",
        nulls_match=True,
    )
    most_specific = aggregate(
        candidates, [*GROUP_COLUMNS, "rule"], closest="min(struct(level, lower, upper))"
    )

    def get_rule_setting(setting: str) -> Column:
        map_args = (
            F.lit(item)
            for rule in policy.rules
            for item in (rule.name, getattr(rule, setting))
        )
        return F.create_map(*map_args)[F.col("rule")]

    q1 = F.col("closest.lower")
    q3 = F.col("closest.upper")
    margin = policy.reach * F.greatest(q3 - q1, get_rule_setting("least_spread"))
    low = F.when(get_rule_setting("two_sided"), q1 - margin).otherwise(float("-inf"))
    return most_specific.select(
        *GROUP_COLUMNS,
        "rule",
        "closest.level",
        low.alias("low"),
        (q3 + margin).alias("high"),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is tagged with its start index, then the n-grams are sorted so duplicates are adjacent.
    """

    def build_tagged_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS)), start
        )

    def find_repeated_ngrams(sorted_ngrams: Column) -> Column:
        def filter_adjacent_duplicates(ngrams: Column) -> Column:
            return F.filter(
                sorted_ngrams,
                lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
            )

        untagged = F.transform(
            sorted_ngrams, lambda ngram: F.substring_index(ngram, " ", WINDOW_WORDS)
        )
        return bind_once(untagged, filter_adjacent_duplicates)

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda total, count: total + count)

    all_starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    repeated_ngrams = bind_once(
        F.sort_array(F.transform(all_starts, build_tagged_ngram)), find_repeated_ngrams
    )
    starts = F.sort_array(
        F.transform(
            repeated_ngrams, lambda ngram: F.substring_index(ngram, " ", -1).cast("int")
        )
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind_once(starts, count_covered_words)
    ).otherwise(0)
