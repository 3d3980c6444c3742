"""Deduplicate logged conversations and render them as training text.

Chat logs often contain a snapshot after every exchange, each under a new id. A rolling hash over the
turns fingerprints every prefix of every conversation. A conversation whose full fingerprint matches a
proper prefix of another is such a snapshot and is removed with an anti-join. Deduplication uses only
digests; the text is shuffled once, for rendering.

The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

- Turn numbers are used only for ordering, with nulls last. Distinct turns that share a number are all
  kept, ordered by digest. Duplicate rows count once.
- Null text is treated as empty and a null role as ``unknown``. Rows with a null id form one conversation.
- Empty input returns an empty DataFrame.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.ordering import assign_row_numbers
from salesfloor.workspace import materialize_as_table

TURNS_PER_PART = 1024

_TURN_ORDER = ("unnumbered", "turn", "digest")
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns contribute to the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the smallest id among duplicates.

    The output columns are ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical
    conversations, including this one), ``text`` and ``trained_spans``. Spans are end-exclusive code point
    ranges covering the trained role's messages and their end-of-turn markers. Conversations longer than
    ``turns_per_part`` turns are split across rows, numbered by ``part``, so no task has to hold a whole one.
    """
    turns = _with_digests(turns)
    positions = materialize_as_table(_assign_turn_positions(turns, turns_per_part))
    deduplicated = _drop_prefix_conversations(
        materialize_as_table(_compute_prefix_hashes(positions))
    )
    part_index = F.explode(F.expr(f"sequence(0, (n_turns - 1) DIV {turns_per_part})"))
    retained_parts = deduplicated.withColumn("part", part_index).select(
        _part_key(), "n_turns", "n_copies"
    )

    overflow_turns = materialize_as_table(
        positions.filter("part > 0").select("conv_id", "turn", "digest", "part")
    )
    turns_with_part = join_lookup(
        turns, overflow_turns, ["conv_id", "turn", "digest"], nulls_match=True
    )
    grouped = aggregate(
        turns_with_part.fillna({"part": 0}).select(
            _part_key(), F.struct(*_TURN_ORDER, "role", "text").alias("said")
        ),
        ["part_key"],
        turns="sort_array(collect_set(said))",
    )
    return grouped.join(retained_parts, "part_key").select(
        "part_key.*",
        "n_turns",
        "n_copies",
        _render_turns(F.col("turns"), template).alias("text"),
        _compute_loss_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _with_digests(turns: DataFrame) -> DataFrame:
    normalized = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return normalized.withColumn(
        "digest", F.expr("unhex(sha2(concat(length(role), ':', role, text), 256))")
    )


def _assign_turn_positions(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each distinct turn a zero-based ``position`` and ``part``. A conversation may span tasks."""
    sort_cols = ("conv_id", *_TURN_ORDER)
    numbered = assign_row_numbers(turns.select(*sort_cols).distinct(), sort_cols).rows
    conv_stats = aggregate(
        numbered, ["conv_id"], first_row="min(row_position)", n_turns="count(1)"
    )
    return join_lookup(numbered, conv_stats, ["conv_id"], nulls_match=True).selectExpr(
        "conv_id",
        "turn",
        "digest",
        "n_turns",
        "row_position - first_row AS position",
        f"(row_position - first_row) DIV {turns_per_part} AS part",
    )


def _compute_prefix_hashes(positions: DataFrame) -> DataFrame:
    """Compute a 128-bit hash for every prefix of every conversation.

    Each turn is hashed with its position, and the hashes are combined with XOR. The running hash is
    computed within each part and then combined with the totals of the preceding parts.
    """
    hashed = positions.withColumns(
        {
            hash_col: F.xxhash64(F.lit(hash_col), "position", "digest")
            for hash_col in _HASH_COLUMNS
        }
    )
    non_final_turns = hashed.filter("position < n_turns - 1")
    part_totals = aggregate(
        non_final_turns,
        ["conv_id", "part"],
        **{hash_col: f"bit_xor({hash_col})" for hash_col in _HASH_COLUMNS},
    )
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    carry_hashes = part_totals.select(
        "conv_id",
        (F.col("part") + 1).alias("part"),
        *(
            F.bit_xor(hash_col).over(conv_window).alias(f"carried_{hash_col}")
            for hash_col in _HASH_COLUMNS
        ),
    )
    part_window = Window.partitionBy("part_key").orderBy("position")
    carry_hashes = carry_hashes.select(
        _part_key(), *(f"carried_{hash_col}" for hash_col in _HASH_COLUMNS)
    )
    prefix_hashes = (
        F.bit_xor(hash_col)
        .over(part_window)
        .bitwiseXOR(F.coalesce(f"carried_{hash_col}", F.lit(0)))
        .alias(hash_col)
        for hash_col in _HASH_COLUMNS
    )
    joined = hashed.select("*", _part_key()).join(carry_hashes, "part_key", "left")
    return joined.select(
        "conv_id", "n_turns", (F.col("position") + 1).alias("length"), *prefix_hashes
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a proper prefix of another.

    Both sides of the anti-join are deduplicated first, so a common prefix cannot skew the join.
    """
    join_keys = ["length", *_HASH_COLUMNS]
    conversations = aggregate(
        prefixes.filter("length = n_turns"),
        join_keys,
        conv_id="min(conv_id)",
        n_copies="count(1)",
    )
    proper_prefixes = prefixes.filter("length < n_turns").select(*join_keys).distinct()
    return conversations.join(proper_prefixes, join_keys, "left_anti").selectExpr(
        "conv_id", "length AS n_turns", "n_copies"
    )


def _part_key() -> Column:
    return F.struct("conv_id", "part").alias("part_key")


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    before_role, after_role, end_of_turn = map(
        F.lit, (template.before_role, template.after_role, template.end_of_turn)
    )
    return F.array_join(
        F.transform(
            turns,
            lambda t: F.concat(before_role, t.role, after_role, t.text, end_of_turn),
        ),
        "",
    )


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute the spans of the trained role's messages in the rendered text.

    Offsets come from lengths rather than searching, so template markers inside a message cannot shift them.
    """

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.end
            + len(template.before_role)
            + F.length(turn.role)
            + len(template.after_role)
        )
        end = start + F.length(turn.text) + len(template.end_of_turn)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, appended).otherwise(
            acc.spans
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_state = F.expr(
        "cast(struct(0, array()) AS struct<end: long, spans: array<struct<start: long, end: long>>>)"
    )
    return F.aggregate(turns, initial_state, accumulate_spans, lambda acc: acc.spans)
