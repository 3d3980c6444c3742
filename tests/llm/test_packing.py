"""Test sequence packing against a brute-force best-fit search, and check exact round trips."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings, strategies

from salesfloor.llm.packing import (
    pack_best_fit,
    pack_texts,
    pack_token_ids,
    compute_training_costs,
)
from salesfloor.session import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, sort_rows, generate_text

COSTS = {16: 22.0, 32: 38.0, 64: 80.0}


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.lists(strategies.integers(1, 64), max_size=40))
def test_each_piece_uses_best_fit_or_opens_cheapest_capacity(lengths):
    lengths.sort(reverse=True)
    sequences, capacities, offsets = pack_best_fit(lengths, COSTS)
    open_capacities, loads = [], []
    for n, (length, sequence) in enumerate(zip(lengths, sequences, strict=True)):
        gaps = [
            size - load
            for size, load in zip(open_capacities, loads, strict=True)
            if size - load >= length
        ]
        if gaps:
            assert open_capacities[sequence] - loads[sequence] == min(gaps)
        else:
            assert sequence == len(open_capacities)
            candidate_sizes = [size for size in COSTS if size >= length]
            open_capacities.append(
                min(
                    candidate_sizes,
                    key=lambda size: COSTS[size] / min(size, sum(lengths[n:])),
                )
            )
            loads.append(0)
        assert offsets[n] == loads[sequence]
        loads[sequence] += length
    assert capacities == [
        min(size for size in COSTS if size >= loads[sequence]) for sequence in sequences
    ]


def test_underfilled_sequence_is_downsized():
    assert pack_best_fit([6, 6], {6: 9.0, 10: 10.0}) == ([0, 1], [6, 6], [0, 0])


def test_multiple_capacities_cost_less_than_max_capacity_alone():
    rng = random.Random(1)
    lengths = sorted(
        (min(8192, 1 + int(rng.lognormvariate(5.5, 1.1))) for _ in range(5000)),
        reverse=True,
    )

    def compute_cost_and_capacity(costs):
        sequences, capacities, _ = pack_best_fit(lengths, costs)
        sizes = dict(zip(sequences, capacities, strict=True)).values()
        return sum(map(costs.get, sizes)), sum(sizes)

    total_cost, total_capacity = compute_cost_and_capacity(compute_training_costs())
    assert (
        total_cost < 0.97 * compute_cost_and_capacity(compute_training_costs([8192]))[0]
    )
    assert sum(lengths) > 0.995 * total_capacity


def test_packs_all_text_exactly_once_regardless_of_partitioning(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n) for n in (63, 64, 65, 128, 3000)),
        " " * 500,
        "a " * 64,
        "\n a" * 65,
    ]
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "three equal rows")] * 3]
    docs = documents(spark, rows)
    pieces = pack_texts(docs, COSTS, group_bytes=20_000).collect()
    assert sort_rows(
        pack_texts(docs.repartition(3), COSTS, 20_000).collect()
    ) == sort_rows(pieces)
    assert [
        sum(piece.doc_id == edge_case_id for piece in pieces)
        for edge_case_id in (None, -1)
    ] == [1, 3]

    for doc_id, text in enumerate(texts):
        group_pieces = sorted(piece for piece in pieces if piece.doc_id == doc_id)
        assert "".join(piece.text for piece in group_pieces) == (text or "")
        assert [piece.start for piece in group_pieces] == list(
            range(0, len((text or "").encode().split()) or 1, 64)
        )
    assert all(piece.n_tokens == len(piece.text.encode().split()) for piece in pieces)
    assert all((piece.sequence_id is None) == (piece.n_tokens == 0) for piece in pieces)

    packed_pieces = sorted(
        (piece for piece in pieces if piece.n_tokens),
        key=lambda p: (p.sequence_id, p.offset),
    )
    for _, group_pieces in groupby(packed_pieces, lambda piece: piece.sequence_id):
        group_pieces = list(group_pieces)
        *offsets, load = accumulate(
            (piece.n_tokens for piece in group_pieces), initial=0
        )
        assert [piece.offset for piece in group_pieces] == offsets
        assert {piece.capacity for piece in group_pieces} == {
            min(size for size in COSTS if size >= load)
        }


def test_heavily_duplicated_rows_do_not_skew_groups(spark):
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, 20)) for doc_id in range(1000)]
    rows += [(7, generate_text(rng, 20)), (None, generate_text(rng, 20))] * 1000
    docs = documents(spark, rows)
    pieces = pack_texts(docs, COSTS, group_bytes=30_000).collect()
    assert sort_rows((piece.doc_id, piece.text) for piece in pieces) == sort_rows(rows)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(rows)
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces).values()
    assert len(group_sizes) > 20 and max(group_sizes) < 1.5 * len(rows) / len(
        group_sizes
    )
    assert sort_rows(
        pack_texts(docs.repartition(3), COSTS, 30_000).collect()
    ) == sort_rows(pieces)


def test_duplicate_token_id_rows_do_not_skew_groups(spark):
    encoded_df = create_local_df(
        spark, [(1, [5, 6, 7])] * 500 + [(2, [8])], "doc_id long, token_ids array<int>"
    )
    pieces = pack_token_ids(encoded_df, COSTS, group_bytes=10_000).collect()
    assert Counter(tuple(piece.token_ids) for piece in pieces) == {
        (5, 6, 7): 500,
        (8,): 1,
    }
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100


def test_long_text_is_split_into_full_sequences(spark):
    pieces = sorted(pack_texts(documents(spark, [(1, "word " * 300_000)])).collect())
    assert [piece.n_tokens for piece in pieces] == [*[8192] * 36, 5088]


def test_packs_token_ids_and_rejects_empty_capacities(spark):
    rows = [(1, list(range(70))), (2, [7] * 9), (3, []), (4, None)]
    packed_df = pack_token_ids(
        create_local_df(spark, rows, "doc_id long, token_ids array<int>"), COSTS
    )
    assert sorted(
        packed_df.select(
            "doc_id", "start", "sequence_id", "capacity", "offset", "token_ids"
        ).collect()
    ) == [
        (1, 0, 0, 64, 0, list(range(64))),
        (1, 64, 1, 16, 9, list(range(64, 70))),
        (2, 0, 1, 16, 0, [7] * 9),
        (3, 0, None, None, None, []),
        (4, 0, None, None, None, []),
    ]
    with pytest.raises(ValueError, match="at least one capacity"):
        pack_token_ids(packed_df, {})
