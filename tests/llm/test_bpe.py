"""Test byte-pair encoding against the tokenizers library and a naive merge loop, and check exact round trips."""

import json
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from salesfloor.llm.bpe import TextEncoder, decode, encode, encode_word
from salesfloor.llm.vocabulary import load_vocabulary
from salesfloor.session import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, sort_rows, generate_text

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 1,234.5 o'clock -- we'LL see!!! 'sure  'd \r\n\r\n  x ",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "é ́ ǅ ﬁ ½ 日本語のテキスト",
    "a" * 50_001,
    generate_text(random.Random(1), 20_000).replace(" ", ""),
    generate_text(random.Random(2), 400_000),
]


@pytest.fixture(scope="module", params=[WORD_ENDS, BYTES])
def both(request, spark):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return load_vocabulary(spark, request.param), reference


def test_encode_and_decode_match_reference_tokenizer(spark, both):
    vocabulary, reference = both
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "same id"), (3, "same id")]
    encodings = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], ids, reference.decode(ids, False))
        for row, ids in zip(rows, encodings, strict=True)
    ]
    actual = decode(encode(documents(spark, rows), vocabulary), vocabulary).collect()
    assert sort_rows(actual) == sort_rows(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.text("ab'stdlΣİ1.!  \n\t\x1c ́😀"))
def test_edge_case_character_encoding_matches_reference_tokenizer(both, text):
    vocabulary, reference = both
    ids = np.frombuffer(TextEncoder(vocabulary).packed_ids(text), np.int32).tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, database=None)
@given(strategies.text("aaabehnt", min_size=1, max_size=60))
def test_priority_queue_merge_matches_naive_merge_loop(both, word):
    vocabulary, _ = both
    *leading_bytes, last_byte = word.encode()
    symbols = [
        *(vocabulary.byte_ids[byte] for byte in leading_bytes),
        vocabulary.last_byte_ids[last_byte],
    ]
    while candidates := [
        (vocabulary.merge_ranks[pair], position)
        for position, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in vocabulary.merge_ranks
    ]:
        rank, position = min(candidates)
        symbols[position : position + 2] = [vocabulary.merged_ids[rank]]
    assert encode_word(word.encode(), vocabulary) == symbols


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = load_vocabulary(spark, BYTES)
    actual = decode(
        encode(documents(spark, enumerate(TEXTS[:-1])), vocabulary), vocabulary
    ).collect()
    assert [row.text for row in sorted(actual)] == [text or "" for text in TEXTS[:-1]]


def test_decode_skips_invalid_token_ids(spark, both):
    vocabulary, reference = both
    id_lists = [None, [], [None, 500, -1, 10**6, 501], [10**6], [187]]
    decoded_df = decode(
        create_local_df(
            spark, list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
        ),
        vocabulary,
    )
    expected = [reference.decode(ids, False) for ids in ([], [], [500, 501], [], [187])]
    assert [row.text for row in sorted(decoded_df.collect())] == expected


def test_load_vocabulary_rejects_unsupported_and_missing_files(spark, tmp_path):
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTES), encoding="utf-8"
    ) as file:
        unsupported_config = json.load(file) | {"normalizer": {"type": "StripAccents"}}
    (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="StripAccents"):
        load_vocabulary(spark, "changed.json", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_vocabulary(spark, "absent.json", str(tmp_path))
