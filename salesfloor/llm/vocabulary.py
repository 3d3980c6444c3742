"""Load a byte-pair encoding (BPE) tokenizer from a file in the ``tokenizers`` library's JSON format."""

import os
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import urlparse

import regex
from pyspark.sql import SparkSession

from salesfloor.session import register_pickle_by_value
from salesfloor.sources.filesystem import Location

register_pickle_by_value(__name__)

# Supported pre-tokenizer patterns: the first preserves whitespace, the second drops it.
SPACE_PREFIXED_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BARE_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and settings for encoding text to token ids and decoding them."""

    special_ids: dict[str, int]
    normalizers: tuple[Callable[[str], str], ...]
    word_pattern: str
    byte_ids: list[int]
    last_byte_ids: list[int]
    merge_ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    token_bytes: list[bytes]
    separator: bytes


def load_vocabulary(
    spark: SparkSession, file_name: str, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    A path without a URI scheme is local to the submitting machine; executors do not need a copy.
    Byte-level vocabularies are supported, with or without an end-of-word suffix. Any other configuration
    raises ``ValueError`` to avoid producing token ids that differ from those the model expects.
    """
    directory = directory or os.environ["TOKENIZER_DIR"]
    file = (
        Location(
            spark,
            (
                directory
                if urlparse(directory).scheme
                else f"file://{os.path.abspath(directory)}"
            ),
        )
        / file_name
    )
    config = file.read_json()
    if config is None:
        raise FileNotFoundError(file.path)
    model = config["model"]
    added_tokens = config["added_tokens"]
    _require_supported(
        model["type"] == "BPE" and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)),
        "model",
    )
    _require_supported(
        not any(token[o] for token in added_tokens for o in _UNSUPPORTED_TOKEN_OPTIONS),
        "added token",
    )

    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = _build_byte_alphabet()
    _require_supported(
        all(char in vocab and char + suffix in vocab for char in alphabet), "alphabet"
    )
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    token_bytes, separator = _build_decoding_table(
        config["decoder"], vocab | special_ids, alphabet
    )
    word_pattern = _get_pretokenizer_pattern(
        _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    )
    normalizer_steps = _get_stage_steps(config["normalizer"], "normalizers")
    if word_pattern == BARE_WORD_PATTERN:
        normalizer_steps = [
            step for step in normalizer_steps if step != _COLLAPSE_WHITESPACE_STEP
        ]
    return Vocabulary(
        special_ids=special_ids,
        normalizers=tuple(map(_build_normalizer, normalizer_steps)),
        word_pattern=word_pattern,
        byte_ids=[vocab[char] for char in alphabet],
        last_byte_ids=[vocab[char + suffix] for char in alphabet],
        merge_ranks={
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged_ids=[vocab[left + right] for left, right in merges],
        token_bytes=token_bytes,
        separator=separator,
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: visible Latin-1 to itself, the rest to code points from U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]


def _get_stage_steps(
    stage: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    if stage is None:
        return []
    return stage[steps_key] if stage["type"] == "Sequence" else [stage]


def _build_normalizer(step: dict[str, Any]) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", "\\\\"))
    raise ValueError(f"Unsupported normalizer in the tokenizer file: {step}")


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, so a trailing sigma is not converted to its final form."""
    return text.replace("Σ", "σ").lower()


def _get_pretokenizer_pattern(steps: list[dict[str, Any]]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if (
            pattern == BARE_WORD_PATTERN
        ):
            return BARE_WORD_PATTERN
    raise ValueError(f"Unsupported pre-tokenizer in the tokenizer file: {steps}")


def _build_decoding_table(
    decoder: dict[str, Any] | None, vocab: dict[str, int], alphabet: list[str]
) -> tuple[list[bytes], bytes]:
    """Return the decoded bytes for each token id and the separator to insert between tokens.

    A byte-level decoder restores the original bytes. Without a decoder, tokens are emitted verbatim.
    """
    _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_level = decoder is not None and char_to_byte.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return token_bytes, b" " if decoder is None else b""


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"Unsupported {component} in the tokenizer file")
