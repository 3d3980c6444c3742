"""Queries that run each corpus operator on a full table in a data folder, replacing long outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.llm import (
    bpe,
    captures,
    chat,
    exact_dedup,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
)
from salesfloor.llm.documents import WHITESPACE_PATTERN, row_key, text_or_empty
from salesfloor.llm.vocabulary import load_vocabulary
from salesfloor.operators.joins import join_lookup
from salesfloor.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
N_SHARDS = 16


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    vocabulary = load_vocabulary(spark, TOKENIZER_FILE)
    return bpe.decode(
        bpe.encode(_table(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document, with a digest of the remaining text."""
    docs = _table(spark, data_dir)
    return line_dedup.apply_bitmaps(
        docs, line_dedup.compute_keep_bitmaps(docs)
    ).selectExpr(
        "document.doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, excluding snapshots of longer conversations."""
    return chat.format_conversations(_table(spark, data_dir, "conversations"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 16 size-balanced shards in Hilbert order, and list the written rows."""
    sharded = sharding.assign_shards(_table(spark, data_dir), N_SHARDS)
    return sharding.write_shards(
        sharded, f"{create_scratch_folder(spark, 'shards')}/data"
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the group-level rules it fails, and whether it is kept."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.assess_quality(_table(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID to keep, with a digest of the normalized text."""
    docs = _table(spark, data_dir)
    normalized_text = F.regexp_replace(text_or_empty(), f"{WHITESPACE_PATTERN}+", " ")
    digests = docs.select(
        row_key(), F.sha2(normalized_text, 256).alias("text_sha256")
    ).distinct()
    return join_lookup(
        exact_dedup.find_exact_duplicates(docs), digests, ["row_key"]
    ).drop("row_key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through web archives, and return each capture's payload metadata and record type."""
    archive_path = f"{create_scratch_folder(spark, 'archives')}/data"
    captures.archive_pages(_table(spark, data_dir, "pages"), archive_path)
    return captures.read_pages(spark, archive_path, with_html=False).selectExpr(
        "page_id",
        "payload_bytes",
        "lower(hex(payload_digest)) AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate component."""
    return simhash.find_near_duplicates(_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pieces and their positions in training sequences of 512 to 8,192 words."""
    return packing.pack_texts(_table(spark, data_dir))


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
