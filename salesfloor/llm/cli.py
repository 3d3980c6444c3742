"""Command-line interface for the corpus operators. Jobs read Parquet or WARC and write to a new directory."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesfloor.cli.options import command, option, required
from salesfloor.llm import bpe, captures, sharding, warc
from salesfloor.llm.chat import format_conversations
from salesfloor.llm.exact_dedup import drop_copies
from salesfloor.llm.line_dedup import drop_shared_lines
from salesfloor.llm.packing import (
    CAPACITIES,
    pack_texts,
    pack_token_ids,
    compute_training_costs,
)
from salesfloor.llm.quality import filter_by_quality
from salesfloor.llm.secret_scan import redact_secrets
from salesfloor.llm.simhash import drop_near_copies
from salesfloor.llm.vocabulary import load_vocabulary
from salesfloor.session import build_session
from salesfloor.workspace import LoopState

CLEANING_STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "quality": filter_by_quality,
    "copies": drop_copies,
    "near-copies": drop_near_copies,
    "lines": drop_shared_lines,
    "secrets": redact_secrets,
}
PATH_OPTIONS = (
    required("--input", "Parquet file or folder to read"),
    required("--output", "new folder to write"),
)


@command(
    *PATH_OPTIONS,
    option(
        "steps",
        "any of %(choices)s, in order",
        nargs="+",
        choices=CLEANING_STEPS,
        metavar="STEP",
    ),
)
def clean(spark: SparkSession, given: Namespace) -> None:
    """Remove low-quality documents, duplicates, shared lines or secrets, preserving the schema."""
    docs = spark.read.parquet(given.input)
    state = LoopState()
    *intermediate_steps, final_step = (CLEANING_STEPS[name] for name in given.steps)
    for step in intermediate_steps:
        docs = state.store(step(docs))
    final_step(docs).write.parquet(given.output)


@command(
    *PATH_OPTIONS,
    required("--tokenizer", "name of a tokenizer's JSON file"),
    option("--tokenizer-folder", "where that file is, if not in TOKENIZER_DIR"),
)
def encode(spark: SparkSession, given: Namespace) -> None:
    """Encode documents as token ids."""
    vocabulary = load_vocabulary(spark, given.tokenizer, given.tokenizer_folder)
    bpe.encode(spark.read.parquet(given.input), vocabulary).write.parquet(given.output)


@command(
    *PATH_OPTIONS,
    option(
        "--capacities",
        "permitted sequence lengths",
        nargs="+",
        type=int,
        default=CAPACITIES,
    ),
)
def pack(spark: SparkSession, given: Namespace) -> None:
    """Pack token ids, or words if the input is not tokenized, into training sequences."""
    df = spark.read.parquet(given.input)
    pack_fn = pack_token_ids if "token_ids" in df.columns else pack_texts
    pack_fn(df, compute_training_costs(given.capacities)).write.parquet(given.output)


@command(
    *PATH_OPTIONS,
    option("--shards", "number of shards", type=int, required=True),
    option("--by", "columns to prune files by", nargs="+", default=sharding.DIMENSIONS),
)
def shard(spark: SparkSession, given: Namespace) -> None:
    """Write documents in Hilbert order as shards of equal byte size."""
    sharded = sharding.assign_shards(
        spark.read.parquet(given.input), given.shards, given.by
    )
    sharding.write_shards(sharded, given.output)


@command(*PATH_OPTIONS)
def format_chats(spark: SparkSession, given: Namespace) -> None:
    """Render logged conversations as training text, dropping any that are a prefix of a longer one."""
    format_conversations(spark.read.parquet(given.input)).write.parquet(given.output)


@command(*PATH_OPTIONS)
def archive(spark: SparkSession, given: Namespace) -> None:
    """Write pages as WARC files."""
    captures.archive_pages(spark.read.parquet(given.input), given.output)


@command(required("--input", "folder of WARC files"), PATH_OPTIONS[1])
def assemble(spark: SparkSession, given: Namespace) -> None:
    """Read WARC files into one nested row per capture."""
    captures.assemble_captures(warc.read_records(spark, given.input)).write.parquet(
        given.output
    )


COMMANDS = (clean, encode, pack, shard, format_chats, archive, assemble)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="salesfloor.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        job.add_to(subparsers)
    args = parser.parse_args(argv)
    args.command.run(spark or build_session("salesfloor-corpus"), args)
