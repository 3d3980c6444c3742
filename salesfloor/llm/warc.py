"""Read and write web archives in the WARC format (ISO 28500), one record per row.

Compressed archives are read and written through Spark's text source, so they work on any file system
that Spark supports and task retries leave no partial files.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesfloor.session import register_pickle_by_value
from salesfloor.sources.filesystem import Location

register_pickle_by_value(__name__)

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string, refers_to string,
    concurrent_to array<string>, other_fields array<struct<name: string, value: string>>,
    http_head string, payload binary, payload_bytes long, payload_digest binary, error string
"""

# WARC header fields that map to dedicated columns.
_FIELD_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-refers-to": "refers_to",
}
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_GZIP_WBITS = 31
_BYTES_PER_BATCH = 8 * 1024 * 1024


def write_records(
    records_df: DataFrame, directory: str, compression_level: int = 3
) -> None:
    """Write the binary ``record`` column to a new directory as ``.warc.gz`` files, one per partition.

    Each record is compressed as a separate gzip member, as the standard recommends for random access.
    """

    @F.arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compress_unterminated_member(r.as_py(), compression_level)
                for r in records
            ],
            pa.binary(),
        )

    compressed_df = records_df.where("record IS NOT NULL").select(
        compress("record").cast("string")
    )
    compressed_df.write.text(directory, compression="none", lineSep="\0")
    output_dir = Location(records_df.sparkSession, directory)
    for name in output_dir.child_names():
        if name.endswith(".txt"):
            (output_dir / name).rename(f"{name.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession,
    directory: str,
    payload_types: Iterable[str] | None = None,
    without: Collection[str] = (),
) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under a directory into one ``RECORD_SCHEMA`` row per record.

    The payload is the content block without its HTTP headers. Its length and SHA-256 are computed rather than
    read from the WARC header. The payload itself is returned for record types in ``payload_types`` (default: all).
    ``error`` is set for records that are truncated, lack a valid length or have unexpected trailing bytes.
    Spark cannot push column pruning into the parser, so list any unneeded columns in ``without``.

    Files of any size are streamed, so a task holds only a few records in memory. Uncompressed files must be on
    a file system that Arrow supports (local, HDFS, S3, GCS). A directory with no archives yields no rows.
    """
    included_types = None if payload_types is None else frozenset(payload_types)
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD_SCHEMA)
            if field.name not in without
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse(split_files: Iterable[Iterator[bytes]]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for parts in split_files:
            for record in _parse_records(parts):
                batch_bytes += record["payload_bytes"] + 1024
                if (
                    included_types is not None
                    and record.get("record_type") not in included_types
                ):
                    del record["payload"]
                records.append(record)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    def load(pattern: str, file_format: str) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": pattern,
            "lineSep": _RECORD_START.decode(),
        }
        return spark.read.options(**options).format(file_format).load(directory)

    parts_df = load("*.warc.gz", "text").selectExpr(
        "xxhash64(_metadata.file_path) AS file", "binary(value) AS content"
    )
    paths_df = load("*.warc", "binaryFile").select("_metadata.file_path")
    compressed_df = parts_df.mapInArrow(
        lambda batches: parse(_iter_compressed_files(batches)), schema
    )
    return compressed_df.union(
        paths_df.mapInArrow(
            lambda batches: parse(_iter_uncompressed_files(batches)), schema
        )
    )


def _iter_compressed_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of parts per file. The text source never splits a compressed file across tasks."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["content"])
    )
    for _, file_rows in groupby(rows, itemgetter(0)):
        yield (
            part
            for _, content in file_rows
            for part in content.as_py().split(_RECORD_START)
        )


def _iter_uncompressed_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of parts per file path, bypassing the text source because it could split mid-record."""
    return (
        _stream_file_parts(uri)
        for batch in batches
        for uri in batch["file_path"].to_pylist()
    )


def _stream_file_parts(uri: str, chunk_size: int = _BYTES_PER_BATCH) -> Iterator[bytes]:
    """Read a file in chunks and split it on the ``WARC/1.`` delimiter."""
    ascii_uri = quote(uri, safe=string.punctuation)
    filesystem, path = fs.FileSystem.from_uri(ascii_uri.replace("s3a://", "s3://", 1))
    buffer = bytearray()
    with filesystem.open_input_stream(path) as file:
        while chunk := file.read(chunk_size):
            search_start = max(0, len(buffer) - len(_RECORD_START))
            buffer += chunk
            if buffer.find(_RECORD_START, search_start) >= 0:
                *parts, buffer = buffer.split(_RECORD_START)
                yield from map(bytes, parts)
    yield bytes(buffer)


def _compress_unterminated_member(record: bytes, compression_level: int) -> bytes:
    """Compress a record to a gzip member, omitting the final zero byte that Spark writes as the line separator.

    That byte is the most significant byte of the uncompressed length. It is nonzero for records of 16 MiB
    or more, in which case an empty member is appended so the output still ends in zero.
    """
    member = zlib.compress(record, compression_level, _GZIP_WBITS)
    if member[-1]:
        member += zlib.compress(b"", compression_level, _GZIP_WBITS)
    return member[:-1]


def _parse_records(parts: Iterator[bytes]) -> Iterator[dict[str, Any]]:
    """Parse a file split on ``WARC/1.``, rejoining parts where the delimiter occurred inside a record."""
    if preamble := next(parts).strip():
        yield _add_block_fields({"error": "not a record"}, preamble, is_http=False)
    for part in parts:
        data, search_start = bytearray(part), 0
        while (header_end := data.find(_BLANK_LINE, search_start)) < 0 and (
            next_part := next(parts, None)
        ) is not None:
            search_start = len(data)
            data += _RECORD_START + next_part
        header_end = len(data) if header_end < 0 else header_end
        record, length, is_http = _parse_header_fields(
            data[:header_end].decode(errors="replace")
        )
        start = header_end + len(_BLANK_LINE)
        end = len(data) if length is None else start + length
        while len(data) < end and (next_part := next(parts, None)) is not None:
            data += _RECORD_START + next_part
        if length is None:
            record["error"] = "no valid length"
        elif len(data) < end:
            record["error"] = "cut short"
        elif data[end:].strip():
            record["error"] = "stray bytes after the block"
        yield _add_block_fields(record, bytes(data[start:end]), is_http)


def _parse_header_fields(header: str) -> tuple[dict[str, Any], int | None, bool]:
    """Return the header fields keyed by column, the content length, and whether the block is an HTTP message."""
    record = {"concurrent_to": [], "other_fields": []}
    length = None
    is_http = False
    for line in _FOLDED_LINE.sub(" ", header).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        field, value = name.strip().lower(), value.strip()
        if field in _FIELD_TO_COLUMN:
            record[_FIELD_TO_COLUMN[field]] = value
        elif field == "warc-concurrent-to":
            record["concurrent_to"].append(value)
        elif field == "content-length":
            length = int(value) if value.isdecimal() and len(value) < 19 else None
        else:
            is_http |= field == "content-type" and value.lower().startswith(
                "application/http"
            )
            record["other_fields"].append((name, value))
    return record, length, is_http


def _add_block_fields(
    record: dict[str, Any], block: bytes, is_http: bool
) -> dict[str, Any]:
    if is_http:
        http_header, _, block = block.partition(_BLANK_LINE)
        record["http_head"] = http_header.decode(errors="replace")
    record.update(
        payload=block,
        payload_bytes=len(block),
        payload_digest=hashlib.sha256(block).digest(),
    )
    return record
