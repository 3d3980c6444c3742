"""Distributed listing and reading of raw text files, regardless of file name or size.

Spark's built-in readers skip empty files and names that start with an underscore or a dot. This module uses
Arrow file systems (local, HDFS, S3, GCS) on the executors instead, and never collects paths to the driver.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.session import (
    register_pickle_by_value,
    create_local_df,
    repartition_evenly,
    get_parallelism,
)
from salesfloor.sources.filesystem import Location
from salesfloor.workspace import materialize_as_table

register_pickle_by_value(__name__)

BLOCK_BYTES = 16 * 1024 * 1024
# Text grows about tenfold when parsed into fields, so the task count scales with the input size.
BYTES_PER_TASK = 16 * 1024 * 1024

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
_LISTING_DDL = "file_path string, file_name string, is_folder boolean, n_bytes bigint, modified_ns bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)


class RawFolder:
    """A folder of text files that begin with a header line."""

    def __init__(self, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES):
        location = Location(spark, path)
        if not location.exists():
            raise FileNotFoundError(path)
        self._spark = spark
        self._block_bytes = block_bytes
        self._uri = location.uri().replace("s3a://", "s3://", 1)

    def files(self) -> DataFrame:
        """List all files breadth-first, returning ``file_path``, ``file_name``, ``n_bytes`` and ``modified_ns``."""
        uri = self._uri

        def list_children(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for folder in (
                path for batch in batches for path in batch["file_path"].to_pylist()
            ):
                infos = filesystem.get_file_info(fs.FileSelector(folder or root))
                entries = [
                    (
                        e.path,
                        e.base_name,
                        e.type == fs.FileType.Directory,
                        e.size,
                        e.mtime_ns,
                    )
                    for e in infos
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(_LISTING_ARROW_SCHEMA))
                )

        level_dfs = []
        folders_df = create_local_df(self._spark, [[None]], "file_path string")
        while not level_dfs or not level_dfs[-1].filter("is_folder").isEmpty():
            level_dfs.append(
                materialize_as_table(folders_df.mapInArrow(list_children, _LISTING_DDL))
            )
            folders_df = repartition_evenly(
                level_dfs[-1].filter("is_folder").select("file_path")
            )
        return (
            reduce(DataFrame.union, level_dfs).filter("NOT is_folder").drop("is_folder")
        )

    def blocks(self, files_df: DataFrame) -> DataFrame:
        """Return one row per file block with ``block_start`` and ``file_text``. An empty file has one block.

        A block contains the complete lines that start in its byte range. The header is prepended to
        subsequent blocks so that each can be parsed as a standalone file.
        """
        return self._with_text(self._block_starts(files_df))

    def numbered_blocks(self, files_df: DataFrame) -> DataFrame:
        """Return :meth:`blocks` with a ``line_offset`` that converts block line numbers to file line numbers.

        This reads multi-block files twice.
        """
        uri, block_size = self._uri, self._block_bytes

        @F.arrow_udf("bigint")
        def count_lines(
            paths: pa.Array, starts: pa.Array, n_bytes: pa.Array
        ) -> pa.Array:
            filesystem, _ = fs.FileSystem.from_uri(uri)
            blocks = zip(
                paths.to_pylist(), starts.to_pylist(), n_bytes.to_pylist(), strict=True
            )
            texts = (
                (
                    _read(filesystem, path, pos, block_size)[1]
                    if pos + block_size < eof
                    else b""
                )
                for path, pos, eof in blocks
            )
            return pa.array([text.count(b"\n") for text in texts], pa.int64())

        counts_df = self._block_starts(files_df).withColumn(
            "n_lines", count_lines("file_path", "block_start", "n_bytes")
        )
        offset_expr = "sum(n_lines) OVER (PARTITION BY file_path ORDER BY block_start) - n_lines AS lines_before"
        return self._with_text(
            repartition_evenly(counts_df.selectExpr("* EXCEPT (n_lines)", offset_expr))
        ).selectExpr(
            "* EXCEPT (lines_before)",
            "int(lines_before - int(repeats_header)) AS line_offset",
        )

    def _block_starts(self, files_df: DataFrame) -> DataFrame:
        starts_expr = f"explode(sequence(0L, greatest(n_bytes - 1, 0), {self._block_bytes})) AS block_start"
        (min_tasks,) = files_df.selectExpr(
            f"coalesce(ceil(sum(n_bytes) / {BYTES_PER_TASK}), 0)"
        ).first()
        return files_df.selectExpr("*", starts_expr).repartition(
            max(get_parallelism(self._spark), min_tasks)
        )

    def _with_text(self, blocks_df: DataFrame) -> DataFrame:
        uri, block_size = self._uri, self._block_bytes

        def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, _ = fs.FileSystem.from_uri(uri)
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                header, lines = _read(
                    filesystem,
                    block["file_path"][0].as_py(),
                    block["block_start"][0].as_py(),
                    block_size,
                )
                block = block.append_column("repeats_header", pa.array([bool(header)]))
                yield block.append_column("file_text", pa.array([header + lines]))

        output_schema = blocks_df.selectExpr(
            "*", "true AS repeats_header", "binary('') AS file_text"
        ).schema
        return blocks_df.mapInArrow(read_blocks, output_schema).withColumn(
            "file_text", F.expr("make_valid_utf8(string(file_text))")
        )


def _read(
    filesystem: fs.FileSystem, path: str, start: int, block_size: int
) -> tuple[bytes, bytes]:
    """Return the header line (if it starts before the block) and the lines that start within the block."""
    with BufferedReader(filesystem.open_input_file(path)) as file:
        header = b""
        while not header and file.tell() < start and (line := file.readline()):
            header = (
                b"" if line.removeprefix(_BYTE_ORDER_MARK) in (b"\n", b"\r\n") else line
            )
        if start:
            file.seek(start - 1)
            file.readline()
        lines = file.read(max(0, start + block_size - file.tell()))
        return header, (
            lines if lines.endswith(b"\n") or not lines else lines + file.readline()
        )
