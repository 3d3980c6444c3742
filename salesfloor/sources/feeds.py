"""Ingestion of the CSV feeds that stores deliver, with line-level schema validation.

Each file has its own header and column order, and stores need line numbers to resend rejected
lines. Spark's CSV reader supports neither, so the files are parsed with SQL functions. Lines are
rebalanced across the cluster first so that a very large file does not cause a straggler task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.literals import array_of, text_literal
from salesfloor.functions.text import (
    ascii_upper,
    split_csv_fields,
    split_csv_fields_no_pushdown,
    split_lines,
    parse_strictly,
)
from salesfloor.operators.grouping import deduplicate_by_rank, smallest
from salesfloor.operators.ordering import assign_row_numbers
from salesfloor.settings import ASSOCIATE_DAY_KEYS, STORE, STORE_DAY_KEYS
from salesfloor.sources import schemas
from salesfloor.sources.raw_files import BLOCK_BYTES, RawFolder
from salesfloor.sources.schemas import SourceTable, standardize_column_name

LINE_ID_COLUMNS = ("file_id", "line_nbr")
QUARANTINE_COLUMNS = (
    *LINE_ID_COLUMNS,
    "folder_name",
    "file_name",
    "reason",
    "line_text",
)

_LINES_PER_CHUNK = 2000


@dataclass(frozen=True)
class Feed:
    """A CSV feed with the same schema as an export, minus the row number column.

    Attributes:
        unique_by: Deduplication key columns. If empty, all valid lines are kept.
        prefer: Columns that rank duplicates. The highest value is kept; ties go to the earliest line.
        word_separator: Separator used in the feed's headers in place of underscores.
    """

    file_name: str
    export: SourceTable
    unique_by: tuple[str, ...] = ()
    prefer: tuple[str, ...] = ()
    word_separator: str = "_"

    @property
    def columns(self) -> list[tuple[str, str]]:
        """The required columns as (name, SQL type) pairs."""
        return list(self.export.columns.items())[1:]

    @property
    def headers(self) -> list[str]:
        """The required header names, in upper case."""
        return [
            name.replace("_", self.word_separator).upper() for name, _ in self.columns
        ]


GOAL_FEED = Feed("Goal&Hours.csv", schemas.ASSOCIATE_GOALS)
SCHEDULE_FEED = Feed(
    "Schedule (raw).csv", schemas.SHIFT_SCHEDULE, ASSOCIATE_DAY_KEYS, ("modified_date",)
)
FEEDS = (
    GOAL_FEED,
    Feed("daily-sales.csv", schemas.REPORTED_SALES),
    SCHEDULE_FEED,
    Feed("Opening Hours.csv", schemas.STORE_HOURS, STORE_DAY_KEYS, word_separator=""),
    Feed("store_goals.csv", schemas.STORE_GOALS),
    Feed("2026-roster.CSV", schemas.STAFF_ROSTER, STORE),
)


def read_deliveries(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the files at ``<folder>/<delivery>/<file>`` and assign file IDs in arrival order.

    IDs are stable as long as the folder is append-only. A large file is split into several rows, each
    with the header, a block of lines and the block's ``line_offset``.
    """
    raw_folder = RawFolder(spark, folder, block_bytes)
    files_df = assign_row_numbers(raw_folder.files(), ["modified_ns", "file_path"]).rows
    return raw_folder.numbered_blocks(files_df).selectExpr(
        "row_position AS file_id",
        "split_part(file_path, '/', -2) AS folder_name",
        "file_name",
        "CAST(timestamp_micros(modified_ns DIV 1000) AS TIMESTAMP_NTZ) AS arrived_at",
        "file_text",
        "line_offset",
    )


def filter_by_feeds(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Filter files or lines to those that belong to one of the given feeds."""
    return df.filter(
        f"file_name IN ({', '.join(text_literal(f.file_name) for f in feeds)})"
    )


def validate_lines(files_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate the feeds' files and return one row per data line.

    ``texts`` holds the required fields in schema order. ``reason`` is null for a valid line and
    otherwise the first failed check: 'missing_column', 'field_count' or 'bad_value'.
    """
    max_columns = max(len(feed.columns) for feed in feeds)
    texts_expr = array_of(
        f"nullif(get(fields, get(places, {i}) - 1), '')" for i in range(max_columns)
    )
    has_bad_value = _case_by_feed_expr(
        {feed.file_name: _invalid_value_expr(feed) for feed in feeds}
    )
    return (
        _explode_data_lines(_with_headers(filter_by_feeds(files_df, feeds), feeds))
        .selectExpr("*", f"{split_csv_fields_no_pushdown('line_text')} AS fields")
        .selectExpr("*", f"{texts_expr} AS texts")
        .selectExpr(
            *LINE_ID_COLUMNS,
            "folder_name",
            "file_name",
            "arrived_at",
            "line_text",
            "texts",
            f"""CASE WHEN array_contains(places, 0) THEN 'missing_column'
                     WHEN size(fields) != width THEN 'field_count'
                     WHEN {has_bad_value} THEN 'bad_value' END AS reason""",
        )
    )


def parse_valid_rows(
    lines_df: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Parse a feed's valid lines into typed rows: line ID, keys with standardized names, then values."""
    cast_exprs = {
        standardize_column_name(name): f"try_cast(get(texts, {index}) AS {sql_type})"
        for index, (name, sql_type) in enumerate(feed.columns)
    }
    ordered_exprs = {
        key: cast_exprs[key] for key in ASSOCIATE_DAY_KEYS if key in cast_exprs
    } | cast_exprs
    columns = (f"{expr} AS {name}" for name, expr in ordered_exprs.items())
    return (
        filter_by_feeds(lines_df, [feed])
        .filter("reason IS NULL")
        .selectExpr(*LINE_ID_COLUMNS, *columns, *passthrough_columns)
    )


def deduplicate_feed_rows(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid rows, deduplicated on its ``unique_by`` key if it has one."""
    valid_df = parse_valid_rows(lines_df, feed)
    if not feed.unique_by:
        return valid_df
    return deduplicate_by_rank(
        valid_df, feed.unique_by, *feed.prefer, *map(smallest, LINE_ID_COLUMNS)
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected lines verbatim for resending, with their file, line number and rejection reason."""
    return lines_df.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_COLUMNS)


def _with_headers(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Split each file into ``lines`` and add ``places``, the header positions of the required columns."""
    required_headers = _case_by_feed_expr(
        {f.file_name: array_of(map(text_literal, f.headers)) for f in feeds}
    )
    return (
        files_df.filter("file_text IS NOT NULL")
        .selectExpr("* EXCEPT (file_text)", f"{split_lines('file_text')} AS lines")
        .selectExpr(
            "*",
            "int(array_position(transform(lines, l -> l != ''), true)) AS header_nbr",
        )
        .selectExpr(
            "*",
            f"{split_csv_fields(ascii_upper('get(lines, header_nbr - 1)'))} AS header",
        )
        .selectExpr(
            "* EXCEPT (header)",
            "size(header) AS width",
            f"transform({required_headers}, name -> int(array_position(header, name))) AS places",
        )
    )


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per non-empty line after the header, rebalanced across tasks in chunks."""
    chunk_size = _LINES_PER_CHUNK
    offset_expr = "line_offset" if "line_offset" in files_df.columns else "0"
    chunks_expr = f"transform(sequence(1, size(lines), {chunk_size}), i -> (i AS start, slice(lines, i, {chunk_size}) AS run))"
    return (
        files_df.selectExpr("* EXCEPT (lines)", f"inline({chunks_expr})")
        .hint("rebalance", "file_id", "start")
        .selectExpr("* EXCEPT (run)", "posexplode(run) AS (in_run, line_text)")
        .filter("start + in_run > header_nbr AND line_text != ''")
        .selectExpr("*", f"{offset_expr} + start + in_run AS line_nbr")
    )


def _invalid_value_expr(feed: Feed) -> str:
    invalid_conditions = []
    for index, (_, sql_type) in enumerate(feed.columns):
        if sql_type != "string":
            field_expr = f"get(texts, {index})"
            invalid_conditions.append(
                f"({field_expr} IS NOT NULL AND {parse_strictly(field_expr, sql_type)} IS NULL)"
            )
    return " OR ".join(invalid_conditions)


def _case_by_feed_expr(expr_by_file_name: dict[str, str]) -> str:
    when_clauses = (
        f"WHEN {text_literal(name)} THEN {expr}"
        for name, expr in expr_by_file_name.items()
    )
    return f"CASE file_name {' '.join(when_clauses)} END"
