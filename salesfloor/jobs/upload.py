"""Upload a folder of CSV files into tables named after the files, with all columns as strings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.literals import quote_identifier, text_literal
from salesfloor.functions.text import (
    split_csv_fields,
    normalize_identifier,
    split_lines,
)
from salesfloor.operators.grouping import aggregate
from salesfloor.session import run_concurrently
from salesfloor.sources.raw_files import BLOCK_BYTES, RawFolder
from salesfloor.sources.stored import StoredTable
from salesfloor.workspace import materialize, materialize_as_table

MODES = ("append", "overwrite")

# Normalized names never contain consecutive underscores, so suffixed names cannot collide with them.
_POSITION_SEPARATOR = "__"


def upload_folder(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    mode: str = "append",
    prefix: str = "",
    dry_run: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Load every CSV file under ``folder`` into the stored table ``<warehouse>/<table_name>``.

    Files that map to the same table name are loaded into one table with the union of their columns.
    Empty or duplicate column names are suffixed with their position, as in ``COLUMN__3`` or
    ``GOAL__2``. 'overwrite' replaces each table once; 'append' appends to it, creating it if needed.
    Lines whose field count differs from the header's are rejected.

    Returns:
        One row per table with its file, row and rejected line counts and its header names. A dry run
        only lists the files, and returns each ``file_path`` with its ``table_name`` instead.
    """
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {', '.join(MODES)}, not {mode!r}")
    source = RawFolder(spark, folder, block_bytes)
    files = source.files().filter(r"file_name RLIKE r'\.[cC][sS][vV]\z'")
    files = files.selectExpr(
        "file_path", "n_bytes", f"{_table_name_expr(prefix)} AS table_name"
    )
    if dry_run:
        return files.drop("n_bytes")

    records = materialize_as_table(
        _parse_csv_blocks(source.blocks(files)), "table_name", gather=False
    )
    header_stats = aggregate(
        records,
        ["table_name", "names"],
        n_files="count_if(opens_file)",
        n_rows="count_if(fits)",
        n_rejected="count_if(NOT fits)",
    )
    table_stats = materialize(
        aggregate(
            header_stats,
            ["table_name"],
            **{name: f"sum({name})" for name in ("n_files", "n_rows", "n_rejected")},
            names="sort_array(array_distinct(flatten(collect_list(names))))",
        )
    )

    def load_table(table_name: str, column_names: Sequence[str]) -> None:
        valid_df = records.filter(f"fits AND table_name = {text_literal(table_name)}")
        table = StoredTable(spark, f"{warehouse}/{table_name}")
        (table.replace if mode == "overwrite" else table.append)(
            valid_df.selectExpr(*map(_column_expr, column_names))
        )

    tables_to_load = table_stats.filter("size(names) > 0").select("table_name", "names")
    run_concurrently(
        spark, *(partial(load_table, *row) for row in tables_to_load.toLocalIterator())
    )
    header_names_expr = f"array_join(filter(names, name -> NOT contains(name, '{_POSITION_SEPARATOR}')), ',')"
    return table_stats.selectExpr(
        "* EXCEPT (names)", f"{header_names_expr} AS column_names"
    )


def _table_name_expr(prefix: str) -> str:
    stem = normalize_identifier("left(file_name, length(file_name) - length('.csv'))")
    name = f"concat_ws('_', nullif({normalize_identifier(text_literal(prefix))}, ''), {stem})"
    return f"coalesce(nullif({name}, ''), 'UNNAMED')"


def _parse_csv_blocks(blocks: DataFrame) -> DataFrame:
    """Parse each data line into ``fields`` with its header's ``names``.

    A block with no data lines yields one row with null ``fields``.
    """
    header_expr = f"transform({split_csv_fields('get(lines, 0)')}, name -> {normalize_identifier('name')})"
    suffixed_name_expr = (
        f"concat(if(name = '', 'COLUMN', name), '{_POSITION_SEPARATOR}', i + 1)"
    )
    names_expr = f"transform(header, (name, i) -> if(name != '' AND array_position(header, name) > i, name, {suffixed_name_expr}))"
    return (
        blocks.selectExpr(
            "table_name",
            "block_start",
            f"array_remove({split_lines('file_text')}, '') AS lines",
        )
        .selectExpr("*", f"{header_expr} AS header")
        .selectExpr("* EXCEPT (header)", f"{names_expr} AS names")
        .selectExpr(
            "* EXCEPT (lines)",
            "posexplode_outer(slice(lines, 2, size(lines))) AS (place, line)",
        )
        .selectExpr("*", f"{split_csv_fields('line')} AS fields")
        .selectExpr(
            "table_name",
            "names",
            "fields",
            "block_start = 0 AND coalesce(place, 0) = 0 AS opens_file",
            "array_size(fields) = array_size(names) AS fits",
        )
    )


def _column_expr(name: str) -> str:
    return f"nullif(get(fields, int(array_position(names, '{name}')) - 1), '') AS {quote_identifier(name)}"
