"""Streaming ingestion of goal files delivered by stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesfloor.functions.arithmetic import money_sum
from salesfloor.operators.grouping import aggregate
from salesfloor.session import run_concurrently
from salesfloor.sources.feeds import (
    GOAL_FEED,
    bad_lines,
    validate_lines,
    filter_by_feeds,
    parse_valid_rows,
)
from salesfloor.sources.schemas import DROP_FILES
from salesfloor.sources.stored import Partitioning, StoredTable
from salesfloor.streaming.arrivals import FileStreamSource
from salesfloor.workspace import materialize

_FILE_COLUMNS = ("file_id", "folder_name", "arrived_at")
_BATCH_PARTITIONING = Partitioning("batch_id", "batch")


def ingest_goal_files(
    spark: SparkSession, source: FileStreamSource, output_folder: str
) -> StreamingQuery:
    """Ingest goal files into the stored tables ``goals``, ``quarantine`` and ``ledger`` under ``output_folder``.

    All three are partitioned by ``batch_id``, which makes writes idempotent: a batch replayed after a
    restart overwrites its earlier output instead of duplicating it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(validate_lines(batch_df, [GOAL_FEED]))
        outputs = {
            "goals": parse_valid_rows(lines_df, GOAL_FEED),
            "quarantine": bad_lines(lines_df),
            "ledger": build_file_ledger(batch_df, lines_df),
        }

        def write_output(name: str) -> None:
            df = outputs[name].selectExpr("*", f"{batch_id}L AS batch_id")
            StoredTable(
                spark, f"{output_folder}/{name}", _BATCH_PARTITIONING
            ).replace_partitions(df, [batch_id])

        run_concurrently(spark, *(partial(write_output, name) for name in outputs))

    stream_df = source.read_export(spark, DROP_FILES)
    return source.start(
        stream_df.writeStream.foreachBatch(process_batch), output_folder
    )


def build_file_ledger(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the valid and invalid line counts and the goal total of each goal file, including empty files."""
    valid_df = parse_valid_rows(lines_df, GOAL_FEED, "folder_name", "arrived_at")
    entries_df = (
        valid_df.selectExpr(*_FILE_COLUMNS, "true AS is_good", "goal")
        .union(
            lines_df.filter("reason IS NOT NULL").selectExpr(
                *_FILE_COLUMNS, "false", "NULL"
            )
        )
        .union(
            filter_by_feeds(files_df, [GOAL_FEED]).selectExpr(
                *_FILE_COLUMNS, "NULL", "NULL"
            )
        )
    )
    return aggregate(
        entries_df,
        _FILE_COLUMNS,
        good_lines="count_if(is_good)",
        bad_lines="count_if(NOT is_good)",
        goal_total=money_sum("goal"),
    )
