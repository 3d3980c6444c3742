"""Subcommands that run streaming jobs over an input directory."""

from argparse import Namespace

from pyspark.sql import SparkSession

from salesfloor.cli import options
from salesfloor.cli.options import (
    EXPORTS_OPTION,
    MODEL_OPTIONS,
    PERIOD_OPTIONS,
    command,
    option,
    required,
)
from salesfloor.sources.snapshots import read_rows
from salesfloor.sources.stored import (
    N_BUCKETS,
    STORE_BUCKETS,
    StoredTable,
    partition_by_day,
    partition_by_hash,
)
from salesfloor.streaming import upserts
from salesfloor.streaming.arrivals import FileStreamSource
from salesfloor.streaming.goal_files import ingest_goal_files
from salesfloor.streaming.scoring import score_feature_stream

STREAM_OPTIONS = (
    required("--arrivals", "folder in which Parquet files arrive"),
    required("--table", "folder for the output and the checkpoint"),
    option("--every", "keep running, at an interval such as '5 minutes'"),
    option("--files-per-batch", "most files to take in at once", type=int),
)
STORE_BUCKETS_OPTION = option(
    "--store-buckets", "partitions per day, up to 100", type=int, default=STORE_BUCKETS
)


@command(*STREAM_OPTIONS, STORE_BUCKETS_OPTION, *PERIOD_OPTIONS)
def stream_sales(spark: SparkSession, given: Namespace) -> None:
    """Upsert associates' daily sales from a stream of line items."""
    table = _open_date_partitioned_table(spark, given)
    upserts.keep_daily_sales(
        _build_stream_source(given), table, options.parse_periods(given)
    ).awaitTermination()


@command(
    *STREAM_OPTIONS,
    option("--buckets", "partitions", type=int, default=N_BUCKETS),
    *PERIOD_OPTIONS
)
def stream_tenure(spark: SparkSession, given: Namespace) -> None:
    """Upsert associates' first selling dates from a stream of line items."""
    table = StoredTable(
        spark, given.table, partition_by_hash("sales_associate", given.buckets)
    )
    periods = options.parse_periods(given)
    upserts.keep_first_selling_dates(
        _build_stream_source(given), table, periods
    ).awaitTermination()


@command(*STREAM_OPTIONS, STORE_BUCKETS_OPTION, EXPORTS_OPTION)
def stream_progress(spark: SparkSession, given: Namespace) -> None:
    """Upsert each store's progress towards its daily goal from a stream of line items."""
    table = _open_date_partitioned_table(spark, given)
    goals_df = options.exports(spark, given).store_goals
    upserts.upsert_goal_progress(
        _build_stream_source(given), table, goals_df
    ).awaitTermination()


@command(*STREAM_OPTIONS, STORE_BUCKETS_OPTION)
def stream_shifts(spark: SparkSession, given: Namespace) -> None:
    """Upsert the latest version of each shift from a stream of schedule edits."""
    upserts.keep_latest_shifts(
        _build_stream_source(given), _open_date_partitioned_table(spark, given)
    ).awaitTermination()


@command(*STREAM_OPTIONS)
def stream_goal_files(spark: SparkSession, given: Namespace) -> None:
    """Ingest delivered goal files, maintaining a quarantine table and an ingestion ledger."""
    ingest_goal_files(
        spark, _build_stream_source(given), given.table
    ).awaitTermination()


@command(
    *STREAM_OPTIONS,
    *MODEL_OPTIONS,
    required("--like", "feature table whose schema the arriving rows have")
)
def stream_scores(spark: SparkSession, given: Namespace) -> None:
    """Score feature rows as they arrive."""
    schema = read_rows(spark, given.like).schema
    model = options.model(spark, given)
    score_feature_stream(
        spark, _build_stream_source(given), schema, model, given.table
    ).awaitTermination()


def _build_stream_source(given: Namespace) -> FileStreamSource:
    return FileStreamSource(given.arrivals, given.files_per_batch, given.every)


def _open_date_partitioned_table(spark: SparkSession, given: Namespace) -> StoredTable:
    return StoredTable(
        spark, given.table, partition_by_day(store_buckets=given.store_buckets)
    )


COMMANDS = (
    stream_sales,
    stream_tenure,
    stream_progress,
    stream_shifts,
    stream_goal_files,
    stream_scores,
)
