"""Subcommands that load files, build tables and run reports."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesfloor.cli import options
from salesfloor.cli.options import (
    ALPHA_OPTION,
    EXPORTS_OPTION,
    OUTPUT_OPTIONS,
    OVERWRITE,
    PERIOD_OPTIONS,
    command,
    option,
    required,
)
from salesfloor.jobs import features
from salesfloor.jobs.corrections import GoalAllocationPipeline
from salesfloor.jobs.loading import FeedLoad, CurrentGoalsTable
from salesfloor.jobs.refresh import FeatureRefresh
from salesfloor.jobs.upload import MODES, upload_folder
from salesfloor.operators.features import build_feature_table
from salesfloor.operators.hourly_shares import (
    PROFILE_LEVELS,
    compute_hourly_shares,
    compute_share_profile,
)
from salesfloor.plans.catalogue import discover_queries
from salesfloor.sources.feeds import read_deliveries
from salesfloor.sources.snapshots import is_stored_table, write_rows
from salesfloor.sources.stored import StoredTable

DELIVERIES_OPTION = required(
    "--deliveries", "folder with one subfolder of files per delivery"
)


@command(
    required("--folder", "folder that is searched for CSV files"),
    required("--warehouse", "folder that gets one stored table per file name"),
    option(
        "--mode", "what happens to existing tables", choices=MODES, default="append"
    ),
    option("--prefix", "put before each table name", default=""),
    option("--dry-run", "only list the files and their tables", action="store_true"),
)
def upload(spark: SparkSession, given: Namespace) -> DataFrame:
    """Upload CSV files as string columns into tables named after the files."""
    return upload_folder(
        spark, given.folder, given.warehouse, given.mode, given.prefix, given.dry_run
    )


@command(
    DELIVERIES_OPTION,
    required("--warehouse", "folder for the six tables and the quarantine"),
)
def load_feeds(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load the six delivered feeds into typed tables and reconcile the line counts."""
    return (
        FeedLoad(read_deliveries(spark, given.deliveries), given.warehouse)
        .run()
        .summary()
    )


@command(
    EXPORTS_OPTION,
    DELIVERIES_OPTION,
    required("--book", "folder that keeps the merged goals"),
)
def merge_goals(spark: SparkSession, given: Namespace) -> DataFrame:
    """Merge delivered goal files into the goals table, which is initialized from the export."""
    goals_table = CurrentGoalsTable(spark, given.book)
    goals_table.start_from(options.exports(spark, given).associate_goals)
    goals_table.merge(read_deliveries(spark, given.deliveries))
    return goals_table.read().groupBy("outcome").count()


@command(
    EXPORTS_OPTION,
    required("--output", "stored table, snapshot or table:<name>"),
    OVERWRITE,
    *PERIOD_OPTIONS,
)
def build_features(spark: SparkSession, given: Namespace) -> None:
    """Build the full associate-day feature table. A stored table is always overwritten."""
    tables = options.exports(spark, given)
    periods = options.parse_periods(given)
    if is_stored_table(given.output):
        features.build_features(tables, given.output, periods)
    else:
        write_rows(
            build_feature_table(tables, periods),
            given.output,
            options.get_save_mode(given),
        )


@command(
    EXPORTS_OPTION,
    required(
        "--folder", "keeps the table, as <folder>/features, and its running totals"
    ),
    option(
        "--loaded-before",
        "leave later lines for the next run",
        type=datetime.fromisoformat,
    ),
    *PERIOD_OPTIONS,
)
def refresh_features(spark: SparkSession, given: Namespace) -> None:
    """Incrementally refresh the feature table with changes in the exports."""
    refresh = FeatureRefresh(spark, given.folder, options.parse_periods(given))
    refresh.run(options.exports(spark, given), given.loaded_before)


@command(
    EXPORTS_OPTION,
    DELIVERIES_OPTION,
    required(
        "--folder",
        "keeps the corrected sources and the stored tables features and goals",
    ),
    ALPHA_OPTION,
    *PERIOD_OPTIONS,
)
def apply_deliveries(spark: SparkSession, given: Namespace) -> None:
    """Propagate delivered corrections and new dates to the features and allocated goals."""
    pipeline = GoalAllocationPipeline(spark, given.folder, options.parse_periods(given))
    pipeline.run(
        options.exports(spark, given),
        read_deliveries(spark, given.deliveries),
        given.alpha,
    )


@command(required("--table", "folder of a stored table"))
def unused_folders(spark: SparkSession, given: Namespace) -> None:
    """List a stored table's unreferenced folders. They are safe to delete while no job is using the table."""
    for folder in StoredTable(spark, given.table).unused_folders():
        print(folder)


@command(
    EXPORTS_OPTION,
    required("--output", "a .csv, .parquet or .pq path"),
    OVERWRITE,
    *PERIOD_OPTIONS,
)
def explore(spark: SparkSession, given: Namespace) -> None:
    """Save the exploration dataset: selling days of associates whose full tenure is known."""
    tables = options.exports(spark, given)
    periods = options.parse_periods(given)
    features.save_exploration_dataset(
        tables, given.output, periods, options.get_save_mode(given)
    )


@command(
    EXPORTS_OPTION,
    option(
        "--level",
        "how finely days are grouped",
        choices=PROFILE_LEVELS,
        default="store",
    ),
    *OUTPUT_OPTIONS,
    *PERIOD_OPTIONS,
)
def hourly_profile(spark: SparkSession, given: Namespace) -> DataFrame | None:
    """Profile each store's sales distribution by hour of day."""
    shares_df = compute_hourly_shares(
        options.exports(spark, given), options.parse_periods(given)
    )
    return options.write_or_show(compute_share_profile(shares_df, given.level), given)


@command(
    EXPORTS_OPTION, required("--table", "folder of the stored table"), *PERIOD_OPTIONS
)
def hourly_goals(spark: SparkSession, given: Namespace) -> None:
    """Allocate each store's daily goals across its opening hours."""
    features.save_hourly_goals(
        options.exports(spark, given), given.table, options.parse_periods(given)
    )


@command(
    option(
        "name", "one of %(choices)s", choices=sorted(discover_queries()), metavar="NAME"
    ),
    required("--exports", "folder of <export>.parquet"),
    *OUTPUT_OPTIONS,
)
def query(spark: SparkSession, given: Namespace) -> DataFrame | None:
    """Run a named query, such as an audit."""
    return options.write_or_show(
        discover_queries()[given.name](spark, given.exports), given
    )


COMMANDS = (
    upload,
    load_feeds,
    merge_goals,
    build_features,
    refresh_features,
    apply_deliveries,
    unused_folders,
    explore,
    hourly_profile,
    hourly_goals,
    query,
)
