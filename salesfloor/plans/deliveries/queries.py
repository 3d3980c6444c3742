"""Queries that ingest delivered feed files and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.jobs.corrections import GoalAllocationPipeline
from salesfloor.jobs.loading import FeedLoad, CurrentGoalsTable, quarantine_bad_lines
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.trailing import TRAILING_WEEKS
from salesfloor.settings import ASSOCIATE_DAY_KEYS, ROW_ID_COLUMNS, TARGET_COLUMN
from salesfloor.sources.feeds import FEEDS, GOAL_FEED, SCHEDULE_FEED, Feed
from salesfloor.sources.tables import open_folder
from salesfloor.workspace import create_scratch_folder


def load_goal_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the goal files, returning valid lines as typed rows and quarantining invalid ones."""
    return _load_feeds(spark, folder, GOAL_FEED).table(GOAL_FEED).read()


def load_schedule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the schedule files and return the most recently modified version of each shift."""
    return _load_feeds(spark, folder, SCHEDULE_FEED).table(SCHEDULE_FEED).read()


def load_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six feeds and return a per-feed summary of file and line outcomes."""
    return _load_feeds(spark, folder, *FEEDS).summary()


def rejected_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined lines that stores must resend, with their rejection reasons."""
    files = open_folder(spark, folder).drop_files
    return quarantine_bad_lines(files, create_scratch_folder(spark, "feeds")).read()


def merge_goal_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivered corrections and new days into the exported associate goals."""
    tables = open_folder(spark, folder)
    goals_table = CurrentGoalsTable(spark, create_scratch_folder(spark, "goal-book"))
    goals_table.start_from(tables.associate_goals)
    goals_table.merge(tables.drop_files)
    return goals_table.read()


def deliveries_to_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all deliveries and return the features and allocated goals alongside each day's previous goal."""
    tables = open_folder(spark, folder)
    pipeline = GoalAllocationPipeline(
        spark, create_scratch_folder(spark, "deliveries-to-goals")
    )
    pipeline.start_from(tables)
    previous_goals = aggregate(
        pipeline.features.read(), ASSOCIATE_DAY_KEYS, previous_goal="max(goal)"
    )
    pipeline.run(tables, tables.drop_files)

    join_keys = [*ASSOCIATE_DAY_KEYS, *ROW_ID_COLUMNS]
    delivered_goals = (
        pipeline.sources.table(GOAL_FEED).read().filter("file_id IS NOT NULL")
    )
    goals = pipeline.goals.read().select(*join_keys, "allocated_goal")
    goals = join_lookup(
        goals,
        delivered_goals.selectExpr(*ASSOCIATE_DAY_KEYS, "file_id AS goal_file_id"),
        ASSOCIATE_DAY_KEYS,
    )
    goals = join_lookup(goals, previous_goals, ASSOCIATE_DAY_KEYS, nulls_match=True)
    return join_lookup(
        pipeline.features.read(), goals, join_keys, nulls_match=True
    ).selectExpr(
        *join_keys,
        "goal_file_id",
        "previous_goal",
        "goal",
        "store_manager_goal",
        "gross_sales",
        "reported_net_sales",
        "shift_start_hour",
        "open_hour",
        "close_hour",
        "hours_since_open",
        "chnl_desc",
        "tenure_months",
        "goal_hours",
        TARGET_COLUMN,
        *(
            f"{metric}_{n_weeks}w_smooth"
            for metric in ("spgh", "goal_attain")
            for n_weeks in TRAILING_WEEKS
        ),
        "allocated_goal",
    )


def _load_feeds(spark: SparkSession, folder: str, *feeds: Feed) -> FeedLoad:
    return FeedLoad(
        open_folder(spark, folder).drop_files,
        create_scratch_folder(spark, "feeds"),
        feeds,
    ).run()
