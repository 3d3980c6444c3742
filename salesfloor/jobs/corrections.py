"""Propagate delivered corrections and new dates to the features and allocated goals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.arithmetic import all_not_null
from salesfloor.jobs.loading import (
    DELIVERY_ORDER,
    NULL_DELIVERY_COLUMNS,
    open_quarantine,
    get_rejected_lines,
)
from salesfloor.jobs.refresh import FeatureRefresh
from salesfloor.operators.allocation import DEFAULT_ALPHA, allocate_blended
from salesfloor.operators.errors import with_baseline_prediction
from salesfloor.operators.grouping import deduplicate_by_rank
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.ordering import assign_row_numbers
from salesfloor.session import run_concurrently
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    PREDICTION_COLUMN,
    ROW_ID_COLUMNS,
    Periods,
)
from salesfloor.sources import schemas
from salesfloor.sources.feeds import (
    FEEDS,
    LINE_ID_COLUMNS,
    Feed,
    validate_lines,
    parse_valid_rows,
)
from salesfloor.sources.stored import STORE_DAY_PARTITIONING, StoredTable
from salesfloor.sources.tables import RetailTables
from salesfloor.workspace import materialize_as_table

FEATURE_FEEDS = tuple(feed for feed in FEEDS if feed.export is not schemas.STORE_GOALS)

# Feeds that are upserted by key. The other feeds append row versions, which are resolved downstream.
_REPLACE_BY_KEY_FEEDS = tuple(
    f for f in FEEDS if f.export in (schemas.ASSOCIATE_GOALS, schemas.REPORTED_SALES)
)


class CorrectedSources:
    """Stored copies of the exports used to build features, with delivered lines merged in.

    Goal and sales lines are upserted: the latest delivery replaces all rows for its associate-day and
    has a null row id. Schedule, hours and roster lines are appended after the export's last row, ordered
    by file and line. Applying files is idempotent and independent of their batching and order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.quarantine = open_quarantine(spark, folder)

    def table(self, feed: Feed) -> StoredTable:
        """Return the stored copy of a feed's export, including each delivered row's source file and line."""
        return StoredTable(
            self._spark, f"{self._folder}/{feed.export.name}", STORE_DAY_PARTITIONING
        )

    def start_from(self, exports: RetailTables) -> None:
        """Initialize any missing tables from their exports."""
        missing_feeds = [
            feed for feed in FEATURE_FEEDS if not self.table(feed).exists()
        ]
        initial_loads = (
            (
                self.table(f),
                exports.table(f.export).selectExpr("*", *NULL_DELIVERY_COLUMNS),
            )
            for f in missing_feeds
        )
        run_concurrently(
            self._spark, *(partial(table.replace, df) for table, df in initial_loads)
        )

    def apply(self, files_df: DataFrame) -> None:
        """Merge valid lines; quarantine invalid lines and goal or sales lines with a null key."""
        lines_df = materialize_as_table(
            validate_lines(files_df, FEATURE_FEEDS), "file_name"
        )

        def merge_feed(feed: Feed) -> None:
            valid_df = parse_valid_rows(lines_df, feed, "arrived_at")
            if feed in _REPLACE_BY_KEY_FEEDS:
                self.table(feed).merge(
                    valid_df.filter(all_not_null(ASSOCIATE_DAY_KEYS)),
                    _replace_with_latest_delivery,
                )
            else:
                self.table(feed).merge(valid_df, DataFrame.distinct)

        quarantine_task = partial(
            self.quarantine.merge,
            get_rejected_lines(lines_df, _REPLACE_BY_KEY_FEEDS),
            DataFrame.distinct,
        )
        run_concurrently(
            self._spark,
            quarantine_task,
            *(partial(merge_feed, feed) for feed in FEATURE_FEEDS),
        )

    def over(self, exports: RetailTables) -> RetailTables:
        """Return a snapshot of the corrected tables, falling back to ``exports`` for all other tables."""
        corrected_dfs = run_concurrently(
            self._spark, *(partial(self._as_export, feed) for feed in FEATURE_FEEDS)
        )
        dfs_by_name = {
            feed.export.name: df
            for feed, df in zip(FEATURE_FEEDS, corrected_dfs, strict=True)
        }
        return RetailTables(
            lambda export: (
                dfs_by_name[export.name]
                if export.name in dfs_by_name
                else exports.table(export)
            )
        )

    def _as_export(self, feed: Feed) -> DataFrame:
        df = self.table(feed).read()
        row_id_col, *value_cols = df.drop(*DELIVERY_ORDER).columns
        delivered_df = df.filter("file_id IS NOT NULL")
        if feed in _REPLACE_BY_KEY_FEEDS or delivered_df.isEmpty():
            return df.select(row_id_col, *value_cols)
        (max_row_id,) = df.selectExpr(f"coalesce(max({row_id_col}), 0)").first()
        numbered_df = assign_row_numbers(delivered_df, LINE_ID_COLUMNS).rows.selectExpr(
            f"row_position + {max_row_id} AS {row_id_col}", *value_cols
        )
        return (
            df.filter("file_id IS NULL")
            .select(row_id_col, *value_cols)
            .union(numbered_df)
        )


class GoalAllocationPipeline:
    """Maintains the corrected sources, the features derived from them and the allocated goals."""

    def __init__(self, spark: SparkSession, folder: str, periods: Periods = PERIODS):
        self.sources = CorrectedSources(spark, f"{folder}/sources")
        self._refresh = FeatureRefresh(spark, folder, periods)
        self.features = self._refresh.features
        self.goals = StoredTable(spark, f"{folder}/goals", STORE_DAY_PARTITIONING)

    def start_from(self, exports: RetailTables) -> None:
        """Initialize the sources and build the feature table, unless it already exists."""
        if not self.features.exists():
            self.sources.start_from(exports)
            self._refresh.run(self.sources.over(exports))

    def run(
        self, exports: RetailTables, files_df: DataFrame, alpha: float = DEFAULT_ALPHA
    ) -> None:
        """Apply delivered files and new line items, then allocate goals using the history-only baseline.

        Every step is idempotent, so an interrupted run can simply be retried. The goals table is fully
        rewritten because each hour's weight depends on the store's entire history.
        """
        self.start_from(exports)
        self.sources.apply(files_df)
        self._refresh.run(self.sources.over(exports))
        allocated_df = allocate_blended(
            with_baseline_prediction(self.features.read()), alpha
        )
        self.goals.replace(
            allocated_df.select(
                *ASSOCIATE_DAY_KEYS,
                *ROW_ID_COLUMNS,
                "goal",
                PREDICTION_COLUMN,
                "allocated_goal",
            )
        )


def _replace_with_latest_delivery(versions_df: DataFrame) -> DataFrame:
    latest_df = deduplicate_by_rank(
        versions_df.filter("file_id IS NOT NULL"), ASSOCIATE_DAY_KEYS, *DELIVERY_ORDER
    )
    return join_lookup(
        versions_df.filter("file_id IS NULL"), latest_df, ASSOCIATE_DAY_KEYS, "anti"
    ).union(latest_df)
