"""Load delivered feed files into typed tables and upsert goal corrections."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.arithmetic import all_not_null
from salesfloor.functions.literals import text_literal
from salesfloor.operators.associate_days import GOAL_VALUE_COLUMNS
from salesfloor.operators.grouping import aggregate, deduplicate_by_rank
from salesfloor.session import run_concurrently, create_local_df
from salesfloor.settings import ASSOCIATE_DAY_KEYS
from salesfloor.sources.feeds import (
    FEEDS,
    GOAL_FEED,
    LINE_ID_COLUMNS,
    QUARANTINE_COLUMNS,
    Feed,
    bad_lines,
    validate_lines,
    filter_by_feeds,
    parse_valid_rows,
    deduplicate_feed_rows,
)
from salesfloor.sources.stored import (
    STORE_DAY_PARTITIONING,
    Partitioning,
    StoredTable,
    partition_by_day,
)
from salesfloor.workspace import materialize, materialize_as_table

QUARANTINE_DIR = "quarantine"

DELIVERY_ORDER = ("arrived_at", *LINE_ID_COLUMNS)
# Null placeholders for the delivery columns, used for rows that come from an export.
NULL_DELIVERY_COLUMNS = (
    "CAST(NULL AS TIMESTAMP_NTZ) AS arrived_at",
    "bigint(NULL) AS file_id",
    "int(NULL) AS line_nbr",
)


class FeedLoad:
    """Load delivered files into a folder, with one table per feed and a quarantine table."""

    def __init__(self, files: DataFrame, folder: str, feeds: Sequence[Feed] = FEEDS):
        self._files = (
            filter_by_feeds(files, feeds).select("file_id", "file_name").distinct()
        )
        self._feeds = feeds
        self._spark = files.sparkSession
        self._folder = folder
        lines = validate_lines(files, feeds)
        self._lines = (
            materialize_as_table(lines, "file_name")
            if len(feeds) > 1
            else materialize(lines)
        )
        self.quarantine = StoredTable(self._spark, f"{folder}/{QUARANTINE_DIR}")

    def table(self, feed: Feed) -> StoredTable:
        """Return the feed's table, which is named after the export that the feed extends."""
        return StoredTable(self._spark, f"{self._folder}/{feed.export.name}")

    def run(self) -> "FeedLoad":
        """Overwrite all tables, so that loading the same files is idempotent."""
        writes = [
            partial(self.table(f).replace, deduplicate_feed_rows(self._lines, f))
            for f in self._feeds
        ]
        run_concurrently(
            self._spark,
            partial(self.quarantine.replace, bad_lines(self._lines)),
            *writes,
        )
        return self

    def summary(self) -> DataFrame:
        """Return one row per feed with its file, line and stored row counts and its date range."""
        feed_names = create_local_df(
            self._spark, [[feed.file_name] for feed in self._feeds], "file_name string"
        )
        tagged_dfs = [
            self._files.selectExpr(
                "file_name", "'file' AS kind", "date(NULL) AS business_date"
            ),
            self.quarantine.read().selectExpr("file_name", "'bad'", "NULL"),
            feed_names.selectExpr("file_name", "'feed'", "NULL"),
        ]
        for feed in self._feeds:
            name_literal = text_literal(feed.file_name)
            tagged_dfs.append(
                parse_valid_rows(self._lines, feed).selectExpr(
                    name_literal, "'good'", "business_date"
                )
            )
            tagged_dfs.append(
                self.table(feed).read().selectExpr(name_literal, "'kept'", "NULL")
            )
        return aggregate(
            reduce(DataFrame.union, tagged_dfs),
            ["file_name"],
            n_files="count_if(kind = 'file')",
            good_lines="count_if(kind = 'good')",
            bad_lines="count_if(kind = 'bad')",
            kept_rows="count_if(kind = 'kept')",
            first_date="min(business_date)",
            last_date="max(business_date)",
        )


def quarantine_bad_lines(files: DataFrame, folder: str) -> StoredTable:
    """Validate feed files without loading them, and quarantine the lines that stores must resend."""
    quarantine = StoredTable(files.sparkSession, f"{folder}/{QUARANTINE_DIR}")
    quarantine.replace(bad_lines(validate_lines(files)))
    return quarantine


def open_quarantine(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that accumulates the output of :func:`get_rejected_lines` across deliveries."""
    return StoredTable(
        spark,
        f"{folder}/{QUARANTINE_DIR}",
        replace(partition_by_day("arrived_at"), day_column=None),
    )


def get_rejected_lines(lines: DataFrame, keyed_feeds: Sequence[Feed]) -> DataFrame:
    """Return invalid lines, plus ``keyed_feeds`` lines with a null associate-day key (reason 'null_key')."""
    rejected_dfs = [lines.filter("reason IS NOT NULL")]
    for feed in keyed_feeds:
        parsed_df = parse_valid_rows(
            lines,
            feed,
            "arrived_at",
            "folder_name",
            "file_name",
            "line_text",
            "'null_key' AS reason",
        )
        rejected_dfs.append(parsed_df.filter(f"NOT {all_not_null(ASSOCIATE_DAY_KEYS)}"))
    return reduce(
        DataFrame.union,
        (df.select(*QUARANTINE_COLUMNS, "arrived_at") for df in rejected_dfs),
    )


class CurrentGoalsTable:
    """A stored table of the current goal per associate-day, updated by upserting deliveries.

    Each row records the delivery that set it, and only a later delivery overwrites it. Merges are
    therefore idempotent and independent of how the files are batched or ordered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = STORE_DAY_PARTITIONING,
    ):
        self._spark = spark
        self._goals = StoredTable(spark, f"{folder}/goals", partitioning)
        self.keyless_rows = StoredTable(spark, f"{folder}/keyless_rows")
        self.quarantine = open_quarantine(spark, folder)

    def start_from(self, export_df: DataFrame) -> None:
        """Initialize the table with the export's last row per key, unless it already exists."""
        if self._goals.exists():
            return
        has_key = all_not_null(ASSOCIATE_DAY_KEYS)
        self.keyless_rows.replace(export_df.filter(f"NOT {has_key}"))
        latest_df = deduplicate_by_rank(
            export_df.filter(has_key), ASSOCIATE_DAY_KEYS, "goal_row"
        )
        self._goals.replace(
            latest_df.selectExpr(
                *ASSOCIATE_DAY_KEYS,
                *GOAL_VALUE_COLUMNS,
                *NULL_DELIVERY_COLUMNS,
                "true AS was_exported",
            )
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert rows from the goal files, quarantining invalid lines and lines with a null key."""
        lines = materialize(validate_lines(files, [GOAL_FEED]))
        valid_df = parse_valid_rows(lines, GOAL_FEED, "arrived_at").filter(
            all_not_null(ASSOCIATE_DAY_KEYS)
        )
        updates_df = valid_df.selectExpr(
            *ASSOCIATE_DAY_KEYS,
            *GOAL_VALUE_COLUMNS,
            *DELIVERY_ORDER,
            "false AS was_exported",
        )
        run_concurrently(
            self._spark,
            lambda: self._goals.merge(updates_df, _get_latest_goals),
            lambda: self.quarantine.merge(
                get_rejected_lines(lines, [GOAL_FEED]), DataFrame.distinct
            ),
        )

    def read(self) -> DataFrame:
        """Return each goal with its cumulative merge ``outcome`` and the ``file_id`` that set it, if any."""
        outcome_expr = "if(file_id IS NULL, 'kept', if(was_exported, 'updated', 'inserted')) AS outcome"
        return self._goals.read().selectExpr(
            *ASSOCIATE_DAY_KEYS, *GOAL_VALUE_COLUMNS, outcome_expr, "file_id"
        )


def _get_latest_goals(versions: DataFrame) -> DataFrame:
    order_columns = ", ".join(DELIVERY_ORDER)
    return aggregate(
        versions,
        ASSOCIATE_DAY_KEYS,
        latest=f"max_by(struct({', '.join(GOAL_VALUE_COLUMNS)}, {order_columns}), struct({order_columns}))",
        was_exported="bool_or(was_exported)",
    ).selectExpr(*ASSOCIATE_DAY_KEYS, "latest.*", "was_exported")
