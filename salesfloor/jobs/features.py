"""Jobs that build and save the feature table and other derived datasets."""

import logging

from pyspark.sql import DataFrame

from salesfloor.operators.associate_days import build_exploration_dataset
from salesfloor.operators.duplicates import summarise_duplicate_keys
from salesfloor.operators.features import build_feature_table
from salesfloor.operators.hour_curves import hourly_goals, build_store_curves
from salesfloor.operators.hourly_shares import compute_hourly_shares
from salesfloor.settings import ASSOCIATE_DAY_KEYS, PERIODS, Periods
from salesfloor.sources.snapshots import read_snapshot, write_snapshot
from salesfloor.sources.stored import STORE_DAY_PARTITIONING, StoredTable
from salesfloor.sources.tables import RetailTables

log = logging.getLogger(__name__)


def build_features(
    tables: RetailTables, path: str, periods: Periods = PERIODS
) -> StoredTable:
    """Build the full feature table and write it partitioned by day, overwriting any existing table."""
    features_df = build_feature_table(tables, periods)
    table = StoredTable(
        features_df.sparkSession, path, STORE_DAY_PARTITIONING, wide=True
    )
    table.replace(features_df)
    return table


def save_exploration_dataset(
    tables: RetailTables,
    path: str,
    periods: Periods = PERIODS,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the exploration dataset as a snapshot, log its duplicate key counts and return it."""
    exploration_df = build_exploration_dataset(tables, periods)
    write_snapshot(exploration_df, path, mode)
    snapshot_df = read_snapshot(
        exploration_df.sparkSession, path, schema=exploration_df.schema
    )
    key_summary = summarise_duplicate_keys(snapshot_df, ASSOCIATE_DAY_KEYS).first()
    level = logging.WARNING if key_summary.duplicate_keys else logging.INFO
    log.log(
        level, "Date, store and associate keys in %s: %s", path, key_summary.asDict()
    )
    return snapshot_df


def save_hourly_goals(
    tables: RetailTables, path: str, periods: Periods = PERIODS
) -> StoredTable:
    """Allocate each store's daily goals across its opening hours and write them partitioned by day."""
    curves_df = build_store_curves(compute_hourly_shares(tables, periods))
    table = StoredTable(curves_df.sparkSession, path, STORE_DAY_PARTITIONING)
    table.replace(hourly_goals(curves_df, tables.store_goals, tables.store_hours))
    return table
