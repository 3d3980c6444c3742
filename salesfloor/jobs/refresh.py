"""Incrementally refresh a stored feature table so that it matches a full rebuild."""

import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.literals import date_literal
from salesfloor.operators import sales
from salesfloor.operators.associate_days import build_base_from_aggregates
from salesfloor.operators.features import with_features
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import broadcast_if_small, join_lookup, table_size_expr
from salesfloor.operators.stores import build_store_master, usual_hours
from salesfloor.operators.trailing import TRAILING_WEEKS
from salesfloor.session import run_concurrently
from salesfloor.settings import (
    ASSOCIATE_KEYS,
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    STORE,
    STORE_DAY_KEYS,
    Periods,
)
from salesfloor.sources.stored import (
    ASSOCIATE_PARTITIONING,
    STORE_DAY_PARTITIONING,
    StoredTable,
)
from salesfloor.sources.tables import RetailTables
from salesfloor.workspace import materialize, materialize_as_table

_STORE_ASSOCIATE_KEY = (*STORE, *ASSOCIATE_KEYS)


class FeatureRefresh:
    """Keep the feature table in ``<folder>/features`` in sync with all of its sources.

    Item lines are ingested using a ``loaded_at`` watermark, so lines with the same timestamp must
    arrive together. Daily sales and first selling dates are stored alongside the table, so each line
    is aggregated only once. The other sources are compared with per-store-day digests from the
    previous run, which detects updates, inserts and deletes.

    A change only propagates forward in time. It affects its own store and, through associate
    histories, the other stores where those associates work. Only these stores are recomputed, from
    the date of the change onward. Each table commits its checkpoint together with its rows, so an
    interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str, periods: Periods = PERIODS):
        self._spark = spark
        self._folder = folder
        self._periods = periods
        self.features = StoredTable(
            spark, f"{folder}/features", STORE_DAY_PARTITIONING, wide=True
        )
        self.daily_sales = StoredTable(
            spark, f"{folder}/daily_sales", STORE_DAY_PARTITIONING
        )
        self.first_sales = StoredTable(
            spark, f"{folder}/first_sales", ASSOCIATE_PARTITIONING
        )

    def run(self, tables: RetailTables, loaded_before: datetime | None = None) -> None:
        """Refresh the table, deferring lines loaded at or after ``loaded_before`` if it is given."""
        lines = tables.pos_lines
        if loaded_before:
            lines = lines.filter(f"loaded_at < TIMESTAMP_NTZ '{loaded_before}'")
        old_checkpoint = self.features.progress()
        (max_loaded_at,) = (
            _filter_after_watermark(self.features, lines)
            .selectExpr("max(loaded_at)")
            .first()
        )
        watermark = str(
            max_loaded_at or old_checkpoint.get("loaded_through", datetime.min)
        )
        lines = lines.filter(f"loaded_at <= TIMESTAMP_NTZ '{watermark}'")
        new_checkpoint = {
            "loaded_through": watermark,
            "digests": f"digests/{uuid.uuid4().hex}",
        }
        write_digests = partial(
            self._digests(tables).write.parquet,
            f"{self._folder}/{new_checkpoint['digests']}",
        )
        run_concurrently(
            self._spark, write_digests, *self._updates_of_totals(lines, watermark)
        )

        if not old_checkpoint:
            base_df = self._base(
                tables, self.daily_sales.read(), self._periods.goal_start
            )
            self.features.replace(
                with_features(base_df, build_store_master(tables.staff_roster)),
                **new_checkpoint,
            )
            return
        changes = self._changed_days(
            tables,
            _filter_after_watermark(self.features, lines),
            old_checkpoint,
            new_checkpoint,
        )
        changes = materialize_as_table(
            aggregate(changes, STORE, from_day="min(business_date)")
        )
        (first_day,) = changes.selectExpr("min(from_day)").first()
        if first_day is None:
            self.features.replace_partitions(
                self.features.read([]), [], **new_checkpoint
            )
        else:
            self.features.replace_partitions(
                *self._restated(tables, changes, first_day), **new_checkpoint
            )

    def _updates_of_totals(self, lines: DataFrame, watermark: str) -> list[partial]:
        periods = self._periods
        goal_period_lines = lines.filter(_since_date_predicate(periods.goal_start))
        new_sales = sales.associate_daily_sales(
            _filter_after_watermark(self.daily_sales, goal_period_lines), periods
        )
        new_first_sales = sales.first_selling_dates(
            _filter_after_watermark(self.first_sales, lines), periods
        )
        if self.first_sales.exists():
            new_first_sales = sales.filter_changed_first_sales(
                new_first_sales, self.first_sales.read()
            )
        updates = (
            (self.daily_sales, new_sales, sales.add_up_daily_sales),
            (
                self.first_sales,
                new_first_sales,
                partial(sales.earliest_selling_dates, periods=periods),
            ),
        )
        return [
            partial(table.merge, changes, combine, loaded_through=watermark)
            for table, changes, combine in updates
            if table.progress().get("loaded_through", "") < watermark
        ]

    def _digests(self, tables: RetailTables) -> DataFrame:
        """Sum the row hashes per store-day, assigning store-level rows to the goal start date."""
        start_date = self._periods.goal_start
        daily_sources = (
            tables.associate_goals,
            tables.reported_sales,
            tables.shift_schedule,
        )
        store_sources = (
            usual_hours(tables.store_hours),
            build_store_master(tables.staff_roster),
        )
        sources = (
            *(df.filter(_since_date_predicate(start_date)) for df in daily_sources),
            *(
                df.selectExpr("*", f"{date_literal(start_date)} AS business_date")
                for df in store_sources
            ),
        )

        def hash_rows(df: DataFrame) -> DataFrame:
            named_values = ", ".join(f"'{name}', {name}" for name in df.columns)
            return df.selectExpr(
                *STORE_DAY_KEYS,
                f"CAST(xxhash64({named_values}) AS DECIMAL(28)) AS row_hash",
            )

        return aggregate(
            reduce(DataFrame.union, map(hash_rows, sources)),
            STORE_DAY_KEYS,
            digest="sum(row_hash)",
        )

    def _changed_days(
        self, tables: RetailTables, new_lines: DataFrame, *checkpoints: dict[str, str]
    ) -> DataFrame:
        """Return the store-days whose digests differ between two runs or that new lines affect."""
        digests = self._spark.read.parquet(
            *(f"{self._folder}/{checkpoint['digests']}" for checkpoint in checkpoints)
        )
        changed_digests = aggregate(
            digests, [*STORE_DAY_KEYS, "digest"], n_runs="count(1)"
        ).filter("n_runs = 1")
        first_sales = sales.first_selling_dates(new_lines, self._periods)
        first_sales = first_sales.join(
            self.first_sales.read(), [*ASSOCIATE_KEYS, "first_selling_date"], "semi"
        )
        affected_goals = join_lookup(
            tables.associate_goals, first_sales, ASSOCIATE_KEYS, "inner"
        )
        tenure_changes = affected_goals.filter("business_date >= first_selling_date")
        store_day_dfs = (
            df.select(*STORE_DAY_KEYS)
            for df in (changed_digests, new_lines, tenure_changes)
        )
        return reduce(DataFrame.union, store_day_dfs).filter(
            _since_date_predicate(self._periods.goal_start)
        )

    def _restated(
        self, tables: RetailTables, changed_stores: DataFrame, first_day: date
    ) -> tuple[DataFrame, set[int]]:
        """Recompute the partitions affected by ``changed_stores`` and return their rows and ids."""
        history_start = max(
            self._periods.goal_start, first_day - timedelta(weeks=max(TRAILING_WEEKS))
        )
        existing_df = self.features.read_where(_since_date_predicate(first_day))
        goals = tables.associate_goals.filter(_since_date_predicate(history_start))
        associate_days = goals.select(*ASSOCIATE_DAY_KEYS).union(
            existing_df.select(*ASSOCIATE_DAY_KEYS)
        )
        store_associates = materialize_as_table(
            aggregate(
                associate_days, _STORE_ASSOCIATE_KEY, last_day="max(business_date)"
            )
        )
        stale_stores = _add_stores_with_shared_staff(
            changed_stores, store_associates, "from_day"
        )
        required_stores = _add_stores_with_shared_staff(
            stale_stores, store_associates, date_literal(history_start)
        )
        (table_size,) = required_stores.selectExpr(
            table_size_expr("store_number")
        ).first()
        stale_stores, required_stores = (
            broadcast_if_small(stores, table_size)
            for stores in (stale_stores, required_stores)
        )

        def filter_required_stores(df: DataFrame) -> DataFrame:
            return join_lookup(df, required_stores, STORE, "semi", nulls_match=True)

        def filter_by_staleness(df: DataFrame, truth_value: str = "TRUE") -> DataFrame:
            joined_df = join_lookup(df, stale_stores, STORE, nulls_match=True)
            return joined_df.filter(
                f"(business_date >= from_day) IS {truth_value}"
            ).drop("from_day")

        sources = RetailTables(
            lambda export: filter_required_stores(tables.table(export))
        )
        daily_sales = filter_required_stores(
            self.daily_sales.read_where(_since_date_predicate(history_start))
        )
        base_df = materialize(self._base(sources, daily_sales, history_start))
        stale_partitions = STORE_DAY_PARTITIONING.partitions_of(
            filter_by_staleness(
                base_df.select(*STORE_DAY_KEYS).union(
                    existing_df.select(*STORE_DAY_KEYS)
                )
            )
        )
        features_df = with_features(
            base_df, build_store_master(sources.staff_roster), is_stored=True
        )
        recomputed_df = filter_by_staleness(
            features_df.filter(_since_date_predicate(first_day))
        )
        return (
            filter_by_staleness(
                self.features.read(stale_partitions), "NOT TRUE"
            ).unionByName(recomputed_df),
            stale_partitions,
        )

    def _base(
        self, tables: RetailTables, daily_sales: DataFrame, history_start: date
    ) -> DataFrame:
        periods = replace(self._periods, goal_start=history_start)
        return build_base_from_aggregates(
            tables, daily_sales, self.first_sales.read(), periods, described=False
        )


def _add_stores_with_shared_staff(
    stores: DataFrame, store_associates: DataFrame, worked_since_expr: str
) -> DataFrame:
    """Add stores that share staff with ``stores`` from ``from_day`` onward, keeping the earliest day per store."""
    staff = join_lookup(
        store_associates, stores, STORE, "inner", nulls_match=True
    ).filter("last_day >= from_day")
    staff_stores = join_lookup(
        store_associates,
        aggregate(staff, ASSOCIATE_KEYS, from_day="min(from_day)"),
        ASSOCIATE_KEYS,
        "inner",
    )
    linked_stores = staff_stores.filter(f"last_day >= {worked_since_expr}").select(
        *STORE, "from_day"
    )
    return materialize_as_table(
        aggregate(stores.union(linked_stores), STORE, from_day="min(from_day)")
    )


def _since_date_predicate(day: date) -> str:
    return f"business_date >= {date_literal(day)}"


def _filter_after_watermark(table: StoredTable, lines: DataFrame) -> DataFrame:
    watermark = table.progress().get("loaded_through")
    return (
        lines.filter(f"loaded_at > TIMESTAMP_NTZ '{watermark}'") if watermark else lines
    )
