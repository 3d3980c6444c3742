"""Streaming upserts of sales totals, tenure, shifts and goal progress.

Sales lines and shift edits must be applied however late they arrive, so no watermark could expire state.
These jobs therefore keep no streaming state: each micro-batch is reduced and merged into the affected
partitions of the output table, which records the last committed batch ID.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesfloor.functions.arithmetic import (
    all_not_null,
    cast_to_money,
    money_sum,
    ratio,
)
from salesfloor.functions.literals import date_literal
from salesfloor.operators import sales
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.shifts import latest_shifts
from salesfloor.operators.stores import deduplicate_store_goals
from salesfloor.settings import PERIODS, STORE_DAY_KEYS, Periods
from salesfloor.sources.schemas import POS_LINES, SHIFT_SCHEDULE, SourceTable
from salesfloor.sources.stored import StoredTable
from salesfloor.streaming.arrivals import FileStreamSource
from salesfloor.workspace import materialize

Transformation = Callable[[DataFrame], DataFrame]


def keep_daily_sales(
    lines: FileStreamSource, table: StoredTable, periods: Periods = PERIODS
) -> StreamingQuery:
    """Upsert each associate's daily net and gross sales into a table partitioned by date."""
    aggregate_batch = partial(sales.associate_daily_sales, periods=periods)
    return _start_upsert_stream(
        lines, POS_LINES, table, aggregate_batch, sales.add_up_daily_sales
    )


def keep_first_selling_dates(
    lines: FileStreamSource, table: StoredTable, periods: Periods = PERIODS
) -> StreamingQuery:
    """Upsert each associate's first selling date into a table partitioned by associate."""

    def get_changed_first_sales(batch_df: DataFrame) -> DataFrame:
        dates_df = sales.first_selling_dates(batch_df, periods)
        if not table.exists():
            return dates_df
        dates_df = materialize(dates_df)
        return sales.filter_changed_first_sales(
            dates_df, table.read(table.partitioning.partitions_of(dates_df))
        )

    merge_earliest_dates = partial(sales.earliest_selling_dates, periods=periods)
    return _start_upsert_stream(
        lines, POS_LINES, table, get_changed_first_sales, merge_earliest_dates
    )


def keep_latest_shifts(
    shift_edits: FileStreamSource, table: StoredTable
) -> StreamingQuery:
    """Upsert the latest version of each shift into a table partitioned by date."""
    return _start_upsert_stream(
        shift_edits, SHIFT_SCHEDULE, table, latest_shifts, latest_shifts
    )


def upsert_goal_progress(
    lines: FileStreamSource, table: StoredTable, store_goals_df: DataFrame
) -> StreamingQuery:
    """Upsert each store's cumulative sales against its daily goal into a table partitioned by date."""

    def aggregate_hourly_sales(batch_df: DataFrame) -> DataFrame:
        return sales.store_hourly_sales(batch_df).filter(
            all_not_null(sales.STORE_HOUR_KEYS)
        )

    def recompute_progress(totals_df: DataFrame) -> DataFrame:
        days = [
            date_literal(day)
            for (day,) in totals_df.select("business_date").distinct().collect()
        ]
        return compute_goal_progress(
            totals_df,
            store_goals_df.filter(f"business_date IN ({', '.join(days) or 'NULL'})"),
        )

    return _start_upsert_stream(
        lines, POS_LINES, table, aggregate_hourly_sales, recompute_progress
    )


def compute_goal_progress(
    hourly_totals_df: DataFrame, store_goals_df: DataFrame
) -> DataFrame:
    """Sum partial hourly totals, then compute running sales and goal attainment for each store-day."""
    hourly_df = aggregate(
        hourly_totals_df, sales.STORE_HOUR_KEYS, net_sales=money_sum("net_sales")
    )
    goals_df = deduplicate_store_goals(store_goals_df).select(
        *STORE_DAY_KEYS, "store_manager_goal"
    )
    window_sum_expr = "sum(net_sales) OVER (PARTITION BY business_date, store_number ORDER BY sales_hour)"
    running_sales_expr = cast_to_money(f"coalesce({window_sum_expr}, 0)")
    return hourly_df.join(goals_df, list(STORE_DAY_KEYS), "left").selectExpr(
        *sales.STORE_HOUR_KEYS,
        "net_sales",
        f"{running_sales_expr} AS running_sales",
        "store_manager_goal",
        f"if(store_manager_goal > 0, {ratio(running_sales_expr, 'store_manager_goal')}, NULL) AS pct_of_goal",
    )


def _start_upsert_stream(
    source: FileStreamSource,
    source_table: SourceTable,
    table: StoredTable,
    reduce_batch: Transformation,
    merge_fn: Transformation,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark can replay its last batch after a restart, so skip it if it is already committed.
        if batch_id > table.progress().get("batch_id", -1):
            table.merge(reduce_batch(batch_df), merge_fn, batch_id=batch_id)

    stream_df = source.read_export(table.spark, source_table)
    return source.start(stream_df.writeStream.foreachBatch(process_batch), table.path)
