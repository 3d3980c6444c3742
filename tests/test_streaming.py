"""Tests that streaming tables match their batch equivalents, even when a micro-batch is replayed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesfloor.operators.sales import STORE_HOUR_KEYS, store_hourly_sales
from salesfloor.plans.statements import build_statement
from salesfloor.sources.stored import (
    ASSOCIATE_PARTITIONING,
    STORE_DAY_PARTITIONING,
    StoredTable,
)
from salesfloor.sources.tables import open_folder
from salesfloor.streaming import upserts
from salesfloor.streaming.arrivals import FileStreamSource
from salesfloor.streaming.goal_files import ingest_goal_files
from tests.comparing import assert_rows_equal, run_sql
from tests.stopping import stop_after


def ingest_with_batch_replay(
    source_path: str, input_dir: Path, start_query, fail_after_method: str
) -> None:
    """Ingest the source in two micro-batches, failing just after the second is written, then restart to replay it."""
    source_table = pq.read_table(source_path)
    stream = FileStreamSource(str(input_dir), files_per_batch=1)
    input_dir.mkdir()
    pq.write_table(source_table[len(source_table) // 2 :], input_dir / "first.parquet")
    start_query(stream).awaitTermination()
    pq.write_table(source_table[: len(source_table) // 2], input_dir / "second.parquet")
    with stop_after(StoredTable, fail_after_method):
        start_query(stream).awaitTermination()
    start_query(stream).awaitTermination()


@pytest.mark.parametrize(
    ("job", "export", "partitioning", "batch_version"),
    [
        (
            upserts.keep_daily_sales,
            "pos_lines",
            STORE_DAY_PARTITIONING,
            "associate_daily_sales",
        ),
        (
            upserts.keep_first_selling_dates,
            "pos_lines",
            ASSOCIATE_PARTITIONING,
            "first_selling_dates",
        ),
        (
            upserts.keep_latest_shifts,
            "shift_schedule",
            STORE_DAY_PARTITIONING,
            "latest_shifts",
        ),
    ],
    ids=["sales", "tenure", "shifts"],
)
def test_streaming_upserts_match_batch_results(
    spark, tmp_path, awkward_folder, job, export, partitioning, batch_version
):
    table = StoredTable(spark, str(tmp_path / "table"), partitioning)
    source_path = f"{awkward_folder}/{export}.parquet"
    ingest_with_batch_replay(
        source_path, tmp_path / "in", lambda stream: job(stream, table), "merge"
    )
    assert_rows_equal(
        table.read(), run_sql(build_statement(batch_version), awkward_folder)
    )


def test_goal_progress_is_recomputed_for_late_arriving_lines(
    spark, tmp_path, awkward_folder
):
    tables = open_folder(spark, awkward_folder)
    table = StoredTable(spark, str(tmp_path / "table"), STORE_DAY_PARTITIONING)
    ingest_with_batch_replay(
        f"{awkward_folder}/pos_lines.parquet",
        tmp_path / "in",
        lambda stream: upserts.upsert_goal_progress(stream, table, tables.store_goals),
        "merge",
    )
    first_goals = run_sql(
        build_statement("first_store_goals"), awkward_folder
    ).to_pylist()
    goals = {
        (row["business_date"], row["store_number"]): row["store_manager_goal"]
        for row in first_goals
    }
    hourly_sales = (
        store_hourly_sales(tables.pos_lines).dropna(subset=STORE_HOUR_KEYS).collect()
    )
    running_totals, expected = {}, []
    for day, hour, store, sales in sorted(hourly_sales):
        cumulative_sales = running_totals[day, store] = running_totals.get(
            (day, store), 0
        ) + (sales or 0)
        goal = goals.get((day, store))
        attainment = pytest.approx(float(cumulative_sales / goal)) if goal else None
        expected.append((day, hour, store, sales, cumulative_sales, goal, attainment))
    assert [tuple(row) for row in sorted(table.read().collect())] == expected


def test_goal_files_are_ingested_exactly_once_and_recorded_in_ledger(
    spark, tmp_path, awkward_folder
):
    ingest_with_batch_replay(
        f"{awkward_folder}/drop_files.parquet",
        tmp_path / "in",
        lambda stream: ingest_goal_files(spark, stream, str(tmp_path)),
        "replace_partitions",
    )
    goals_df, quarantine_df, ledger_df = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("goals", "quarantine", "ledger")
    )
    assert_rows_equal(
        goals_df.drop("batch_id"),
        run_sql(build_statement("load_goal_files"), awkward_folder),
    )
    ledger_totals = ledger_df.selectExpr(
        "count(1)", "sum(good_lines)", "sum(goal_total)", "sum(bad_lines)"
    ).first()
    assert tuple(ledger_totals) == (
        7,
        *goals_df.selectExpr("count(1)", "sum(goal)").first(),
        quarantine_df.count(),
    )
