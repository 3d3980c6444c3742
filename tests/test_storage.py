"""Tests for stored table recovery after interrupted writes, and for lossless snapshot round trips."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from salesfloor.operators.grouping import aggregate
from salesfloor.session import create_local_df
from salesfloor.sources.snapshots import (
    read_rows,
    read_snapshot,
    write_rows,
    write_snapshot,
)
from salesfloor.sources.stored import StoredTable, partition_by_day
from salesfloor.sources.tables import open_catalog, open_folder
from tests.comparing import assert_rows_equal
from tests.stopping import stop_in

JANUARY = date(2026, 1, 31)
FEBRUARY = date(2026, 2, 1)
LATE_FEBRUARY = date(2026, 2, 20)

# Synthetic strings that naive CSV handling would corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "007",
    " a ",
    'a,"b"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#a",
    "null",
    "Ω",
]


def totals(spark, *rows):
    return create_local_df(spark, rows, "business_date date, amount bigint")


def add_up(rows):
    return aggregate(rows, ["business_date"], amount="sum(amount)")


def test_late_row_rewrites_only_its_partition_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by_day())
    table.merge(
        totals(spark, (JANUARY, 1), (FEBRUARY, 2), (LATE_FEBRUARY, 20), (None, 3)),
        add_up,
        step=1,
    )
    initial_files = set(tmp_path.rglob("*.parquet"))
    initial_df = table.read()
    table.merge(totals(spark, (FEBRUARY, 10)), add_up, step=2)
    (new_file,) = set(tmp_path.rglob("*.parquet")) ^ initial_files
    assert spark.read.parquet(str(new_file)).select(
        "business_date", "amount"
    ).collect() == [(FEBRUARY, 12)]

    table.merge(totals(spark, (FEBRUARY, 100), (None, 30)), add_up, step=3)
    table.merge(totals(spark), add_up, step=4)
    assert_rows_equal(
        table.read(),
        totals(spark, (JANUARY, 1), (FEBRUARY, 112), (LATE_FEBRUARY, 20), (None, 33)),
    )
    assert table.progress() == {"step": 4}
    assert table.unused_folders() == [str(new_file.parents[1])]
    assert dict(initial_df.collect())[FEBRUARY] == 2


@pytest.mark.parametrize("write", ["replace", "append", "merge"])
def test_write_interrupted_before_commit_leaves_table_unchanged(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), partition_by_day())
    table.replace(totals(spark, (FEBRUARY, 2)), step=1)
    args = [totals(spark, (FEBRUARY, 10)), *[add_up] * (write == "merge")]
    with stop_in(table, "_commit"):
        getattr(table, write)(*args, step=2)
    assert (table.progress(), table.read().collect()) == ({"step": 1}, [(FEBRUARY, 2)])
    getattr(table, write)(*args, step=2)
    assert add_up(table.read()).first().amount == (10 if write == "replace" else 12)


def test_failed_replace_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(totals(spark, (JANUARY, 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(spark.range(1).selectExpr("int(raise_error('broken')) AS amount"))
    assert table.read().collect() == [(JANUARY, 1)]


def test_append_with_mismatched_partitioning_raises(spark, tmp_path):
    StoredTable(spark, str(tmp_path), partition_by_day()).replace(
        totals(spark, (JANUARY, 1))
    )
    with pytest.raises(
        ValueError, match="is partitioned by .*business_date.*, not by None"
    ):
        StoredTable(spark, str(tmp_path)).append(totals(spark, (JANUARY, 1)))


def test_date_filter_prunes_partitions_and_other_filters_still_apply(
    spark, tmp_path, capsys
):
    df = totals(spark, (JANUARY, 1), (FEBRUARY, 2), (LATE_FEBRUARY, 20), (None, 3))
    StoredTable(spark, str(tmp_path), partition_by_day()).replace(df)
    recent_df = read_rows(
        spark, str(tmp_path), "business_date > '2026-02-01'", "amount > 0"
    )
    recent_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search("PartitionFilters: .*202602", plan) and re.search(
        "PushedFilters: .*2026022000", plan
    )
    assert recent_df.collect() == [(LATE_FEBRUARY, 20)]
    for condition in (
        "business_date IS NULL",
        "business_date > '2026-02-01' OR amount = 1",
        "business_date < '2000'",
    ):
        assert_rows_equal(
            read_rows(spark, str(tmp_path), condition), df.filter(condition)
        )


@pytest.mark.parametrize("suffix", ["csv", "parquet", "PQ"])
def test_snapshot_round_trip_preserves_values_and_types(spark, tmp_path, suffix):
    typed_values = (
        Decimal("-0.10"),
        0.1 + 0.2,
        JANUARY,
        datetime(2026, 3, 8, 2, 30, 0, 5),
        True,
    )
    rows = [
        (n, text, *typed_values, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(99, *[None] * 7)]
    schema = "n int, text string, money decimal(38,2), x double, d date, t timestamp_ntz, b boolean, z string"
    df = create_local_df(spark, rows, schema)
    path = str(tmp_path / "new" / f"rows.{suffix}")
    write_snapshot(df, path)
    assert sorted(read_snapshot(spark, path).collect()) == df.collect()
    filtered_df = read_snapshot(spark, path, "d >= '2026-01-31' AND n > 3")
    assert_rows_equal(filtered_df, df.filter("n BETWEEN 4 AND 98"))


@pytest.mark.parametrize(
    ("suffix", "ending"), [("csv", ".csv.gz"), ("parquet", ".zstd.parquet")]
)
def test_compact_snapshot_is_compressed_and_preserves_strings(
    spark, tmp_path, suffix, ending
):
    df = create_local_df(spark, list(enumerate(EDGE_CASE_TEXTS)), "n int, text string")
    path = tmp_path / f"rows.{suffix}"
    write_snapshot(df, str(path), compact=True)
    assert {file.name.endswith(ending) for file in path.glob("part-*")} == {True}
    assert_rows_equal(read_snapshot(spark, str(path)), df)


def test_read_snapshot_rejects_unsupported_suffix_and_csv_without_schema(
    spark, tmp_path
):
    with pytest.raises(ValueError, match=r"\.csv, \.parquet, \.pq"):
        read_snapshot(spark, str(tmp_path / "rows.xlsx"))
    external_csv = tmp_path / "foreign.csv"
    external_csv.write_text("store\n007\n")
    with pytest.raises(ValueError, match="no saved schema"):
        read_snapshot(spark, str(external_csv))
    assert (
        read_snapshot(spark, str(external_csv), schema="store string").first().store
        == "007"
    )


def test_catalog_table_is_replaced_only_in_overwrite_mode(spark):
    write_rows(totals(spark, (JANUARY, 1)), "table:totals")
    with pytest.raises(Exception, match="already exists"):
        write_rows(totals(spark), "table:totals")
    write_rows(totals(spark, (JANUARY, 2), (FEBRUARY, 3)), "table:totals", "overwrite")
    assert dict(read_rows(spark, "table:totals", "amount < 3").collect()) == {
        JANUARY: 2
    }


def test_catalog_and_folder_sources_return_same_rows(spark, awkward_folder):
    spark.read.parquet(f"{awkward_folder}/store_hours.parquet").write.saveAsTable(
        "store_hours"
    )
    assert_rows_equal(
        open_catalog(spark, "default").store_hours,
        open_folder(spark, awkward_folder).store_hours,
    )
