"""Tests for loading, merging and uploading delivered files. All files, valid or corrupt, are synthetic."""

from datetime import date, datetime

import pytest

from salesfloor.jobs.loading import FeedLoad, CurrentGoalsTable
from salesfloor.jobs.upload import upload_folder
from salesfloor.plans.statements import build_statement
from salesfloor.session import create_local_df
from salesfloor.sources.feeds import (
    GOAL_FEED,
    bad_lines,
    validate_lines,
    parse_valid_rows,
    read_deliveries,
)
from salesfloor.sources.schemas import DROP_FILES
from salesfloor.sources.stored import StoredTable
from salesfloor.sources.tables import open_folder
from tests.comparing import assert_rows_equal, run_sql
from tests.plans import get_shuffle_partitionings, written_frames

HEADER = (
    "GOAL,store_num,Employee_Num,business_date,finance_team_goal,store_manager_goal,"
    "planned_hours,goals_scheduled_hours,goal"
)


def test_lines_are_parsed_or_rejected_with_line_numbers(spark):
    lines = [
        "\N{BOM}",
        HEADER,
        '5.5," 007,",,2026-07-01,,-3,8,8,ignored',
        "",
        "5,1,1,2026-07-01,1,1,8,8",
        "5,1,1,2026-06-31,1,1,8,8,",
        "5,1,1,2026-07-01,1,1,10000,8,",
        " ",
    ]
    texts = [
        "\r\n".join(lines),
        HEADER.replace("store_num", "store_num ") + "\n1\n",
        HEADER,
        "",
        None,
    ]
    files = [
        (n, "d", GOAL_FEED.file_name, datetime(2026, 7, 1), text)
        for n, text in enumerate(texts, 1)
    ]
    validated_df = validate_lines(create_local_df(spark, files, DROP_FILES.schema))

    (valid_row,) = parse_valid_rows(validated_df, GOAL_FEED).collect()
    assert tuple(valid_row) == (
        1,
        3,
        date(2026, 7, 1),
        " 007,",
        None,
        None,
        -3,
        8,
        8,
        5.5,
    )
    assert sorted(
        (*row[:2], row.reason, row.line_text)
        for row in bad_lines(validated_df).collect()
    ) == [
        (1, 5, "field_count", lines[4]),
        (1, 6, "bad_value", lines[5]),
        (1, 7, "bad_value", lines[6]),
        (1, 8, "field_count", " "),
        (2, 2, "missing_column", "1"),
    ]


def test_large_file_preserves_line_numbers(spark):
    text = "\n".join(
        [HEADER, *(f"{n},1,1,2026-07-01,1,1,8,8," for n in range(2, 6002))]
    )
    files_df = create_local_df(
        spark,
        [(1, "d", GOAL_FEED.file_name, datetime(2026, 7, 1), text)],
        DROP_FILES.schema,
    )
    rows = parse_valid_rows(validate_lines(files_df), GOAL_FEED).collect()
    assert sorted((row.line_nbr, row.goal) for row in rows) == [
        (n, n) for n in range(2, 6002)
    ]


def test_goal_merge_is_idempotent_and_independent_of_batching(
    spark, tmp_path, awkward_folder
):
    tables = open_folder(spark, awkward_folder)
    for batch_filter in ("file_id > 12", "file_id <= 19"):
        goals_table = CurrentGoalsTable(spark, str(tmp_path))
        goals_table.start_from(tables.associate_goals)
        goals_table.merge(tables.drop_files.filter(batch_filter))
    assert_rows_equal(
        goals_table.read(),
        run_sql(build_statement("merge_goal_deliveries"), awkward_folder),
    )

    quarantined = goals_table.quarantine.read().collect()
    assert len({(row.file_id, row.line_nbr) for row in quarantined}) == len(quarantined)
    assert {"null_key", "bad_value"} <= {row.reason for row in quarantined}
    assert goals_table.keyless_rows.read().count() > 0


@pytest.fixture
def raw_folder(tmp_path):
    files = {
        "a/daily sales+100%.csv": "\N{BOM}\r\nStore #,amount,?\r\n007,1,x\r\nshort\r\nStore #,amount,?\r\n",
        "b/Daily-Sales 100.CSV": 'note,store\n"a, ""b""",\n',
        "b/empty.csv": "",
        "b/read me.txt": "a,b\n1,2\n",
    }
    for name, text in files.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "raw")


def test_dry_run_lists_files_without_writing(spark, tmp_path, raw_folder):
    plan_df = upload_folder(
        spark, raw_folder, str(tmp_path / "tables"), prefix="raw", dry_run=True
    )
    assert sorted(row.table_name for row in plan_df.collect()) == [
        *["RAW_DAILY_SALES_100"] * 2,
        "RAW_EMPTY",
    ]
    assert not (tmp_path / "tables").exists()
    with pytest.raises(ValueError, match="append, overwrite"):
        upload_folder(spark, raw_folder, str(tmp_path / "tables"), mode="merge")


def test_upload_supports_append_and_overwrite_modes(spark, tmp_path, raw_folder):
    warehouse = str(tmp_path / "tables")
    table = StoredTable(spark, f"{warehouse}/DAILY_SALES_100")
    upload_folder(spark, f"{raw_folder}/b", warehouse)
    upload_folder(spark, raw_folder, warehouse)
    assert (table.read().count(), table.read().columns) == (
        4,
        ["NOTE", "STORE", "AMOUNT", "COLUMN__3"],
    )

    summary_df = upload_folder(spark, raw_folder, warehouse, "overwrite")
    assert sorted(map(tuple, summary_df.collect())) == [
        ("DAILY_SALES_100", 2, 3, 1, "AMOUNT,NOTE,STORE"),
        ("EMPTY", 1, 0, 0, ""),
    ]
    rows = set(table.read().collect())
    assert rows == {
        ("1", "x", None, "007"),
        ("amount", "?", None, "Store #"),
        (None, None, 'a, "b"', None),
    }


def test_upload_preserves_hidden_files_and_colliding_columns(spark, tmp_path):
    folder = tmp_path / "raw 100%" / "_a:é"
    folder.mkdir(parents=True)
    for name, text in {
        "_x.csv": "Goal $,Goal %,#\n100,5,7",
        ".x.csv": "goal\n1\n",
        "x.csv": "",
    }.items():
        (folder / name).write_text(text)
    summary_df = upload_folder(spark, str(folder.parent), str(tmp_path))
    assert summary_df.collect() == [("X", 3, 2, 0, "GOAL")]
    stored_df = (
        StoredTable(spark, str(tmp_path / "X"))
        .read()
        .select("GOAL", "GOAL__2", "COLUMN__3")
    )
    assert sorted(stored_df.collect()) == [("1", None, None), ("100", "5", "7")]


def test_multi_block_file_has_single_header(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "big.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(5000))
    )
    assert (
        upload_folder(spark, str(tmp_path / "raw"), str(tmp_path), block_bytes=1001)
        .first()
        .n_files
        == 1
    )
    loaded_rows = StoredTable(spark, str(tmp_path / "BIG")).read().collect()
    assert sorted(int(row.N) for row in loaded_rows) == list(range(5000))


def test_upload_scales_partitions_with_input_size_without_shuffling_records(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "big.csv").write_text("name\n" + "text\n" * 7999)
    monkeypatch.setattr("salesfloor.sources.raw_files.BYTES_PER_TASK", 1000)
    with written_frames() as written_dfs:
        assert (
            upload_folder(spark, str(tmp_path / "raw"), str(tmp_path), block_bytes=1000)
            .first()
            .n_rows
            == 7999
        )
    (records_df,) = (df for df in written_dfs if "fields" in df.columns)
    assert not any(
        "fields" in shuffle for shuffle in get_shuffle_partitionings(records_df)
    )
    partition_counts_df = (
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) <= 200


def test_read_deliveries_reads_all_files_in_folder(spark, raw_folder):
    files = read_deliveries(spark, raw_folder).collect()
    assert sorted(row.file_id for row in files) == [1, 2, 3, 4]
    file_entries = {(row.folder_name, row.file_name, row.file_text) for row in files}
    assert {("b", "read me.txt", "a,b\n1,2\n"), ("b", "empty.csv", "")} <= file_entries


@pytest.mark.parametrize("block_bytes", [7, 29, 500])
def test_line_numbers_are_preserved_across_block_boundaries(
    spark, tmp_path, block_bytes
):
    lines = ["\N{BOM}", *[""] * 8, HEADER]
    lines += [
        "" if n % 7 == 0 else f"{n},é,1,2026-07-01,1,1,8,8," for n in range(11, 60)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / GOAL_FEED.file_name).write_bytes("\r\n".join(lines).encode())
    load = FeedLoad(
        read_deliveries(spark, str(tmp_path / "in"), block_bytes),
        str(tmp_path),
        [GOAL_FEED],
    ).run()
    rows = load.table(GOAL_FEED).read().collect()
    assert sorted((r.line_nbr, r.goal, r.store_number) for r in rows) == [
        (n, n, "é") for n in range(11, 60) if n % 7
    ]
    assert load.summary().first()[1:4] == (1, len(rows), 0)
