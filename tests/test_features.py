"""Tests comparing features with hand-computed values, and the incremental refresh with a full rebuild."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from salesfloor.jobs.refresh import FeatureRefresh
from salesfloor.operators.features import build_feature_table
from salesfloor.operators.hourly_shares import compute_share_profile
from salesfloor.sources.tables import open_folder
from tests.comparing import assert_rows_equal
from tests.made_up import write_exports
from tests.plans import get_shuffle_partitionings, written_frames
from tests.stopping import stop_in


def make_sale_row(day, associate, amount, code="1", loaded="2026-01-01"):
    return (
        1,
        1,
        f"{day} 12:00:00",
        day,
        "S",
        associate,
        code,
        amount,
        f"{loaded} 03:00:00",
    )


def goal(row_id, day, associate, hours, amount):
    return (row_id, "S", associate, day, "900", "900", hours, hours, amount)


def shift(row_id, day, associate, start_hour, end_hour):
    return (
        row_id,
        "S",
        associate,
        day,
        f"{day} {start_hour}:00:00",
        f"{day} {end_hour}:30:00",
        "R",
        None,
    )


@pytest.fixture(scope="module")
def by_goal(spark, tmp_path_factory):
    folder = write_exports(
        tmp_path_factory.mktemp("by-hand"),
        pos_lines=[
            make_sale_row("2019-12-31", "1", "1"),
            make_sale_row("2025-12-05", "1", "800"),
            make_sale_row("2025-12-05", "1", "-50", code="2"),
            make_sale_row("2025-12-19", "1", "100"),
            make_sale_row("2025-12-19", "2", "300"),
        ],
        associate_goals=[
            goal(1, "2025-12-05", "1", "8", "1000"),
            goal(2, "2025-12-19", "1", "20", "0"),
            goal(3, "2025-12-19", "2", "11", "200"),
            goal(4, "2025-12-20", "1", "6", "500"),
            goal(5, "2025-12-18", "2", "6", "500"),
        ],
        shift_schedule=[
            shift(1, "2025-12-19", "1", "18", "06"),
            shift(2, "2025-12-19", "2", "08", "20"),
        ],
        store_hours=[
            (1, "S", "2025-12-19", "2025-12-19 00:00:00", "2025-12-19 00:00:00")
        ],
    )
    return {
        row.goal_row: row
        for row in build_feature_table(open_folder(spark, folder)).collect()
    }


def test_goals_before_first_sale_are_excluded(by_goal):
    assert sorted(by_goal) == [1, 2, 3, 4]


def test_productivity_is_based_on_gross_sales(by_goal):
    assert (
        by_goal[1].net_sales,
        by_goal[1].gross_sales,
        by_goal[1].sales_per_goal_hour,
    ) == (750, 800, 100)
    assert (by_goal[4].gross_sales, by_goal[4].reported_net_sales) == (0, None)


def test_goal_hours_use_first_matching_rule(by_goal):
    overnight = by_goal[2]
    all_day = by_goal[3]
    unscheduled = by_goal[4]
    assert (
        overnight.shift_duration,
        overnight.max_possible_hours,
        overnight.goal_hours,
    ) == (12, 10, 12)
    assert (overnight.hours_since_open, overnight.sales_per_goal_hour) == (
        8,
        Decimal("8.33"),
    )
    assert (all_day.goal_hours, all_day.hours_since_open) == (10, 0)
    assert (unscheduled.goal_hours, unscheduled.hours_since_open) == (6, None)


def test_tenure_features_for_long_tenure_associate_and_new_hire(by_goal):
    tenured, new_hire = by_goal[2], by_goal[3]
    assert (
        tenured.tenure_months,
        tenured.tenure_months_capped,
        tenured.seasonal_hire,
    ) == (72, 24, 1)
    assert tenured.long_tenure_x_log_tenure == pytest.approx(math.log10(73))
    assert (new_hire.tenure_bucket, new_hire.log_tenure, new_hire.is_long_tenure) == (
        "0_30d",
        0,
        0,
    )


def test_trailing_window_covers_previous_14_days_and_excludes_current_day(by_goal):
    assert (by_goal[1].spgh_2w, by_goal[1].spgh_2w_smooth, by_goal[1].weight_2w) == (
        None,
        None,
        None,
    )
    assert (by_goal[2].spgh_2w, by_goal[2].exposure_hours_2w) == (100, 8)
    assert (by_goal[4].exposure_hours_2w, by_goal[4].exposure_hours_4w) == (12, 20)
    assert by_goal[4].goal_attain_2w == -1


def test_sparse_history_is_smoothed_toward_store_average(by_goal):
    assert (by_goal[3].spgh_2w, by_goal[3].spgh_2w_smooth) == (None, 100)
    assert by_goal[4].spgh_2w_smooth == pytest.approx(
        12 / 52 * 8.33 + 40 / 52 * (8.33 + 30) / 2
    )


def test_unknown_profile_level_raises(spark):
    with pytest.raises(ValueError, match="store, week, month"):
        compute_share_profile(spark.range(1), "year")


def test_retry_of_interrupted_refresh_matches_full_rebuild(spark, tmp_path):
    days = ["2025-11-03", "2026-01-20", "2026-08-10", "2026-09-01", "2026-09-02"]
    late_sales = [
        make_sale_row(days[3], "1", "70", loaded="2026-09-05"),
        make_sale_row(days[3], "2", "30", loaded="2026-09-06"),
    ]
    folder = write_exports(
        tmp_path,
        pos_lines=[make_sale_row(day, "1", "400", loaded=day) for day in days]
        + late_sales,
        associate_goals=[
            goal(n, days[n // 2], "12"[n % 2], "5", "300") for n in range(10)
        ],
    )
    tables = open_folder(spark, folder)
    refresh = FeatureRefresh(spark, str(tmp_path / "store"))
    refresh.run(tables, loaded_before=datetime(2026, 9, 4))
    assert refresh.features.read().count() == 5

    with stop_in(refresh.features, "replace_partitions"):
        refresh.run(tables)
    refresh.run(tables)
    assert_rows_equal(refresh.features.read(), build_feature_table(tables))
    assert refresh.features.progress()["loaded_through"] == "2026-09-06 03:00:00"

    writes = refresh.features.writes()
    assert [
        [partition // 100 for partition in partitions] for partitions in writes.values()
    ][1:] == [[20260901, 20260902]]
    refresh.run(tables)
    assert refresh.features.writes() == writes


def test_refresh_detects_changes_in_all_sources_and_skips_unaffected_stores(
    spark, tmp_path_factory
):
    days = ["2026-01-05", "2026-01-06", "2026-01-07"]
    # Stores A and B share associate 1; stores B and C share associate 2.
    staff = {
        "A": "1",
        "B": "12",
        "C": "2",
        "D": "3",
        "E": "4",
        "F": "5",
        "G": "6",
        "H": "7",
        "I": "8",
        None: "9",
    }
    keys = [
        (store, associate, day)
        for store, associates in staff.items()
        for associate in associates
        for day in days
    ]
    keys = [key for key in keys if key[:2] != ("I", "8") or key[2] != days[0]]
    lines = [
        (n, 1, f"{d} 12:00:00", d, s, a, "1", str(90 + n), "2026-01-08")
        for n, (s, a, d) in enumerate(keys)
    ]
    goals = [
        (n, *key, "900", "900", "8", "8", "300")
        for n, key in enumerate([*keys, ("I", "8", days[0])])
    ]
    exports = {"pos_lines": lines, "associate_goals": goals}
    refresh = FeatureRefresh(spark, str(tmp_path_factory.mktemp("store")))

    def refresh_and_verify(**overrides):
        tables = open_folder(
            spark,
            write_exports(tmp_path_factory.mktemp("exports"), **exports | overrides),
        )
        refresh.run(tables)
        assert_rows_equal(refresh.features.read(), build_feature_table(tables))
        return list(refresh.features.writes().values())[-1]

    refresh_and_verify()
    rewritten_partitions = refresh_and_verify(
        associate_goals=[goals[0], (*goals[1][:-1], "999"), *goals[2:]]
    )
    affected_df = refresh.features.read().filter(
        f"store_number IN ('A', 'B') AND business_date >= '{days[1]}'"
    )
    assert set(rewritten_partitions) == refresh.features.partitioning.partitions_of(
        affected_df
    )

    afternoon_shift = (days[2], f"{days[2]} 12:00:00", f"{days[2]} 16:00:00", "R", None)
    refresh_and_verify(
        associate_goals=[
            *goals[3:-2],
            goals[-1],
            (99, "D", "3", "2026-01-09", "1", "1", "5", "5", "50"),
        ],
        reported_sales=[(1, "E", "4", days[1], "7")],
        shift_schedule=[
            (1, "F", "5", *afternoon_shift),
            (2, "G", "6", *afternoon_shift),
        ],
        store_hours=[
            (1, "G", "2020-01-01", "2020-01-01 09:00:00", "2020-01-01 18:00:00")
        ],
        staff_roster=[(1, "H", "7", None, "Outlet", "North", "Lakes")],
        pos_lines=[
            *exports["pos_lines"],
            make_sale_row("2019-05-05", "8", "1", loaded="2026-02-01"),
        ],
    )


def test_associate_trailing_features_match_for_row_level_and_daily_aggregation(
    spark, awkward_folder, monkeypatch
):
    row_level_df = build_feature_table(open_folder(spark, awkward_folder))
    monkeypatch.setattr("salesfloor.operators.trailing.ROWS_PER_ASSOCIATE", 1)
    assert_rows_equal(
        row_level_df, build_feature_table(open_folder(spark, awkward_folder))
    )


def test_final_features_are_written_once_per_run_without_shuffle(spark, tmp_path):
    days = ["2026-01-05", "2026-01-07"]
    folder = write_exports(
        tmp_path,
        pos_lines=[make_sale_row(day, "1", "400", loaded=day) for day in days],
        associate_goals=[goal(n, day, "1", "5", "300") for n, day in enumerate(days)],
    )
    tables = open_folder(spark, folder)
    refresh = FeatureRefresh(spark, str(tmp_path / "store"))
    with written_frames() as written_dfs:
        refresh.run(tables, loaded_before=datetime(2026, 1, 6))
        refresh.run(tables)
    feature_dfs = [df for df in written_dfs if "spgh_2w_smooth" in df.columns]
    assert len(feature_dfs) == 2
    assert not any(
        "spgh_2w_smooth" in shuffle
        for shuffle in get_shuffle_partitionings(*feature_dfs)
    )
