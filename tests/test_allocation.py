"""Test goal allocation and the comparison report on a single store-day that can be verified by hand."""

from datetime import date
from decimal import Decimal

import pytest

from salesfloor.operators import allocation
from salesfloor.operators.comparison import compare_goals, with_actual_sales
from salesfloor.operators.errors import with_errors
from salesfloor.operators.gates import Selection, id_list, apply_training_filters


@pytest.fixture(scope="module")
def day(spark):
    return spark.sql("""
        SELECT DATE '2026-01-05' AS business_date, 'S' AS store_number, 1000.00 AS store_manager_goal, *
        FROM VALUES ('a', 0, 8.00, 100D, 450.00, 400.00), ('b', 0, 4.00, 300D, 300.00, 200.00),
                    ('c', 4, 4.00, 50D, 250.00, NULL), ('d', NULL, 4.00, 50D, 500.00, 100.00)
            AS t(sales_associate, hours_since_open, goal_hours, predicted, gross_sales, goal)
        """)


def column(df, name="allocated_goal"):
    return [
        row[name] for row in sorted(df.collect(), key=lambda row: row.sales_associate)
    ]


@pytest.mark.parametrize(
    ("alpha", "goals"),
    [(0, [500, 250, 250]), (0.5, [304.6875, 445.3125, 250]), (1, [187.5, 562.5, 250])],
)
def test_blended_goals_sum_to_store_goal(day, alpha, goals):
    renamed_df = day.withColumnRenamed("predicted", "my forecast")
    assert column(
        allocation.allocate_blended(renamed_df, alpha, "my forecast")
    ) == pytest.approx([*goals, None])


def test_null_prediction_share_is_redistributed_within_group(day):
    null_prediction_df = day.selectExpr(
        "* EXCEPT (predicted)", "nullif(predicted, 100D) AS predicted"
    )
    assert column(allocation.allocate_blended(null_prediction_df)) == pytest.approx(
        [None, 750, 250, None]
    )


def test_each_hour_group_allocates_full_store_goal(day):
    expected = [1000 * (1 / 4 + 2 / 3) / 2, 1000 * (3 / 4 + 1 / 3) / 2, 1000, None]
    assert column(allocation.allocate_by_hour_group(day)) == pytest.approx(expected)


def test_fill_missing_shares_preserves_and_uses_existing_shares(day):
    assert column(allocation.fill_missing_shares(day)) == pytest.approx(
        [325, 475, 600, None]
    )
    filled_df = allocation.fill_missing_shares(
        day.selectExpr("*", "0D AS pct_of_predicted")
    )
    assert column(filled_df, "pct_of_predicted") == [0, 0, 0, 0]
    assert column(filled_df) == pytest.approx([200, 100, 100, 100])


def test_rejects_out_of_range_alpha(day):
    with pytest.raises(ValueError, match="between 0 and 1"):
        allocation.allocate_blended(day, alpha=50)


def test_actual_sales_use_highest_priority_available_column(spark):
    df = spark.sql(
        "SELECT NULL AS gross_sales, 2 AS net_sales, 1.5 AS sales_per_goal_hour, 3 AS goal_hours"
    )
    projections = [df.drop(*df.columns[:n]) for n in range(4)]
    assert [with_actual_sales(p).first().actual_sales for p in projections] == [
        None,
        2,
        Decimal("4.5"),
        None,
    ]


def test_comparison_skips_missing_and_duplicate_columns(day):
    report_df = compare_goals(
        day, factors=["store_manager_goal", "hours_since_open", "absent"]
    )
    assert len(set(report_df.columns)) == len(report_df.columns)
    assert report_df.columns[-1] == "hours_since_open"
    assert column(report_df, "allocated_minus_goal") == pytest.approx(
        [-75, 275, None, None]
    )
    assert "actual_minus_goal" not in compare_goals(day.drop("goal")).columns


def test_error_columns_are_omitted_without_target_column(day):
    assert with_errors(day).columns == day.columns


def test_training_filters_skip_missing_columns(day):
    assert apply_training_filters(day).count() == 3
    assert apply_training_filters(day.select("sales_associate")).count() == 4


def test_row_filter_uses_inclusive_dates_and_ignores_blank_ids(day):
    assert id_list(" a, ,c ,") == ("a", "c")
    row_filter = Selection(
        date(2026, 1, 5), date(2026, 1, 5), id_list(" "), id_list("a, c")
    )
    assert column(row_filter.apply(day), "sales_associate") == ["a", "c"]
    assert Selection(stores=("s",)).apply(day).count() == 0
