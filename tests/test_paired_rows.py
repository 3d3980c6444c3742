"""Tests that the additive model fit does not reshuffle its training rows between iterations."""

from unittest import mock

import pytest

from salesfloor.models import ConvergenceError, additive_fit
from salesfloor.models.moments import cross_products
from salesfloor.models.paired_rows import PairPartitionedRows
from salesfloor.settings import TARGET_COLUMN
from tests.comparing import assert_rows_equal
from tests.plans import get_shuffle_partitionings


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    days_df = session.range(0, 600, 1, 2).selectExpr(
        "string(if(id < 400, 0, id % 3)) AS store_number",
        "string(if(id < 400, 0, id % 20)) AS sales_associate",
        "ln(1 + id % 30) AS ln_tenure",
        "id % 8 AS hours_since_open",
        "id % 7 AS day_of_week",
        "id % 2 AS is_holiday_season",
        "id AS store_manager_goal",
        f"double(pmod(hash(id), 200) * (1 + id % 2)) AS {TARGET_COLUMN}",
    )
    return additive_fit.materialize_usable_rows(days_df)


def test_fit_iteration_shuffles_effects_but_not_training_rows(rows):
    shuffles = []

    def record_shuffles(df, *args):
        if TARGET_COLUMN in df.columns:
            shuffles.extend(
                shuffle
                for shuffle in get_shuffle_partitionings(df)
                if "ENSURE_REQUIREMENTS" in shuffle
            )
        return cross_products(df, *args)

    with mock.patch.object(
        additive_fit, "cross_products", record_shuffles
    ), pytest.raises(ConvergenceError):
        additive_fit.fit_additive_model(rows, max_iterations=2)
    assert shuffles and not any(TARGET_COLUMN in shuffle for shuffle in shuffles)


def test_skewed_pair_is_salted_and_each_row_is_joined_once(rows):
    partitioned = PairPartitionedRows(rows, 600, rows_per_slice=50)
    value_expr = "hash(store_number, sales_associate) AS value"
    assert (
        partitioned.pairs.filter("store_number = '0' AND sales_associate = '0'").count()
        == 9
    )
    joined_df = partitioned.with_values(partitioned.pairs.selectExpr("*", value_expr))
    assert_rows_equal(
        joined_df.select(*rows.columns, "value"), rows.selectExpr("*", value_expr)
    )
    partitioned.release()
