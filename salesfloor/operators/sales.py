"""Line-item sales aggregations by associate, store, day and hour, and first selling dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import fast_money_sum, flag, money_sum
from salesfloor.functions.calendar import truncate_to_hour
from salesfloor.functions.literals import date_literal
from salesfloor.operators.grouping import aggregate
from salesfloor.settings import ASSOCIATE_KEYS, ASSOCIATE_DAY_KEYS, PERIODS, Periods

# IDs are strings and compare lexicographically. IDs at or above this value are house accounts, not people.
MIN_HOUSE_ACCOUNT_ID = "999900000"
ECOMMERCE_STORE_NUMBER = "ECOM"
SALE_CREDIT_CODE = "1"

IS_REAL_ASSOCIATE = f"sales_associate < '{MIN_HOUSE_ACCOUNT_ID}'"
IS_UNATTRIBUTED = (
    f"(sales_associate IS NULL OR sales_associate >= '{MIN_HOUSE_ACCOUNT_ID}')"
)
IS_PHYSICAL_STORE = f"store_number > '0' AND store_number != '{ECOMMERCE_STORE_NUMBER}'"

STORE_HOUR_KEYS = ("business_date", "sales_hour", "store_number")

# Each theta sketch retains 2**14 hashes, giving distinct counts a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def aggregate_associate_hourly_sales(
    lines: DataFrame, periods: Periods = PERIODS
) -> DataFrame:
    """Aggregate net and gross sales by associate, store and hour, excluding house accounts."""
    return _aggregate_associate_sales(
        _with_sales_hour(lines), (*STORE_HOUR_KEYS, *ASSOCIATE_KEYS), periods
    )


def associate_daily_sales(lines: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Aggregate net and gross sales by associate, store and business date, excluding house accounts."""
    return _aggregate_associate_sales(lines, ASSOCIATE_DAY_KEYS, periods)


def add_up_daily_sales(partial_totals: DataFrame) -> DataFrame:
    """Merge :func:`associate_daily_sales` results computed from disjoint sets of line items."""
    return aggregate(
        partial_totals,
        ASSOCIATE_DAY_KEYS,
        net_sales=money_sum("net_sales"),
        gross_sales=money_sum("gross_sales"),
    )


def store_hourly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate net sales by physical store and hour, including unattributed sales."""
    store_lines = _with_sales_hour(lines.filter(IS_PHYSICAL_STORE))
    return aggregate(
        store_lines, STORE_HOUR_KEYS, net_sales=fast_money_sum("usd_item_net_amt")
    )


def first_selling_dates(lines: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Return each associate's first selling date, flagged if it predates the complete history."""
    selling_days = lines.selectExpr(
        "sales_associate", "business_date AS first_selling_date"
    )
    return earliest_selling_dates(
        selling_days.filter("sales_associate IS NOT NULL"), periods
    )


def earliest_selling_dates(
    candidates: DataFrame, periods: Periods = PERIODS
) -> DataFrame:
    """Merge partial :func:`first_selling_dates` results, keeping the earliest date per associate."""
    min_date_expr = "min(first_selling_date)"
    return aggregate(
        candidates,
        ASSOCIATE_KEYS,
        first_selling_date=min_date_expr,
        is_long_tenure=flag(f"{min_date_expr} < {date_literal(periods.tenure_start)}"),
    )


def filter_changed_first_sales(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Keep first selling dates that are new or earlier; most associates in a batch have sold before."""
    existing_df = existing_df.selectExpr(
        *ASSOCIATE_KEYS, "first_selling_date AS known_date"
    )
    is_changed = "known_date IS NULL OR first_selling_date < known_date"
    return (
        incoming_df.join(existing_df, list(ASSOCIATE_KEYS), "left")
        .filter(is_changed)
        .drop("known_date")
    )


def estimate_selling_days(lines: DataFrame) -> DataFrame:
    """Estimate distinct associates and associate-days per month and overall (month 'all').

    The input is scanned once: the overall estimates come from merging the monthly theta sketches. A
    sketch retains the smallest hashes of its set, so row order and duplicates do not affect an estimate.
    """
    hashed_df = lines.filter(
        f"business_date IS NOT NULL AND {IS_REAL_ASSOCIATE}"
    ).selectExpr(
        "trunc(business_date, 'MONTH') AS month_start",
        "xxhash64(sales_associate) AS associate",
        "xxhash64(sales_associate, business_date) AS selling_day",
    )
    monthly_sketches = aggregate(
        hashed_df,
        ["month_start"],
        n_lines="count(1)",
        associates=f"theta_sketch_agg(associate, {_HLL_PRECISION_BITS})",
        selling_days=f"theta_sketch_agg(selling_day, {_HLL_PRECISION_BITS})",
    ).selectExpr(
        "*", "explode(array(date_format(month_start, 'yyyy-MM'), 'all')) AS sales_month"
    )
    overall_placeholder = lines.sparkSession.sql(
        "SELECT 'all' AS sales_month, 0L AS n_lines"
    )
    return aggregate(
        monthly_sketches.unionByName(overall_placeholder, allowMissingColumns=True),
        ["sales_month"],
        n_lines="sum(n_lines)",
        approx_associates=f"theta_sketch_estimate(theta_union_agg(associates, {_HLL_PRECISION_BITS}))",
        approx_selling_days=f"theta_sketch_estimate(theta_union_agg(selling_days, {_HLL_PRECISION_BITS}))",
    )


def _with_sales_hour(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", f"{truncate_to_hour('txn_datetime')} AS sales_hour")


def _aggregate_associate_sales(
    lines: DataFrame, keys: Sequence[str], periods: Periods
) -> DataFrame:
    start_timestamp = f"TIMESTAMP_NTZ '{periods.analysis_start.isoformat()}'"
    return aggregate(
        lines.filter(f"txn_datetime >= {start_timestamp} AND {IS_REAL_ASSOCIATE}"),
        keys,
        net_sales=fast_money_sum("usd_item_net_amt"),
        gross_sales=fast_money_sum(
            f"if(sale_credit_code = '{SALE_CREDIT_CODE}', usd_item_net_amt, 0)"
        ),
    )
