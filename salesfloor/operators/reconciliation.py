"""Reconciliation checks between POS line items, reported sales and goals."""

from functools import reduce

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import (
    all_not_null,
    fast_money_sum,
    cast_to_money,
    money_sum,
    ratio,
)
from salesfloor.functions.literals import date_literal
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.sales import IS_PHYSICAL_STORE, IS_UNATTRIBUTED
from salesfloor.operators.stores import deduplicate_store_goals
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    STORE,
    STORE_DAY_KEYS,
    Periods,
)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def compute_sales_differences(
    daily_sales: DataFrame, reported_sales: DataFrame
) -> DataFrame:
    """Compute reported minus line-item net sales for each reported row where both are non-null."""
    joined_df = join_lookup(reported_sales, daily_sales, ASSOCIATE_DAY_KEYS, "inner")
    non_null_df = joined_df.filter(all_not_null(["net_sales_amount", "net_sales"]))
    return non_null_df.selectExpr(
        "business_date", "net_sales_amount - net_sales AS difference"
    )


def summarise_differences_by_date(differences: DataFrame) -> DataFrame:
    """Compute the daily mean sales difference with a normal-approximation 95% confidence interval."""
    daily_stats = aggregate(
        differences,
        ["business_date"],
        n_pairs="count(1)",
        n_different="count_if(difference != 0)",
        total_diff=money_sum("difference"),
        mean_diff=ratio("sum(difference)", "count(1)"),
        stddev_diff="stddev_samp(difference)",
    )
    margin = f"{Z_95} * stddev_diff / sqrt(n_pairs)"
    return daily_stats.selectExpr(
        "*", f"mean_diff - {margin} AS ci_low", f"mean_diff + {margin} AS ci_high"
    )


def reconcile_store_days(lines: DataFrame, reported_sales: DataFrame) -> DataFrame:
    """Compare each reported store-day with its line-item total, breaking out unattributed sales."""
    reported_totals = aggregate(
        reported_sales.filter(all_not_null(STORE_DAY_KEYS)),
        STORE_DAY_KEYS,
        reported_net_sales=money_sum("net_sales_amount"),
    )
    line_totals = aggregate(
        lines,
        STORE_DAY_KEYS,
        all_lines=fast_money_sum("usd_item_net_amt"),
        house_lines=fast_money_sum(f"if({IS_UNATTRIBUTED}, usd_item_net_amt, 0)"),
        n_lines="count(1)",
    )
    return reported_totals.join(line_totals, list(STORE_DAY_KEYS), "left").selectExpr(
        "store_number",
        "business_date",
        "reported_net_sales",
        f"{cast_to_money('coalesce(all_lines, 0)')} AS line_net_sales",
        f"{cast_to_money('coalesce(house_lines, 0)')} AS house_net_sales",
        "coalesce(n_lines, 0) AS n_lines",
        f"{cast_to_money('reported_net_sales - coalesce(all_lines, 0)')} AS sales_diff",
    )


def count_unmatched_days(
    daily_sales: DataFrame,
    goals: DataFrame,
    reported_sales: DataFrame,
    periods: Periods = PERIODS,
) -> DataFrame:
    """Count the days in each source and the days unmatched between sources, per store and associate."""
    sources = {"sold": daily_sales, "has_goal": goals, "reported": reported_sales}
    tagged_dfs = (
        df.selectExpr(*ASSOCIATE_DAY_KEYS, f"'{name}' AS source")
        for name, df in sources.items()
    )
    combined_df = reduce(DataFrame.union, tagged_dfs).filter(
        f"business_date >= {date_literal(periods.goal_start)} AND {all_not_null(ASSOCIATE_DAY_KEYS)}"
    )
    presence_exprs = {name: f"bool_or(source = '{name}')" for name in sources}
    return aggregate(
        aggregate(combined_df, ASSOCIATE_DAY_KEYS, **presence_exprs),
        ["store_number", "sales_associate"],
        sales_days="count_if(sold)",
        goal_days="count_if(has_goal)",
        reported_days="count_if(reported)",
        sales_without_goal="count_if(sold AND NOT has_goal)",
        goal_without_sales="count_if(has_goal AND NOT sold)",
        sales_without_report="count_if(sold AND NOT reported)",
        report_without_sales="count_if(reported AND NOT sold)",
    )


def compute_store_goal_accuracy(lines: DataFrame, store_goals: DataFrame) -> DataFrame:
    """Compute each store's finance and manager goal MAPE over days where sales and both goals are positive."""
    store_lines = lines.filter(IS_PHYSICAL_STORE)
    actuals = aggregate(
        store_lines, STORE_DAY_KEYS, actual=fast_money_sum("usd_item_net_amt")
    )
    store_days = deduplicate_store_goals(store_goals).join(
        actuals, list(STORE_DAY_KEYS), "left"
    )
    comparable_filter = (
        "FILTER (WHERE actual > 0 AND finance_team_goal > 0 AND store_manager_goal > 0)"
    )

    def mape_expr(goal_column: str) -> str:
        return f"100 * avg({ratio(f'abs({goal_column} - actual)', 'actual')}) {comparable_filter}"

    return aggregate(
        store_days,
        STORE,
        goal_days="count(1)",
        zero_goal_days="count_if(store_manager_goal = 0)",
        compared_days=f"count(1) {comparable_filter}",
        actual_sales=cast_to_money(f"sum(actual) {comparable_filter}"),
        finance_goal=cast_to_money(f"sum(finance_team_goal) {comparable_filter}"),
        manager_goal=cast_to_money(f"sum(store_manager_goal) {comparable_filter}"),
        finance_mape=mape_expr("finance_team_goal"),
        manager_mape=mape_expr("store_manager_goal"),
    )
