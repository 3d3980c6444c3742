"""The associate-day feature table and the training data for the additive model."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import bucketize, ratio
from salesfloor.functions.calendar import (
    calendar_fields,
    day_of_week,
    holiday_flag,
    count_month_boundaries,
    weekend_flag,
)
from salesfloor.operators.associate_days import BASE_COLUMNS, associate_day_base
from salesfloor.operators.distributions import EXTREME_QUANTILE, filter_below_quantile
from salesfloor.operators.gates import VALID_DAY_FILTERS
from salesfloor.operators.stores import STORE_ATTRIBUTES, build_store_master
from salesfloor.operators.trailing import (
    HISTORY_COLUMNS,
    TRAILING_WEEKS,
    with_trailing_performance,
)
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    PERIODS,
    ROW_ID_COLUMNS,
    STORE,
    TARGET_COLUMN,
    Periods,
)
from salesfloor.sources.tables import RetailTables
from salesfloor.workspace import materialize

TENURE_CAP_MONTHS = 24
# Inclusive upper bound of each tenure bucket, in months; longer tenures are '180d_plus'.
TENURE_BUCKETS = ((1, "'0_30d'"), (3, "'31_90d'"), (6, "'91_180d'"))

_SEASON_FLAG_EXPRS = (
    f"{weekend_flag('business_date')} AS is_weekend",
    f"{holiday_flag('business_date')} AS is_holiday_season",
    f"{holiday_flag('first_selling_date')} AS seasonal_hire",
)
_REQUIRED_COLUMNS = (
    *ROW_ID_COLUMNS,
    *HISTORY_COLUMNS,
    "first_selling_date",
    "is_long_tenure",
)
_REGRESSION_COLUMNS = (
    *ROW_ID_COLUMNS,
    *ASSOCIATE_DAY_KEYS,
    "chnl_desc",
    "gross_sales",
    "goal",
    "store_manager_goal",
    "goal_hours",
    "hours_since_open",
    "day_of_week",
    "tenure_months",
)


def build_feature_table(
    tables: RetailTables,
    periods: Periods = PERIODS,
    *,
    carry: Iterable[str] | None = None,
    weeks: Sequence[int] = TRAILING_WEEKS,
) -> DataFrame:
    """Build tenure, calendar and trailing features for every associate-day.

    ``carry`` lists the columns the caller needs. Base columns that are neither listed nor required
    by a feature are pruned and never computed. By default, all columns are kept.
    """
    selected_cols = {*_REQUIRED_COLUMNS, *(BASE_COLUMNS if carry is None else carry)}
    base_df = associate_day_base(tables, periods, described=False)
    store_cols = [name for name in STORE_ATTRIBUTES if name in selected_cols]
    stores_df = (
        build_store_master(tables.staff_roster).selectExpr(*STORE, *store_cols)
        if store_cols
        else None
    )
    return with_features(
        base_df.selectExpr(*(c for c in base_df.columns if c in selected_cols)),
        stores_df,
        weeks,
    )


def with_features(
    base_df: DataFrame,
    stores_df: DataFrame | None,
    weeks: Sequence[int] = TRAILING_WEEKS,
    *,
    is_stored: bool = False,
) -> DataFrame:
    """Add the attributes in ``stores_df`` and the trailing, tenure and calendar features to associate-days."""
    trailing_df = with_trailing_performance(
        base_df, stores_df, weeks, is_stored=is_stored
    )
    available_cols = trailing_df.columns
    ordered_cols = dict.fromkeys(
        [*(name for name in BASE_COLUMNS if name in available_cols), *available_cols]
    )
    return with_tenure_and_calendar(trailing_df.selectExpr(*ordered_cols))


def with_tenure_and_calendar(base_df: DataFrame) -> DataFrame:
    """Add calendar fields, season flags and raw, capped and log-transformed tenure."""
    months_expr = count_month_boundaries("first_selling_date", "business_date")
    capped_expr = (
        f"if(tenure_months > {TENURE_CAP_MONTHS}, {TENURE_CAP_MONTHS}, tenure_months)"
    )
    bucket_expr = bucketize("tenure_months", TENURE_BUCKETS, "'180d_plus'")
    return base_df.selectExpr(
        "*",
        "year(business_date) AS year_nbr",
        *calendar_fields("business_date"),
        *_SEASON_FLAG_EXPRS,
        f"{months_expr} AS tenure_months",
    ).selectExpr(
        "*",
        "log10(tenure_months + 1) AS log_tenure",
        f"{capped_expr} AS tenure_months_capped",
        f"log10({capped_expr} + 1) AS log_tenure_capped",
        "is_long_tenure * log10(tenure_months + 1) AS long_tenure_x_log_tenure",
        f"{bucket_expr} AS tenure_bucket",
    )


def with_cyclical_dates(base_df: DataFrame) -> DataFrame:
    """Add sine/cosine encodings of weekday, month and week, plus day-based tenure features."""
    cycles = (
        ("dow", day_of_week("business_date"), 7),
        ("month", "month(business_date)", 12),
        ("week", "weekofyear(business_date)", 52),
    )
    encoding_exprs = (
        f"round({trig_func}(2 * pi() * {value_expr} / {period}), 9) AS {name}_{trig_func}"
        for name, value_expr, period in cycles
        for trig_func in ("sin", "cos")
    )
    tenure_days_expr = "datediff(business_date, first_selling_date)"
    return base_df.selectExpr(
        "*",
        *encoding_exprs,
        f"{tenure_days_expr} AS tenure_days",
        f"{tenure_days_expr} / 30 AS tenure_30day_months",
        f"ln({tenure_days_expr} + 1) AS ln_tenure_days",
    )


def select_regression_rows(
    exploration_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Select valid associate-days from the exploration dataset, excluding extreme sales outliers."""
    df = materialize(
        exploration_df.selectExpr(
            *_REGRESSION_COLUMNS, "first_selling_date", *passthrough_cols
        )
    )
    trimmed_df = filter_below_quantile(df, "gross_sales", EXTREME_QUANTILE)
    return trimmed_df.filter(" AND ".join(VALID_DAY_FILTERS.values())).selectExpr(
        *_REGRESSION_COLUMNS,
        f"{ratio('gross_sales', 'goal_hours')} AS {TARGET_COLUMN}",
        "ln(tenure_months + 1) AS ln_tenure",
        "ln(gross_sales + 1) AS ln_sales",
        *_SEASON_FLAG_EXPRS,
        *passthrough_cols,
    )
