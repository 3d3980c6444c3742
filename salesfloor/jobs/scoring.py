"""Score feature rows with a saved model, then allocate goals and build reports from the predictions."""

import logging

from pyspark.sql import DataFrame

from salesfloor.functions.literals import array_of
from salesfloor.models.inputs import INPUT_NAMES, select_inference_rows
from salesfloor.models.productivity import ProductivityModel
from salesfloor.models.shapley import compute_shapley_contributions
from salesfloor.operators.allocation import DEFAULT_ALPHA, allocate_blended
from salesfloor.operators.comparison import KEY_FACTORS, compare_goals
from salesfloor.operators.distributions import compute_summary_stats
from salesfloor.operators.errors import compute_error_metrics, with_errors
from salesfloor.operators.gates import ALL_ROWS, Selection
from salesfloor.operators.joins import join_lookup
from salesfloor.session import run_concurrently
from salesfloor.settings import (
    ASSOCIATE_DAY_KEYS,
    PREDICTION_COLUMN,
    ROW_ID_COLUMNS,
    TARGET_COLUMN,
)
from salesfloor.sources.schemas import require_columns
from salesfloor.sources.snapshots import write_rows
from salesfloor.sources.stored import StoredTable
from salesfloor.workspace import materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_ALLOCATION_INPUTS = (
    *ASSOCIATE_DAY_KEYS,
    "store_manager_goal",
    "hours_since_open",
    "goal_hours",
    "gross_sales",
)


def score_and_allocate(
    features: DataFrame,
    model: ProductivityModel,
    output: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
    mode: str = "errorifexists",
) -> DataFrame:
    """Score every row, allocate each store's goal by the predictions, and log summary statistics.

    Error columns are added only if the target is present. ``output`` is a snapshot path or catalog table.
    """
    scored_df = _score_and_materialize(features, model, TARGET_COLUMN)
    allocated_df = allocate_blended(with_errors(scored_df), alpha).drop("gross_sales")

    def write_allocations() -> DataFrame:
        if output is None:
            return allocated_df
        materialized_df = materialize(allocated_df)
        write_rows(materialized_df, output, mode)
        return materialized_df

    result_df, stats = run_concurrently(
        allocated_df.sparkSession,
        write_allocations,
        lambda: summarize_predictions(scored_df),
    )
    log.info("Predictions: %s", stats)
    return result_df


def summarize_predictions(scored_df: DataFrame) -> dict[str, float | None]:
    """Return summary statistics of the predictions, plus error metrics if the target is present."""
    stats = (
        compute_summary_stats(scored_df, [PREDICTION_COLUMN])
        .drop("measure")
        .first()
        .asDict()
    )
    if TARGET_COLUMN in scored_df.columns:
        stats |= (
            compute_error_metrics(scored_df)
            .select("mean_actual", "mae", "rmse")
            .first()
            .asDict()
        )
    return stats


def write_comparison_report(
    features: DataFrame,
    model: ProductivityModel,
    output: str,
    *,
    selection: Selection = ALL_ROWS,
    alpha: float = DEFAULT_ALPHA,
    all_inputs: bool = False,
    preview_rows: int = PREVIEW_ROWS,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write assigned goals, allocated goals and sales for the selected rows eligible for inference.

    Goals are allocated only across the rows in the report. When read in file name order, the output
    is sorted by date, store and associate. The first ``preview_rows`` rows are logged.
    """
    factors = INPUT_NAMES if all_inputs else KEY_FACTORS
    scored_df = _score_and_materialize(
        select_inference_rows(features, selection),
        model,
        TARGET_COLUMN,
        "goal",
        *factors,
    )
    report = materialize(compare_goals(allocate_blended(scored_df, alpha), factors))
    sorted_report = report.orderBy(
        *ASSOCIATE_DAY_KEYS,
        *(name for name in ROW_ID_COLUMNS if name in report.columns),
    )
    write_rows(sorted_report, output, mode)
    preview = sorted_report.limit(preview_rows).toPandas().to_string(index=False)
    log.info("Wrote %s, which begins:\n%s", output, preview)
    return report


def score_new_rows(
    features: DataFrame | StoredTable,
    model: ProductivityModel,
    predictions: StoredTable,
    selection: Selection = ALL_ROWS,
) -> int:
    """Append predictions for the selected rows that have not been scored, and return the run number.

    For a stored feature table, only partitions that were written since the last run or that contain
    rows its selection excluded are read. Existing predictions are pruned to the same days. The
    checkpoint is committed together with the rows, so an interrupted run never loses or duplicates any.
    """
    checkpoint = predictions.progress()
    run_nbr = checkpoint.get("runs", 0) + 1
    scan_state = {}
    if isinstance(features, StoredTable):
        features, scan_state = _get_scoring_candidates(features, checkpoint, selection)
    key_columns = [*ROW_ID_COLUMNS, *ASSOCIATE_DAY_KEYS]
    require_columns(features, key_columns, "row id")
    new_rows = selection.apply(features)
    if predictions.exists():
        partitions = (
            predictions.partitioning
            and predictions.partitioning.partitions_of(new_rows)
        )
        existing_keys = predictions.read(partitions).select(key_columns)
        new_rows = join_lookup(
            new_rows, existing_keys, key_columns, "anti", nulls_match=True
        )
    scored_df = model.predict(new_rows).selectExpr(
        *key_columns, f"{run_nbr} AS run_nbr", PREDICTION_COLUMN
    )
    predictions.append(scored_df, runs=run_nbr, **scan_state)
    return run_nbr


def explain_rows(
    features: DataFrame, model: ProductivityModel, selection: Selection
) -> DataFrame:
    """Explain predictions with one row per selected associate-day and contributing feature.

    ``rank_nbr`` ranks each associate-day's features by absolute Shapley ``contribution``.
    """
    key_columns = [*ROW_ID_COLUMNS, *ASSOCIATE_DAY_KEYS]
    require_columns(features, key_columns, "row id")
    wide_df = compute_shapley_contributions(
        model, selection.apply(features), key_columns
    )
    contributions_expr = array_of(
        f"struct(-abs(contribution_{name}) AS size, '{name}' AS feature, contribution_{name} AS contribution)"
        for name in model.encoder.column_names
    )
    ranked_df = wide_df.selectExpr(
        "*", f"posexplode(sort_array({contributions_expr})) AS (place, part)"
    )
    return ranked_df.where("place = 0 OR part.contribution != 0").selectExpr(
        *key_columns,
        PREDICTION_COLUMN,
        "base_value",
        "place + 1 AS rank_nbr",
        "part.feature",
        "part.contribution",
    )


def _get_scoring_candidates(
    features: StoredTable, checkpoint: dict, selection: Selection
) -> tuple[DataFrame, dict]:
    """Return the rows that may be unscored, and the checkpoint state for the next run."""
    writes = features.writes()
    partitioning = features.stored_partitioning()
    if partitioning is None:
        return features.read(), {}
    new_writes = writes.keys() - set(checkpoint.get("seen_writes", ()))
    candidates_df = features.read(
        set(checkpoint.get("left_out", ())).union(*map(writes.get, new_writes))
    )
    pending_partitions = partitioning.partitions_of(
        candidates_df.where(f"({selection.condition()}) IS NOT TRUE")
    )
    return candidates_df, {
        "seen_writes": sorted(writes),
        "left_out": sorted(pending_partitions),
    }


def _score_and_materialize(
    features: DataFrame, model: ProductivityModel, *optional_columns: str
) -> DataFrame:
    """Score once and materialize the predictions, allocation inputs and any optional columns present."""
    scored_df = model.predict(features)
    require_columns(features, _ALLOCATION_INPUTS, "allocation")
    output_columns = dict.fromkeys(
        [*ROW_ID_COLUMNS, *_ALLOCATION_INPUTS, *optional_columns]
    )
    return materialize(
        scored_df.select(
            *(c for c in output_columns if c in features.columns), PREDICTION_COLUMN
        )
    )
