"""Subcommands that train models and use them to allocate goals."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salesfloor.cli import options
from salesfloor.cli.options import (
    ALPHA_OPTION,
    EXPORTS_OPTION,
    FEATURE_OPTIONS,
    MODEL_OPTIONS,
    OUTPUT_OPTIONS,
    OVERWRITE,
    PERIOD_OPTIONS,
    REGISTRY_OPTION,
    SELECTION_OPTIONS,
    command,
    option,
    required,
)
from salesfloor.jobs import additive, scoring, training
from salesfloor.models.inputs import prepare_model_rows
from salesfloor.models.productivity import STANDARD_SETTINGS
from salesfloor.models.registry import PRODUCTION, ModelRegistry
from salesfloor.models.tuning import N_TRIALS
from salesfloor.models.tweedie import POWER
from salesfloor.settings import SEED
from salesfloor.sources.snapshots import is_stored_table, read_rows
from salesfloor.sources.stored import STORE_DAY_PARTITIONING, StoredTable
from salesfloor.workspace import materialize

STAGE_OPTION = option("--stage", "stage that the new version is promoted to")
SNAPSHOT_OPTION = required("--snapshot", "the data set that the explore job saved")
NEW_MODEL_OPTION = required("--model", "new folder for the model")
TWEEDIE_POWER_OPTION = option(
    "--power", "Tweedie power, between 1 and 2", type=float, default=POWER
)
SEARCH_OPTIONS = (
    option("--trials", "number of settings to try", type=int, default=N_TRIALS),
    option("--seed", "seed of the search and the trees", type=int, default=SEED),
    STAGE_OPTION,
)


@command(
    *FEATURE_OPTIONS,
    REGISTRY_OPTION,
    STAGE_OPTION,
    option(
        "--tweedie-power",
        "use the Tweedie loss, with a power between 1 and 2",
        type=float,
    ),
    *PERIOD_OPTIONS,
)
def train(spark: SparkSession, given: Namespace) -> None:
    """Train and register a boosted-tree model with the default hyperparameters."""
    hyperparams = STANDARD_SETTINGS
    if given.tweedie_power is not None:
        hyperparams = replace(
            hyperparams, objective="tweedie", tweedie_power=given.tweedie_power
        )
    df = materialize(
        prepare_model_rows(options.features(spark, given), options.parse_periods(given))
    )
    training.train_model(
        df, ModelRegistry(spark, given.registry), hyperparams, given.stage
    )


@command(
    *FEATURE_OPTIONS,
    REGISTRY_OPTION,
    required("--run", "folder for this run's records"),
    *SEARCH_OPTIONS,
    *PERIOD_OPTIONS,
)
def tune(spark: SparkSession, given: Namespace) -> DataFrame:
    """Tune hyperparameters with cross-validation and register the best model."""
    features_df = options.features(spark, given)
    registry = ModelRegistry(spark, given.registry)
    return training.tune_model(
        features_df,
        registry,
        given.run,
        _build_search_config(given),
        options.parse_periods(given),
    )


@command(
    EXPORTS_OPTION,
    REGISTRY_OPTION,
    required("--run", "folder for both stages' output"),
    *PERIOD_OPTIONS,
    *SEARCH_OPTIONS,
)
def build_and_tune(spark: SparkSession, given: Namespace) -> DataFrame:
    """Build the features, then tune. Rerunning with the same folder skips completed steps."""
    job = training.BuildAndTrain(spark, given.run, options.parse_periods(given))
    return job.run(
        options.exports(spark, given),
        ModelRegistry(spark, given.registry),
        _build_search_config(given),
    )


@command(
    REGISTRY_OPTION,
    option("version", "a version number", type=int),
    option("stage", "a stage name"),
)
def promote(spark: SparkSession, given: Namespace) -> None:
    """Promote a model version to a stage."""
    ModelRegistry(spark, given.registry).promote(given.version, given.stage)


@command(*FEATURE_OPTIONS, *MODEL_OPTIONS, ALPHA_OPTION, *OUTPUT_OPTIONS)
def score(spark: SparkSession, given: Namespace) -> DataFrame | None:
    """Score every feature row and allocate each store's goal among its associates."""
    features_df = options.features(spark, given)
    model = options.model(spark, given)
    mode = options.get_save_mode(given)
    allocated_df = scoring.score_and_allocate(
        features_df, model, given.output, alpha=given.alpha, mode=mode
    )
    return None if given.output else allocated_df


@command(
    *FEATURE_OPTIONS,
    *MODEL_OPTIONS,
    *SELECTION_OPTIONS,
    ALPHA_OPTION,
    option(
        "--all-inputs",
        "show all model inputs, not just the key factors",
        action="store_true",
    ),
    option("--preview-rows", "rows to log", type=int, default=scoring.PREVIEW_ROWS),
    required("--output", "a .csv, .parquet or .pq path, or table:<name>"),
    OVERWRITE,
)
def compare(spark: SparkSession, given: Namespace) -> None:
    """Write a report comparing assigned goals, model-allocated goals and actual sales."""
    scoring.write_comparison_report(
        options.features(spark, given, options.parse_selection(given)),
        options.model(spark, given),
        given.output,
        selection=options.parse_selection(given),
        alpha=given.alpha,
        all_inputs=given.all_inputs,
        preview_rows=given.preview_rows,
        mode=options.get_save_mode(given),
    )


@command(
    *FEATURE_OPTIONS,
    *MODEL_OPTIONS,
    *SELECTION_OPTIONS,
    required("--table", "folder of the predictions table"),
)
def score_new(spark: SparkSession, given: Namespace) -> None:
    """Score the feature rows missing from the predictions table; intended to run nightly."""
    is_unfiltered_table = is_stored_table(given.features) and not given.where
    features = (
        StoredTable(spark, given.features)
        if is_unfiltered_table
        else options.features(spark, given)
    )
    predictions_table = StoredTable(spark, given.table, STORE_DAY_PARTITIONING)
    scoring.score_new_rows(
        features,
        options.model(spark, given),
        predictions_table,
        options.parse_selection(given),
    )


@command(
    *FEATURE_OPTIONS,
    REGISTRY_OPTION,
    option("--model", "stage or version", default=PRODUCTION),
    *PERIOD_OPTIONS,
)
def evaluate(spark: SparkSession, given: Namespace) -> DataFrame:
    """Record a saved model's RMSE, MAE and R squared on the training and holdout periods."""
    df = prepare_model_rows(
        options.features(spark, given), options.parse_periods(given)
    )
    return training.evaluate_model(
        df,
        ModelRegistry(spark, given.registry),
        options.parse_stage_or_version(given.model),
    )


@command(*FEATURE_OPTIONS, *MODEL_OPTIONS, *SELECTION_OPTIONS, *OUTPUT_OPTIONS)
def explain(spark: SparkSession, given: Namespace) -> DataFrame | None:
    """Show feature contributions to a saved model's predictions for the selected associate-days."""
    selection = options.parse_selection(given)
    contributions_df = scoring.explain_rows(
        options.features(spark, given, selection),
        options.model(spark, given),
        selection,
    )
    return options.write_or_show(contributions_df, given)


@command(
    SNAPSHOT_OPTION,
    NEW_MODEL_OPTION,
    TWEEDIE_POWER_OPTION,
    option("--estimate-power", "ignore --power", action="store_true"),
)
def fit_additive(spark: SparkSession, given: Namespace) -> None:
    """Fit and save the additive model of tenure, timing, store and associate effects."""
    power = None if given.estimate_power else given.power
    additive.train_additive_model(_load_additive_rows(spark, given), given.model, power)


@command(SNAPSHOT_OPTION, NEW_MODEL_OPTION, TWEEDIE_POWER_OPTION)
def select_additive(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compare four specifications of the additive model's tenure effect and save the best."""
    return additive.select_additive_model(
        _load_additive_rows(spark, given), given.model, given.power
    )


@command(
    SNAPSHOT_OPTION,
    required("--model", "folder of a saved additive model"),
    required("--histogram", "stored table for the histogram of the residuals"),
    *OUTPUT_OPTIONS,
)
def check_additive(spark: SparkSession, given: Namespace) -> DataFrame | None:
    """List a saved additive model's deviance residuals against their normal quantiles."""
    diagnostics_df = additive.check_additive_model(
        _load_additive_rows(spark, given), given.model, given.histogram
    )
    return options.write_or_show(diagnostics_df, given)


def _load_additive_rows(spark: SparkSession, given: Namespace) -> DataFrame:
    return additive.prepare_additive_rows(read_rows(spark, given.snapshot))


def _build_search_config(given: Namespace) -> training.Search:
    return training.Search(given.trials, seed=given.seed, stage=given.stage)


COMMANDS = (
    train,
    tune,
    build_and_tune,
    promote,
    evaluate,
    explain,
    score,
    compare,
    score_new,
    fit_additive,
    select_additive,
    check_additive,
)
