"""Helpers for declaring subcommands, and the options they share."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from salesfloor.models.productivity import ProductivityModel
from salesfloor.models.registry import PRODUCTION, ModelRegistry
from salesfloor.operators import allocation
from salesfloor.operators.gates import ALL_ROWS, Selection, id_list
from salesfloor.settings import Periods
from salesfloor.sources.snapshots import read_rows, write_rows
from salesfloor.sources.tables import RetailTables, open_catalog, open_folder

Option = tuple[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], DataFrame | None]

DATABASE_PREFIX = "database:"


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler function."""

    run: Runner
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand's name on the command line."""
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers: Any) -> None:
        """Register the subcommand and its options with ``subparsers``."""
        parser = subparsers.add_parser(
            self.name,
            help=self.run.__doc__,
            description=self.run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(command=self)


def command(*options: Option) -> Callable[[Runner], Command]:
    """Return a decorator that turns a function into a subcommand with the given options."""
    return lambda handler: Command(handler, options)


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define an option. Extra keyword arguments are passed to ``add_argument``."""
    return flag, {"help": description, **kwargs}


def required(flag: str, description: str) -> Option:
    """Define a required option."""
    return option(flag, description, required=True)


EXPORTS_OPTION = required(
    "--exports", f"folder of <export>.parquet, or {DATABASE_PREFIX}<name>"
)
REGISTRY_OPTION = required("--registry", "folder of model versions")
ALPHA_OPTION = option(
    "--alpha",
    "weight of the forecast against hours",
    type=float,
    default=allocation.DEFAULT_ALPHA,
)
OVERWRITE = option("--overwrite", "replace an existing output", action="store_true")
OUTPUT_OPTIONS = (
    option("--output", "a .csv, .parquet or .pq path, or table:<name>"),
    OVERWRITE,
)
PERIOD_OPTIONS = tuple(
    option(
        f"--{field.name.replace('_', '-')}",
        "a date",
        type=date.fromisoformat,
        default=field.default,
    )
    for field in fields(Periods)
)
FEATURE_OPTIONS = (
    required(
        "--features", "stored table, snapshot or table:<name> with the feature rows"
    ),
    option(
        "--where",
        "SQL condition; one on the date alone prunes partitions",
        action="append",
        default=[],
    ),
)
MODEL_OPTIONS = (
    option("--registry", "folder of model versions"),
    option(
        "--model",
        "stage or version; without a registry, a model's folder",
        default=PRODUCTION,
    ),
)
SELECTION_OPTIONS = (
    option("--start", "first business date", type=date.fromisoformat),
    option("--through", "last business date", type=date.fromisoformat),
    option("--stores", "comma-separated store numbers", type=id_list, default=()),
    option("--associates", "comma-separated associate ids", type=id_list, default=()),
)


def exports(spark: SparkSession, arguments: Namespace) -> RetailTables:
    """Open the source tables specified by ``--exports``."""
    if arguments.exports.startswith(DATABASE_PREFIX):
        return open_catalog(spark, arguments.exports.removeprefix(DATABASE_PREFIX))
    return open_folder(spark, arguments.exports)


def parse_periods(arguments: Namespace) -> Periods:
    """Build ``Periods`` from the business date options."""
    return Periods(
        **{field.name: getattr(arguments, field.name) for field in fields(Periods)}
    )


def features(
    spark: SparkSession, arguments: Namespace, row_filter: Selection = ALL_ROWS
) -> DataFrame:
    """Read the rows from ``--features``, filtered by ``--where`` and ``row_filter``."""
    return read_rows(
        spark, arguments.features, *arguments.where, *row_filter.conditions()
    )


def model(spark: SparkSession, arguments: Namespace) -> ProductivityModel:
    """Load the model specified by ``--registry`` and ``--model``."""
    if arguments.registry is None:
        return ProductivityModel.load(spark, arguments.model)
    return ModelRegistry(spark, arguments.registry).load(
        parse_stage_or_version(arguments.model)
    )


def parse_stage_or_version(name: str) -> str | int:
    """Parse an all-digit string as a version number and anything else as a stage name."""
    return int(name) if name.isdigit() else name


def parse_selection(arguments: Namespace) -> Selection:
    """Build a ``Selection`` from the optional date, store and associate filters."""
    return Selection(
        arguments.start, arguments.through, arguments.stores, arguments.associates
    )


def get_save_mode(arguments: Namespace) -> str:
    """Return the Spark save mode: an existing output is an error unless ``--overwrite`` is set."""
    return "overwrite" if arguments.overwrite else "errorifexists"


def write_or_show(df: DataFrame, arguments: Namespace) -> DataFrame | None:
    """Write ``df`` to ``--output``, or return it for display if no output is set."""
    if arguments.output is None:
        return df
    write_rows(df, arguments.output, get_save_mode(arguments))
    return None
