"""Uniform access to the retail source tables, whether stored as Parquet files or in a catalog."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesfloor.sources import schemas
from salesfloor.sources.schemas import SourceTable


class RetailTables:
    """The source tables as lazy DataFrames with standardized key column names."""

    def __init__(self, read_table: Callable[[SourceTable], DataFrame]):
        self._read = read_table

    @property
    def pos_lines(self) -> DataFrame:
        """Point-of-sale receipt line items."""
        return self.table(schemas.POS_LINES)

    @property
    def associate_goals(self) -> DataFrame:
        """Goals and hours by associate, store and day."""
        return self.table(schemas.ASSOCIATE_GOALS)

    @property
    def reported_sales(self) -> DataFrame:
        """Daily net sales per associate, as reported by a second source system."""
        return self.table(schemas.REPORTED_SALES)

    @property
    def shift_schedule(self) -> DataFrame:
        """The full version history of every shift."""
        return self.table(schemas.SHIFT_SCHEDULE)

    @property
    def store_hours(self) -> DataFrame:
        """Opening hours by store and day."""
        return self.table(schemas.STORE_HOURS)

    @property
    def store_goals(self) -> DataFrame:
        """Store-level goals by day."""
        return self.table(schemas.STORE_GOALS)

    @property
    def staff_roster(self) -> DataFrame:
        """Employees and their home stores; the only source of store attributes."""
        return self.table(schemas.STAFF_ROSTER)

    @property
    def drop_files(self) -> DataFrame:
        """Files delivered by stores, one row per file with its full text."""
        return self.table(schemas.DROP_FILES)

    def table(self, source: SourceTable) -> DataFrame:
        """Read the given source table."""
        return self._read(source)


def open_folder(spark: SparkSession, folder: str) -> RetailTables:
    """Open the source tables stored as ``<folder>/<name>.parquet``."""

    def read_table(source: SourceTable) -> DataFrame:
        return source.standardise(
            spark.read.schema(source.schema).parquet(f"{folder}/{source.name}.parquet")
        )

    return RetailTables(read_table)


def open_catalog(spark: SparkSession, database: str) -> RetailTables:
    """Open the source tables in a catalog database."""
    return RetailTables(
        lambda source: source.standardise(spark.table(f"{database}.{source.name}"))
    )
