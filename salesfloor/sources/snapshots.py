"""Read and write full datasets as CSV or Parquet snapshots, or as catalog tables."""

import posixpath
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesfloor.sources.filesystem import Location
from salesfloor.sources.stored import StoredTable

FORMAT_BY_SUFFIX = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}
CATALOG_PREFIX = "table:"

# Spark's defaults trim whitespace and escape with backslashes, which would alter IDs and notes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 500_000
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_SCHEMA_FILE = "_schema.json"


def infer_snapshot_format(path: str) -> str:
    """Infer the file format from the path suffix."""
    if _get_suffix(path) not in FORMAT_BY_SUFFIX:
        raise ValueError(
            f"A snapshot must end in one of {', '.join(FORMAT_BY_SUFFIX)}: {path}"
        )
    return FORMAT_BY_SUFFIX[_get_suffix(path)]


def write_snapshot(
    df: DataFrame, path: str, mode: str = "errorifexists", compact: bool = False
) -> None:
    """Write a snapshot folder in the format given by the path suffix, creating missing parent folders.

    A CSV snapshot has a header in every file and stores its schema in a sidecar file. With ``compact``,
    CSV is compressed with gzip and Parquet with Zstandard; neither needs extra options to read.
    """
    if infer_snapshot_format(path) == "parquet":
        df.write.parquet(path, mode, compression="zstd" if compact else None)
        return
    compression_options = _FAST_GZIP_OPTIONS if compact else {}
    df.write.options(
        **_CSV_OPTIONS, **compression_options, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path, mode)
    Location(df.sparkSession, f"{path}/{_SCHEMA_FILE}").write_json(
        df.schema.jsonValue()
    )


def read_snapshot(
    spark: SparkSession,
    path: str,
    condition: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a snapshot, optionally filtered by a SQL condition.

    Schema inference is never used because it drops leading zeros from IDs. A CSV file that was not
    written by :func:`write_snapshot` requires an explicit ``schema``.
    """
    if infer_snapshot_format(path) == "parquet":
        df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    else:
        # Use a null marker that cannot occur, so an empty field reads as null and "" stays an empty string.
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        df = reader.csv(
            path, schema or _read_saved_schema(spark, path), enforceSchema=False
        )
    return df.filter(condition) if condition else df


def is_stored_table(name: str) -> bool:
    """Return whether ``name`` refers to a stored table: neither ``table:<name>`` nor a path with a suffix."""
    return not name.startswith(CATALOG_PREFIX) and not _get_suffix(name)


def read_rows(spark: SparkSession, source: str, *conditions: str) -> DataFrame:
    """Read a catalog table (``table:<name>``), a snapshot (a path with a suffix) or a stored table.

    Rows must match all SQL ``conditions``. For a stored table, date-only conditions also prune partitions.
    """
    if is_stored_table(source):
        return StoredTable(spark, source).read_where(*conditions)
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    else:
        df = read_snapshot(spark, source)
    return reduce(DataFrame.where, conditions, df)


def write_rows(df: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write to a catalog table (``table:<name>``) or a snapshot using the given Spark save mode."""
    if target.startswith(CATALOG_PREFIX):
        df.write.saveAsTable(target.removeprefix(CATALOG_PREFIX), mode=mode)
    else:
        write_snapshot(df, target, mode)


def _get_suffix(path: str) -> str:
    return posixpath.splitext(path.rstrip("/"))[1].lower()


def _read_saved_schema(spark: SparkSession, path: str) -> StructType:
    schema_json = Location(spark, f"{path}/{_SCHEMA_FILE}").read_json()
    if schema_json is None:
        raise ValueError(f"{path} has no saved schema; pass one")
    return StructType.fromJson(schema_json)
