"""Materialize intermediate results in shared storage so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from salesfloor.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's own folder under ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster must name one,
    because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="salesfloor-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder in shared storage that is deleted when the application exits."""
    folder = _unique_folder_location(spark, prefix)
    folder.make_temporary_folder()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for results that several steps reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(
    df: DataFrame, partition_column: str | None = None, gather: bool = True
) -> DataFrame:
    """Materialize ``df`` as Parquet, which costs more than :func:`materialize` but gives accurate size statistics.

    Iterative joins need this. A checkpoint inherits its plan's size estimate and each join multiplies
    the estimates, so they grow without bound and the optimizer never treats an input as small.
    Filters on ``partition_column`` prune partitions. Rows are first rebalanced by that column to produce
    fewer files; with ``gather=False`` each task sorts and writes its own rows without a shuffle.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    if partition_column:
        output_df = df.hint("rebalance", partition_column) if gather else df
        output_df.write.partitionBy(partition_column).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class LoopState:
    """The materialized state of an iterative computation. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._release: Callable[[], object] = lambda: None

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may depend on the previous state, then delete the previous state."""
        spark = df.sparkSession
        folder = _unique_folder_location(spark, "state")
        cleanup = folder.make_temporary_folder()
        path = f"{folder.path}/data"
        df.write.parquet(path)
        self.release()
        self._release = cleanup
        return spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the stored state. Call this only once it is no longer being read."""
        self._release()


def _unique_folder_location(spark: SparkSession, prefix: str) -> Location:
    return Location(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")
