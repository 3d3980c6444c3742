"""Parquet tables with atomic overwrite, append and merge, and progress tracking for resumable jobs.

Every write goes to a new folder under ``data/`` and is committed by atomically replacing ``table.json``.
That manifest holds the schema, the writing job's progress and the partitions of each write that are
still current. A failed write therefore leaves the table unchanged, and readers get snapshot isolation.

A table supports one writer at a time. Data is never deleted: :meth:`StoredTable.unused_folders` lists
the folders that the table's owner can clean up.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesfloor.session import create_local_df
from salesfloor.sources.filesystem import Location
from salesfloor.workspace import materialize

N_BUCKETS = 1024
STORE_BUCKETS = 8

_PARTITION_COLUMN = "partition_nbr"
_WRITE_ID_COLUMN = "write_id"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. A partition is the smallest unit that can be overwritten.

    Attributes:
        rule: SQL expression for a row's partition ID, a non-null, non-negative integer.
        folder: Name of the subfolder column. Each subfolder holds ``per_folder`` consecutive partitions,
            so small partitions share files and are pruned using Parquet statistics.
        day_column: The date column that the table is partitioned by, if any.
    """

    rule: str
    folder: str
    per_folder: int = 1
    day_column: str | None = None

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition IDs in ``df``. The result is bounded by days times buckets."""
        return {
            partition_id
            for (partition_id,) in df.selectExpr(self.rule).distinct().collect()
        }


def partition_by_day(
    day_column: str = "business_date", store_buckets: int = 1
) -> Partitioning:
    """Partition by day and up to 100 store buckets, in monthly folders. Partition IDs look like 2026013107."""
    if not 1 <= store_buckets <= 100:
        raise ValueError(f"A day has 1 to 100 buckets, not {store_buckets}")
    date_key_expr = f"coalesce(year({day_column}) * 10000L + month({day_column}) * 100 + day({day_column}), 0)"
    bucket_expr = (
        f"pmod(hash(store_number), {store_buckets})" if store_buckets > 1 else "0"
    )
    return Partitioning(
        f"{date_key_expr} * 100 + {bucket_expr}", "month", 10_000, day_column
    )


def partition_by_hash(key: str, n_buckets: int) -> Partitioning:
    """Hash-partition by ``key`` for evenly sized partitions in tables without a date column."""
    return Partitioning(f"pmod(hash({key}), {n_buckets})", "buckets", 256)


STORE_DAY_PARTITIONING = partition_by_day(store_buckets=STORE_BUCKETS)
ASSOCIATE_PARTITIONING = partition_by_hash("sales_associate", N_BUCKETS)


class StoredTable:
    """A Parquet table at ``path``. Keyword arguments to a write are committed with it as progress metadata.

    Writes shuffle rows by partition so that reading a day touches few files. A ``wide`` table skips that
    shuffle and uses stronger compression: each task writes its own rows, one file per folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        wide: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._wide = wide
        self._data = f"{path}/data"
        self._record = Location(spark, f"{path}/table.json")

    def exists(self) -> bool:
        """Return whether a committed table exists at the path."""
        return self._record.exists()

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata of the last committed write."""
        return self._state()["progress"] if self.exists() else {}

    def stored_partitioning(self) -> Partitioning | None:
        """Return the partition spec recorded in the manifest."""
        spec_fields = self._state()["partitioning"]
        return spec_fields and Partitioning(**spec_fields)

    def writes(self) -> dict[str, list[int]]:
        """Return the current partition IDs, keyed by write ID."""
        return {write["id"]: write["current"] for write in self._state()["writes"]}

    def unused_folders(self) -> list[str]:
        """List the folders of failed or fully superseded writes. Any in-progress write is also included."""
        folder_names = Location(self.spark, self._data).child_names()
        return sorted(
            {f"{self._data}/{name}" for name in folder_names}
            - set(map(self._folder, self.writes()))
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current table version, optionally only some partitions. Later writes do not affect the result."""
        manifest = self._state()
        schema = StructType.fromJson(manifest["schema"])
        spec = manifest["partitioning"]
        folders, conditions, subfolders = [], [], set()
        for write in manifest["writes"]:
            stored_ids = {*write["current"], *write["superseded"]}
            selected_ids = set(write["current"]).intersection(
                stored_ids if partitions is None else partitions
            )
            if selected_ids:
                folders.append(self._folder(write["id"]))
                subfolders |= {
                    partition_id // spec["per_folder"]
                    for partition_id in selected_ids
                    if spec
                }
            if selected_ids and selected_ids != stored_ids:
                conditions.append(
                    f"({_WRITE_ID_COLUMN} != '{write['id']}' OR {_partition_filter_expr(selected_ids, stored_ids)})"
                )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        if spec and partitions is not None:
            conditions.append(
                f"{spec['folder']} IN ({_format_long_literals(subfolders)})"
            )
            conditions.append(
                f"{_PARTITION_COLUMN} IN ({_format_long_literals(partitions)})"
            )
        df = self._scan(folders, schema, spec and spec["folder"])
        return df.filter(" AND ".join(conditions) or "true").select(schema.names)

    def read_where(self, *conditions: str) -> DataFrame:
        """Read the rows matching all SQL conditions. Conditions on the date column alone also prune partitions."""
        spec = self.stored_partitioning()
        partitions = None
        if conditions and spec and spec.day_column:
            id_rows = [
                [partition_id]
                for current_ids in self.writes().values()
                for partition_id in current_ids
            ]
            day_expr = f"try_to_date(lpad({_PARTITION_COLUMN} DIV 100, 8, '0'), 'yyyyMMdd') AS {spec.day_column}"
            calendar_df = create_local_df(
                self.spark, id_rows, f"{_PARTITION_COLUMN} bigint"
            ).selectExpr("*", day_expr)
            for condition in conditions:
                calendar_df = _prune_calendar(calendar_df, condition, spec.day_column)
            partitions = {row[_PARTITION_COLUMN] for row in calendar_df.collect()}
        return reduce(DataFrame.where, conditions, self.read(partitions))

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the entire table."""
        self._commit(df.schema, [self._write(df)], progress)

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append rows, creating the table if it does not exist. New columns are null in existing rows."""
        schema, writes = self._so_far(df)
        self._commit(schema, [*writes, self._write(df)], progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], **progress: Any
    ) -> None:
        """Overwrite the given partitions with ``df``. Every row must belong to one of them."""
        schema, writes = self._so_far(df)
        for write in writes:
            write["superseded"] += sorted(
                set(write["current"]).intersection(partitions)
            )
            write["current"] = sorted(set(write["current"]).difference(partitions))
        self._commit(
            schema,
            [*writes, self._write(df, partitions)] if partitions else writes,
            progress,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Upsert rows, reading and rewriting only the affected partitions, once each.

        ``merge_fn`` receives the union of those partitions' rows and the updates, and returns their new contents.
        """
        if self.partitioning is None:
            raise ValueError(f"Merging into {self.path} needs a partitioning")
        if not self.exists():
            self.replace(merge_fn(updates_df), **progress)
            return
        updates_df = materialize(updates_df)
        affected_partitions = self.partitioning.partitions_of(updates_df)
        combined_df = self.read(affected_partitions).unionByName(
            updates_df, allowMissingColumns=True
        )
        self.replace_partitions(merge_fn(combined_df), affected_partitions, **progress)

    def _state(self) -> dict[str, Any]:
        manifest = self._record.read_json()
        if manifest is None:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return manifest

    def _so_far(self, df: DataFrame) -> tuple[StructType, list[dict[str, Any]]]:
        """Return the table schema extended with any new columns in ``df``, and the committed writes."""
        if not self.exists():
            return df.schema, []
        if (stored_spec := self.stored_partitioning()) != self.partitioning:
            raise ValueError(
                f"{self.path} is partitioned by {stored_spec}, not by {self.partitioning}"
            )
        manifest = self._state()
        schema = StructType.fromJson(manifest["schema"])
        return (
            StructType(
                [*schema, *(f for f in df.schema if f.name not in schema.names)]
            ),
            manifest["writes"],
        )

    def _write(
        self, df: DataFrame, partitions: Collection[int] | None = None
    ) -> dict[str, Any]:
        write_id = uuid.uuid4().hex
        spec = self.partitioning
        folder = self._folder(write_id)
        if spec is None:
            df.write.parquet(folder)
            return {"id": write_id, "current": [0], "superseded": []}
        keyed_df = df.selectExpr("*", f"bigint({spec.rule}) AS {_PARTITION_COLUMN}")
        # Rebalancing coalesces small partitions and splits skewed ones across tasks.
        sorted_df = (
            (keyed_df if self._wide else keyed_df.hint("rebalance", _PARTITION_COLUMN))
            .selectExpr(
                "*", f"{_PARTITION_COLUMN} DIV {spec.per_folder} AS {spec.folder}"
            )
            .sortWithinPartitions(spec.folder, _PARTITION_COLUMN)
        )
        sorted_df.write.partitionBy(spec.folder).parquet(
            folder, compression="zstd" if self._wide else None
        )
        if partitions is None:
            written_ids_df = (
                self._scan([folder], StructType(), spec.folder)
                .select(_PARTITION_COLUMN)
                .distinct()
            )
            partitions = [partition_id for (partition_id,) in written_ids_df.collect()]
        return {"id": write_id, "current": sorted(partitions), "superseded": []}

    def _commit(
        self, schema: StructType, writes: list[dict[str, Any]], progress: dict[str, Any]
    ) -> None:
        self._record.write_json(
            {
                "progress": progress,
                "partitioning": self.partitioning and asdict(self.partitioning),
                "schema": schema.jsonValue(),
                "writes": [write for write in writes if write["current"]],
            }
        )

    def _folder(self, write_id: str) -> str:
        return f"{self._data}/{_WRITE_ID_COLUMN}={write_id}"

    def _scan(
        self, folders: list[str], schema: StructType, folder_column: str | None
    ) -> DataFrame:
        read_schema = (
            StructType([*schema])
            .add(_PARTITION_COLUMN, "long")
            .add(_WRITE_ID_COLUMN, "string")
        )
        reader = self.spark.read.schema(
            read_schema.add(folder_column, "long") if folder_column else read_schema
        )
        return reader.option("basePath", self._data).parquet(*folders)


def _partition_filter_expr(selected_ids: set[int], stored_ids: set[int]) -> str:
    if 2 * len(selected_ids) <= len(stored_ids):
        return f"{_PARTITION_COLUMN} IN ({_format_long_literals(selected_ids)})"
    return f"{_PARTITION_COLUMN} NOT IN ({_format_long_literals(stored_ids - selected_ids)})"


def _format_long_literals(values: Collection[int]) -> str:
    return ", ".join(f"{value}L" for value in sorted(values))


def _prune_calendar(
    calendar_df: DataFrame, condition: str, day_column: str
) -> DataFrame:
    """Filter the partition dates by ``condition``, or keep them all if it references other columns."""
    try:
        return (
            calendar_df.filter(condition)
            if day_column in condition.lower()
            else calendar_df
        )
    except AnalysisException:
        return calendar_df
