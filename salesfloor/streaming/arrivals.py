"""A Parquet file stream source with rate limit and trigger settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from salesfloor.sources.schemas import SourceTable


@dataclass(frozen=True)
class FileStreamSource:
    """A folder that is monitored for new Parquet files.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        interval: Trigger interval, such as '5 minutes'. If unset, the query processes all
            available files and stops, to be restarted by a scheduler.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def read_export(self, spark: SparkSession, source_table: SourceTable) -> DataFrame:
        """Read a source table as a stream with standardized key column names."""
        return source_table.standardise(self.read(spark, source_table.schema))

    def start(self, writer: DataStreamWriter, output_folder: str) -> StreamingQuery:
        """Start the query. The checkpoint is stored with the output so the two cannot be mismatched."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{output_folder}/checkpoint")
        return writer.trigger(**trigger).start()
