"""Access to small metadata files on any file system that Spark is configured for."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(self.path)
        self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def read_json(self) -> Any:
        """Read a JSON file, or return ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write JSON to a temporary file and rename it, so that readers never see a partial write."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(temp_path, self._path, rename_options)

    def rename(self, new_name: str) -> None:
        """Rename the file within its folder. The target must not already exist."""
        target_path = self._hadoop("Path")(self._path.getParent(), new_name)
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise OSError(f"Cannot rename {self.path} to {new_name}")

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create a folder that is deleted when the application exits. It must not already exist.

        Returns a cleanup function that deletes the folder early.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return lambda: self._files.delete(self._path, True)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")
