"""Helpers for capturing the DataFrames a job writes and inspecting their physical plans."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written inside the ``with`` block."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer: DataFrameWriter, df: DataFrame) -> None:
        captured_dfs.append(df)
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capturing_init):
        yield captured_dfs


def get_shuffle_partitionings(*dfs: DataFrame) -> list[str]:
    """Return the plan text of each shuffle Exchange node, including its input columns and partitioning."""
    with redirect_stdout(StringIO()) as explain_output:
        for df in dfs:
            df.explain("formatted")
    return [
        node
        for node in explain_output.getvalue().split("\n\n")
        if ") Exchange\n" in node
    ]
