"""The DuckDB statements that the tests compare the queries with.

A statement may build on others, which it names in a first line such as ``-- uses: a, b``.
"""

from collections.abc import Sequence
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_statement_names(extra_folders: Sequence[Path] = ()) -> set[str]:
    """The names of all statements, including those that are only steps of others."""
    return set(_files(extra_folders))


def build_statement(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """The named statement with all that it uses, as one query over the exports."""
    files = _files(extra_folders)
    steps: dict[str, str] = {}

    def include(step: str) -> None:
        if step in steps:
            return
        text = files[step].read_text(encoding="utf-8")
        if text.startswith(_USES_DIRECTIVE):
            for used in (
                text.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                include(used.strip())
        steps[step] = text

    include(name)
    definitions = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _files(extra_folders: Sequence[Path]) -> dict[str, Path]:
    folders = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
