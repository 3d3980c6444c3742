"""Format Python values and names as Spark SQL literals and identifiers."""

from collections.abc import Iterable
from datetime import date


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(value: date) -> str:
    """Return a date literal."""
    return f"DATE '{value.isoformat()}'"


def double_literal(value: float | None) -> str:
    """Return a full-precision double literal, or a typed null for ``None``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_of(items: Iterable[object]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(map(str, items))})"
