"""Strict parsing of raw feed text: CSV fields, identifiers, dates and numbers."""

from string import ascii_lowercase, ascii_uppercase

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted format for each type; a plain cast would also accept whitespace, signs and exponents.
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-2][0-9]:[0-5][0-9]:[0-5][0-9]",
    "decimal": r"-?[0-9]+(\.[0-9]{1,2})?",
}

# Matches a comma and the following field. Possessive quantifiers keep matching linear on very long notes.
_CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def parse_strictly(text: str, sql_type: str) -> str:
    """Cast text to ``sql_type``, returning null unless it matches the exact format and is a valid value."""
    if sql_type == "string":
        return text
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    return rf"if({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {sql_type}), NULL)"


def split_lines(text: str) -> str:
    """Split file contents into lines on LF or CRLF, stripping any leading byte-order mark."""
    return rf"split(if(startswith({text}, '{_BYTE_ORDER_MARK}'), substr({text}, 2), {text}), r'\r?\n')"


def split_csv_fields(line: str) -> str:
    """Split a CSV line into a variable-length array of unquoted fields."""
    raw_fields = f"regexp_extract_all(concat(',', {line}), r'{_CSV_FIELD_PATTERN}', 1)"
    unescaped_field = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = f"""transform({raw_fields}, field -> if(field LIKE '"%"', {unescaped_field}, field))"""
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""


def split_csv_fields_no_pushdown(line: str) -> str:
    """Wrap :func:`split_csv_fields` in a select expression that blocks predicate pushdown.

    A pushed-down filter would split the line again for every field it references.
    """
    return f"explode(array({split_csv_fields(line)}))"


def ascii_upper(text: str) -> str:
    """Uppercase only a to z, so that non-ASCII letters never map to ASCII ones."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def normalize_identifier(name: str) -> str:
    """Normalize a name to an uppercase identifier: ``Goal & Hours`` becomes ``GOAL_HOURS``."""
    return f"trim(BOTH '_' FROM regexp_replace({ascii_upper(name)}, '[^A-Z0-9]+', '_'))"
