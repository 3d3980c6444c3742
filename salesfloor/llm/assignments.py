"""Lex assignments in source code and configuration files into names and literals.

A single grammar covers the syntax these languages share: ``name = value`` and its variants (``:``, ``:=``,
``=>``, ``+=``, type annotations, XML elements, adjacent ``name`` and ``value`` entries), quoted and unquoted
values, concatenation and interpolation. The lexer resynchronizes at every name, so it tolerates prose
around the code, and it runs in linear time.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from salesfloor.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TARGET_PATTERN = re.compile(
    r"""
    (?<![\w.-]) -{0,2} (?P<name> [A-Za-z_][\w.-]*+ )
    (?: (?: \\?["'] )? \]? (?: [ \t]*+ : [ \t]*+ &?[A-Za-z][\w\[\]]*+ (?=[ \t]++=[ \t]) )?
        [ \t]*+ (?P<operator> := | => | \+= | =(?!=) | :(?![:/]) ) [ \t]*+
      | > (?= (?P<element> [^<>\n]++ ) </(?P=name)> ) )
    """,
    re.VERBOSE | re.ASCII,
)
_TERM_PATTERN = r"""
    (?: \( \s*+ )? [rbfuRBFU@]{0,2} (?<!\\)
    (?: "{3} (?P<long_double> (?s:.*?) ) "{3} | '{3} (?P<long_single> (?s:.*?) ) '{3}
      | " (?P<double> (?: [^"\\\n] | \\. )*+ ) " | ' (?P<single> (?: [^'\\\n] | \\. )*+ ) '
      | ` (?P<template> [^`]*+ ) ` | \\" (?P<escaped> (?: [^"\\\n] | \\[^"\n] )*+ ) \\" )
  | (?P<bare> (?: \$\{\w+\} | [^\s"'`,;()\[\]{}<>%s] )++ )
"""
# Inside another value, such as a URL, an ampersand also terminates an unquoted value.
_OUTER_TERM, _INNER_TERM = (
    re.compile(_TERM_PATTERN % extra_delimiters, re.VERBOSE)
    for extra_delimiters in ("", "&")
)
_CONCAT_PATTERN = re.compile(
    r"""\s*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|[ \t]*+(?:\\\n[ \t]*+)?(?=["'])"""
)
_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")
# For settings written as ``name: X, value: Y``: the accepted name labels and the separator between the entries.
_NAME_LABELS = ("name", "key")
_ENTRY_SEPARATOR_PATTERN = re.compile(r"""(?:</\w++>)?[\s,"'\\<]*+""")


@dataclass(frozen=True)
class Literal:
    """The span of a literal in the text, excluding its quotes."""

    start: int
    end: int
    quoted: bool


@dataclass(eq=False)
class Assignment:
    """A name and the ``parts`` of its value: literals and references to earlier assignments."""

    name: str
    parts: list["Literal | Assignment"] = field(default_factory=list)


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in order, including those nested in a literal such as a connection string.

    A name used in a value resolves to its latest assignment, so constants propagate transitively.
    """
    if not any(marker in text for marker in ("=", ":", "</")):
        return
    symbol_table: dict[str, Assignment] = {}
    for assignment in _lex_range(text, 0, len(text), _OUTER_TERM, symbol_table):
        yield assignment
        symbol_table[assignment.name] = assignment
        for part in assignment.parts:
            if isinstance(part, Literal):
                yield from _lex_range(
                    text, part.start, part.end, _INNER_TERM, symbol_table
                )


def _lex_range(
    text: str,
    pos: int,
    end: int,
    term_pattern: re.Pattern,
    symbol_table: dict[str, Assignment],
) -> Iterator[Assignment]:
    # An unquoted token that is called or indexed is not a value, nor is any suffix of it, so scan it only once.
    call_end, previous = pos, None
    while target := _TARGET_PATTERN.search(text, pos, end):
        assignment = Assignment(_resolve_target_name(text, target, previous))
        pos = target.end()
        if target["element"]:
            assignment.parts.append(Literal(*target.span("element"), quoted=True))
            pos = target.end("element")
        elif target["operator"] == "+=" and assignment.name in symbol_table:
            assignment.parts.append(symbol_table[assignment.name])
        term = term_pattern.match(text, pos, end) if pos >= call_end else None
        while term and not _starts_assignment(text, term, end):
            if term.lastgroup == "bare" and text.startswith(
                ("(", "["), term.end(), end
            ):
                call_end = term.end()
                break
            assignment.parts.extend(_parse_term_parts(text, term, symbol_table))
            pos = term.end()
            concat_match = _CONCAT_PATTERN.match(text, pos, end)
            term = concat_match and term_pattern.match(text, concat_match.end(), end)
        yield assignment
        previous = assignment


def _resolve_target_name(
    text: str, target: re.Match, previous: Assignment | None
) -> str:
    """Return the target's name, resolving ``value`` from an immediately preceding ``name`` or ``key`` entry."""
    if target["name"].lower() == "value":
        match previous:
            case Assignment(label, [Literal(start, end)]) if (
                label.lower() in _NAME_LABELS
            ):
                if _ENTRY_SEPARATOR_PATTERN.fullmatch(text, end, target.start()):
                    return text[start:end]
    return target["name"]


def _starts_assignment(text: str, term: re.Match, end: int) -> bool:
    """Return whether the term is the next assignment's name rather than a value, as in ``Example: token = ...``."""
    if term.lastgroup != "bare":
        return False
    target = _TARGET_PATTERN.match(text, term.start(), end)
    return bool(target) and (
        target.end() > term.end() or text.startswith(("'", '"'), target.end(), end)
    )


def _parse_term_parts(
    text: str, term: re.Match, symbol_table: dict[str, Assignment]
) -> Iterator[Literal | Assignment]:
    (start, end), quoted = term.span(term.lastgroup), term.lastgroup != "bare"
    if not quoted and all(name in symbol_table for name in term["bare"].split("+")):
        yield from (symbol_table[name] for name in term["bare"].split("+"))
        return
    for reference in _INTERPOLATION_PATTERN.finditer(text, start, end):
        name = reference[1] or reference[2]
        # An unresolved name is a runtime placeholder if it is in braces or is the whole term, else literal text.
        if (
            name in symbol_table
            or reference[1]
            or reference.span() == term.span(term.lastgroup)
        ):
            if start < reference.start():
                yield Literal(start, reference.start(), quoted)
            if name in symbol_table:
                yield symbol_table[name]
            start = reference.end()
    if start < end:
        yield Literal(start, end, quoted)
