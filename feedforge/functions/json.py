"""JSON column functions for client C transaction documents.

Documents are parsed once into a ``VARIANT``; fields are then read by path.
``try_parse_json`` rejects text that is not exactly one JSON value and objects
that repeat a key, which is the validity rule the feeds use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions import cleaning as C

# A string literal (to the closing quote or the end of the line) or a // comment.
# Replacing matches with group 1 keeps strings and drops comments, so URLs survive.
LINE_COMMENT_PATTERN = r'(?s)("(?:[^"\\]++|\\.?)*+(?:"|\z))|//.*'


def strip_line_comment(line: Column) -> Column:
    """Remove a // comment that lies outside string literals, up to the end of the line."""
    return F.regexp_replace(line, LINE_COMMENT_PATTERN, "$1")


# The parser stops after the first complete value and ignores what follows, so the
# text is parsed inside an array that ends with a sentinel string: anything after the
# first value either breaks the array or displaces the sentinel.
_END_MARK = "\u0001end"
_END_MARK_JSON = '"\\u0001end"'  # the same string, written as a JSON literal


def parse(text: Column) -> Column:
    """VARIANT of the text when it is exactly one JSON value with no repeated object key, else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n," + _END_MARK_JSON + "]")))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    ok = (F.array_size(elements) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_valid(text: Column) -> Column:
    return parse(text).isNotNull()


def element_type(v: Column, path: str) -> Column:
    """Upper-case type name of the value at path ('STRING', 'OBJECT', ...), NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def string_at(v: Column, path: str) -> Column:
    """The value at path when it is a JSON string; NULL for absent, null and other types."""
    return F.when(element_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def present_text(v: Column, path: str) -> Column:
    """String value at path; NULL when missing, JSON null, non-string or ''."""
    s = string_at(v, path)
    return F.when(s != "", s)


def is_present(v: Column, path: str) -> Column:
    """True for any value at path except JSON null and ''."""
    return F.coalesce(element_type(v, path) != "VOID", F.lit(False)) & ~string_at(v, path).eqNullSafe("")


def scalar_text(v: Column, path: str) -> Column:
    """Text of a JSON number or string at path (for numeric conversion); NULL otherwise."""
    kind = element_type(v, path)
    return F.when(
        (kind == "STRING") | kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
        F.try_variant_get(v, path, "string"),
    )


def money_at(v: Column, path: str) -> Column:
    """decimal(10,2) half-up of a number or numeric string at path, else NULL."""
    return C.to_money(scalar_text(v, path))


def whole_number_at(v: Column, path: str) -> Column:
    return C.to_whole_number(scalar_text(v, path))


def array_at(v: Column, path: str) -> Column:
    """array<variant> at path, NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
