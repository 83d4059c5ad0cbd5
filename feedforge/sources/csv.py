"""Comma-separated feeds read from text lines.

A record is one line: comma-separated fields, optionally double-quoted, with
``""`` as an escaped quote inside quotes. Tokenizing is a regular expression
over the line (possessive, so it never backtracks), which keeps the whole load
in JVM expressions and splittable by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge import schemas as S

# A field after a leading comma: a closed quoted part (commas allowed inside) with any text
# up to the next comma after it, or anything up to the next comma.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# A field that opens with a closed quoted part; group 1 is inside the quotes, group 2 after them.
_QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quotes included), in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), F.lit(1))


def has_unclosed_quote(fields: Column) -> Column:
    """True when some field opens a quote that the line never closes."""
    return F.exists(fields, lambda f: f.startswith('"') & ~f.rlike(_QUOTED_PATTERN))


def unquote(field: Column) -> Column:
    """Quoted fields lose their quotes ("" becomes "); text after the closing quote is kept."""
    inner = F.replace(F.regexp_extract(field, _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    after = F.regexp_extract(field, _QUOTED_PATTERN, 2)
    return F.when(field.rlike(_QUOTED_PATTERN), F.concat(inner, after)).otherwise(field)


def _values(raw: Column, null_tokens=S.CSV_NULL_TOKENS) -> Column:
    tokens = F.array(*[F.lit(t) for t in null_tokens])
    return F.transform(raw, lambda f: F.when(~F.array_contains(tokens, unquote(f)), unquote(f)))


def parse_fields(line: Column, null_tokens=S.CSV_NULL_TOKENS) -> Column:
    """Field values, unquoted, with the exact null tokens turned into NULL."""
    return _values(raw_fields(line), null_tokens)


def _reason(raw: Column, valid_utf8: Column) -> Column:
    return F.when(~valid_utf8, F.lit("invalid_utf8")).when(has_unclosed_quote(raw), F.lit("unclosed_quote"))


def reject_reason(line: Column, valid_utf8: Column) -> Column:
    """'invalid_utf8', 'unclosed_quote' or NULL for a loadable line."""
    return _reason(raw_fields(line), valid_utf8)


def classify(data_lines: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when loadable), ``fields`` and ``field_count`` to data lines; each line is split once."""
    cols = list(data_lines.columns)
    split = data_lines.select(*cols, raw_fields(F.col("line")).alias("_raw"))
    reason = _reason(F.col("_raw"), F.col("valid_utf8"))
    values = F.when(reason.isNull(), _values(F.col("_raw")))
    return split.select(*cols, reason.alias("reason"), values.alias("fields"), F.when(reason.isNull(), F.size("_raw")).alias("field_count"))


def feed_of(file_name: Column) -> Column:
    """Feed key such as 'client_a/csv/orders' from a file's folder, NULL outside the known feeds."""
    folder = F.regexp_extract(file_name, r"(?:^|/)(client_[a-z]+/csv/[a-z]+)/", 1)
    return F.when(folder.isin(*S.CSV_FEEDS), folder)


def width_of(feed: Column) -> Column:
    """How many fields a line of the feed has, NULL for unknown feeds."""
    widths = [part for folder, (_, columns) in S.CSV_FEEDS.items() for part in (F.lit(folder), F.lit(len(columns)))]
    return F.try_element_at(F.create_map(*widths), feed)


def to_width(fields: Column, width: Column) -> Column:
    """The first ``width`` fields; missing ones are NULL, surplus ones dropped."""
    return F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(fields, i))


def positional(fields: Column, columns) -> list[Column]:
    """The first len(columns) fields by position; missing ones are NULL, surplus dropped."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(columns)]
