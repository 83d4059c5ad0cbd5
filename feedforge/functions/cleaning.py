"""Column cleaning rules shared by the bronze-to-silver jobs.

Each function takes and returns a ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge import schemas as S

# Decimal text: optional sign, digits with an optional point, optional exponent.
NUMERIC_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ANNOTATION_PATTERN = r"(?s)\s*<--.*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs, newlines and NBSP stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or all-space text; the text otherwise."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def has_key(c: Column | str) -> Column:
    """True when the value is non-NULL and not empty after trimming spaces."""
    return F.coalesce(F.trim(_col(c)) != "", F.lit(False))


def csv_null(c: Column | str, tokens=S.CSV_NULL_TOKENS) -> Column:
    """NULL when the field is exactly one of the null tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_annotation(c: Column | str) -> Column:
    """Drop a trailing '<-- note' and the white space before it."""
    return F.regexp_replace(_col(c), ANNOTATION_PATTERN, "")


def has_annotation(c: Column | str) -> Column:
    return F.coalesce(F.instr(_col(c), "<--") > 0, F.lit(False))


def first_token(c: Column | str) -> Column:
    """First space-separated token of the trimmed value (drops '<-- note' tails)."""
    return F.split_part(F.trim(_col(c)), F.lit(" "), F.lit(1))


def to_boolean(c: Column | str) -> Column:
    """Text flag to boolean from its first token; unknown words give NULL."""
    token = F.lower(first_token(c))
    return (
        F.when(token.isin(*S.TRUE_WORDS), F.lit(True))
        .when(token.isin(*S.FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def validate_email(c: Column | str) -> Column:
    """The trimmed address when it matches the accepted shape, else NULL."""
    t = F.trim(_col(c))
    # \A ... \z instead of ^ ... $: Java's $ would accept a trailing newline.
    pattern = r"\A" + S.EMAIL_PATTERN[1:-1] + r"\z"
    return F.when(t.rlike(pattern), t)


def upper_label(c: Column | str, default: str | None = None) -> Column:
    """Upper-case the trimmed label; optionally default NULL or blank to a constant."""
    t = F.trim(_col(c))
    if default is not None:
        t = F.coalesce(F.nullif(t, F.lit("")), F.lit(default))
    return F.upper(t)


def name_part(c: Column | str, n: int) -> Column:
    """n-th single-space-separated part of the trimmed name; '' when absent."""
    return F.split_part(F.trim(_col(c)), F.lit(" "), F.lit(n))


def fill_missing(c: Column | str, sentinel: str) -> Column:
    """Replace NULL or '' with a sentinel; spaces-only values are kept."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(sentinel))


def to_money(c: Column | str) -> Column:
    """Decimal text (exponent allowed) to decimal(10,2), half-up; NULL if malformed or too large."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast(S.MONEY))


def to_whole_number(c: Column | str) -> Column:
    """Decimal text rounded half-up to a bigint; NULL if malformed or too large."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint"))


def to_iso_date(c: Column | str) -> Column:
    """Strict yyyy-MM-dd text of a real calendar day to a date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def to_date_or_sentinel(c: Column | str) -> Column:
    """NULL or '' become 1900-01-01; other text must be a strict ISO date, else NULL."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(S.SENTINEL_DATE).cast("date")).otherwise(to_iso_date(c))


def short_code(c: Column | str, max_len: int = 3) -> Column:
    """Trimmed code, NULL when longer than ``max_len`` characters."""
    t = F.trim(_col(c))
    return F.when(F.length(t) <= max_len, t)
