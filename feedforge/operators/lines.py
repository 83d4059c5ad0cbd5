"""Operators on a relation of text lines (file_name, line_num, line, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge import schemas as S
from feedforge.functions import json as J


def is_banner(line) -> F.Column:
    cond = F.lit(False)
    for prefix in S.BANNER_PREFIXES:
        cond = cond | line.startswith(prefix)
    return cond


def drop_banner_lines(lines: DataFrame) -> DataFrame:
    """Remove '----- START' / '----- END' lines (case-sensitive, at the first character)."""
    return lines.where(~is_banner(F.col("line")))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove lines that are empty after trimming U+0020 spaces."""
    return lines.where(F.trim(F.col("line")) != "")


def drop_first_line_per_file(lines: DataFrame) -> DataFrame:
    """Remove each file's first remaining line (a CSV header).

    The first line number of each file comes from a per-file aggregate (one row per
    file, combined map-side) joined back; Spark broadcasts it while it is small.
    """
    first = lines.groupBy("file_name").agg(F.min("line_num").alias("_header_line"))
    return lines.join(first, "file_name").where(F.col("line_num") > F.col("_header_line")).drop("_header_line")


def csv_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of CSV files: no banners, no blank lines, no header."""
    return drop_first_line_per_file(drop_blank_lines(drop_banner_lines(lines)))


def strip_json_comments(lines: DataFrame) -> DataFrame:
    """Remove // comments outside JSON string literals from each line."""
    return lines.withColumn("line", J.strip_line_comment(F.col("line")))


def reassemble_documents(lines: DataFrame) -> DataFrame:
    """One row per file: its lines joined with LF in line order."""
    return lines.groupBy("file_name").agg(
        F.expr("listagg(line, '\\n') WITHIN GROUP (ORDER BY line_num)").alias("document")
    )
