"""Landing delivered files: line scans, CSV feeds and bronze documents.

Every function takes the delivery's root folder. Files are found anywhere below
it by their feed folder (``client_a/xml``, ``client_c/csv/orders``, ...), so
``resend/`` copies are picked up as separate files.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge import schemas as S
from feedforge.functions import json as J
from feedforge.functions import shapes
from feedforge.operators import lines as L
from feedforge.plans import layers
from feedforge.sources import csv as CSV
from feedforge.sources import files

# Every file below a "csv" folder is a CSV file; the seven known feeds get bronze tables.
CSV_FOLDERS = ("csv",)

JSON_DOCUMENT_SCHEMA = S.JSON_DOCUMENT_SCHEMA


# ---------------------------------------------------------------- raw lines


def scan_text_lines(spark: SparkSession, root: str, folders=None) -> DataFrame:
    return files.read_lines(spark, root, folders).select("file_name", "line_num", "line")


def drop_banner_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.drop_banner_lines(scan_text_lines(spark, root))


def drop_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.drop_blank_lines(scan_text_lines(spark, root))


def csv_data_lines(spark: SparkSession, root: str) -> DataFrame:
    """file_name, line_num, line, valid_utf8 of every CSV data line (no banners, blanks, headers)."""
    return L.csv_data_lines(files.read_lines(spark, root, CSV_FOLDERS))


def drop_csv_footer(spark: SparkSession, root: str) -> DataFrame:
    return csv_data_lines(spark, root).select("file_name", "line_num", "line")


def strip_json_comments(spark: SparkSession, root: str) -> DataFrame:
    return L.strip_json_comments(scan_text_lines(spark, root, [S.JSON_FOLDER]))


def reassemble_documents(spark: SparkSession, root: str) -> DataFrame:
    lines = scan_text_lines(spark, root, [S.XML_FOLDER, S.JSON_FOLDER])
    return L.reassemble_documents(L.drop_blank_lines(L.drop_banner_lines(lines)))


def scan_file_prefix(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Files whose relative path starts with ``prefix``: gzip flag, decompressed bytes, line count.

    Empty files (which Spark's readers skip) come from the file listing with zero bytes and lines.
    """
    listed = files.list_files(spark, root).where(F.col("file_name").startswith(prefix)).select("file_name")
    docs = files.read_documents(spark, root).where(F.col("file_name").startswith(prefix))
    text = F.col("text")
    newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    unterminated = F.when((F.octet_length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    stats = docs.select(
        "file_name",
        F.octet_length(text).cast("bigint").alias("bytes"),
        (newlines + unterminated).cast("bigint").alias("lines"),
    )
    return listed.join(stats, "file_name", "left").select(
        "file_name",
        F.lower(F.col("file_name")).endswith(".gz").alias("compressed"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


# ---------------------------------------------------------------- CSV


def _first_lines(lines: DataFrame) -> DataFrame:
    """Each file's first line (one row per file), for choosing how to read the file."""
    return lines.where(F.col("line_num") == 1).select("file_name", F.col("line").alias("_first"))


def _records(data_lines: DataFrame) -> DataFrame:
    loaded = CSV.classify(data_lines).where(F.col("reason").isNull())
    return loaded.select("file_name", "line_num", "fields")


def scan_csv_header(spark: SparkSession, root: str) -> DataFrame:
    """Plain CSV files (first line is the header): positional records of every other non-blank line."""
    lines = files.read_lines(spark, root, CSV_FOLDERS)
    plain = lines.join(_first_lines(lines).where(~F.col("_first").startswith("-----")), "file_name").drop("_first")
    data = L.drop_blank_lines(plain.where(F.col("line_num") > 1))
    return _records(data)


def scan_csv_banner(spark: SparkSession, root: str) -> DataFrame:
    """Banner-wrapped CSV files: banners, blanks and the header skipped; positional records."""
    lines = files.read_lines(spark, root, CSV_FOLDERS)
    wrapped = lines.join(_first_lines(lines).where(F.col("_first").startswith("----- START")), "file_name").drop("_first")
    return _records(L.csv_data_lines(wrapped))


def classified_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV data line with its feed, rejection reason (NULL if loadable) and fields."""
    data = csv_data_lines(spark, root).withColumn("feed", CSV.feed_of(F.col("file_name")))
    return CSV.classify(data)


def bronze_csv_rows(classified: DataFrame) -> DataFrame:
    """Loaded records of the known feeds, all fields of each."""
    return classified.where(F.col("reason").isNull() & F.col("feed").isNotNull()).select("feed", "file_name", "line_num", "fields")


def csv_reject_quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_num", "reason", F.col("line").alias("line_text")
    )


def csv_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded data line: how many of the feed's first ``width`` fields load as NULL."""
    rows = bronze_csv_rows(classified_csv_lines(spark, root))
    fields = CSV.to_width(F.col("fields"), CSV.width_of(F.col("feed")))
    return rows.select("file_name", "line_num", F.size(F.filter(fields, lambda f: f.isNull())).alias("null_fields"))


def feed_table(rows: DataFrame, folder: str, keep: tuple[str, ...] = ("file_name", "line_num")) -> DataFrame:
    """The all-text bronze rows of one feed, by position, and the columns ``keep``."""
    _, columns = S.CSV_FEEDS[folder]
    return rows.where(F.col("feed") == folder).select(*CSV.positional(F.col("fields"), columns), *keep)


def load_csv_positional(spark: SparkSession, root: str, folder: str = "client_a/csv/orders", bronze_path: str | None = None) -> DataFrame:
    """Load one feed's files by position; optionally append the rows to its bronze table by name."""
    rows = feed_table(bronze_csv_rows(classified_csv_lines(spark, root)), folder)
    if bronze_path is None:
        return rows
    if not layers.table_exists(spark, bronze_path):
        layers.create_empty_table(spark, bronze_path, rows.schema)
    layers.append_table(spark, rows, bronze_path)
    return layers.read_table(spark, bronze_path)


def load_csv_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV file: data lines, loaded and rejected counts (empty files give zeros)."""
    classified = classified_csv_lines(spark, root)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    all_files = files.list_files(spark, root, CSV_FOLDERS).select("file_name")
    return all_files.join(counts, "file_name", "left").select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "loaded", "rejected")],
    )


def _load_feeds(spark: SparkSession, classified: DataFrame, bronze_layer: str) -> DataFrame:
    """Write one all-text bronze table per feed and the quarantine; return all lines as staged.

    The lines are written once to a staging table partitioned by
    feed and load status; each feed table and the quarantine then read only
    their own partitions (partition pruning), instead of rescanning every line.
    """
    staging = layers.table_path(bronze_layer, "_csv_lines")
    status = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    classified.withColumn("status", status).write.mode("overwrite").partitionBy("feed", "status").parquet(staging)
    staged = layers.read_table(spark, staging)
    rows = staged.where("status = 'loaded'")
    writes = [(feed_table(rows, folder), layers.table_path(bronze_layer, table)) for folder, (table, _) in S.CSV_FEEDS.items()]
    writes.append((csv_reject_quarantine(staged.where("status = 'rejected'")), layers.table_path(bronze_layer, "csv_quarantine")))
    layers.replace_tables(writes)
    return staged


def bronze_csv_feeds(spark: SparkSession, root: str, bronze_layer: str) -> DataFrame:
    """Load the CSV feeds tolerantly into bronze tables; return the loaded records.

    Short lines are filled with NULL and surplus fields dropped. Lines that cannot be read go to the quarantine.
    """
    staged = _load_feeds(spark, classified_csv_lines(spark, root), bronze_layer)
    fields = CSV.to_width(F.col("fields"), CSV.width_of(F.col("feed")))
    return staged.where("status = 'loaded' AND feed IS NOT NULL").select("feed", "file_name", "line_num", fields.alias("fields"))


def csv_strict_load(spark: SparkSession, root: str, bronze_layer: str) -> DataFrame:
    """Load only CSV lines with exactly their feed's number of fields; return every data line with its status.

    All other lines go to the quarantine with the reason: invalid_utf8, unclosed_quote or
    wrong_width, which also holds for every line outside the known feeds.
    """
    classified = classified_csv_lines(spark, root)
    right_width = F.col("field_count").eqNullSafe(CSV.width_of(F.col("feed")))
    reason = F.coalesce("reason", F.when(~right_width, F.lit("wrong_width")))
    staged = _load_feeds(spark, classified.withColumn("reason", reason), bronze_layer)
    return staged.select(
        "file_name", "line_num", F.coalesce("reason", F.lit("loaded")).alias("status"), "field_count",
        F.when(F.col("reason").isNull(), F.col("fields")).alias("fields"),
    )


# ---------------------------------------------------------------- documents


def _clean_document(text: Column, drop_blank: bool, strip_comments: bool) -> Column:
    """Drop banner lines (and optionally blank lines, // comments) inside one file's text."""
    lines = files.split_lines(text)
    if strip_comments:
        lines = F.transform(lines, J.strip_line_comment)

    def keep(s: Column) -> Column:
        return ~L.is_banner(s) & (F.trim(s) != "" if drop_blank else F.lit(True))

    kept = F.filter(lines, keep)
    return F.when(F.size(kept) > 0, F.array_join(kept, "\n"))


def land_xml_documents(docs: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze XML rows from (file_name, text) documents: banners and blank lines removed, all else kept."""
    return docs.select(
        _clean_document(F.col("text"), drop_blank=True, strip_comments=False).alias("raw_data"),
        "file_name",
        (ingested_at if ingested_at is not None else layers.load_time()).alias("ingested_at"),
    ).where(F.col("raw_data").isNotNull())


def land_xml(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    """One bronze row per client A XML file under root.

    Each file is one row from the start (a whole-text read), so this is narrow:
    no shuffle of lines.
    """
    return land_xml_documents(files.read_documents(spark, root, [S.XML_FOLDER]), ingested_at)


def land_json_documents(docs: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze JSON rows from (file_name, text) documents: banners and // comments removed, parse flag kept."""
    raw = F.when(F.col("text") != "", F.coalesce(_clean_document(F.col("text"), drop_blank=False, strip_comments=True), F.lit("")))
    return docs.select(
        raw.alias("raw_data"),
        J.is_valid(raw).alias("parsed"),
        "file_name",
        (ingested_at if ingested_at is not None else layers.load_time()).alias("ingested_at"),
    ).where(F.col("raw_data").isNotNull())


def land_json(spark: SparkSession, root: str, ingested_at: Column | None = None) -> DataFrame:
    """One bronze row per client C JSON file under root."""
    return land_json_documents(files.read_documents(spark, root, [S.JSON_FOLDER]), ingested_at)


def _add_load(docs: DataFrame, path: str, schema: T.StructType, stamp: dt.datetime, replace: bool) -> DataFrame:
    """Add ``docs`` to a bronze document table as a partition of their own (``load``), and return them as stored.

    Earlier loads are neither listed nor read, so a load costs the same however many there are.
    """
    rows = layers.conform(docs, schema)
    if replace:
        layers.replace_table(rows.withColumn("load", F.lit("")).limit(0), path, partition_by=["load"])
    folder = f"{path}/load={stamp:%Y%m%dT%H%M%S%f}"
    rows.write.parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def bronze_xml(spark: SparkSession, root: str, bronze_layer: str, replace: bool = False) -> DataFrame:
    """Add this delivery's XML documents to the bronze XML table (emptied first if ``replace``) and return them."""
    stamp = load_time_now(spark)
    landed = land_xml(spark, root, layers.ntz_literal(stamp))
    return _add_load(landed, layers.table_path(bronze_layer, "raw_xml_docs"), S.DOCUMENT_SCHEMA, stamp, replace)


def bronze_json(spark: SparkSession, root: str, bronze_layer: str, replace: bool = False) -> DataFrame:
    """Add this delivery's JSON documents, failed ones included, to the bronze JSON table (emptied first if ``replace``)."""
    stamp = load_time_now(spark)
    landed = land_json(spark, root, layers.ntz_literal(stamp))
    out = _add_load(landed, layers.table_path(bronze_layer, "raw_json_docs"), JSON_DOCUMENT_SCHEMA, stamp, replace)
    return out.select("raw_data", "parsed", "file_name", "ingested_at")


def load_time_now(spark: SparkSession) -> dt.datetime:
    """One load time for a whole run: the current time on the session's local clock."""
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    return dt.datetime.now(zone).replace(tzinfo=None)


def _with_all_files(spark: SparkSession, root: str, folders, found: DataFrame) -> DataFrame:
    """``found`` plus a row of NULLs for files Spark's readers skipped (zero-length files)."""
    listed = files.list_files(spark, root, folders).select("file_name")
    return listed.join(found, "file_name", "left")


def scan_xml_documents(spark: SparkSession, root: str) -> DataFrame:
    docs = files.read_documents(spark, root, [S.XML_FOLDER])
    found = docs.select("file_name", F.is_valid_utf8("text").alias("valid"), shapes.xml_document_shape(F.make_valid_utf8("text")).alias("s")).select(
        "file_name", (F.col("valid") & F.col("s.well_formed")).alias("well_formed"), "s.root", "s.client", "s.generated_at", "s.transactions"
    )
    out = _with_all_files(spark, root, [S.XML_FOLDER], found)
    return out.withColumn("well_formed", F.coalesce("well_formed", F.lit(False)))


def scan_json_documents(spark: SparkSession, root: str) -> DataFrame:
    docs = files.read_documents(spark, root)
    v = J.parse(F.col("text"))
    found = docs.select("file_name", v.alias("doc")).select(
        "file_name",
        F.col("doc").isNotNull().alias("parsed"),
        J.string_at(F.col("doc"), "$.client").alias("client"),
        J.string_at(F.col("doc"), "$.batchTimestamp").alias("batch_timestamp"),
        F.array_size(J.array_at(F.col("doc"), "$.transactions")).cast("bigint").alias("transactions"),
    )
    out = _with_all_files(spark, root, None, found)
    return out.withColumn("parsed", F.coalesce("parsed", F.lit(False)))
