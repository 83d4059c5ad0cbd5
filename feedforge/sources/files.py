"""Reading delivered files as lines or as whole documents.

Files are addressed by a root folder and the sub-folders (anywhere below the
root) that hold one feed, e.g. every ``client_a/xml`` folder including
``resend/`` copies. gzip files are decompressed by Spark's codecs.

Line numbers: Spark's text source reports no row index, and a large file is
split across tasks. Each split's lines are numbered from a
``monotonically_increasing_id`` taken at the scan (contiguous within a split),
and a per-split line count gives the offset of each split in its file. Spark
plans splits anew for each scan, so the text is read once and stored with its
splits and ids; counts, offsets and lines all come from the stored rows. Lines
are never sorted, so one huge file cannot pile up in one task.
"""

from __future__ import annotations

import re
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.session import discard, stored


def _path_part(root: str) -> str:
    """The path of a root without scheme and authority, without trailing slash."""
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)$", root) or re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(/.*)$", root)
    path = m.group(1) if m else root
    return path.rstrip("/")


def relative_name(file_path: Column, root: str) -> Column:
    """The file's path relative to the root folder, e.g. 'landing/client_a/xml/x.xml'.

    ``file_path`` is percent-encoded, as Spark reports it; names come back as they are on disk.
    """
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself in paths
    return F.regexp_replace(plain, r"^.*?\Q" + _path_part(root) + r"/\E", "")


def folder_filter(file_name: Column, folders: list[str] | tuple[str, ...] | None) -> Column:
    """True for files lying below any folder whose path ends with one of ``folders``."""
    if not folders:
        return F.lit(True)
    cond = F.lit(False)
    for folder in folders:
        cond = cond | file_name.rlike(r"(^|/)\Q" + folder.strip("/") + r"/\E")
    return cond


def _reader(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", "true")


def _read_split(spark: SparkSession, root: str, wanted: Column, end: str) -> DataFrame:
    """Text up to each ``end``, stored with the place it was read from: file_path, file_size, block_start, row_id, value (raw bytes).

    Within a split (a file_path and block_start) row_id ascends without gaps.
    """
    path = F.col("_metadata.file_path")
    return stored(
        _reader(spark).option("lineSep", end).text(root)
        .where(wanted)
        .select(
            path.alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").cast("binary").alias("value"),
        ),
        "lines",
    )


def read_lines(spark: SparkSession, root: str, folders=None) -> DataFrame:
    """One row per text line: file_name, line_num (1-based), line, valid_utf8.

    Lines end at LF; a CR just before the LF is dropped; a final LF starts no
    extra line and an empty file has no lines. ``line`` replaces invalid UTF-8
    byte sequences with U+FFFD, and ``valid_utf8`` says whether the raw bytes were valid.
    """
    raw = _read_split(spark, root, folder_filter(relative_name(F.col("_metadata.file_path"), root), folders), "\n")
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("lines")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    text = F.col("value").cast("string")
    return (
        raw.join(splits, ["file_path", "block_start"])
        .select(
            relative_name(F.col("file_path"), root).alias("file_name"),
            (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).alias("line_num"),
            F.regexp_replace(F.make_valid_utf8(text), r"\r\z", "").alias("line"),
            F.is_valid_utf8(text).alias("valid_utf8"),
        )
    )


def read_document_parts(spark: SparkSession, root: str, folders=None, end: str = "</Transaction>") -> DataFrame:
    """Documents of any size in parts: file_name, part_num (from 0), text. Joined in order, a file's parts are its text.

    A part ends with ``end`` where that stands outside XML comments, so no record
    and no closed comment is ever cut. Files are read in splits; gzip files, which
    cannot be split, are one part each. Whether text lies in a comment follows from the last
    comment mark before it. That is found within each split, and between
    splits from one summary row for each.
    """
    path = F.col("_metadata.file_path")
    wanted, packed = folder_filter(relative_name(path, root), folders), F.lower(path).endswith(".gz")
    value = F.col("value").cast("string")
    closed = F.contains(value, F.lit("-->"))
    open_at_end = F.when(closed | F.contains(value, F.lit("<!--")), F.contains(F.substring_index(value, "-->", -1), F.lit("<!--")))
    read = _read_split(spark, root, wanted & ~packed, end)
    chunks = read.withColumns({"closed": closed, "open": open_at_end})

    split = ["file_path", "block_start"]
    of_file = Window.partitionBy("file_path").orderBy("block_start")
    earlier = of_file.rowsBetween(Window.unboundedPreceding, -1)
    marks = chunks.groupBy(*split).agg(F.max_by("open", F.when(F.col("open").isNotNull(), F.col("row_id"))).alias("left_open"), F.max(F.when(F.col("closed"), F.col("row_id"))).alias("last_closed"))
    last_split = F.max(F.when(F.col("last_closed").isNotNull(), F.col("block_start"))).over(Window.partitionBy("file_path"))
    marks = marks.select(*split, F.last("left_open", True).over(earlier).alias("open_before"), "last_closed", (F.col("block_start") < last_split).alias("closed_later"))

    of_split = Window.partitionBy(*split).orderBy("row_id")
    upto = of_split.rowsBetween(Window.unboundedPreceding, 0)
    # A comment that is never closed is text. Whether a mark follows is told by the place of the last one:
    # a window over all later rows would go through them again for each row.
    closed_after = F.coalesce(F.col("row_id") < F.col("last_closed"), F.lit(False)) | F.coalesce("closed_later", F.lit(False))
    in_comment = F.coalesce(F.last("open", True).over(upto), "open_before", F.lit(False)) & closed_after
    chunks = chunks.join(marks, split).withColumn("ends", F.when(in_comment, 0).otherwise(1)).drop("closed", "open", "open_before", "last_closed", "closed_later")
    chunks = stored(chunks, "document-chunks")
    discard(read)

    size = F.sum(F.octet_length("value") + len(end.encode()))
    ends = chunks.groupBy(*split).agg(F.sum("ends").alias("ends"), size.alias("size"), F.max("row_id").alias("last_row"))
    # the text source doesn't tell whether a file's last piece was followed by ``end``; the file's size does
    ends = ends.select(*split, F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("offset"), F.sum("size").over(Window.partitionBy("file_path")).alias("size"), F.when(F.lead("last_row").over(of_file).isNull(), F.col("last_row")).alias("last_row"))
    number = F.col("offset") + F.coalesce(F.sum("ends").over(of_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut_short = F.expr("row_id <=> last_row AND size > file_size")
    pieces = chunks.join(ends, split).select("file_path", number.alias("part_num"), "block_start", "row_id", F.concat(value, F.when(cut_short, "").otherwise(end)).alias("piece"))
    parts = pieces.groupBy("file_path", "part_num").agg(F.array_sort(F.collect_list(F.struct("block_start", "row_id", "piece")))["piece"].alias("pieces"))
    parts = parts.select("file_path", "part_num", F.array_join("pieces", "").alias("text"))
    whole = _reader(spark).text(root, wholetext=True).where(wanted & packed).select(path.alias("file_path"), F.lit(0).cast("long").alias("part_num"), F.col("value").alias("text"))
    done = stored(parts.union(whole).select(relative_name(F.col("file_path"), root).alias("file_name"), "part_num", F.make_valid_utf8("text").alias("text")), "document-parts")
    discard(chunks)
    return done


def read_documents(spark: SparkSession, root: str, folders=None) -> DataFrame:
    """One row per file: file_name and its whole decompressed text (invalid UTF-8 replaced)."""
    return (
        _reader(spark).text(root, wholetext=True)
        .select(relative_name(F.col("_metadata.file_path"), root).alias("file_name"), F.col("value").alias("text"))
        .where(folder_filter(F.col("file_name"), folders))
    )


def split_lines(text: Column) -> Column:
    """Array of a text's lines: split at LF, CR before LF dropped, no line after a final LF."""
    parts = F.split(text, "\n")
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.transform(parts, lambda s: F.regexp_replace(s, r"\r\z", ""))


def list_files(spark: SparkSession, root: str, folders=None) -> DataFrame:
    """One row per file below root, zero-length files included: file_name.

    Spark's file sources skip zero-length files when reading, but its file index
    lists them: the names come from that index (listed in parallel for large
    trees) in one call. Only names pass through the driver, never contents.
    """
    uris = _reader(spark).format("binaryFile").load(root).inputFiles()
    prefix = _path_part(root) + "/"
    names = []
    for uri in uris:
        full = unquote(urlparse(uri).path)
        names.append((full[full.index(prefix) + len(prefix):] if prefix in full else full,))
    listed = spark.createDataFrame(names, "file_name string")
    return listed.where(folder_filter(F.col("file_name"), folders))
