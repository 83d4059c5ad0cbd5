"""Removing lines that many documents share, with an index that grows batch by batch.

The index holds line hashes with the number of documents that have the line. A
batch's counts are written as one run: a table bucketed and sorted by hash, so
that joining a batch with old runs doesn't move those. Lines already known to be common
need no more counting and are anti-joined away before a batch adds its own run. As soon as a level
has ``FANOUT`` runs, they are merged into one run of the next level: each line is
rewritten only as often as there are levels.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import words as W
from feedforge.llm.store import join_some, packed
from feedforge.session import discard, stored

#: Runs of one level that are merged into one of the next.
FANOUT = 3
LINE_END = W.separators((0x0A, 0x0A))


def line_hashes(texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, a, b) of every line, in order; a and b are 0 for lines without visible characters.

    Lines are compared without white space at both ends and with A-Z in lower case.
    """
    ends = np.flatnonzero(LINE_END[texts.data])
    owner = np.searchsorted(texts.bounds, ends, "right") - 1
    every = np.arange(len(texts.bounds) - 1)
    after = np.searchsorted(owner, every, "right")  # a text's last line ends where the text does
    high, owner = np.insert(ends, after, texts.bounds[1:]), np.insert(owner, after, every)
    low = np.append(0, high[:-1] + 1)
    first = np.searchsorted(owner, every)
    low[first] = texts.bounds[:-1]
    words = W.find_words(texts, W.SPACE)
    first, last = np.searchsorted(words.start, low), np.searchsorted(words.start, high) - 1
    filled = np.flatnonzero(first <= last)
    begin, end = words.start[first[filled]], words.end[last[filled]]
    hashes = []
    for codes in (W.FOLDED_CODES, W.CHECK_CODES):
        found = np.zeros(len(low), np.uint64)
        found[filled] = W.hash_runs(texts.data, begin, end, codes)
        hashes.append(found)
    return owner, *hashes


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns text, key become key, a, b: each line with visible characters once for each text."""
    for batch in batches:
        row, seen = -1, np.zeros(0, np.uint64)  # lines in earlier parts of a long text
        for rows, texts in W.text_parts(batch.column(0), LINE_END):
            owner, a, b = line_hashes(texts)
            order = np.lexsort((b, a, owner))
            owner, a, b = owner[order], a[order], b[order]
            fresh = (a != 0) | (b != 0)
            fresh[1:] &= (owner[1:] != owner[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            if len(rows) == 1:
                both = a ^ W.mixed(b)
                if rows[0] == row:
                    fresh &= ~np.isin(both, seen)
                row, seen = rows[0], np.append(seen[: len(seen) * (rows[0] == row)], both[fresh])
            keys = batch.column(1).take(pa.array(rows[owner[fresh]]))
            yield pa.RecordBatch.from_arrays([keys, pa.array(a[fresh].view(np.int64)), pa.array(b[fresh].view(np.int64))], ["key", "a", "b"])


class LineIndex:
    """How many documents have each line, in levelled runs.

    Runs are tables of the session's catalog named ``name``, their level and a
    number, so a later session with the same catalog goes on where the last one ended.
    """

    def __init__(self, spark: SparkSession, name: str, least: int):
        self.spark, self.name, self.least = spark, name, least

    def runs(self, level: int | None = None) -> list[str]:
        prefix = f"{self.name}_" if level is None else f"{self.name}_{level}_"
        return sorted(t.name for t in self.spark.catalog.listTables(pattern=f"{prefix}*"))

    def _write(self, counts: DataFrame, level: int) -> None:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        counts.write.bucketBy(buckets, "a", "b").sortBy("a", "b").saveAsTable(f"{self.name}_{level}_{uuid.uuid4().hex}")

    def add(self, lines: DataFrame) -> None:
        """Count a batch: (a, b) once for every line of every new document."""
        counts = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
        for run in self.runs():
            counts = counts.join(self.spark.table(run).where(F.col("n") >= self.least), ["a", "b"], "left_anti")
        self._write(counts, 0)
        level = 0
        while len(full := self.runs(level)) >= FANOUT:
            self._write(self._merged(full), level + 1)
            self.drop(full)
            level += 1

    def _merged(self, runs: list[str]) -> DataFrame:
        # One scan of all their folders: Spark 4.1 skips the exchange over a union of bucketed tables and then returns a line several times.
        folders = {file.rpartition("/")[0] for run in runs for file in self.spark.table(run).inputFiles()}
        return self.spark.read.schema("a long, b long, n long").parquet(*sorted(folders)).groupBy("a", "b").agg(F.sum("n").alias("n"))

    def common(self) -> DataFrame:
        """(a, b) of the lines that at least ``least`` documents have."""
        return self._merged(self.runs()).where(F.col("n") >= self.least).select("a", "b")

    def drop(self, runs: list[str] | None = None) -> None:
        """Delete the given runs, or the whole index."""
        for run in self.runs() if runs is None else runs:
            self.spark.sql(f"DROP TABLE {run}")


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns text, row, gone (a list of line hashes) become text, row, n_lines, n_dropped."""
    for batch in batches:
        text, row, gone = batch.columns
        n_lines, n_dropped = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        kept: dict[int, list[bytes]] = {}
        for rows, texts in W.text_parts(text, LINE_END):
            ends = np.flatnonzero(LINE_END[texts.data])
            n_lines[rows] += 1 + np.bincount(np.searchsorted(texts.bounds, ends, "right") - 1, minlength=len(rows))
            some = np.flatnonzero(gone.take(pa.array(rows)).is_valid().to_numpy(zero_copy_only=False))
            owner, *hashes = line_hashes(texts) if len(some) else ([], [], [])
            bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
            for k in some:
                pairs = gone[int(rows[k])].values.flatten()
                drop = np.logical_and(*(np.isin(h[bounds[k] : bounds[k + 1]], p.to_numpy().view(np.uint64)) for h, p in zip(hashes, pairs)))
                lines = texts.data[texts.bounds[k] : texts.bounds[k + 1]].tobytes().split(b"\n")
                kept.setdefault(int(rows[k]), []).extend(line for line, out in zip(lines, drop) if not out)
                n_dropped[rows[k]] += drop.sum()
        changed = np.zeros(len(batch), bool)
        changed[list(kept)] = True
        new = pa.array([b"\n".join(kept[k]).decode(errors="replace") for k in sorted(kept)], text.type)
        yield pa.RecordBatch.from_arrays([pc.replace_with_mask(text, pa.array(changed), new), row, pa.array(n_lines), pa.array(n_dropped)], ["text", "row", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, least: int = 10, batches: int = 4) -> DataFrame:
    """(text, row, n_lines, n_dropped): ``docs`` without the lines that at least ``least`` documents have.

    ``row`` holds the other columns, doc_id among them. Lines are compared without white space
    at both ends and with A-Z in lower case; lines without visible characters
    stay. n_lines counts lines before dropping; NULL and '' are one empty
    line and stay as they are. Ids may be NULL or repeat: every row is a document.
    The documents go through the index in ``batches`` parts.
    """
    spark = docs.sparkSession
    keyed = packed(docs).withColumn("key", F.xxhash64("row.doc_id", "text"))
    lines = keyed.select("text", "key").mapInArrow(_list_lines, "key long, a long, b long")
    lines = stored(lines.withColumn("batch", F.pmod("key", F.lit(batches)).cast("int")), "lines", "batch")
    index = LineIndex(spark, f"lines_{uuid.uuid4().hex}", least)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch))
    common = stored(index.common(), "common-lines")
    index.drop()
    gone = stored(lines.join(common, ["a", "b"]).groupBy("key").agg(F.collect_set(F.struct("a", "b")).alias("gone")), "lines-to-drop")
    discard(lines, common)
    joined = join_some(keyed, gone, "left").select("text", "row", "gone")
    return joined.mapInArrow(_drop_lines, joined.drop("gone").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema)
