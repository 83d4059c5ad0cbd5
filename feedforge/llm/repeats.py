"""Removing passages that stand more than once in the corpus, byte by byte.

A passage repeats when a string of ``LENGTH`` bytes starts in two places. Not all
of the corpus' suffixes are sorted for that, only a sample that is sure to hold one
inside every such string: of the ``ANCHOR``-byte strings in it, the one with the
smallest hash. Equal strings have equal anchors, so

1. every text is cut into runs of string starts that share an anchor; each run is
   named by its anchor and by all bytes its strings cover (``anchor_runs``);
2. runs whose anchors have one name only throughout are repeated as a whole, or not at all;
3. where one anchor stands in different surroundings, as at the edge of a copied
   passage, the single strings are named and compared (``run_strings``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm import words as W
from feedforge.llm.store import columns_of, join_groups, join_some, marked_rows, others_of, packed
from feedforge.session import discard, stored

LENGTH = 200
ANCHOR = 100
#: Text bytes looked at together; longer texts are taken in overlapping pieces.
PIECE_BYTES = 1 << 20
PLACE = np.uint64((1 << 22) - 1)


def pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, bounds, row, offset) of some texts, or of a part of a long one, each string of LENGTH bytes in one piece."""
    for first, last, texts in W.text_groups(column, PIECE_BYTES):
        if len(texts.data) <= 2 * PIECE_BYTES:
            yield texts.data, texts.bounds, np.arange(first, last), np.zeros(last - first, np.int64)
            continue
        for start in range(0, len(texts.data), PIECE_BYTES):  # one long text
            data = texts.data[start : start + PIECE_BYTES + LENGTH - 1]
            yield data, np.array([0, len(data)]), np.array([first]), np.array([start])


class Rolling:
    """Hashes of any strings of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(W.BYTE_CODES[data] * W.powers(W.STEP, len(data)), out=self.sums[1:])
        self.back = W.powers(pow(W.STEP, -1, 1 << 64), len(data) + 1)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return W.mixed((self.sums[end] - self.sums[start]) * self.back[start])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` following values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchor_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: (text, start within it, number of starts, anchor's name, run's name)."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    rolling = Rolling(data)
    names = rolling(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, len(data) + 1))
    anchor = (smallest(names & ~PLACE | np.arange(len(names), dtype=np.uint64), LENGTH - ANCHOR + 1) & PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= bounds[text + 1]
    begins = np.ones(len(anchor), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(begins)
    count = np.diff(np.append(start, len(anchor)))
    kept = whole[start]
    start, count = start[kept], count[kept]
    at = anchor[start]
    run = rolling(start, start + count - 1 + LENGTH) + (at - start).astype(np.uint64) * np.uint64(W.STEP) + count.astype(np.uint64)
    return text[start], start - bounds[text[start]], count, names[at], W.mixed(run)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for data, bounds, row, offset in pieces(batch.column(1)):
            text, start, count, anchor, run = anchor_runs(data, bounds)
            columns = [ids[row[text]], start + offset[text], count.astype(np.int32), anchor.view(np.int64), run.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "n", "anchor", "run"])


def run_strings(text: bytes, start: list[int], count: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(start, name) of every string in the given runs of one text."""
    data = np.frombuffer(text, np.uint8)
    begins, names = [], []
    for s, n in zip(start, count):
        at = np.arange(n)
        names.append(Rolling(data[s : s + n - 1 + LENGTH])(at, at + LENGTH))
        begins.append(at + s)
    return np.concatenate(begins), np.concatenate(names)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            for at in range(0, len(runs), 1000):
                part = runs[at : at + 1000]
                start, name = run_strings(text, [r["start"] for r in part], [r["n"] for r in part])
                anchor = np.repeat([r["anchor"] for r in part], [r["n"] for r in part])
                columns = [np.full(len(start), key), start, anchor, name.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "anchor", "name"])


def whole_characters(text: bytes, start: int, end: int) -> bytes:
    """``text[start:end]`` without the parts of characters (UTF-8) that a cut at either edge has left there."""
    if start:
        for _ in range(3):
            start += start < end and text[start] & 0xC0 == 0x80
    if end < len(text):
        for back in range(1, min(3, end - start) + 1):
            lead = text[end - back]
            if lead & 0xC0 != 0x80:
                end -= back * (back < (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0) + 1)
                break
    return text[start:end]


def _cut(characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Columns text, spans and others to kept, n_spans and others."""
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch.column(0).to_pylist(), batch.column(1)):
                spans = merged(spans.values.field(0).to_numpy(), spans.values.field(1).to_numpy()) if spans.is_valid else []
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(whole_characters(text, a, b) if characters else text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                counts.append(len(spans))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], [*batch.schema.names[2:], "kept", "n_spans"])

    return cut


def merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The union of the spans, as maximal spans in order."""
    if not len(start):
        return []
    order = np.argsort(start, kind="stable")
    start, upto = start[order], np.maximum.accumulate(end[order])
    fresh = np.append(True, start[1:] > upto[:-1])
    first = np.flatnonzero(fresh)
    return list(zip(start[first].tolist(), upto[np.append(first[1:], len(start)) - 1].tolist()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``kept``, its bytes without repeated ones, and ``n_spans``, the runs removed.

    Every byte covered by a string of 200 bytes that also starts anywhere else in
    the table goes, the first occurrence like the others. Strings never cross
    texts and are judged on the texts as given. NULL is an empty text; a row that
    stands twice repeats itself. All other columns are kept, but those named kept or n_spans are replaced.
    """
    return _cut_repeats(packed(docs), characters=False).select(*others_of(docs, "kept", "n_spans"), "kept", "n_spans")


def _repeated_spans(keyed: DataFrame) -> DataFrame:
    """(key, spans) of the texts (key, text) that hold repeated strings."""
    runs = keyed.mapInArrow(_runs, "key long, start long, n int, anchor long, run long")
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(marked_rows(runs, anchors, "anchor").where("may_be").drop("may_be"), "runs")
    one = F.min(F.struct("key", "start", "n")).alias("one")
    alike = stored(met.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("same"), one), "alike-runs")
    around = stored(alike.groupBy("anchor").agg(F.count(F.lit(1)).alias("names"), F.sum("same").alias("all"), F.min("same").alias("least")), "anchors")
    # one run of each name is enough to compare names; if none of an anchor's runs is single, all are repeated anyway
    apart = join_groups(alike.select("anchor", "one"), around, ["anchor"], "names").where("all > 1 AND least = 1").select("anchor", "one.*")
    edges = stored(apart.groupBy("key").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs")), "edges")
    texts = keyed.select("key", F.col("text").cast("binary").alias("text"))
    strings = join_some(texts, edges, "inner").select("key", "text", "runs").mapInArrow(_strings, "key long, start long, anchor long, name long")
    twice = strings.select("key", "start", F.count(F.lit(1)).over(Window.partitionBy("anchor", "name")).alias("n")).where("n > 1")
    whole = join_groups(met, alike.where("same > 1").select("anchor", "run", "same"), ["anchor", "run"], "same")
    spans = whole.select("key", "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("end")).union(
        twice.select("key", "start", (F.col("start") + LENGTH).alias("end"))
    )
    found = stored(spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    discard(met, alike, around, edges)
    return found


def _cut_repeats(rows: DataFrame, characters: bool) -> DataFrame:
    """Packed rows with kept and n_spans instead of the text. With ``characters``, what a cut leaves of a character goes too."""
    # rows are told apart by all they hold, so repeated ids do no harm
    keyed = rows.select(F.xxhash64("row", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"), "row")
    spans = _repeated_spans(keyed.select("key", "text"))
    every = join_some(keyed.withColumn("text", F.col("text").cast("binary")), spans, "left").select("text", "spans", "row")
    schema = every.select("row", F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_spans")).schema
    return every.mapInArrow(_cut(characters), schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; texts of which nothing is left go.

    A cut may fall inside a character; what is left of it goes too. Texts without
    repeats stay as they are, but a NULL text becomes an empty one.
    """
    left = _cut_repeats(packed(docs), characters=True)
    return left.select(F.col("kept").cast("string").alias("text"), "row", "n_spans").where("n_spans = 0 OR trim(BOTH ' \t\n\r' FROM text) <> ''").select(*columns_of(docs))
