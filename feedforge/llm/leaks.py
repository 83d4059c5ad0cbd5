"""Benchmark decontamination: find every verbatim run of benchmark words in the corpus.

Each task builds suffix arrays over shards of its documents (a few megabytes
each) and binary-searches every benchmark suffix in them. A document word that no
benchmark item holds ends every match, so only suffixes that run long enough
without such a word are sorted; that leaves out nothing that could match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm import words as W
from feedforge.llm.store import columns_of, computed, others_of, packed
from feedforge.session import discard, stored

#: Words of a benchmark item in a row that make a match; a shorter item matches as a whole.
WINDOW = 10
#: Benchmark text searched for at once. More text means more passes, not more memory.
BLOCK_BYTES = 1 << 24
MATCHES = "array<struct<item_id:string,start:bigint,end:bigint>>"


class Items(NamedTuple):
    ids: list[str]
    vocabulary: np.ndarray  # word hashes, sorted; a word's code is its place plus 1
    suffixes: np.ndarray  # the first words of each suffix, as fixed-length byte strings
    length: np.ndarray  # words that must match
    item: np.ndarray


def suffix_keys(codes: np.ndarray, at: np.ndarray, length: np.ndarray | int, fill: int = 0) -> np.ndarray:
    """The first ``length`` codes from each place as byte strings that sort like the codes."""
    keys = np.full((len(at), WINDOW), fill, ">u4")
    padded = np.concatenate([codes, np.zeros(WINDOW, codes.dtype)])
    for k in range(WINDOW):
        keys[:, k] = np.where(k < length, padded[at + k], fill)
    return keys.view(f"S{4 * WINDOW}").ravel()


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's suffixes, in blocks of bounded size. Items without words have none."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    block, size = [], 0
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield _items(block)
            block, size = [], 0
    if block:
        yield _items(block)


def _items(rows: list[tuple[str, str]]) -> Items:
    column = pa.array([text for _, text in rows], pa.large_string())
    ((_, _, texts),) = W.text_groups(column, 1 << 62)
    found = W.find_words(texts, W.PUNCTUATION)
    vocabulary, codes = np.unique(W.hash_runs(texts.data, found.start, found.end), return_inverse=True)
    codes = (codes + 1).astype(np.uint32)
    item = np.repeat(np.arange(len(rows)), np.diff(found.bounds))
    left = found.bounds[item + 1] - np.arange(len(item))  # words from here to the item's end
    first = np.arange(len(item)) == found.bounds[item]
    at = np.flatnonzero((left >= WINDOW) | first)
    length = np.minimum(left[at], WINDOW)
    keys = suffix_keys(codes, at, length)
    _, once = np.unique(np.column_stack([keys.view(">u4").reshape(-1, WINDOW), item[at]]), axis=0, return_index=True)
    return Items([i for i, _ in rows], vocabulary, keys[once], length[once], item[at][once])


def find_items(texts: W.Texts, items: Items) -> tuple[W.Words, np.ndarray]:
    """The words of the texts, and rows (text, item, first word, end) of merged matches, words counted per text."""
    found = W.find_words(texts, W.PUNCTUATION)
    nothing = np.zeros((0, 4), np.int64)
    n = len(found.start)
    if not n or not len(items.suffixes):
        return found, nothing
    hashes = W.hash_runs(texts.data, found.start, found.end)
    place = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    codes = np.where(items.vocabulary[place] == hashes, place + 1, 0).astype(np.uint32)
    # words from each place to the next foreign word or the text's end
    stops = np.append(np.flatnonzero(codes == 0), n)
    run = stops[np.searchsorted(stops, np.arange(n), "left")] - np.arange(n)
    ends = found.bounds[np.searchsorted(found.bounds, np.arange(n), "right")]
    run = np.minimum(run, ends - np.arange(n))
    at = np.flatnonzero(run >= items.length.min())
    if not len(at):
        return found, nothing
    keys = suffix_keys(codes, at, run[at])
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    top = items.suffixes.view(">u4").reshape(-1, WINDOW).copy()
    top[np.arange(WINDOW) >= items.length[:, None]] = 0xFFFFFFFF
    low = np.searchsorted(keys, items.suffixes, "left")
    high = np.searchsorted(keys, top.view(f"S{4 * WINDOW}").ravel(), "right")
    count = high - low
    if not count.any():
        return found, nothing
    which = np.repeat(np.arange(len(count)), count)
    start = at[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]]
    item, end = items.item[which], start + items.length[which]
    order = np.lexsort((start, item))
    start, end, item = start[order], end[order], item[order]
    text = np.searchsorted(found.bounds, start, "right") - 1
    fresh = np.ones(len(start), bool)
    fresh[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(start)) - 1
    base = found.bounds[text[first]]
    return found, np.stack([text[first], item[first], start[first] - base, end[last] - base], 1)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the text, with n_words and ``matches``: every run of words covered by windows of one benchmark item.

    A match has the item's id, its first word and the word after its last,
    counted from 0 within the text. Words are runs of ASCII letters, digits and
    non-ASCII characters, compared with A-Z in lower case. NULL texts have no
    words. All columns are kept, but those named n_words or matches are replaced.
    """
    return _searched(packed(docs), benchmark).select(*others_of(docs, "n_words", "matches"), "n_words", "matches")


def _searched(rows: DataFrame, benchmark: DataFrame, keep_text: bool = False) -> DataFrame:
    """Packed rows with n_words and ``matches``. Of a large benchmark one block at a time is in memory; each takes a pass over the texts."""
    rows = rows.select("text", F.struct("row", F.array().cast(MATCHES).alias("matches")).alias("row"))
    blocks = item_blocks(benchmark)
    items, before = next(blocks, None) or _items([("", "")]), None
    for following in blocks:
        rows = stored(_search(rows, items, keep_text=True).select("text", F.struct("row", "matches").alias("row")), "leaks")
        if before is not None:
            discard(before)
        items, before = following, rows
    return _search(rows, items, keep_text)


def _search(rows: DataFrame, items: Items, keep_text: bool) -> DataFrame:
    """Rows of _searched with the matches of some more items."""

    def search(column: pa.Array) -> list[pa.Array]:
        counts, matches = [np.zeros(0, np.int64)], [[] for _ in column]
        for first, _, texts in W.text_groups(column):
            found, hits = find_items(texts, items)
            counts.append(np.diff(found.bounds))
            for text, item, start, end in hits.tolist():
                matches[first + text].append({"item_id": items.ids[item], "start": start, "end": end})
        return [pa.array(np.concatenate(counts), pa.int64()), pa.array(matches, type_)]

    type_ = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    found = computed(rows, {"n_words": "long", "found": MATCHES}, lambda: search, keep_text)
    return found.select(*["text"] * keep_text, "row.row", "n_words", F.concat("row.matches", "found").alias("matches"))


def n_hit(matches: str | Column) -> Column:
    """The number of words inside any match, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        spans,
        zero,
        lambda acc, m: F.struct(
            (acc["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], acc["upto"]))).alias("n"),
            F.greatest(acc["upto"], m["end"]).alias("upto"),
        ),
        lambda acc: acc["n"],
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark match, with all their columns."""
    return _searched(packed(docs), benchmark, keep_text=True).where(F.size("matches") == 0).select(*columns_of(docs))
