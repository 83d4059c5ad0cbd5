"""Exact similarity join of documents on their word shingles (Jaccard), by partitioning the universe.

Two sets with a Jaccard similarity of at least ``percent`` / 100 differ in few
elements. So when all possible shingles are dealt into enough segments by hash,
similar sets agree on some whole segment; with half as many segments, they agree
on some segment but for one element. Documents are indexed by hashes of their
segments, or of their segments and all of these with one element taken out.
Which of the two is used depends on the size band: whole segments make fewer
index entries, one-deletion neighbourhoods fewer chance meetings, which matter
for short texts that share a common passage. Documents that meet are compared
exactly, after sketches have told most apart: one bit for the parity of the
shingles that fall on it, so that two sets differ at least where their bits do.

Groups of similar documents are never expanded into all their pairs. Within an
index entry one document is compared with all others; further ones follow only
while the entry still holds documents of different groups. The first is the one that
meets the most others in the whole index: among edited copies that is the
text they stem from, which is similar to all of them even if they are not to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm import words as W
from feedforge.llm.components import components
from feedforge.llm.store import columns_of, join_some, packed
from feedforge.session import discard, stored

#: Shingles that unrelated texts may have in common (a shared passage), and the part of all documents that
#: share one with a given text. They weigh chance meetings against index entries, and decide nothing else.
SHARED_SHINGLES, SHARING = 30, 0.01
#: 64-bit words of the short sketch, by which most pairs are told apart. Larger sets have one that grows with them too.
SHORT = 4
SHORT_COLUMNS = [f"short_{i}" for i in range(SHORT)]
#: 64-bit words up to which a sketch has eight to sixteen bits per element. With fewer bits, edited copies of a
#: short text that are not quite similar look as if they were. Sketches of large sets tell as much with fewer.
FINE = 32


class Band(NamedTuple):
    low: int  # smallest set of the band; the next band's low ends it
    segments: int  # 0: only equal sets are similar
    deletions: bool
    spare: int  # segments beyond those that similar sets may all differ in


def spare_segments(needed: int, size: int, deletions: bool) -> int:
    """How many segments to add to the ``needed`` ones, so that agreeing on (almost) empty ones alone is rare.

    Such segments say nothing. Their expected number in sets of ``size`` grows with
    the segments; the spare ones should exceed it by four standard deviations.
    """
    best = (-math.inf, 0)
    for spare in range(needed + 8):
        n = needed + spare
        empty = (1 - 1 / n) ** size
        if deletions:  # a single element counts as empty there
            empty += size / n * (1 - 1 / n) ** (size - 1)
        score = (spare + 1 - n * empty) / math.sqrt(n * empty + 0.01)
        if score >= 4:
            return spare
        best = max(best, (score, -spare))
    return -best[1]


def size_bands(percent: int, n_docs: int, largest: int = 1 << 40) -> list[Band]:
    """The bands of set sizes and how each is indexed, at the least expected cost per document.

    A set's larger partners lie in its own band or the next one.
    """

    def differ(high: int) -> int:  # most elements in which similar sets of at most this size differ
        return (100 - percent) * 2 * high // (100 + percent)

    low, high, bands = 1, 1, []
    while differ(high + 1) == 0:
        high += 1
    while low <= largest:
        apart, common = differ(high), min(1.0, SHARED_SHINGLES / high)
        choices = []
        for deletions, needed in ((False, apart + 1), (True, apart // 2 + 1)):
            # sets of a million shingles and more have room for spare segments in any case
            spare = spare_segments(needed, max(low * percent // 100, 1), deletions) if high < 1 << 20 else needed // 2
            n = needed + spare
            chance_meetings = SHARING * n_docs * n * common ** max(high / n - deletions, 1)
            choices.append((n + high * deletions + chance_meetings, Band(low, n, deletions, spare)))
        bands.append(min(choices)[1] if apart else Band(low, 0, False, 0))
        low, high = high + 1, (high + 1) * 100 // percent + 1
    return bands


class Sets(NamedTuple):
    """Distinct shingle hashes of some texts, text by text."""

    text: np.ndarray
    item: np.ndarray
    count: np.ndarray


def shingle_sets(texts: W.Texts, size: int) -> Sets:
    """The distinct runs of ``size`` words; a text with fewer words is one shingle, one without words has none."""
    found = W.find_words(texts, W.SPACE)
    hashes = W.hash_runs(texts.data, found.start, found.end)
    n_words = np.diff(found.bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    windows = W.hash_windows(hashes, size)
    inside = np.arange(len(windows)) + size <= found.bounds[text[: len(windows)] + 1]
    owner, item = [text[: len(windows)][inside]], [windows[inside]]
    for short in range(1, size):
        few = np.flatnonzero(n_words == short)
        if len(few):
            owner.append(few)
            item.append(W.hash_windows(hashes, short)[found.bounds[few]])
    text, item = np.concatenate(owner), np.concatenate(item)
    order = np.lexsort((item, text))
    text, item = text[order], item[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    text, item = text[fresh], item[fresh]
    return Sets(text, item, np.bincount(text, minlength=len(n_words)))


def set_keys(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit numbers per text that are equal for equal sets."""
    first, second = np.zeros(len(sets.count), np.uint64), np.zeros(len(sets.count), np.uint64)
    np.add.at(first, sets.text, W.mixed(sets.item))
    np.add.at(second, sets.text, W.mixed(sets.item ^ np.uint64(0x5851F42D4C957F2D)))
    return first, second


def parity_sketches(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of 64-bit words, text by text, and where each begins; no more bits of two differ than elements of the sets.

    A sketch has eight to sixteen bits per element up to FINE words, beyond that at least one,
    its length a power of two: the halves of a longer one, combined, are the sketch of half the length.
    """

    def words(per_word: int) -> np.ndarray:
        return 1 << np.ceil(np.log2(np.maximum(sets.count / per_word, 1))).astype(np.int64)

    length = np.maximum(np.clip(words(8), SHORT, FINE), words(64))
    begin = np.concatenate([[0], np.cumsum(length)])
    bit = W.mixed(sets.item ^ np.uint64(0x2545F4914F6CDD1D))
    sketches = np.zeros(begin[-1], np.uint64)
    place = begin[sets.text] + ((bit >> np.uint64(6)).astype(np.int64) & (length[sets.text] - 1))
    np.bitwise_xor.at(sketches, place, np.uint64(1) << (bit & np.uint64(63)))
    return sketches, begin


def short_sketches(sets: Sets) -> np.ndarray:
    """For each text SHORT 64-bit words like those of ``parity_sketches``, for sets of any size."""
    bit = W.mixed(sets.item ^ np.uint64(0x2545F4914F6CDD1D))
    sketches = np.zeros((len(sets.count), SHORT), np.uint64)
    np.bitwise_xor.at(sketches, (sets.text, ((bit >> np.uint64(6)) % np.uint64(SHORT)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return sketches


def signatures(sets: Sets, bands: list[Band], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries (text, signature) of the given sets."""
    lows = np.array([b.low for b in bands])
    own = np.searchsorted(lows, sets.count, "right") - 1
    following = np.minimum(own + 1, len(bands) - 1)
    reaches = (following > own) & (sets.count * 100 >= lows[following] * percent)  # a larger partner may lie there
    texts, found = [], []
    for k, (band, wanted) in enumerate(((own, sets.count > 0), (following, reaches & (sets.count > 0)))):
        segments = np.array([b.segments for b in bands])[band] * wanted
        halved = np.array([b.deletions for b in bands])[band]
        base = np.concatenate([[0], np.cumsum(segments)])
        used = segments[sets.text] > 0
        text, item = sets.text[used], W.mixed(sets.item[used] + np.uint64(0x632BE59BD9B4E019))
        place = base[text] + ((item >> np.uint64(32)) * segments[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums, held = np.zeros(base[-1], np.uint64), np.bincount(place, minlength=base[-1])
        np.add.at(sums, place, item)
        owner = np.repeat(np.arange(len(segments)), segments)
        name = W.mixed((band[owner].astype(np.uint64) << np.uint64(40)) + (np.arange(base[-1]) - base[owner]).astype(np.uint64) + np.uint64(1))
        # empty entries say nothing; they are needed only where all agreeing segments might be empty
        poor = np.bincount(owner, held <= halved[owner], minlength=len(segments)) > np.array([b.spare for b in bands])[band]
        entry = (held > 0) | poor[owner]
        texts.append(owner[entry])
        found.append(W.mixed(sums[entry] ^ name[entry]))
        less = halved[text] & ((held[place] > 1) | poor[text])
        texts.append(text[less])
        found.append(W.mixed((sums[place[less]] - item[less]) ^ name[place[less]]))
    return np.concatenate(texts), np.concatenate(found)


def _describe(shingle: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in W.text_groups(batch.column(1)):
                sets = shingle_sets(texts, shingle)
                keys = [pa.array(k.view(np.int64)) for k in set_keys(sets)]
                sketches, begin = parity_sketches(sets)
                no_longer = pa.array(np.diff(begin) == SHORT)  # than the short sketch, which says the same
                lists = pa.ListArray.from_arrays(begin.astype(np.int32), sketches.view(np.int64), mask=no_longer)
                short = [pa.array(c.copy().view(np.int64)) for c in short_sketches(sets).T]
                columns = [batch.column(0).slice(first, last - first), pa.array(sets.count), *keys, lists, *short]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "sketch", *SHORT_COLUMNS])

    return describe


def _index(shingle: int, bands: list[Band], percent: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)  # equal sets are indexed once per task
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, texts in W.text_groups(batch.column(1)):
                sets = shingle_sets(texts, shingle)
                keys, once = np.unique(set_keys(sets)[0], return_index=True)
                fresh = np.zeros(len(sets.count), bool)
                fresh[once[~np.isin(keys, seen)]] = True
                seen = np.union1d(seen, keys)
                kept = fresh[sets.text]
                text, found = signatures(Sets(sets.text[kept], sets.item[kept], sets.count * fresh), bands, percent)
                for at in range(0, len(text), 1 << 18):
                    part = slice(at, at + (1 << 18))
                    yield pa.RecordBatch.from_arrays([pa.array(found[part].view(np.int64)), pa.array(ids[first + text[part]])], ["entry", "doc_id"])

    return index


def _compare(shingle: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                sides = []
                for column in (2, 3):
                    rows = []
                    for _, _, texts in W.text_groups(part.column(column)):
                        sets = shingle_sets(texts, shingle)
                        rows += np.split(sets.item, np.cumsum(sets.count)[:-1])
                    sides.append(rows)
                similar = []
                for a, b in zip(*sides):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    similar.append(100 * common >= percent * (len(a) + len(b) - common))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return compare


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for documents with a unique bigint doc_id and text.

    Documents are linked when their sets of ``shingle``-word runs have a Jaccard
    similarity of ``percent`` / 100 or more; a component is named by its smallest
    id. Words are separated by white space and compared with A-Z in lower case.
    Texts without words are linked with nothing.
    """
    texts = docs.select("doc_id", "text")
    short = ", ".join(f"{c} long" for c in SHORT_COLUMNS)
    sets = stored(texts.mapInArrow(_describe(shingle), f"doc_id long, n_shingles long, key_a long, key_b long, sketch array<bigint>, {short}"), "shingle-sets")
    key = ["n_shingles", "key_a", "key_b"]
    leaders = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("leader"))
    sketches = sets.select("doc_id", "n_shingles", "sketch", *SHORT_COLUMNS)
    led = stored(sets.drop("sketch").join(leaders, key, "left").select("doc_id", "n_shingles", F.coalesce("leader", "doc_id").alias("leader")), "equal-sets")
    entries = texts.mapInArrow(_index(shingle, size_bands(percent, led.count()), percent), "entry long, doc_id long")
    index, links = _shared_entries(entries, led), None
    for found in _linked(index, sketches, texts, shingle, percent):
        links = found
    discard(index, sets)
    grouped = led if links is None else led.join(links, led["leader"] == links["node"], "left")
    name = F.col("leader") if links is None else F.coalesce("component", "leader")
    return grouped.select("doc_id", "n_shingles", name.alias("component_id"))


def _shared_entries(entries: DataFrame, led: DataFrame) -> DataFrame:
    """(entry, doc, n, place, first): the index entries with several different sets, ``n``, one of those with the same documents.

    Places follow the number of meetings that a document has in all entries, the most first; ``first`` is the document there.
    """
    together = Window.partitionBy("entry")
    met = entries.select("entry", "doc_id", F.min("doc_id").over(together).alias("low"), F.max("doc_id").over(together).alias("high")).where("low < high")
    rows = met.join(led, "doc_id").select("entry", F.col("leader").alias("doc")).distinct()
    members = Window.partitionBy("entry")
    named = rows.select("entry", "doc", F.bit_xor(F.xxhash64("doc")).over(members).alias("members"), F.count(F.lit(1)).over(members).alias("n")).where("n > 1")
    once = stored(named.groupBy("members", "n", "doc").agg(F.min("entry").alias("entry"), F.count(F.lit(1)).alias("times")), "shared-entries")
    meetings = once.groupBy("doc").agg(F.sum(F.col("times") * F.col("n")).alias("meetings"))
    order = Window.partitionBy("members", "n").orderBy(F.col("meetings").desc(), "doc")
    index = stored(once.join(meetings, "doc").select("entry", "doc", "n", F.row_number().over(order).alias("place"), F.first("doc").over(order).alias("first")), "index")
    discard(once)
    return index


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the larger sketches of two sets, if both have one, differ in no more bits than similar sets differ in elements.

    Similar sets' sketches have at most twice the other's length.
    """
    sketch_a, sketch_b = f"{a}.sketch", f"{b}.sketch"
    shorter = F.least(F.size(sketch_a), F.size(sketch_b))

    def halved(sketch: str) -> Column:
        both_halves = F.zip_with(F.slice(sketch, F.lit(1), shorter), F.slice(sketch, shorter + 1, shorter), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > shorter, both_halves).otherwise(F.col(sketch))

    apart = F.aggregate(F.zip_with(halved(sketch_a), halved(sketch_b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    near = (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))
    return F.col(sketch_a).isNull() | F.col(sketch_b).isNull() | near


def _look_similar(percent: int) -> str:
    """Whether the sets ``f`` and ``o`` may be similar by size and short sketch."""
    apart = " + ".join(f"bit_count(f.{c} ^ o.{c})" for c in SHORT_COLUMNS)
    most = f"{100 - percent} * (f.n_shingles + o.n_shingles)"
    return f"{100 + percent} * abs(f.n_shingles - o.n_shingles) <= {most} AND {100 + percent} * ({apart}) <= {most}"


def _met_first(index: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of the first document of an entry and another one there that may be similar by size and sketches.

    However many entries two documents share, they are one pair before anything is looked up for them.
    """
    pairs = index.where("place > 1").selectExpr("first AS a", "doc AS b").distinct()
    for columns, near in ((sketches.drop("sketch"), F.expr(_look_similar(percent))), (sketches.drop(*SHORT_COLUMNS), _may_be_similar("f", "o", percent))):
        pairs = pairs.join(columns.alias("f"), F.expr("a = f.doc_id")).join(columns.alias("o"), F.expr("b = o.doc_id")).where(near).select("a", "b")
    return pairs


def _met(first: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different groups that stand in one entry and may be similar by size and sketches.

    Both tables have entry, doc, place, group, n_shingles and the short sketch, and may have the larger one.
    """
    meet = F.expr(f"f.entry = o.entry AND f.place < o.place AND f.group <> o.group AND {_look_similar(percent)}")
    if "sketch" in others.columns:
        meet = meet & _may_be_similar("f", "o", percent)
    return first.alias("f").join(others.alias("o"), meet).selectExpr("f.doc AS a", "o.doc AS b")


def _linked(index: DataFrame, sketches: DataFrame, texts: DataFrame, shingle: int, percent: int) -> Iterator[DataFrame]:
    """Compare the documents of each entry with its first one, then with more, until no entry joins different groups.

    The first ones make no more pairs than the index has rows, so their sketches are looked up afterwards. Later
    pairs could be as many as the square of an entry: there the sketches go along, and only likely pairs are made.
    """
    labels, done, upto = None, 0, 1
    largest = index.agg(F.max("place")).first()[0] or 0
    together = Window.partitionBy("entry")
    while done + 1 < largest:
        if not done:
            pairs = _met_first(index, sketches, percent)
        else:
            now = index.where(F.col("n") > done + 1).select("entry", "doc", "place", F.col("doc").alias("group"))
            if labels is not None:
                now = now.join(labels, now["doc"] == labels["node"], "left").select("entry", "doc", "place", F.coalesce("component", "doc").alias("group"))
                now = now.select("*", F.min("group").over(together).alias("low"), F.max("group").over(together).alias("high")).where("low < high").drop("low", "high")
            now = now.join(sketches, F.col("doc") == F.col("doc_id"))
            pairs = _met(now.where((F.col("place") > done) & (F.col("place") <= upto)), now, percent).distinct()
        pairs = stored(pairs, "pairs")
        if not pairs.isEmpty():
            keyed = texts.select(F.col("doc_id").alias("key"), "text")
            one = join_some(keyed, pairs.select(F.col("b").alias("key"), "a"), "inner").selectExpr("a AS key", "key AS b", "text AS text_b")
            both = join_some(keyed, one, "inner", keys=pairs.select(F.col("a").alias("key"))).selectExpr("key AS a", "b", "text AS text_a", "text_b")
            found = stored(both.mapInArrow(_compare(shingle, percent), "a long, b long"), "similar")
            discard(pairs)
            if not found.isEmpty():
                # what is known of the groups takes one link for each document
                known = found if labels is None else labels.where("node <> component").selectExpr("node AS a", "component AS b").union(found)
                labels = components(known)
                yield labels
        done, upto = upto, upto * 16


def one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each group of similar ones.

    Ids may repeat or be NULL: rows are then told apart by numbers of their own. Of
    rows with equal id and text one is kept, whether the text has words or not.
    """
    keyed = packed(docs).withColumn("key", F.col("row.doc_id"))
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty():
        more = similar_groups(docs, shingle, percent).where("component_id <> doc_id").select(F.col("doc_id").alias("key"))
    else:
        keyed = stored(keyed.withColumn("key", F.monotonically_increasing_id()), "numbered")
        groups = similar_groups(keyed.select(F.col("key").alias("doc_id"), "text"), shingle, percent).withColumnRenamed("doc_id", "key")
        order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key").alias("order")
        rows = groups.join(keyed.select("key", order, F.xxhash64("row.doc_id", "text").alias("same")), "key")
        worded = F.col("n_shingles") > 0
        rows = stored(rows.select("key", "order", worded.alias("worded"), F.when(worded, F.col("component_id")).otherwise(F.col("same")).alias("group")), "groups")
        first = rows.groupBy("worded", "group").agg(F.min("order").alias("order")).select("order.key")
        more = rows.select("key").join(first, "key", "left_anti")
    return join_some(keyed, stored(more, "duplicates"), "left_anti").select(*columns_of(docs))
