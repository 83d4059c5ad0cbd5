"""Phrase mining: frequent word sequences whose words keep together, for each language.

Every run of words gets a fingerprint, read off prefix sums of a polynomial over
the word hashes (Rabin-Karp). Tasks count fingerprints and the shuffle adds them
up. A phrase cannot be more frequent than the phrases inside it, so longer ones
are counted only where all shorter ones may be frequent. What may be frequent
tells a bitmap of fixed size: when it fills up, more is counted, but nothing is lost.

Different runs can share a fingerprint. So runs are counted by two independent
ones, together with a pointer to a text that holds the run. Words are read only
for the frequent phrases, from the text pointed at.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm import words as W
from feedforge.llm.store import join_some
from feedforge.session import discard, stored

#: Characters that end a run of words.
BREAKS = W.separators((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
GAPS = BREAKS | W.separators((0x20, 0x20), (0x09, 0x09))
#: Bits of the map of frequent phrases: 8 MB.
MAP_BITS = 1 << 26


class Runs(NamedTuple):
    """The words of some texts, with prefix sums to take the fingerprints of their runs from."""

    words: W.Words
    owner: np.ndarray  # text of each word
    salt: np.ndarray  # of each word: runs are alike only if their salts are
    piece: np.ndarray  # number of the piece that each word stands in
    sums: list[np.ndarray]
    back: np.ndarray

    def starts(self, size: int) -> np.ndarray:
        """Words that begin a run of ``size`` words within one piece."""
        further = max(size - 1, 0)
        return np.flatnonzero(self.piece[: max(len(self.piece) - further, 0)] == self.piece[further:])

    def fingerprints(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words beginning at ``at``."""
        sums = self.sums[which]
        return W.mixed((sums[at + size] - sums[at]) * self.back[at] + W.mixed(self.salt[at] + np.uint64(size)))


def runs(texts: W.Texts, salt: np.ndarray, *codes: np.ndarray) -> Runs:
    """``salt`` has a number for each text; each table of ``codes`` gives fingerprints of its own."""
    found = W.find_words(texts, GAPS)
    n = len(found.start)
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    breaks = np.cumsum(BREAKS[texts.data], dtype=np.int64)[found.start]
    fresh = np.ones(n, bool)
    fresh[1:] = (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])
    ahead = W.powers(W.STEP, n)
    sums = [np.append(np.uint64(0), np.cumsum(W.hash_runs(texts.data, found.start, found.end, c) * ahead)) for c in codes]
    return Runs(found, owner, salt[owner], np.cumsum(fresh), sums, W.powers(pow(W.STEP, -1, 1 << 64), n))


def _in_map(phrase: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    bit = phrase % np.uint64(MAP_BITS)
    return frequent[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1


def _columns(names: list[str], *values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in values], names)


def _count(sizes: Sequence[int], inner: int, frequent: np.ndarray | None):
    """Columns text, salt, key become phrase, check, n, place for runs of the given sizes whose inner runs of ``inner`` words may be frequent.

    A phrase may come in several rows, each with the key of some text that holds it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts, keys = (batch.column(i).to_numpy().view(np.uint64) for i in (1, 2))
            for rows, texts in W.text_parts(batch.column(0), BREAKS):
                found = runs(texts, salts[rows], W.FOLDED_CODES, W.CHECK_CODES)
                if frequent is not None:
                    may, at = np.zeros(len(found.owner), bool), found.starts(inner)
                    may[at] = _in_map(found.fingerprints(at, inner), frequent)
                for size in sizes:
                    at = found.starts(size)
                    if frequent is not None:
                        for step in range(size - inner + 1):
                            at = at[may[at + step]]
                    phrase = found.fingerprints(at, size)
                    order = np.argsort(phrase)
                    at, phrase = at[order], phrase[order]
                    check = found.fingerprints(at, size, 1)
                    fresh = np.ones(len(at), bool)
                    fresh[1:] = (phrase[1:] != phrase[:-1]) | (check[1:] != check[:-1])
                    first = np.flatnonzero(fresh)
                    n = np.diff(np.append(first, len(at)))
                    yield _columns(["phrase", "check", "n", "place"], phrase[first], check[first], n, keys[rows[found.owner[at[first]]]])

    return count


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A map of MAP_BITS bits, set where a phrase's fingerprint falls."""
    bit = F.expr(f"pmod(phrase, {MAP_BITS})")
    masks = phrases.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("mask")).toPandas()
    out = np.zeros(MAP_BITS // 64, np.uint64)
    out[masks["word"].to_numpy(np.int64)] = masks["mask"].to_numpy(np.int64).view(np.uint64)
    return out


def _read_phrases(longest: int):
    """Columns text, salt, wanted (fingerprints), lang become lang, phrase, check, text for each run that is wanted."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts, wanted, out = batch.column(1).to_numpy().view(np.uint64), batch.column(2), []
            for rows, texts in W.text_parts(batch.column(0), BREAKS):
                found = runs(texts, salts[rows], W.FOLDED_CODES, W.CHECK_CODES)
                for size in range(longest + 1):
                    at = found.starts(size)
                    phrase, check = found.fingerprints(at, size), found.fingerprints(at, size, 1)
                    bounds = np.searchsorted(found.owner[at], np.arange(len(rows) + 1))
                    for k, row in enumerate(rows):
                        some, first = np.unique(phrase[bounds[k] : bounds[k + 1]], return_index=True)
                        for i in first[np.isin(some, wanted[int(row)].values.to_numpy().view(np.uint64))] + bounds[k]:
                            low = found.words.start[at[i]]
                            high = found.words.end[at[i] + size - 1] if size else low
                            words = texts.data[low:high].tobytes().lower().split()
                            out.append((int(row), phrase[i], check[i], b" ".join(words).decode(errors="replace")))
            row, phrase, check, text = zip(*out) if out else ((), (), (), ())
            keys = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in (phrase, check)]
            yield pa.RecordBatch.from_arrays([batch.column(3).take(pa.array(row, pa.int64())), *keys, pa.array(text, pa.string())], ["lang", "phrase", "check", "text"])

    return read


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """(lang, text, n): all runs of up to ``longest`` words that stand ``least`` times or more in the texts of a language.

    ``docs`` has doc_id, text and lang, each of which may be NULL or repeat. Letters
    A-Z count as lower case; words are separated by blanks and tabs, and runs end
    at line ends and ``.,;:!?``. Overlapping places all count. The empty text
    stands once at every word: its n is the number of words.
    """
    lang = F.coalesce("lang", F.lit("und"))
    # keys go with every count, so they are short: where texts share one, all of them are read
    key = F.xxhash64("doc_id", lang, "text").bitwiseAND(F.lit(0xFFFFFFFF))
    texts = docs.where("text IS NOT NULL").select("text", F.xxhash64(lang).alias("salt"), key.alias("key"), lang.alias("lang"))
    parts = []
    for inner, sizes in ((0, (0, 1)), (1, (2,)), (2, range(3, longest + 1))):
        count = _count([size for size in sizes if size <= longest], inner, _bitmap(parts[-1]) if parts else None)
        counts = texts.select("text", "salt", "key").mapInArrow(count, "phrase long, check long, n long, place long")
        counts = counts.groupBy("phrase", "check").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
        parts.append(stored(counts.where(F.col("n") >= least), "phrase-counts"))
    counts = reduce(DataFrame.union, parts)
    wanted = stored(counts.groupBy(F.col("place").alias("key")).agg(F.collect_list("phrase").alias("wanted")), "phrase-places")
    read = join_some(texts, wanted, "inner").select("text", "salt", "wanted", "lang").mapInArrow(_read_phrases(longest), "lang string, phrase long, check long, text string")
    found = stored(counts.join(read.distinct(), ["phrase", "check"]).select("lang", "text", "n"), "phrases")
    discard(*parts, wanted)
    return found


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    Columns: lang, rank, phrase, a, l, r, n, score. A phrase of 2 to ``longest`` words
    found ``a`` >= ``least`` times is cut in two where that makes the score
    1000 * a * n / (l * r), rounded down, the lowest (at the first such place). l and r
    are how often the halves occur, n the words of the language. A phrase inside a
    longer one that has ``covered`` percent of its occurrences is left out. Order: score, then a,
    both descending, then the phrase. See ``frequent_phrases`` for what counts as a phrase.
    """
    phrases = frequent_phrases(docs, least, longest)
    words = phrases.where("text <> ''").select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), F.split("text", " ").alias("words"))
    candidates = words.where(F.size("words") > 1)

    def joined(first: str, length: str) -> str:
        return f"array_join(slice(words, {first}, {length}), ' ')"

    cuts = candidates.select("*", F.expr("explode(sequence(1, size(words) - 1))").alias("k"))
    cuts = cuts.selectExpr("lang", "phrase", "a", "k", f"{joined('1', 'k')} AS first", f"{joined('k + 1', 'size(words) - k')} AS rest")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("text").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.join(phrases.where("text = ''").select("lang", "n"), "lang")
    exact = {c: f"CAST({c} AS DECIMAL(18, 0))" for c in "alrn"}
    score = F.expr(f"CAST(1000 * {exact['a']} * {exact['n']} AS DECIMAL(38, 0)) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = words.where(F.size("words") > 2).select("lang", "a", "words", F.expr("explode(sequence(2, size(words) - 1))").alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.expr("explode(sequence(1, size(words) - length + 1))").alias("at"))
    longer = inner.groupBy("lang", F.expr(joined("at", "length")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"within IS NULL OR 100 * within < {covered} * a"))
    order = F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
