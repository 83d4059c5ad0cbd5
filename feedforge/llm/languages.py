"""Language identification of texts that may mix languages.

Training counts byte trigrams per language over all labelled documents.
A document is then a mixture: each of its words comes from one language, with
the likelihood its trigrams give, and expectation-maximisation estimates the
languages' shares. A language joins the document's set only while the
likelihood gained is worth the added parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm import words as W
from feedforge.llm.store import computed, others_of, packed

#: Trigrams are hashed into so many bins.
BINS = 1 << 16
#: Every byte lies in three trigrams, so a word's trigrams say a third as much as they seem to.
WEIGHT = 1 / 3
#: Log-likelihood that a further language must add, per half log of the number of words.
PENALTY = 2.0
STEPS = 8
UNKNOWN = "und"
SHARES = "array<struct<lang:string,share:double>>"


class Model(NamedTuple):
    langs: list[str]
    log_chance: np.ndarray  # language x bin


def trigram_bins(data: np.ndarray) -> np.ndarray:
    """The bin of the trigram that begins at each byte (the last two see line ends behind the text)."""
    padded = np.concatenate([data, np.full(2, 10, np.uint8)]).astype(np.uint32)
    code = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def _apart(texts: W.Texts) -> W.Texts:
    """The texts with a line end after each, so that no trigram sees the next text."""
    n = len(texts.bounds) - 1
    data = np.full(len(texts.data) + n, 10, np.uint8)
    place = np.arange(len(texts.data)) + np.repeat(np.arange(n), np.diff(texts.bounds))
    data[place] = texts.data
    return W.Texts(data, texts.bounds + np.arange(n + 1))


def train(docs: DataFrame) -> Model:
    """Trigram counts per language from all rows of ``docs`` (text, lang) that have both.

    The counts are summed by Spark; the driver gets one number per language and
    bin at most (65,536 bins).
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.lower("text").alias("text"), "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                rows = batch.column("text").filter(pa.array(langs == lang))
                for _, _, texts in W.text_groups(rows):
                    counts = np.bincount(trigram_bins(_apart(texts).data), minlength=BINS)
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins)), pa.array(bins, pa.int32()), pa.array(counts[bins])], ["lang", "bin", "n"])

    sums = labelled.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    counts = np.zeros((len(langs), BINS))
    counts[np.searchsorted(langs, sums["lang"].to_numpy(str)) if len(sums) else [], sums["bin"].to_numpy(np.int64)] = sums["n"]
    smooth = counts + 0.5
    return Model(langs, np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32))


def word_likelihoods(texts: W.Texts, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each word its likelihood under each language, the best being 1, and where each text's words begin."""
    texts = _apart(texts)
    found = W.find_words(texts, W.SPACE)
    bins = trigram_bins(texts.data)
    if not len(found.start) or not model.langs:
        return np.zeros((0, len(model.langs))), found.bounds
    logs = np.stack([np.add.reduceat(chance[bins], found.start) for chance in model.log_chance], 1) * WEIGHT
    return np.exp(logs - logs.max(1, keepdims=True)).astype(np.float64), found.bounds


def mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text, from its ``allowed`` languages.

    ``first`` has each text's first word; every text has a word.
    """
    count = np.diff(np.append(first, len(likelihood)))
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        part = likelihood * np.repeat(share, count, 0)
        part /= np.maximum(part.sum(1, keepdims=True), 1e-300)
        share = np.add.reduceat(part, first) / count[:, None]
    each = np.log(np.maximum((likelihood * np.repeat(share, count, 0)).sum(1), 1e-300))
    return share, np.add.reduceat(each, first)


def language_shares(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text's set; 0 for all others."""
    n_langs = likelihood.shape[1]
    count = np.diff(np.append(first, len(likelihood)))
    full, _ = mixture(likelihood, first, np.ones((len(first), n_langs)))
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
    best, gained = mixture(likelihood, first, (rank < 1).astype(float))
    open_ = np.arange(len(first))
    for size in range(2, n_langs + 1):
        words = np.repeat(np.isin(np.arange(len(first)), open_), count)
        begin = np.cumsum(count[open_]) - count[open_]
        share, value = mixture(likelihood[words], begin, (rank[open_] < size).astype(float))
        better = value > gained[open_] + PENALTY * np.log(count[open_] + 1) / 2
        open_ = open_[better]
        best[open_], gained[open_] = share[better], value[better]
        if not len(open_):
            break
    return best


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``text`` replaced by ``languages``, its languages and their shares of words, largest first.

    The list is empty for NULL, for texts without any letter, and when the model knows no language.
    """
    type_ = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def predict(column: pa.Array) -> list[pa.Array]:
        out: list[list[dict]] = []
        for _, _, texts in W.text_groups(column):
            rows: list[list[dict]] = [[] for _ in texts.bounds[1:]]
            likelihood, bounds = word_likelihoods(texts, model)
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled) and model.langs:
                for row, shares in zip(filled, language_shares(likelihood, bounds[filled])):
                    order = np.argsort(-shares, kind="stable")
                    rows[row] = [{"lang": model.langs[i], "share": float(shares[i])} for i in order if shares[i] > 0]
            out += rows
        return [pa.array(out, type_)]

    lettered = packed(docs).withColumn("text", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")))
    return computed(lettered, {"languages": SHARES}, lambda: predict).select(*others_of(docs, "languages"), "languages")
