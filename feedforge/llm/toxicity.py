"""Toxicity by a classifier chain: categories are predicted one after the other.

Each category has a linear model over the words that occur in a text. A later
model also gets the earlier categories' probabilities; while training these come
from models that have not seen the document (out-of-fold), so that the later model
learns how far they can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm import words as W
from feedforge.llm.store import columns_of, computed, others_of, packed

#: At most so many labelled documents are learned from, chosen by a hash of their id.
MOST_LABELLED = 12_000
FOLDS = 3
#: A word counts for a category only if its link with it is this many standard errors from chance.
SIGNIFICANT = 4.5
LEAST_TEXTS = 5


class Link(NamedTuple):
    category: str
    words: np.ndarray  # word hashes, sorted
    weights: np.ndarray
    earlier: np.ndarray  # weights of the earlier categories' log odds
    bias: float


class Chain(NamedTuple):
    links: list[Link]
    threshold: float  # of the last category


class Bags(NamedTuple):
    """Distinct word hashes of some texts, text by text."""

    text: np.ndarray
    word: np.ndarray
    n: int

    def some(self, chosen: np.ndarray) -> Bags:
        kept = chosen[self.text]
        return Bags((np.cumsum(chosen) - 1)[self.text[kept]], self.word[kept], int(chosen.sum()))


def odds(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -12, 12)))


def fit_link(category: str, bags: Bags, label: np.ndarray, earlier: np.ndarray) -> Link:
    """A logistic model over significant words and the earlier categories' log odds."""
    words, column = np.unique(bags.word, return_inverse=True)
    seen = np.bincount(column, minlength=len(words))
    hits = np.bincount(column, label[bags.text], minlength=len(words))
    share = label.mean() if len(label) else 0.0
    error = np.sqrt(np.maximum(seen * share * (1 - share) * (1 - seen / max(bags.n, 1)), 1e-9))
    chosen = (seen >= LEAST_TEXTS) & (np.abs(hits - seen * share) > SIGNIFICANT * error)
    place = np.cumsum(chosen) - 1
    kept = chosen[column]
    text, feature, n = bags.text[kept], place[column[kept]], int(chosen.sum())
    weights = np.zeros(n + earlier.shape[1] + 1)
    weights[-1] = odds(np.clip(share, 0.001, 0.999))
    dense = np.column_stack([earlier, np.ones(bags.n)])
    if 0 < share < 1:
        for _ in range(150):  # Newton steps on the diagonal, damped: features overlap
            z = np.bincount(text, weights[feature], minlength=bags.n) + dense @ weights[n:]
            p = chance(z)
            off, curve = label - p, p * (1 - p)
            slope = np.concatenate([np.bincount(feature, off[text], minlength=n), off @ dense]) - 1.0 * np.append(weights[:-1], 0)
            bend = np.concatenate([np.bincount(feature, curve[text], minlength=n), curve @ dense**2]) + 1.0
            step = 0.3 * slope / bend
            weights += step
            if np.abs(step).max() < 1e-4:
                break
    return Link(category, words[chosen], weights[:n], weights[n:-1], float(weights[-1]))


def apply_link(link: Link, bags: Bags, earlier: np.ndarray) -> np.ndarray:
    z = earlier @ link.earlier + link.bias
    if len(link.words) and len(bags.word):
        place = np.minimum(np.searchsorted(link.words, bags.word), len(link.words) - 1)
        hit = link.words[place] == bags.word
        z = z + np.bincount(bags.text[hit], link.weights[place[hit]], minlength=bags.n)
    return chance(z)


def fit_chain(bags: Bags, labels: dict[str, np.ndarray], folds: np.ndarray) -> Chain:
    """Fit the categories in the order of ``labels``; the threshold gives the last one the best F1 out of fold."""
    links, earlier = [], np.zeros((bags.n, 0))
    held = np.zeros(bags.n)
    for category, label in labels.items():
        held = np.zeros(bags.n)
        for fold in range(FOLDS):
            inside = folds != fold
            link = fit_link(category, bags.some(inside), label[inside], earlier[inside])
            held[~inside] = apply_link(link, bags.some(~inside), earlier[~inside])
        links.append(fit_link(category, bags, label, earlier))
        earlier = np.column_stack([earlier, odds(held)])
    order = np.argsort(-held, kind="stable")
    found = np.cumsum(label[order])
    f1 = 2 * found / (np.arange(1, bags.n + 1) + max(label.sum(), 1))
    f1[:-1][held[order][:-1] == held[order][1:]] = 0  # a threshold can't part equal scores
    best = int(np.argmax(f1)) if bags.n else 0
    threshold = (held[order[best]] + (held[order[best + 1]] if best + 1 < bags.n else 0)) / 2 if bags.n and label.any() else 2.0
    return Chain(links, float(threshold))


def word_bags(texts: W.Texts) -> Bags:
    found = W.find_words(texts, W.PUNCTUATION)
    hashes = W.hash_runs(texts.data, found.start, found.end)
    text = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(found.bounds))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return Bags(text[fresh], hashes[fresh], len(texts.bounds) - 1)


def train(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fit the chain for 0/1 columns ``categories`` of ``labels``, the one to decide by last.

    It learns from at most MOST_LABELLED documents, so what reaches the driver is
    bounded. Rows with a NULL among their labels are left out. Without any
    labelled document nothing counts as toxic.
    """
    decided = F.max(F.struct(*categories[::-1])).alias("label")  # of conflicting labels the highest counts
    known = labels.select("doc_id", *categories).dropna().groupBy("doc_id").agg(decided).select("doc_id", *[f"label.{c}" for c in categories])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *categories)

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for _, _, texts in W.text_groups(batch.column("text")):
                bags = word_bags(texts)
                words += [part.tobytes() for part in np.split(bags.word, np.searchsorted(bags.text, np.arange(1, bags.n)))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.binary()), *batch.columns[2:]], ["doc_id", "words", *categories])

    schema = rows.select("doc_id", F.lit(b"").alias("words"), *categories).schema
    sample = rows.mapInArrow(bag, schema).toPandas().sort_values("doc_id", kind="stable")
    each = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    bags = Bags(np.repeat(np.arange(len(each)), [len(w) for w in each]), np.concatenate([np.zeros(0, np.uint64), *each]), len(each))
    return fit_chain(bags, {c: (sample[c].to_numpy() > 0).astype(float) for c in categories}, np.arange(len(each)) % FOLDS)


def _scored(rows: DataFrame, chain: Chain, keep_text: bool = False) -> DataFrame:
    """Packed rows with the probabilities p_0, p_1, ... of the chain's categories and ``rejected``."""

    def predict(column: pa.Array) -> list[pa.Array]:
        parts = [np.zeros((0, len(chain.links)))]
        for _, _, texts in W.text_groups(column):
            bags = word_bags(texts)
            earlier = np.zeros((bags.n, 0))
            for link in chain.links:
                earlier = np.column_stack([earlier, odds(apply_link(link, bags, earlier))])
            parts.append(chance(earlier))
        p = np.concatenate(parts)
        return [*(pa.array(p[:, i]) for i in range(len(chain.links))), pa.array(p[:, -1] >= chain.threshold)]

    results = {f"p_{i}": "double" for i in range(len(chain.links))} | {"rejected": "boolean"}
    return computed(rows, results, lambda: predict, keep_text)


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` without the text, with one probability per category (p_<category>) and ``rejected``, decided by the last.

    A NULL or empty text has no words and gets the base rates. Columns named like one of these are replaced.
    """
    names = [f"p_{link.category}" for link in chain.links]
    chances = [F.col(f"p_{i}").alias(name) for i, name in enumerate(names)]
    return _scored(packed(docs), chain).select(*others_of(docs, *names, "rejected"), *chances, "rejected")


def remove_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The documents that the chain does not reject, with all their columns."""
    return _scored(packed(docs), chain, keep_text=True).where("NOT rejected").select(*columns_of(docs))
