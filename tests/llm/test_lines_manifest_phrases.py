"""Common lines, the dataset manifest and phrase mining against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedforge.llm import lines, manifest, phrases
from feedforge.llm import words as W

COLUMNS = "doc_id long, text string, lang string, n_lines string, `a.b` string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts over few words, with NULLs, repeated rows and ids, other white space and other alphabets."""
    draw = random.Random(2)
    words = ["the", "The", "end", "É", "é", "of", "a", "\x1f", "ß"]
    marks = [" ", " ", " ", "  ", "\t", "\n", "\n", "\r\n", "\x0b", ", ", ". ", "\n\n", " \n "]
    texts = ["".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(1, 60))) for _ in range(120)]
    texts += [None, "", "\n", " ", "the end of", "THE END OF\n"] + ["a of a of a\nx"] * 9 + ["the end\n" * 3000]
    out = [(i, text, draw.choice(["en", "fr", None]), "clash", None) for i, text in enumerate(texts)]
    return out + out[:5] + [(None, texts[3], "en", None, "x"), (None, None, None, None, None), (7, "another text", "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def test_long_texts_are_cut_only_at_ends():
    ends = W.separators((0x0A, 0x0A))
    texts = ["ab\n" * 50, None, "x" * 90, "", "abc\n\n" + "y" * 70 + "\nz\n", "q"]
    for size in (1, 7, 64, 1000):
        parts = defaultdict(list)
        for found, part in W.text_parts(pa.array(texts, pa.string()), ends, size):
            for k, row in enumerate(found):
                parts[int(row)].append(part.data[part.bounds[k] : part.bounds[k + 1]].tobytes().decode())
        assert [("\n".join(parts[i])) for i in range(len(texts))] == [text or "" for text in texts]


@pytest.mark.parametrize("least", [2, 10])
def test_common_lines(monkeypatch, docs, rows, least):
    monkeypatch.setattr(W.text_parts, "__defaults__", (1 << 12,))  # so that the longest text comes in parts
    keys = [[lower(line).strip(" \t\n\x0b\x0c\r") for line in (text or "").split("\n")] for _, text, *_ in rows]
    common = {key for key, n in Counter(key for own in keys for key in set(own)).items() if key and n >= least}
    expected = Counter()
    for (doc_id, text, *_, dotted), own in zip(rows, keys):
        kept = [line for line, key in zip((text or "").split("\n"), own) if key not in common]
        left = text if len(kept) == len(own) else "\n".join(kept)
        expected[doc_id, left, len(own), len(own) - len(kept), dotted] += 1
    found = lines.drop_common_lines(docs, least).select("row.doc_id", "text", "n_lines", "n_dropped", F.col("row")["a.b"])
    assert Counter(map(tuple, found.collect())) == expected
    assert docs.sparkSession.catalog.listTables(pattern="lines_*") == []


def test_line_index_over_many_batches(spark):
    draw = random.Random(4)
    index, counts = lines.LineIndex(spark, "lines_test", 5), Counter()
    for _ in range(7):
        batch = [(draw.randrange(30), 0) for _ in range(25)]
        counts.update(batch)
        index.add(spark.createDataFrame(batch, "a long, b long"))
    assert {tuple(r) for r in index.common().collect()} == {key for key, n in counts.items() if n >= 5}
    assert len(index.runs()) == 3 and len(index.runs(1)) == 2  # seven runs, six of them merged by threes
    index.drop()
    assert not index.runs()


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf its siblings on the left and right, level by level."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, leaves = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k : k + 8]
            for j, own in enumerate(below[k : k + 8]):
                for i in own:
                    proofs[i].append((run[:j], run[j + 1 :]))
            parents.append(digest(*run))
            leaves.append([i for own in below[k : k + 8] for i in own])
        nodes, below = parents, leaves
    return nodes[0], proofs


@pytest.mark.parametrize("n_groups", [3, 70])
def test_manifest(spark, docs, rows, n_groups):
    if n_groups > 3:
        rows = [(i, f"t{i}", f"l{i % n_groups}", None, None) for i in range(150)]
        docs = spark.createDataFrame(rows, COLUMNS)
    leaves = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        leaves[lang].append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for *_, leaf in sorted(leaves[lang])]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    expected = Counter()
    for lang, upper in zip(langs, above):
        for (_, _, leaf), proof in zip(sorted(leaves[lang]), trees[lang][1]):
            siblings = "".join(d for left, right in proof + upper for d in left + right)
            expected[lang, leaf, trees[lang][0], root, digest(siblings)] += 1

    named = docs.withColumn("digest", manifest.row_digest(F.col("doc_id"), F.col("text")))
    found = manifest.manifest(named, "lang", ["doc_id"])
    assert Counter(map(tuple, found.select("row.lang", "leaf", "subroot", "root", manifest.proof_digest("proof")).collect())) == expected
    assert found.where(manifest.folded("leaf", "proof") != F.col("root")).isEmpty()
    assert found.where(manifest.folded(F.sha2(F.concat("leaf", F.lit("x")), 256), "proof") == F.col("root")).isEmpty()


@pytest.mark.parametrize(("least", "covered", "map_bits"), [(3, 100, 1 << 26), (12, 60, 64)])
def test_collocations(monkeypatch, docs, rows, least, covered, map_bits):
    monkeypatch.setattr(phrases, "MAP_BITS", map_bits)  # with 64 bits the map fills up
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    expected = []
    for lang, own in counts.items():
        n = sum(count for phrase, count in own.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in often.items():
            longer = [b for other, b in often.items() if len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))]
            if not any(100 * b >= covered * a for b in longer):
                score, k = min((1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:20], 1)]
    found = phrases.collocations(docs, least, covered=covered, top=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_words_that_share_a_fingerprint_are_counted_apart_at_once(monkeypatch):
    """Each pass gives both fingerprints, so that frequent phrases need not be counted again."""
    monkeypatch.setattr(W, "FOLDED_CODES", W.FOLDED_CODES * 0)  # words of the same length now share the first one
    batch = pa.RecordBatch.from_pydict({"text": ["ab cd ab, ab", "cd"], "salt": [5, 5], "key": [1, 2]})
    (counts,) = phrases._count((1,), 0, None)([batch])
    apart = defaultdict(list)
    for row in counts.to_pylist():
        apart[row["phrase"], row["check"]].append((row["n"], row["place"]))
    assert len({phrase for phrase, _ in apart}) == 1
    assert sorted(sum(n for n, _ in found) for found in apart.values()) == [2, 3]
    assert {place for found in apart.values() for _, place in found} <= {1, 2}


def test_empty_tables(docs):
    empty = docs.limit(0)
    assert lines.drop_common_lines(empty).isEmpty() and phrases.collocations(empty).isEmpty()
    assert manifest.manifest(empty.withColumn("digest", F.lit("")), "lang", ["doc_id"]).isEmpty()


def test_counts_above_64_bits(spark):
    """The score's factors may pass 64 bits; it must still be exact."""
    a, n, left = 10**12 + 7, 10**16 + 1, 3 * 10**12
    exact = spark.sql(f"SELECT CAST(1000 * CAST({a} AS DECIMAL(18,0)) * CAST({n} AS DECIMAL(18,0)) AS DECIMAL(38,0)) div (CAST({left} AS DECIMAL(18,0)) * CAST({a} AS DECIMAL(18,0))) AS s")
    assert exact.first().s == 1000 * a * n // (left * a)
