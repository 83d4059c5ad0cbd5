"""Corpus operations against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedforge.llm import chats, jobs, languages, leaks, mixing, pages, quality, repeats, similar, tokens, toxicity
from feedforge.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base, other, shared = prose(1, 120), prose(2, 300), prose(3, 60)
    texts = [base, base, base.replace(" ", "  ", 3) + " end", base + " " + shared, other + " " + shared, shared.upper(), None, "", " \n", "one", "ONE", "a a a a a a a a a"]
    texts += [other.replace(other.split()[150], "ähnlich", 1), "x" * 700, "é" * 250, prose(4, 9000), prose(4, 8990) + " über"]
    return [(i, text, "s", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, matches string").repartition(3)


def test_tokens_of_pieces_add_up(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        loaded = tokens.load_encoder(f.read())
    texts = [text or "" for _, text, *_ in rows] + ["a  b   c", "\n\n x", "  "]
    whole = [len(loaded[0].encode(text)) for text in texts]
    for limit in (1, 7, 1000):
        assert tokens.count_tokens(texts, loaded, limit) == whole


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, rows, size, percent):
    sets = {i: shingles(text, size) for i, text, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:  # smallest label spreads along links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = similar.similar_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_among_edited_copies(spark, size, percent):
    """Copies of one text with so many edits that some are similar to each other, but not to the first."""
    rng = random.Random(size)
    base = prose(3, 110).split()
    variants = [base]
    for _ in range(150):
        words = list(rng.choice(variants[-12:]))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        variants.append(words)
    texts = [" ".join(words) for words in variants]
    sets = [shingles(text, size) for text in texts]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    found = similar.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size, percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(expected))
    assert 1 < len(set(expected)) < len(texts)


def test_long_texts_with_a_common_passage_make_no_pairs(spark):
    """They all meet in the index; larger sketches tell them apart inside the join."""
    passage = [f"common{i}" for i in range(400)]
    texts = [" ".join(passage + [f"own{doc}_{i}" for i in range(1600)]) for doc in range(20)]
    texts.append(texts[0] + " end")
    schema = "doc_id long, n_shingles long, key_a long, key_b long, sketch array<bigint>, " + ", ".join(f"{c} long" for c in similar.SHORT_COLUMNS)
    sets = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").mapInArrow(similar._describe(4), schema)
    met = sets.select("*", F.lit(1).alias("entry"), F.col("doc_id").alias("doc"), F.col("doc_id").alias("place"), F.col("doc_id").alias("group"))
    assert [tuple(r) for r in similar._met(met, met, 85).collect()] == [(0, 20)]


def test_edited_copies_just_too_different_make_no_pairs(spark):
    """Copies of a short text, each with two edits of its own: any two are 76 % alike, which takes a fine sketch to see."""
    base = [f"word{i}" for i in range(150)]
    texts = [" ".join(f"edit{doc}" if i in (5 * doc + 5, 5 * doc + 75) else word for i, word in enumerate(base)) for doc in range(14)]
    texts.append(texts[0] + " end")
    schema = "doc_id long, n_shingles long, key_a long, key_b long, sketch array<bigint>, " + ", ".join(f"{c} long" for c in similar.SHORT_COLUMNS)
    sets = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").mapInArrow(similar._describe(5), schema)
    met = sets.select("*", F.lit(1).alias("entry"), F.col("doc_id").alias("doc"), F.col("doc_id").alias("place"), F.col("doc_id").alias("group"))
    assert [tuple(r) for r in similar._met(met, met, 80).collect()] == [(0, 14)]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 60)
    links = [*zip(chain, chain[1:]), *((999, i) for i in range(20, 60)), (5, 5), (7, 6), (6, 7), (6, 7)]
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys([999, *range(20, 60)], 20) | {5: 5, 6: 6, 7: 6}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_repeats_match_all_strings(docs, rows):
    texts = {i: (text or "").encode() for i, text, *_ in rows}
    seen = Counter(text[k : k + 200] for text in texts.values() for k in range(len(text) - 199))
    expected = {}
    for i, text in texts.items():
        gone = set()
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        expected[i] = bytes(b for k, b in enumerate(text) if k not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected
    assert repeats.without_repeats(docs).columns == docs.columns


def test_cuts_leave_other_characters_alone(spark):
    # Made-up texts with replacement characters; the repeated passage begins and ends inside characters.
    shared = prose(1, 60)
    rows = [(1, "a \ufffd b"), (2, f"x \ufffd é{shared}é y"), (3, f"z ĩ{shared}è \ufffd"), (4, f"€{shared}\U0001f600")]
    left = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "a \ufffd b", 2: "x \ufffd  y", 3: "z  \ufffd", 4: "€\U0001f600"}
    text = "é€\U0001f600a".encode()
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            assert repeats.whole_characters(text, a, b) == text[a:b].decode("utf-8", "ignore").encode()


def test_repeated_rows_stay_once(spark):
    """A document delivered twice is no repeated passage of itself, and an id used twice costs no other text."""
    one, two, other = prose(1, 120), prose(2, 120), prose(3, 120)
    rows = [(7, one), (7, one), (8, "short"), (8, "short"), (9, ""), (9, ""), (10, None), (5, two), (5, other), (3, other + " end"), (None, prose(4, 90)), (None, prose(5, 90)), (None, one)]
    left = similar.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = [(7, one), (8, "short"), (9, ""), (10, None), (5, two), (3, other + " end"), *rows[10:12]]
    assert Counter(map(tuple, left.collect())) == Counter(expected)
    assert Counter(map(tuple, repeats.without_repeats(left).collect())) == Counter((i, text or "") for i, text in expected)


def test_leaks_and_extra_columns(spark, docs, rows):
    items = [(1, " ".join(rows[4][1].split()[100:115])), (1, "one"), (2, prose(9, 20)), (None, "one"), (3, None), (4, "!?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(docs, benchmark).withColumn("hit", leaks.n_hit("matches")).collect()}
    assert {i: r.hit for i, r in found.items() if r.hit} == {4: 15, 12: 15, 9: 1, 10: 1}
    assert found[4].matches[0].asDict() == {"item_id": "1", "start": 100, "end": 115}
    kept = leaks.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 4 and kept.first().matches == "clash"
    assert leaks.find_leaks(docs, benchmark.limit(0)).where(F.size("matches") > 0).isEmpty()


def test_quality_measurements(docs, rows):
    for r in quality.rule_ledger(docs).collect():
        words = WORD.findall(rows[r.doc_id][1] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        twice = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
    assert {r.rule for r in quality.ablation(quality.rule_ledger(docs), "prose.1").collect()} == set(quality.POLICIES["prose.1"])


def test_chats_keep_longest_snapshot(spark):
    # Made-up conversations: 1 grows into 2, 3 repeats 2, 4 has odd turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yo"), (3, 0, "user", "hi"), (3, 1, "assistant", "yo"), (3, 1, "assistant", "yo"), (4, None, None, None)]
    out = chats.render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in out} == {(2, 2, 2), (4, 1, 1)}
    assert next(r.chat for r in out if r.conv_id == 2) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>"


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    sizes = [(i, draw.choice(["a", "b", "c", None]), draw.choice([0, 1, 5, 40, 300])) for i in range(2000)] + [(5000, "tiny", 10)]
    mixed = mixing.mix_sources(spark.createDataFrame(sizes, "doc_id long, source string, size long")).toPandas()
    assert len(mixed) == len(sizes) and mixed["copies"].between(0, 3).all()
    per = mixed.assign(taken=mixed["copies"] * mixed["size"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert ((per["taken"] - per["target"]).abs() <= 2).all()
    assert (per["target"] <= 3 * per["source_size"]).all() and abs(per["target"].sum() - mixed["size"].sum()) < 1


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_resharing_step_by_step(spark, seed):
    draw = random.Random(seed)
    sources = [None if k == 7 else f"s{k}" for k in range(8)]
    sizes = dict(zip(sources, [draw.choice([0, 1, 2, 3, 100, 200, 500]) for _ in sources])) if seed else {"a": 100, "b": 200}
    weight = {source: k % 3 + 1 for k, source in enumerate(sizes)}
    target, open_ = {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {source: left * weight[source] / sum(weight[x] for x in open_) for source in open_}
        full = {source for source in open_ if share[source] > 3 * sizes[source]}
        target |= {source: 3 * sizes[source] for source in full} if full else share
        open_ = open_ - full if full else set()
    rows = [(source, size) for source, size in sizes.items()]
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert found == pytest.approx(target)


def test_rates_follow_document_size():
    size, count = np.array([1.0, 10.0, 400.0]), np.array([50.0, 20.0, 3.0])
    words = (size * count).sum()
    for share in (0.01, 0.5, 1.0, 1.7, 2.9, 2.9999):
        rate = mixing.balanced_rates(size, count, share * words, 3)
        assert (rate * size * count).sum() == pytest.approx(share * words, rel=1e-6)
        assert (np.diff(rate) * (share - 1) >= 0).all() and rate.max() <= 3 + 1e-9
    assert rate[0] < rate[2]


def test_mix_keeps_documents_without_id(spark):
    rows = [(i if i % 2 else None, "s", prose(i, 20)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copies"]
    assert Counter((r.doc_id, r.source, r.text) for r in mixed.collect() if r.copies == 1) == Counter(rows)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("<p>a &amp; b<p>c", "a & b c"),
        ("<body><nav><a href=x>Menu</a></nav><article><h1>T</h1><p>One <b>two</b>three.</p><div class='comments'><p>Nice!</p></div></article><footer>F</footer>", "T One twothree."),
        ("<p>One.<a title=don't href='x>y'>Two</a> three.</p><p>It's four.", "One.Two three. It's four."),
        ("<script>var x='</p>';</script><div id=main><p>Long enough text.</p></div><div class=ad>Buy</div><foot", "Long enough text."),
    ],
)
def test_page_text(page, text):
    assert pages.main_text(page) == text


def test_page_text_in_several_containers():
    one, two, bare = prose(1, 150), prose(2, 120), prose(3, 90)
    links = "<ul>" + "".join(f"<li><a href=/{i}>Elsewhere {i}</a></li>" for i in range(9)) + "</ul>"
    parts = [f"<div>{''.join(f'<p>{text[i : i + 200]}</p>' for i in range(0, len(text), 200))}</div>" for text in (one, two)]
    page = f"<body><div>Log in</div>{links}<h1>T</h1>{parts[0]}<div>Short.</div>{links}{parts[1]}{bare}<br><div><p>The end.</p></div><div>{links}</div></body>"
    assert pages.main_text(page).replace(" ", "") == f"T{one}Short.{two}{bare}The end.".replace(" ", "")
    marked = f"<body><p>Log in</p><article>{parts[0]}</article><article>{parts[1]}</article></body>"
    assert pages.main_text(marked).replace(" ", "") == (one + two).replace(" ", "")


def test_page_text_in_forms():
    text = "".join(f"<p>{prose(i, 40)}</p>" for i in range(4))
    expected = " ".join(prose(i, 40) for i in range(4))
    search = "<form action=/find><label>Find</label><input name=q> Search all pages <button>Go</button></form>"
    for body in (text, f"<article>{text}</article>", f"<div>{text}</div>"):
        assert pages.main_text(f"<body><form id=form1><input type=hidden>{search}{body}<select><option>One</select></form></body>") == expected
        assert pages.main_text(f"<body><form class=newsletter><label>Mail</label><input>{body}</body>") == expected
        assert pages.main_text(f"<body>{search}{body}<form><legend>Vote</legend>Your vote counts.<input></form></body>") == expected


def test_languages_and_toxicity_on_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = jobs.toxic_documents(spark, tables).join(labels, "doc_id").groupBy("toxic").agg(F.avg(F.col("rejected").cast("int")).alias("share"))
    share = {r.toxic: r.share for r in judged.collect()}
    assert share[0] <= 0.02 and share[1] >= 0.5


def test_models_without_labels(spark, docs):
    none = docs.limit(0).withColumn("lang", F.lit("en"))
    assert languages.identify(docs, languages.train(none)).where(F.size("languages") > 0).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.remove_toxic(docs, toxicity.train(docs, labels, ["toxic"])).count() == docs.count()


def test_clashing_columns_and_empty_tables(spark):
    """Columns that share a name with a result give way to it; all others, dotted names too, come back as they were."""
    results = "n_tokens kept n_spans n_words word_chars n_symbols failed_rules matches languages p_toxic rejected _words _text _key key row start anchor may_be found spans n".split()
    names = [*results, "a.b", "c`d", "N_Lines"]
    clashing = [F.lit(f"was {name}").alias(name) for name in names]
    text = prose(1, 80)
    docs = spark.createDataFrame([(1, text, "en"), (2, text + " end", "en"), (3, None, None), (4, "", "en")], "doc_id long, text string, lang string").select("*", *clashing)
    items = spark.createDataFrame([("x", prose(1, 15))], "item_id string, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    chain, model = toxicity.train(docs, labels, ["toxic"]), languages.train(docs)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    operations = {
        ("n_tokens",): lambda d: tokens.with_token_counts(d, "text", model_file),
        ("kept", "n_spans"): repeats.remove_repeats,
        ("matches", "n_words"): lambda d: leaks.find_leaks(d, items),
        ("languages",): lambda d: languages.identify(d, model),
        ("p_toxic", "rejected"): lambda d: toxicity.score(d, chain),
        (*quality.MEASURES, "failed_rules"): quality.rule_ledger,
        ("text",): lambda d: pages.extract_text(d.withColumnRenamed("text", "html")),
    }
    for added, operation in operations.items():
        out = operation(docs)
        lower = {name.lower() for name in added}
        assert sorted(c.lower() for c in out.columns) == sorted({"doc_id", "lang", *(n.lower() for n in names)} - {"text"} | lower)
        for row in out.collect():
            assert all(row[name] == f"was {name}" for name in names if name.lower() not in lower)
        assert operation(docs.limit(0)).isEmpty()
    for stage in (similar.one_of_each, repeats.without_repeats, lambda d: leaks.remove_contaminated(d, items), lambda d: toxicity.remove_toxic(d, chain)):
        assert stage(docs).columns == docs.columns and stage(docs.limit(0)).isEmpty()
    mixed = corpus_pipeline.mix_sources(spark, docs.withColumn("source", F.lit("s")), "")
    assert mixed.columns == [*docs.columns, "source", "copies"] and {r._key for r in mixed.collect()} == {"was _key"}


def test_large_benchmarks_are_searched_in_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, prose(2, 300)[20 * i : 20 * i + 200]) for i in range(12)] + [(None, "one")], "item_id long, text string")

    def found() -> dict:
        return {r.doc_id: (r.n_words, sorted(r.matches, key=str)) for r in leaks.find_leaks(docs, items).collect()}

    whole = found()
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 500)
    assert found() == whole and len(whole[4][1]) >= 12 and [m.item_id for m in whole[9][1]] == [None]


def test_one_passage_in_many_surroundings(spark):
    """A passage that a third of all texts share, each time between other words."""
    shared = prose(1, 60)
    texts = [prose(100 + i, 40) + shared * (i % 3 == 0) + prose(1000 + i, 40) for i in range(240)]
    seen = Counter(text[k : k + 200] for text in texts for k in range(len(text) - 199))
    left = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        gone = {at for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for at in range(k, k + 200)}
        assert left[i] == "".join(c for k, c in enumerate(text) if k not in gone)


def test_empty_table(docs):
    empty = docs.limit(0)
    assert similar.one_of_each(empty).isEmpty() and repeats.without_repeats(empty).isEmpty() and quality.rule_ledger(empty).isEmpty()
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1).cast("long"))).isEmpty()
