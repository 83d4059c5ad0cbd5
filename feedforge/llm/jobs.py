"""Ready-to-run jobs: functions of (spark, tables_dir) over stored tables, each one DataFrame out."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import chats, languages, leaks, lines, manifest, mixing, pages, phrases, quality, repeats, similar, tokens, toxicity
from feedforge.tables import read_table

#: Longest text, in tokens, that a training window holds.
CONTEXT_TOKENS = 4096


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return tokens.with_token_counts(sized, "text", model).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def rendered_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation once, at its longest, rendered for training."""
    return chats.render_conversations(read_table(spark, tables_dir, "conversations"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.n_words("text").alias("size"))
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and whether the prose policy keeps it."""
    ledger = quality.rule_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base_failed = ~quality.passes("base.1")
    return ledger.select("*", base_failed.alias("base_failed"), (~base_failed & quality.passes("prose.1")).alias("kept"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and from which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        leaks.n_hit("matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = pages.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of those that name theirs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = languages.train(docs.where("NOT held_out"))
    found = languages.identify(docs.select("doc_id", "held_out", "text"), model)
    main = F.try_element_at("languages", F.lit(1))
    return found.select(
        "doc_id",
        "held_out",
        F.coalesce(main["lang"], F.lit(languages.UNKNOWN)).alias("lang_pred"),
        F.least(F.coalesce(main["share"], F.lit(0.0)), F.lit(1.0)).alias("score"),
        "languages",
    )


#: Label columns in the order of the chain: poor writing first, as it tells something about abuse.
TOXICITY_CHAIN = ["quality", "toxic"]


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, and whether it is rejected for that."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels"), TOXICITY_CHAIN))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to (four-word shingles, 85 % alike)."""
    return similar.similar_groups(read_table(spark, tables_dir, "documents"), shingle=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand more than once in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    left = repeats.remove_repeats(docs)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    left = lines.drop_common_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), least=10)
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proofs of every document, tried out on a copy in which a third of the texts lost their capitals."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.col("text")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*fields, text).alias("digest"), manifest.row_digest(*fields, tampered).alias("claimed"))
    proven = manifest.manifest(leaves, "lang", ["doc_id"])
    checked = proven.withColumn("folded_root", manifest.folded("row.claimed", "proof"))
    return checked.select(
        "row.doc_id", "leaf", "subroot", "root", manifest.proof_digest("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), least=100)
