"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. ``run`` stores every stage's result in the session's shared
folder before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import leaks, mixing, repeats, similar, toxicity
from feedforge.llm.jobs import TOXICITY_CHAIN
from feedforge.llm.store import columns_of, packed
from feedforge.session import stored
from feedforge.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, does not reject."""
    return toxicity.remove_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels"), TOXICITY_CHAIN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones (five-word shingles, 80 % alike)."""
    return similar.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand more than once among them; n_chars follows the text."""
    left = repeats.without_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no verbatim run of a benchmark item."""
    return leaks.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document taken, with its text and the number of copies. One without an id goes by its text."""
    key = F.coalesce("doc_id", F.xxhash64("text"))
    mixed = mixing.mix_sources(docs.select(key.alias("doc_id"), "source", mixing.n_words("text").alias("size")))
    taken = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").alias("copies"))
    rows = packed(docs).withColumn("key", F.coalesce("row.doc_id", F.xxhash64("text")))
    return rows.join(taken, F.col("key") == F.col("_taken")).select(*columns_of(docs.drop("copies")), "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix made of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
