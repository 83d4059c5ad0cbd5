"""Quality rules as a ledger: every rule is evaluated once and its outcome kept as a bit.

``rule_ledger`` stores the measurements and one failure bit per rule. Policies
are versioned sets of rules, applied to the stored bits without another look at
the texts, and ``ablation`` tells what each rule of a policy alone removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm.store import others_of, packed

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Rule name -> the condition under which a text fails it, on the measurements. Bit i is the i-th rule:
#: append new rules at the end, so that stored ledgers keep their meaning.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
#: Policy name and version -> its rules.
POLICIES = {
    "base.1": ("few_words", "repeated_windows"),
    "prose.1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "word_length"),
}


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by measurements; a NULL text has no words and no lines.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (equal to an earlier one) and n_repeat_words (words inside
    three-word windows that occur twice or more in the text). Columns with these
    names, or named failed_rules, are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    parts = packed(docs).select(
        "row",
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "").alias("_lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    # (hash, start) of each window, sorted: equal windows stand side by side
    size = F.size("_words")
    windows = parts.select(
        "*",
        F.when(
            size >= 3,
            F.transform(
                F.arrays_zip(
                    F.slice("_words", F.lit(1), size - 2).alias("a"), F.slice("_words", F.lit(2), size - 2).alias("b"), F.slice("_words", F.lit(3), size - 2).alias("c")
                ),
                lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("at")),
            ),
        ).alias("_windows"),
    )
    ordered = windows.withColumn("_sorted", F.sort_array("_windows")).drop("_windows")
    n = F.size("_sorted")
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,at:int>")), F.slice("_sorted", F.lit(1), F.greatest(n - 1, F.lit(0))))
    after = F.slice("_sorted", F.lit(2), F.greatest(n - 1, F.lit(0)))
    neighbours = F.arrays_zip(F.col("_sorted").alias("x"), before.alias("p"), after.alias("q"))
    repeated = F.when(
        n > 1,
        F.transform(
            F.filter(neighbours, lambda t: (t["x"]["h"] == t["p"]["h"]).eqNullSafe(True) | (t["x"]["h"] == t["q"]["h"]).eqNullSafe(True)),
            lambda t: t["x"]["at"],
        ),
    )
    starts = ordered.withColumn("_at", F.sort_array(F.coalesce(repeated, F.array().cast("array<int>")))).drop("_sorted")
    # a window adds the words that the one before it did not cover
    gaps = F.zip_with("_at", F.concat(F.array(F.lit(-3)), "_at"), lambda at, before: F.when(at.isNotNull(), F.least(at - before, F.lit(3))))
    return starts.select(
        *others_of(docs, *MEASURES, "failed_rules"),
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + F.coalesce(gap, F.lit(0))).alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every text and ``failed_rules``, a bigint with one bit per failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed_rules", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row meets every rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only this rule removes."""
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    each = counts.select("bits", "n", rules.alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.expr("bits & r.bit") != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.expr("bits = r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )
