"""Quality rules kept in a ledger of failure bits.

`ledger` measures each text once, tests every rule once and stores the outcome as bits beside the
measurements. A policy is a named set of rules. Applying one, or asking what each of its rules
removes alone, reads only the bits, so a new policy needs no second look at the texts.

Null and empty texts measure 0 throughout and fail `few_words`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.text import SPACED_WORD, words

SYMBOLS = r"[#*$%&|<>]"


def share_above(part: str, whole: str, percent: int) -> Column:
    return 100 * F.col(part) > percent * F.col(whole)


# Each rule fails a document where it is true. A rule's place is its bit: add new ones at the end.
RULES = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: share_above("n_repeat_words", "n_words", 50),
    "many_symbols": lambda: share_above("n_symbols", "n_words", 25),
    "repeated_lines": lambda: share_above("n_dup_lines", "n_lines", 50),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "shouting": lambda: share_above("n_exclaimed", "n_words", 30),
}
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "web": tuple(RULES),
}


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    return sum(map(rule_bit, POLICIES[policy]))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside 3-word phrases that the text holds twice or more."""
    w, phrases, ranked, starts = map(F.col, ("_words", "_phrases", "_ranked", "_starts"))
    docs = docs.withColumn("_phrases", F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda word, i: F.concat_ws(" ", word, F.get(w, i + 1), F.get(w, i + 2))))
    # Equal phrases stand side by side once sorted; most texts have none and skip the sort.
    docs = docs.withColumn("_ranked", F.when(
        F.size(F.array_distinct(phrases)) < F.size(phrases),
        F.array_sort(F.transform(phrases, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))))
    docs = docs.withColumn("_starts", F.array_sort(F.transform(
        F.filter(ranked, lambda x, i: (F.get(ranked, i - 1)["p"] == x["p"])
                 | (F.get(ranked, i + 1)["p"] == x["p"])), lambda x: x["i"])))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, i: F.struct((done["n"] + i + 3 - F.greatest(done["end"], i)).alias("n"),
                                 (i + 3).alias("end")))["n"]
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its measurements; other columns are left out."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD))
    docs = docs.select(F.col(id_col), text.alias("_text"), words(text).alias("_words"),
                       lines.alias("_lines"))
    n_lines = F.size("_lines")

    def found(pattern: str) -> Column:
        return F.size(F.split("_text", pattern, -1)) - 1

    return repeated_words(docs).select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        found(SYMBOLS).cast("long").alias("n_symbols"),
        found("!+").cast("long").alias("n_exclaimed"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and `failed`, the bits of the rules that each document fails."""
    bits = (F.when(test(), F.lit(rule_bit(rule))).otherwise(0) for rule, test in RULES.items())
    return measure(docs, id_col, text_col).withColumn(
        "failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    broken = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    per_rule = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(rule_bit(rule)).alias("bit"))
        for rule in POLICIES[policy])))
    counts = rows.groupBy(broken.alias("broken")).count().select("broken", "count",
                                                                 per_rule.alias("r"))
    failing = F.col("broken").bitwiseAND(F.col("r.bit")) != 0
    return counts.groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(failing, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("broken") == F.col("r.bit"), F.col("count"))),
                   F.lit(0)).alias("n_removed_alone"))
