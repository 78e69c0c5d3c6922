"""Corpus jobs over a folder of tables: one result row per document, with digests of long values."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    byte_bpe,
    chat_format,
    collocations,
    decontamination,
    divergence,
    jaccard_join,
    licenses,
    personal_data,
    quality_rules,
    repeats,
    token_count,
    toxicity,
)
from encore.session import checkpoint_root

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
TOXIC_FROM = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # a local session without a checkpoint folder gets one here
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hashed(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage of 10 words, and the items."""
    found = decontamination.find_items(table(spark, root, "documents"),
                                       table(spark, root, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"),
        hashed(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document, and what they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS))
    coded = table(spark, root, "documents").select(
        "doc_id", byte_bpe.encode_and_decode(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        hashed(F.array_join(F.col("coded.ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hashed(F.col("coded.decoded")).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failed rules as bits, and the verdict of the policy for web text."""
    rows = quality_rules.ledger(table(spark, root, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~quality_rules.passes("base")).alias("base_failed"),
                       quality_rules.passes("web").alias("kept"), "failed")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts of the fixed formats, and all spans."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = (F.size(F.filter("fixed", lambda s: s["kind"] == F.lit(kind))).cast("long")
              .alias(f"n_{kind}") for kind in personal_data.FORMATS)
    return found.select("doc_id", *counts, hashed(listed("fixed")).alias("base_sha256"),
                        listed("spans").alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_index(spark: SparkSession, root: str) -> toxicity.ExampleIndex:
    return toxicity.fit(table(spark, root, "documents"),
                        table(spark, root, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document with the nearest labelled examples as evidence."""
    found = toxicity.toxicity(F.col("text"), toxicity_index(spark, root)).alias("found")
    rows = table(spark, root, "documents").select("doc_id", found)
    return rows.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                       "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int")
                       .alias("predicted"), "found.evidence")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    vocabulary = token_count.read_vocabulary(tokenizer_file(WORD_VOCABULARY))
    rows = table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count.count_tokens(F.col("text"), vocabulary).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_phrase_removal(spark: SparkSession, root: str) -> DataFrame:
    """Words left of each document without passages of 13 words that an earlier one has."""
    return repeats.remove_repeats(table(spark, root, "documents"), repeats.WORDS).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed",
        hashed(F.col("kept")).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left of each document without strings of 50 bytes that an earlier one has."""
    return repeats.remove_repeats(table(spark, root, "documents"), repeats.BYTES).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
        hashed(F.col("kept")).alias("kept_sha256"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return table(spark, root, "documents").select(
        "doc_id", licenses.scan_licenses(F.col("text")).alias("notices"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by shared word 5-grams, named by their smallest id."""
    return jaccard_join.near_duplicates(table(spark, root, "documents"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations written in the chat format, and digests of what is read back from it.

    `rows` holds a row for each turn: conv_id, turn, role, text.
    """
    record = F.to_variant_object(F.struct("role", "text"))
    turns = rows.select("conv_id", "turn", chat_format.canonical_turns(record).alias("turns"))
    chats = chat_format.gather_turns(turns, "conv_id", "turn").select(
        "conv_id", chat_format.write_chat(F.col("turns")).alias("chat"))
    formatted = F.col("chat.formatted")
    back = chats.select("conv_id", chat_format.read_chat(formatted).alias("turns"),
                        chat_format.loss_text(formatted, F.col("chat.loss")).alias("loss"),
                        F.char_length(formatted).cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       hashed(listed).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       hashed(F.col("loss")).alias("loss_sha256"), "formatted_chars")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart."""
    return divergence.source_divergence(table(spark, root, "documents"))
