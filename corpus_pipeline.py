"""Prepares a document corpus for training in five stages.

Toxic documents go, one of each group of near duplicates stays, documents with benchmark passages
go, personal data is replaced, and the rest is tokenized. Each stage reads what the one before has
written. Empty tables pass through. Columns that the documents have besides id and text stay as they
are, whatever their names; columns that a stage adds get an underscore where the name is taken.

Run it with `run(spark, folder)`; stages are written under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import byte_bpe, decontamination, jaccard_join, jobs, personal_data, toxicity
from encore.session import scratch_dir


def unused(docs: DataFrame, name: str) -> str:
    """The name, with underscores at its end where the documents have such a column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that score below the threshold."""
    found = unused(docs, "found")
    scored = docs.withColumn(found, toxicity.toxicity(
        F.col("text"), jobs.toxicity_index(spark, sf_dir)))
    return scored.filter(F.col(found)["score"] < jobs.TOXIC_FROM).drop(found)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key that is unique even where ids are null or repeated, and its name.

    They are written first, since a key made anew by each reader could differ.
    """
    path, key = f"{scratch_dir(spark, 'keyed')}/documents", unused(docs, "row_key")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group: that of the smallest id, or any if none has an id."""
    keyed, key = with_row_keys(spark, docs)
    # Only the key and the text go in, so no other column can clash with the operator's.
    groups = jaccard_join.near_duplicates(
        keyed.select(F.col(key).alias("row_key"), "text"), id_col="row_key").select("row_key", "component_id")
    several = groups.filter("row_key != component_id").select("component_id").distinct()
    members = (groups.join(several, "component_id", "left_semi")
               .join(keyed.select(F.col(key).alias("row_key"), "doc_id"), "row_key")
               .select("component_id", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                                "row_key").alias("member")).checkpoint())
    first = members.groupBy("component_id").agg(F.min("member").alias("member"))
    others = members.select("member.row_key").join(first.select("member.row_key"), "row_key",
                                                   "left_anti")
    return keyed.join(others.withColumnRenamed("row_key", key), key, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents without a benchmark passage."""
    keyed, key = with_row_keys(spark, docs)
    found = decontamination.find_items(keyed.select(F.col(key).alias("row_key"), "text"),
                                       jobs.table(spark, sf_dir, "benchmark"), doc_id="row_key")
    # The operator names its id column doc_id.
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias(key))
    return keyed.join(hit, key, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each span by its kind in brackets and counts the characters anew."""
    keyed, key = with_row_keys(spark, docs)
    found = personal_data.find_personal_data(
        keyed.select(F.col(key).alias("row_key"), "text"), id_col="row_key").filter(F.size("spans") > 0)
    spans = unused(keyed, "spans")
    joined = keyed.join(found.select(F.col("row_key").alias(key), F.col("spans").alias(spans)), key, "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        personal_data.redact(F.col("text"), F.col(spans)))
    return (joined.withColumn("text", text)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids and whether they decode to the text again."""
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file(jobs.BYTE_RANKS))
    coded = unused(docs, "coded")
    same = F.col(coded)["decoded"] == F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumn(coded, byte_bpe.encode_and_decode(F.col("text"), ranks)).withColumns({
        unused(docs, "token_ids"): F.col(coded)["ids"], unused(docs, "round_trip"): same}).drop(coded)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each from the written result before it."""
    docs = jobs.table(spark, sf_dir, "documents")
    out = scratch_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{out}/{place}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
