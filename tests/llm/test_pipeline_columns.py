"""Every stage of the corpus pipeline keeps columns whose names its own work uses, and empty tables."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

NAMES = ["found", "row_key", "spans", "coded", "token_ids", "round_trip", "component_id", "id", "n_hit", "member"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_clashing_columns_and_empty_tables(spark, data_dir, name, stage):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    clashing = docs.withColumns({column: F.concat(F.lit(column), F.col("doc_id")) for column in NAMES})
    kept = stage(spark, clashing, root).select("doc_id", *NAMES).collect()
    assert kept
    for row in kept:
        assert all(row[column] == f"{column}{row.doc_id}" for column in NAMES)
    assert stage(spark, docs.limit(0), root).count() == 0
