"""What reused Python workers keep between tasks stays bounded."""

import base64
import gc
import weakref

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from encore.llm import byte_bpe, jaccard_join, toxicity


def example_state(weight):
    return ({"bad": weight}, np.array([1]), np.array([1]), [{"bad": 1.0}])


def test_a_replaced_toxicity_index_is_freed():
    first = toxicity.worker_index("first", example_state(1.0))
    assert toxicity.worker_index("first", example_state(1.0)) is first
    first.score("bad text")
    seen = weakref.ref(first)
    del first
    toxicity.worker_index("second", example_state(2.0))
    gc.collect()
    assert seen() is None


def test_remembered_words_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 20_000)
    asked = []
    words = byte_bpe.WordIds(lambda word: asked.append(word) or word.encode())
    for i in range(2_000):
        assert words[f"word{i}"] == f"word{i}".encode()
        assert words["common"] == b"common"
        assert len(words) + len(words.older) <= 20_000 // byte_bpe.ENTRY_BYTES + 1
    assert asked.count("common") == 1
    long = "x" * (byte_bpe.LONGEST_REMEMBERED + 1)
    assert words[long] and long not in words


def test_other_operators_free_what_a_worker_remembers(spark):
    """Each batch tells how many rank files its worker still holds."""
    ranks = b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    texts = spark.range(64, numPartitions=16).select(F.col("id").cast("string").alias("text"))
    texts.select(byte_bpe.encode(F.col("text"), ranks).alias("ids")).write.format("noop").mode("append").save()

    @F.arrow_udf("int")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([byte_bpe.encoder.cache_info().currsize] * len(texts), pa.int32())

    assert texts.select(held("text").alias("held")).agg(F.max("held")).first()[0] == 1
    for _ in range(3):
        near = jaccard_join.shingle_columns(F.col("text"), 5, 75, True)
        texts.repartition(64).select(near.alias("s")).write.format("noop").mode("append").save()
    assert texts.select(held("text").alias("held")).agg(F.max("held")).first()[0] == 0
