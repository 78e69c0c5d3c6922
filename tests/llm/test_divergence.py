"""Source divergence against a plain count over small texts that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, least, top=10):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        lang, source, text = (value or "" for value in row)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in held[lang].items() if n >= least]
        own = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(c):
            whole = sum(c[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (c[term] + 2) // whole for term in kept}

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        q = shares(sum(own.values(), Counter()))
        p = {source: shares(c) for source, c in own.items()}
        for source in own:
            pairs = [(-sum(gap(p[source][t], p[other][t]) for t in kept), other.encode())
                     for other in own if other != source]
            terms = [(-gap(p[source][t], q[t]), t.encode()) for t in kept
                     if own[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank)
                          for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def made_rows():
    pick = random.Random(4)
    words = ["".join(pick.choices("abcéßXY\U0001f600", k=pick.randint(1, 4))) for _ in range(300)]
    rows = [("en", "a", None), ("en", "b", ""), (None, None, "1 2 3"), ("xx", "a", "rare"), ("xx", "b", "word"),
            ("en", "silent", "\x00 1,2"), ("de", "a", "x" * 5000 + " x")]
    for _ in range(400):
        source = pick.choice("aaaaaabcd") if pick.random() < .9 else None
        text = pick.choice((" ", "1", "-")).join(pick.choices(words[ord((source or "a")[0]) - 97:], k=pick.randint(1, 60)))
        rows.append((pick.choice(("en", "de", None)), source, text))
    return rows


@pytest.mark.parametrize("round_bytes", [divergence.ROUND_BYTES, 3000])
def test_divergence_equals_a_plain_count(spark, monkeypatch, round_bytes):
    monkeypatch.setattr(divergence, "ROUND_BYTES", round_bytes)
    monkeypatch.setattr(divergence, "SHARD_TERMS", 40)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(6)
    clashing = docs.select("*", F.lit("x").alias("term"), F.lit(1).alias("slot"), F.lit(2).alias("shard"))
    found = divergence.source_divergence(clashing, least=3).collect()
    assert sorted(map(tuple, found)) == plain_divergence(rows, 3)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_perfect_hashes_fill_every_slot_and_reject_other_terms():
    for size in (1, 2, 3, 50, 5000):
        terms = [f"term{i}".encode() for i in range(size)]
        displacements, slots = divergence.perfect_hash(terms)
        assert sorted(slots) == list(range(size))
        shard = {"shard": 0, "n_shards": 1, "displacements": displacements,
                 "terms": [terms[i] for i in np.argsort(slots)]}
        index = divergence.TermSlots([shard])
        assert list(index.find(terms)) == list(slots)
        assert set(index.find([b"other", b"", "é".encode()])) == {-1}


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([0, 10**15, 5 * 10**15]), 6 * 10**15 + 7
    expected = [1 + 10**9 * (int(c) + 2) // (total + 6) for c in counts]
    assert list(divergence.shares(counts, np.int64(total), 3)) == expected
