"""Collocations against a plain count over small texts that the tests make up."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from encore.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, top, covered=80):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    found = []
    for lang, f in counts.items():
        several = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in several.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if 100 * a >= covered * several[p[i:i + k]]}
        scored = []
        for phrase, a in several.items():
            if phrase not in inside:
                score, _, left, right = min(
                    (2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                    for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_texts():
    pick = random.Random(3)
    vocabulary = ["the", "The", "of", "é", "\x1cx", "#", "new york", "\U0001f600", "a-b", "to", "be"]
    texts = [(None, None), ("en", ""), ("en", " \t\n.,"), ("de", "the " * 3000), (None, "to be " * 40)]
    for i in range(300):
        words = pick.choices(vocabulary, k=pick.randint(1, 60))
        text = "".join(word + pick.choice((" ", " ", "\t ", ", ", "\n", "\x0b")) for word in words)
        texts += [(pick.choice(("en", "de", None)), text)] * pick.choice((1, 1, 5))
    return texts


def test_collocations_equal_a_plain_count(spark):
    rows = made_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    clashing = docs.select("*", F.lit("x").alias("chunk"), F.lit(1).alias("n"), F.lit(2).alias("f"))
    for least, top in ((5, 10_000), (40, 3)):
        found = collocations.collocations(clashing, least, top).collect()
        assert sorted(map(tuple, found)) == plain_collocations(rows, least, top)


def test_empty_tables_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0


def test_tasks_and_spark_hash_phrases_alike(spark):
    words = ["a", "é ü", "word" * 20, "\U0001f600", ""]
    marked = collocations.BitField(spark.createDataFrame([("en", w) for w in words], "lang string, phrase string"))
    test = marked.test("en")
    assert all(test(word.encode()) for word in words)
    assert sum(test(str(i).encode()) for i in range(1000)) < 5


def test_scores_beyond_64_bits_are_exact(spark):
    a = 9_000_000_000_000_001
    rows = [("en", "x", 1, a + 5), ("en", "y", 1, a + 8), ("en", "x y", 2, a)]
    phrases = spark.createDataFrame(rows, "lang string, phrase string, size int, f long")
    assert collocations.score_phrases(phrases).first().score == 2000000 * a // (2 * a + 13)
