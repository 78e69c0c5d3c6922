"""Fixed formats of personal data against a plain search. All names, numbers and addresses are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from encore.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), list(PLAIN).index(kind), m.end(), kind) for kind, pattern in PLAIN.items()
             for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_fixed_spans_equal_a_plain_search(spark):
    pick = random.Random(2)
    parts = ["a@b.co", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 1234-5678",
             "+1", "@", ".", " ", "-", "é", "\U0001f600", "x.y", "0", "12", "\n", "a", "%", "1.2.3.4@x.com"]
    texts = [None, ""] + ["".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("text", personal_data.fixed_spans(F.coalesce("text", F.lit(""))).alias("spans"))
    for row in found.collect():
        assert [tuple(span) for span in row.spans] == plain_spans(row.text)


def test_selected_spans_keep_the_listed_order(spark):
    kinds = ["secret", "phone", "ip", "email", "card", "account"]
    spans = spark.createDataFrame([([(5, 9, kind) for kind in kinds] + [(1, 2, "secret")],)],
                                  "s array<struct<start: int, end: int, kind: string>>")
    ordered = spans.select(personal_data.in_order(F.col("s")).alias("s")).first().s
    assert [span.kind for span in ordered] == ["secret", "email", "ip", "card", "phone", "secret", "account"]


def test_many_matches_take_linear_time(spark):

    def seconds(n):
        docs = spark.range(1).select(F.repeat(F.lit("someone@example.com "), n).alias("text"))
        start = time.perf_counter()
        assert docs.select(F.size(personal_data.fixed_spans(F.col("text")))).first()[0] == n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(32_000) < 10 * seconds(8_000) + 1


def test_trees_learn_from_every_proposal(spark):
    # Made-up values; those after a name are few and come last by hash.
    def proposals(n, name, before):
        rows = spark.range(n).select(F.concat(F.lit(name), "id", F.lit("x7")).alias("value"),
                                     F.lit(before).alias("before"), F.lit("secret").alias("kind"))
        return rows.where(F.pmod(F.xxhash64("value"), F.lit(2)) == 1)

    named = proposals(100_000, "made", "password=").orderBy(F.desc(F.xxhash64("value", "before", "kind"))).limit(40)
    assert personal_data.train(proposals(42_000, "up", "").unionByName(named)) is not None
