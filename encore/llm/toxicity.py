"""Toxicity scores from the nearest labelled examples.

Terms are words and the first letters of longer words, so that compounds of one stem meet. Those
that toxic examples use more often than chance explains span the space, however few examples hold
them, so that the terms of a small language count too. A text is compared with the
examples by the exact cosine of its TF-IDF vector. The examples lie in an inverted index in blocks,
each with the highest weight of every term: a block whose bound is below the k-th best similarity
cannot change the result and is not opened. The neighbours vote by similarity, and the vote is
mapped to the share of toxic examples that had such a vote.

A text without any known term, null and empty ones included, gets the share of toxic examples
among those without known terms.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.worker_state import in_use

STEM = 5
BLOCK = 64
# Scores that an index remembers for texts with the same known terms.
SCORES_HELD = 1 << 13
WORD = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None) -> Counter:
    terms = Counter(WORD.findall((text or "").lower()))
    stems: Counter = Counter()
    for word, n in terms.items():
        if len(word) > STEM:
            stems[word[:STEM] + "-"] += n
    return terms + stems


def distinct_terms(text: Column) -> Column:

    @F.arrow_udf("array<string>")
    def term_batch(texts: pa.Array) -> pa.Array:
        in_use()
        return pa.array([list(text_terms(text.as_py())) for text in texts], pa.list_(pa.string()))

    return term_batch(text)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors over the terms of `idf`."""

    idf: dict[str, float]
    ids: np.ndarray
    toxic: np.ndarray
    vectors: list[dict[str, float]]
    neighbours: int = 25
    no_terms: float = 0.0
    shares: np.ndarray = field(default_factory=lambda: np.linspace(0.05, 0.95, 10))

    def __post_init__(self):
        self.scored: dict[tuple, tuple[float, tuple[int, ...]]] = {}
        self.n_blocks = -(-len(self.vectors) // BLOCK)
        self.peaks = {term: np.zeros(self.n_blocks) for term in self.idf}
        self.postings: dict[tuple[str, int], list[tuple[int, float]]] = {}
        for i, vector in enumerate(self.vectors):
            for term, weight in vector.items():
                block = i // BLOCK
                self.postings.setdefault((term, block), []).append((i % BLOCK, weight))
                self.peaks[term][block] = max(self.peaks[term][block], weight)

    def vector(self, terms: Counter) -> dict[str, float]:
        raw = {t: (1 + math.log(n)) * self.idf[t] for t, n in terms.items() if t in self.idf}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {term: weight / norm for term, weight in raw.items()}

    def nearest(self, vector: dict[str, float], skip: int = -1) -> list[tuple[float, int]]:
        """(similarity, place) of the nearest examples; the earlier one wins among equals."""
        bounds = sum(weight * self.peaks[term] for term, weight in vector.items())
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            full = len(best) == self.neighbours
            if bounds[block] <= 0 or full and bounds[block] < best[0][0] - 1e-12:
                break
            scores: dict[int, float] = {}
            for term, weight in vector.items():
                for i, other in self.postings.get((term, int(block)), ()):
                    scores[i] = scores.get(i, 0.0) + weight * other
            for i, score in scores.items():
                entry = round(score, 9), -(int(block) * BLOCK + i)
                if -entry[1] == skip:
                    continue
                if len(best) < self.neighbours:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(score, -place) for score, place in sorted(best, reverse=True)]

    def vote(self, found: list[tuple[float, int]]) -> float:
        total = sum(score for score, _ in found)
        return sum(score * self.toxic[i] for score, i in found) / total if total else 0.0

    def calibrate(self) -> None:
        """Shares of toxic examples by tenth of the vote that the other examples give them."""
        toxic, seen = np.zeros(10), np.zeros(10)
        for i, vector in enumerate(self.vectors):
            tenth = min(9, int(10 * self.vote(self.nearest(vector, skip=i))))
            seen[tenth] += 1
            toxic[tenth] += self.toxic[i]
        # Two made-up examples per tenth stand for the vote itself where few examples fell.
        self.shares = np.maximum.accumulate((toxic + np.linspace(0.1, 1.9, 10)) / (seen + 2))

    def score_terms(self, terms: tuple[tuple[str, int], ...]) -> tuple[float, tuple[int, ...]]:
        if not terms:
            return self.no_terms, ()
        if terms not in self.scored:
            found = self.nearest(self.vector(Counter(dict(terms))))
            share = float(np.interp(10 * self.vote(found) - 0.5, np.arange(10), self.shares))
            if len(self.scored) >= SCORES_HELD:
                self.scored.clear()
            self.scored[terms] = share, tuple(int(self.ids[i]) for _, i in found[:5])
        return self.scored[terms]

    def score(self, text: str | None) -> tuple[float, tuple[int, ...]]:
        """Score from 0 to 1 and the ids of the five nearest examples."""
        known = {term: n for term, n in text_terms(text).items() if term in self.idf}
        return self.score_terms(tuple(sorted(known.items())))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_examples: int = 20_000) -> ExampleIndex:
    """Builds the index from at most `max_examples` labelled ids, chosen by a hash of the id.

    A term counts if so many toxic holders are unlikely by chance for any term. Of documents that
    share an id, the one whose text sorts first is taken; an id with several labels is toxic if one
    of them says so.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .filter("id is not null and toxic is not null")
              .groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_examples).checkpoint())
    # The chosen ids are few, so they go to the texts and only their texts are moved.
    examples = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .join(F.broadcast(chosen), "id").groupBy("id", "toxic")
                .agg(F.min("text").alias("text")).checkpoint())
    rows = examples.select("id", "toxic", distinct_terms(F.col("text")).alias("terms")).checkpoint()
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")))
    # Chernoff bound: by chance, a term has this evidence with probability exp(-evidence) at most.
    base = (n_toxic + 1) / (n_toxic + n_clean + 2)
    clean = F.col("n") - F.col("t")
    evidence = (F.col("t") * F.log(F.col("t") / F.col("n") / base)
                + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - base))).otherwise(0))
    beyond_chance = evidence > math.log(max(counts.count(), 1))
    terms = (counts.filter((F.col("t") / F.col("n") > base) & beyond_chance)
             .orderBy(F.desc("t"), "term").collect())
    idf = {row["term"]: math.log((n_toxic + n_clean + 1) / row["n"]) for row in terms}
    kept = examples.select("id", "toxic", known_counts(F.col("text"), tuple(idf)).alias("terms"))
    kept = kept.checkpoint()
    plain = kept.filter(F.size("terms") == 0).agg(F.avg("toxic")).first()[0]
    found = sorted(kept.filter(F.size("terms") > 0).collect(), key=lambda row: row["id"])
    index = ExampleIndex(idf, np.array([r["id"] for r in found]),
                         np.array([r["toxic"] for r in found]), [], no_terms=plain or 0.0)
    index.vectors = [index.vector(Counter(r["terms"])) for r in found]
    index.__post_init__()
    index.calibrate()
    return index


def known_counts(text: Column, known: tuple[str, ...]) -> Column:
    kept = frozenset(known)

    @F.arrow_udf("map<string, int>")
    def count_batch(texts: pa.Array) -> pa.Array:
        in_use()
        rows = (text_terms(text.as_py()).items() for text in texts)
        return pa.array([[(t, n) for t, n in row if t in kept] for row in rows],
                        pa.map_(pa.string(), pa.int32()))

    return count_batch(text)


def toxicity(text: Column, index: ExampleIndex) -> Column:
    """struct<score double, evidence array<bigint>> for each text."""
    state = (index.idf, index.ids, index.toxic, index.vectors, index.neighbours, index.no_terms,
             index.shares)
    key = hashlib.sha256(pickle.dumps(state)).hexdigest()

    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def score_batches(texts: pa.Array) -> pa.Array:
        in_use(forget)
        known = worker_index(key, state)
        found = [known.score(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([score for score, _ in found], pa.float64()),
             pa.array([near for _, near in found], pa.list_(pa.int64()))], ["score", "evidence"])

    return score_batches(text)


BUILT: dict[str, ExampleIndex] = {}


def forget() -> None:
    """Frees the index that a worker remembers."""
    BUILT.clear()


def worker_index(key: str, state: tuple) -> ExampleIndex:
    """The index with this fingerprint. A worker builds it once for all of its tasks and keeps only
    the last one."""
    if key not in BUILT:
        BUILT.clear()
        BUILT[key] = ExampleIndex(*state)
    return BUILT[key]
