"""Removes passages that an earlier document already has.

A passage is a window of consecutive words or bytes. The windows themselves are too many to
compare: each is filed under its anchor instead, the part of it with the least hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so one row stands for a run of
windows. Among runs of the same text the smallest id keeps it and the others lose it. Where an anchor
lies in several documents and its runs differ, the single windows of the first run of each text are
compared.

Windows are compared by 64-bit hashes. They are judged on the input, not on what is left. Null and
empty texts have no windows and stay as they are, and so do rows without an id. Rows that share an id
take nothing from each other; each loses what a smaller id has. An empty table gives an empty result.
Only the id and the text are read, so other columns may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tidy import frees_shuffles, written

PLACE_BITS = np.uint64(31)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


@dataclass(frozen=True)
class Unit:
    """What a window counts: words or bytes, how many, and how long an anchor is."""

    words: bool
    window: int
    anchor: int

    def split(self, text: str | None) -> tuple[list[bytes] | bytes, np.ndarray]:
        """The units of a text and a random number for each."""
        data = (text or "").encode()
        if not self.words:
            return data, BYTE_VALUES[np.frombuffer(data, np.uint8)]
        units = data.split()
        return units, np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))


WORDS = Unit(words=True, window=13, anchor=5)
BYTES = Unit(words=False, window=50, anchor=20)


class SpanHashes:
    """Hashes of any spans of one text, from sums over its beginnings."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, FACTOR)
        powers[0] = 1
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * np.cumprod(powers)[:n], out=self.sums[1:])
        powers[1:] = INVERSE
        self.shifts = np.cumprod(powers)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        total = (self.sums[end] - self.sums[start]) * self.shifts[start]
        total ^= total >> np.uint64(31)
        total *= FACTOR
        return total ^ (total >> np.uint64(29))


def anchored_runs(values: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """(anchor, first window, end of windows, hash of the run's text) for runs of windows."""
    n = len(values) - unit.window + 1
    if n <= 0:
        return (np.empty(0, np.uint64),) * 4
    hashes = SpanHashes(values)
    parts = len(values) - unit.anchor + 1
    anchor = hashes.of(slice(0, parts), slice(unit.anchor, None))
    least = (anchor >> PLACE_BITS << PLACE_BITS) | np.arange(parts, dtype=np.uint64)
    # Minima over spans of doubled length, then over two spans that cover the window together.
    width, span = unit.window - unit.anchor + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:n], least[width - span:width - span + n])
    place = (least[:n] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    end = np.append(start[1:], n)
    return anchor[place[start]], start, end, hashes.of(start, end + unit.window - 1)


def runs(text: Column, unit: Unit) -> Column:

    @F.arrow_udf("array<struct<anchor: bigint, start: int, end: int, run: bigint>>")
    def run_batch(texts: pa.Array) -> pa.Array:
        found = [anchored_runs(unit.split(text.as_py())[1], unit) for text in texts]
        ends = np.cumsum([0, *(len(row[0]) for row in found)], dtype=np.int32)
        anchor, start, end, run = (np.concatenate(column) for column in zip(*found))
        rows = pa.StructArray.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(start.astype(np.int32)),
             pa.array(end.astype(np.int32)), pa.array(run.view(np.int64))],
            ["anchor", "start", "end", "run"])
        return pa.ListArray.from_arrays(ends, rows)

    return run_batch(text)


def window_hashes(text: Column, spans: Column, unit: Unit) -> Column:
    """(place, hash) of each window that starts inside the given spans."""

    @F.arrow_udf("array<struct<at: int, window: bigint>>")
    def window_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        places, windows, ends = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [0]
        for text, chosen in zip(texts, spans):
            hashes = SpanHashes(unit.split(text.as_py())[1])
            at = np.concatenate([np.arange(s["start"], s["end"]) for s in chosen.as_py()])
            places.append(at)
            windows.append(hashes.of(at, at + unit.window))
            ends.append(ends[-1] + len(at))
        rows = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(places).astype(np.int32)),
             pa.array(np.concatenate(windows).view(np.int64))], ["at", "window"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return window_batch(text, spans)


def without(text: Column, spans: Column, unit: Unit) -> Column:
    """Numbers of units, removed units and removed stretches, and what is kept as UTF-8 bytes.

    `spans` holds the first and the end of the windows to remove. Words are kept joined by spaces.
    """

    @F.arrow_udf("struct<n_units: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, chosen in zip(texts, spans):
            units, _ = unit.split(text.as_py())
            change = np.zeros(len(units) + 1, np.int32)
            for span in chosen.as_py() or ():
                change[span["start"]] += 1
                change[span["end"] + unit.window - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            if unit.words:
                kept = b" ".join(units[i] for i in np.flatnonzero(~gone))
            else:
                kept = np.frombuffer(units, np.uint8)[~gone].tobytes()
            stretches = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(units), int(gone.sum()), stretches, kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows) if rows else ((),) * 4
        return pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)],
            ["n_units", "n_removed", "n_spans", "kept"])

    return cut_batch(text, spans)


def repeated_spans(docs: DataFrame, unit: Unit) -> DataFrame:
    """(id, twin, spans): starts of the windows of each document that a smaller id has too."""
    rows = (docs.select("id", "twin", F.explode(runs(F.col("text"), unit)).alias("r"))
            .select("id", "twin", "r.*").repartition("anchor"))
    # Both windows work on the rows as they were dealt by anchor, so the rows move once.
    anchor, text = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    mixed = ((F.min("id").over(anchor) < F.max("id").over(anchor))
             & (F.min("run").over(anchor) < F.max("run").over(anchor)))
    met = written(rows.withColumn("again", F.col("id") > F.min("id").over(text))
                  .withColumn("mixed", mixed).filter("again or mixed")
                  .select("id", "twin", "start", "end", "again"), "runs")
    whole = met.filter("again").select("id", "twin", "start", "end")

    # Of equal runs only the first is left here, and it stands for the others.
    span = F.struct("start", "end")
    chosen = met.filter("not again").groupBy("id", "twin").agg(F.collect_list(span).alias("spans"))
    windows = written(docs.join(chosen, ["id", "twin"])
                      .select("id", "twin", F.explode(window_hashes(F.col("text"), F.col("spans"), unit))
                              .alias("w")).select("id", "twin", "w.at", "w.window"), "windows")
    first = F.min("id").over(Window.partitionBy("window"))
    single = written(windows.withColumn("first", first).filter("id > first")
                     .select("id", "twin", F.col("at").alias("start"), (F.col("at") + 1).alias("end")),
                     "repeated")
    return whole.unionAll(single).groupBy("id", "twin").agg(F.collect_list(span).alias("spans"))


@frees_shuffles
def remove_repeats(docs: DataFrame, unit: Unit, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document: n_units, n_removed, n_spans and the bytes that are kept."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Texts tell rows with the same id apart. Where ids are unique, nothing more is moved.
    unique = docs.filter("id is not null").groupBy("id").count().filter("count > 1").isEmpty()
    docs = docs.withColumn("twin", F.lit(0).cast("long") if unique else F.xxhash64("text"))
    spans = repeated_spans(docs, unit)
    return (docs.join(spans, ["id", "twin"], "left")
            .select("id", without(F.col("text"), F.col("spans"), unit).alias("r"))
            .select(F.col("id").alias(id_col), "r.*"))
