"""How far the sources of a language differ in the words they use, and by which words.

A first pass counts in how many documents of its language each term occurs and keeps the frequent
ones. They are dealt by hash into shards of a few thousand, and each shard gets a minimal perfect
hash: an array of displacements that sends every one of its terms to a slot of its own, next to the
terms themselves in slot order. These shards are broadcast in rounds of bounded size. In the second
pass a task looks up terms, compares them with the stored ones, and adds to dense slots for each
group of language and source. At the end the groups are compared shard by shard.

All arithmetic is on whole numbers and exact for groups of up to 9 * 10**15 terms. Null texts,
languages and sources are read as empty. A group without terms still takes part. Empty tables give no
rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tidy import frees_shuffles

# Lower-cases A-Z and turns all other ASCII characters but a-z into spaces.
LETTERS = bytes(byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)).lower()
SCALE = 1_000_000_000
SHARD_TERMS = 2048
# Bytes of perfect hashes that one round broadcasts.
ROUND_BYTES = 64 << 20
# What a task holds at once: texts, counted terms, and dense slots.
TEXTS_AT_ONCE = 500
TERMS_HELD = 800_000
SLOTS_HELD = 8 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)


def text_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield zip(*map(pa.Array.to_pylist, batch.slice(at, TEXTS_AT_ONCE)))


def frequent_terms(texts: DataFrame, least: int) -> DataFrame:
    """(lang, term) for the terms in at least `least` documents of a language."""

    def rows(held: dict[str, Counter]) -> pa.RecordBatch:
        langs = [lang for lang, counts in held.items() for _ in range(len(counts))]
        return pa.record_batch(
            [pa.array(langs, pa.string()),
             pa.array([term for counts in held.values() for term in counts], pa.string()),
             pa.array([n for counts in held.values() for n in counts.values()], pa.int64())],
            ["lang", "term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in text_batches(batches):
            for lang, text in batch:
                held[lang].update(set(text_terms(text)))
            if sum(map(len, held.values())) > TERMS_HELD:
                yield rows(held)
                held.clear()
        yield rows(held)

    found = texts.select("lang", "text").mapInArrow(count, "lang string, term string, n bigint")
    return (found.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
            .select("lang", "term"))


def hashes(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each term. The first is Spark's own and also chooses the shard."""
    n = len(terms)
    return (np.fromiter((xxhash.xxh64_intdigest(term, 42) for term in terms), np.uint64, n),
            np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, n))


def buckets_of(first: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return ((first >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)


def slots_of(second: np.ndarray, displacement: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Slots for displacements; a negative one names the slot itself."""
    mixed = (second ^ displacement.astype(np.uint64) * STEP) * STEP
    mixed = (mixed ^ mixed >> np.uint64(31)) * STEP
    hashed = ((mixed >> np.uint64(20)) % np.asarray(size).astype(np.uint64)).astype(np.int64)
    return np.where(displacement < 0, -displacement - 1, hashed)


def perfect_hash(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(displacement of each bucket, slot of each term) with as many slots as terms.

    The largest buckets choose first, while many slots are free. Buckets of one term get the slots
    that are left.
    """
    size = len(terms)
    first, second = hashes(terms)
    bucket = buckets_of(first, size // 3 + 1)
    members = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=size // 3 + 1)
    starts = np.cumsum(counts) - counts
    displacements = np.zeros(len(counts), np.int64)
    taken = np.zeros(size, bool)
    slots = np.empty(size, np.int64)
    alone = []
    for b in np.argsort(-counts, kind="stable"):
        own = members[starts[b]:starts[b] + counts[b]]
        if len(own) < 2:
            alone.extend((b, i) for i in own)
            continue
        base = 0
        while True:
            tries = np.arange(base, base + 64)
            places = np.sort(slots_of(second[own][None, :], tries[:, None], size), axis=1)
            free = ~taken[places].any(axis=1) & (np.diff(places, axis=1) > 0).all(axis=1)
            if free.any():
                break
            base += 64
        displacements[b] = base + int(free.argmax())
        slots[own] = slots_of(second[own], displacements[b:b + 1], size)
        taken[slots[own]] = True
    for (b, i), slot in zip(alone, np.flatnonzero(~taken)):
        displacements[b], slots[i] = -slot - 1, slot
    return displacements, slots


def build_shards(kept: DataFrame) -> DataFrame:
    """(lang, shard, n_shards, kept, terms, displacements), terms in slot order."""
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept")).withColumn(
        "n_shards", F.expr(f"cast(power(2, ceil(log2(greatest(kept / {SHARD_TERMS}, 1)))) as bigint)"))
    dealt = kept.join(sizes, "lang").withColumn(
        "shard", F.xxhash64("term").bitwiseAND(F.col("n_shards") - 1))

    def build(table: pa.Table) -> pa.Table:
        terms = [term.encode() for term in table["term"].to_pylist()]
        displacements, slots = perfect_hash(terms)
        ordered = [terms[i] for i in np.argsort(slots)]
        head = table.slice(0, 1).select(["lang", "shard", "n_shards", "kept"])
        return (head.append_column("terms", pa.array([ordered], pa.list_(pa.string())))
                .append_column("displacements", pa.array([displacements], pa.list_(pa.int64()))))

    return dealt.groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard bigint, n_shards bigint, kept bigint, terms array<string>, "
               "displacements array<bigint>")


class TermSlots:
    """The perfect hashes of some shards of one language, one after another."""

    def __init__(self, shards: list[dict]):
        self.n_shards = shards[0]["n_shards"]
        self.shards = np.array([shard["shard"] for shard in shards])
        self.place = np.full(self.n_shards, -1)
        self.place[self.shards] = np.arange(len(shards))
        self.sizes = np.array([len(shard["terms"]) for shard in shards])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.buckets = np.array([len(shard["displacements"]) for shard in shards])
        self.bucket_starts = np.cumsum(self.buckets) - self.buckets
        self.displacements = np.concatenate([shard["displacements"] for shard in shards])
        self.terms = pa.array([term for shard in shards for term in shard["terms"]], pa.string())

    def find(self, terms: list[bytes]) -> np.ndarray:
        """The slot of each term, or -1 for terms that these shards do not hold."""
        first, second = hashes(terms)
        place = self.place[(first & np.uint64(self.n_shards - 1)).astype(np.int64)]
        bucket = self.bucket_starts[place] + buckets_of(first, self.buckets[place])
        slots = self.starts[place] + slots_of(second, self.displacements[bucket], self.sizes[place])
        same = pc.equal(self.terms.take(pa.array(slots)), pa.array(terms, pa.string()))
        return np.where(same.to_numpy(zero_copy_only=False) & (place >= 0), slots, -1)


def count_slots(texts: DataFrame, known: dict[str, TermSlots]) -> DataFrame:
    """(lang, source, shard, slot, n) from one pass over the texts."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def rows(group: tuple[str, str], slots: np.ndarray) -> pa.RecordBatch:
        index = shared.value[group[0]]
        used = np.flatnonzero(slots)
        place = np.searchsorted(index.starts, used, side="right") - 1
        return pa.record_batch(
            [pa.array([group[0]] * len(used), pa.string()), pa.array([group[1]] * len(used), pa.string()),
             pa.array(index.shards[place]), pa.array(used - index.starts[place]), pa.array(slots[used])],
            ["lang", "source", "shard", "slot", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], Counter] = defaultdict(Counter)
        dense: dict[tuple[str, str], np.ndarray] = {}

        def settle() -> Iterator[pa.RecordBatch]:
            """Adds the held counts to the dense slots."""
            for group, counts in held.items():
                index = shared.value[group[0]]
                if group not in dense:
                    if sum(map(len, dense.values())) + len(index.terms) > SLOTS_HELD:
                        yield from (rows(*item) for item in dense.items())
                        dense.clear()
                    dense[group] = np.zeros(len(index.terms), np.int64)
                slots = index.find(list(counts))
                found = slots >= 0
                n = np.fromiter(counts.values(), np.int64, len(counts))
                dense[group][slots[found]] += n[found]
            held.clear()

        for batch in text_batches(batches):
            for lang, source, text in batch:
                if lang in shared.value and text:
                    held[lang, source].update(text_terms(text))
            if sum(map(len, held.values())) > TERMS_HELD:
                yield from settle()
        yield from settle()
        yield from (rows(*item) for item in dense.items())

    return texts.mapInArrow(count, "lang string, source string, shard bigint, slot bigint, n bigint")


def rounds(shards: DataFrame) -> Iterator[dict[str, TermSlots]]:
    """The perfect hashes, as many at a time as one broadcast may hold."""
    size = F.expr("aggregate(terms, 0L, (n, term) -> n + octet_length(term) + 4)") + 8 * F.size("displacements")
    chosen: list[tuple[str, int]] = []
    held = 0
    places = shards.select("lang", "shard", size.alias("size")).orderBy("lang", "shard").toArrow()
    for place in (*places.to_pylist(), None):
        if chosen and (place is None or held + place["size"] > ROUND_BYTES):
            (low, high), held = (chosen[0], chosen[-1]), 0
            place_of = F.struct("lang", F.col("shard").cast("int").alias("shard"))
            between = (place_of >= F.struct(*map(F.lit, low))) & (place_of <= F.struct(*map(F.lit, high)))
            by_lang = defaultdict(list)
            for shard in shards.filter(between).toArrow().to_pylist():
                by_lang[shard["lang"]].append(shard)
            yield {lang: TermSlots(own) for lang, own in by_lang.items()}
            chosen = []
        if place is not None:
            chosen.append((place["lang"], place["shard"]))
            held += place["size"]


def shares(counts: np.ndarray, totals: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * kept)) by long division, three digits a step."""
    whole = np.asarray(totals + 2 * kept, np.int64)
    result, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // whole
        rest = rest % whole
    # A group that holds a single term alone can reach the whole.
    return result + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_groups(table: pa.Table, top: int) -> pa.Table:
    """Pair sums and each source's `top` terms within one shard of a language."""
    lang = table["lang"][0].as_py()
    groups = table.filter(pc.equal(table["slot"], -1)).sort_by("source")
    sources, totals = groups["source"].to_pylist(), groups["n"].to_numpy()
    kept = groups["kept"][0].as_py()
    found = []
    if kept:
        named = table.filter(pc.is_valid(table["term"])).sort_by("slot")["term"].to_pylist()
        used = table.filter(pc.and_(pc.greater_equal(table["slot"], 0), pc.is_null(table["term"])))
        row = pc.index_in(used["source"], groups["source"].combine_chunks()).to_numpy()
        counts = np.zeros((len(sources), len(named)), np.int64)
        counts[row, used["slot"].to_numpy()] = used["n"].to_numpy()
        p = shares(counts, totals[:, None], kept)
        q = shares(counts.sum(axis=0), totals.sum(), kept)
        by_name = np.empty(len(named), np.int64)
        by_name[np.argsort(np.array([term.encode() for term in named], object))] = np.arange(len(named))
    for i, source in enumerate(sources):
        sums = gaps(p, p[i]).sum(axis=1) if kept else np.zeros(len(sources), np.int64)
        found += [(source, "pair", item, int(value))
                  for j, (item, value) in enumerate(zip(sources, sums)) if i != j]
        if kept:
            own = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            value = gaps(p[i][own], q[own])
            best = np.lexsort((by_name[own], -value))[:top]
            found += [(source, "term", named[own[k]], int(value[k])) for k in best]
    columns = zip(*found) if found else ((),) * 4
    source, part, item, value = columns
    return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                     "source": pa.array(source, pa.string()), "part": pa.array(part, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


@frees_shuffles
def source_divergence(docs: DataFrame, least: int = 10, top: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """lang, source, part, item, value, rank: other sources by distance and the `top` telling terms.

    Only terms in at least `least` documents of a language count.
    """
    texts = docs.select(*(F.coalesce(column, F.lit("")).alias(name) for column, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    shards = build_shards(frequent_terms(texts, least)).checkpoint()
    counts = docs.sparkSession.createDataFrame(
        [], "lang string, source string, shard bigint, slot bigint, n bigint")
    for known in rounds(shards):
        counts = counts.unionAll(count_slots(texts, known))
    counts = (counts.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))
              .checkpoint())

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    columns = ("lang", "shard", "source", "slot", "n", "kept", "term")
    none = {"source": F.lit(None).cast("string"), "n": F.lit(None).cast("bigint"),
            "kept": F.lit(None).cast("bigint"), "term": F.lit(None).cast("string")}
    # Slot -1 carries a group's total; a language without kept terms has one empty shard.
    heads = (groups.join(shards.select("lang", "shard", "kept"), "lang", "left")
             .select("lang", F.coalesce("shard", F.lit(0)).alias("shard"), "source",
                     F.lit(-1).cast("bigint").alias("slot"), F.coalesce("n", F.lit(0)).alias("n"),
                     F.coalesce("kept", F.lit(0)).alias("kept"), none["term"].alias("term")))
    terms = (shards.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))
             .withColumns({name: none[name] for name in ("source", "n", "kept")}))
    used = counts.withColumns({name: none[name] for name in ("kept", "term")})
    rows = heads.unionByName(terms.select(*columns)).unionByName(used.select(*columns))
    parts = rows.groupBy("lang", "shard").applyInArrow(
        lambda table: compare_groups(table, top),
        "lang string, source string, part string, item string, value bigint")
    values = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (values.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
