"""Finds benchmark passages in documents by a prefix-filtered set join.

An item is a set of windows of `window` consecutive words; a shorter item is one window. A
document holds a window only if it holds all of the window's shingles, so one shingle is enough
to find it: the one that is rarest in the documents. Documents are joined to the windows on that
shingle. A match fixes where the window would start, which the document's length bounds, and the
words there are then compared one by one.

Words are equal if they are the same once A-Z is lower-cased. Both sides of the join are lower-cased
in this way, since full lower-casing of some letters depends on their neighbours. Null and empty
texts have no words, hold nothing and are returned with zeros. An item without words is never found. Equal items are all reported. Rows that share a
document id are each checked; what is found in one is looked for in the others too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text import lower_ascii, words
from encore.llm.tidy import frees_shuffles

# Letters and digits of ASCII, and everything beyond ASCII.
LETTER_RUN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
SHINGLE = 3
# Windows are sent to every executor up to this number, about 50 MB, and shuffled beyond it.
BROADCAST_WINDOWS = 1_000_000


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (item_id, window): the distinct windows of each item as arrays of words."""
    n = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1)))
    return (items.select(F.col(id_col).alias("item_id"),
                         words(lower_ascii(F.col(text_col)), LETTER_RUN).alias("w"))
            .filter(n > 0)
            .select("item_id", "w", F.explode(starts).alias("start"))
            .select("item_id", F.slice("w", F.col("start"), F.lit(window)).alias("window"))
            .distinct())


def shingle_rows(rows: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """A row per shingle of column `w`: its hash, its place from 0, and the columns to keep."""

    def of_size(size: int) -> DataFrame:
        shifted = (F.slice("w", i + 1, F.greatest(F.size("w") - size + 1, F.lit(0)))
                   .alias(f"w{i}") for i in range(size))
        return (rows.select(*keep, F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "s"))
                .filter("at is not null")
                .select(*keep, "at", F.xxhash64(
                    F.lit(size), *(F.col(f"s.w{i}") for i in range(size))).alias("shingle")))

    return reduce(DataFrame.unionAll, map(of_size, sizes))


@frees_shuffles
def find_items(docs: DataFrame, items: DataFrame, window: int = 10, *, doc_id: str = "doc_id",
               doc_text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Per document: n_words, n_hit (words inside an occurring window) and the sorted item ids."""
    docs = docs.select(F.col(doc_id).alias("doc_id"),
                       F.coalesce(F.col(doc_text), F.lit("")).alias("text"))
    owners = item_windows(items, window, item_id, item_text).withColumn(
        "window_id", F.sha2(F.array_join("window", " "), 256)).checkpoint()
    windows = owners.select("window_id", "window", F.col("window").alias("w"))
    windows = windows.distinct()
    windows = windows.withColumn("size", F.least(F.size("w"), F.lit(SHINGLE)))
    small = owners.count() <= BROADCAST_WINDOWS

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    parts = reduce(DataFrame.unionAll, (
        shingle_rows(windows.filter(F.col("size") == size), [size], "window_id", "window")
        for size in sizes)) if sizes else None
    raw = words(F.col("text"), LETTER_RUN)
    if parts is None:
        return docs.select("doc_id", F.size(raw).alias("n_words"), F.lit(0).alias("n_hit"),
                           F.array().cast("array<string>").alias("item_ids"))

    # Places in documents of any shingle that a benchmark window has.
    lowered = docs.select("doc_id", words(lower_ascii(F.col("text")), LETTER_RUN).alias("w"))
    places = (shingle_rows(lowered.withColumn("n_words", F.size("w")), sizes, "doc_id", "n_words")
              .join(sent(parts.select("shingle").distinct()), "shingle", "left_semi")
              .checkpoint())
    rarity = places.groupBy("shingle").agg(F.count("*").alias("seen"))
    rarest = (parts.join(rarity, "shingle", "left").na.fill(0, ["seen"])
              .groupBy("window_id")
              .agg(F.min(F.struct("seen", "shingle", "at", F.size("window").alias("size"),
                              "window"))
                   .alias("r"))
              .filter("r.seen > 0")
              .select("window_id", "r.shingle", F.col("r.at").alias("offset"), "r.size",
                      F.array_join("r.window", " ").alias("window")))
    start = F.col("at") - F.col("offset")
    candidates = (places.join(sent(rarest), "shingle")
                  .filter((start >= 0) & (start + F.col("size") <= F.col("n_words")))
                  .groupBy("doc_id")
                  .agg(F.collect_set(F.struct(start.alias("start"), "size", "window",
                                              "window_id")).alias("found")))
    same = F.filter("found", lambda c: lower_ascii(
        F.array_join(F.slice("w", c["start"] + 1, c["size"]), " ")) == c["window"])
    joined = docs.select("doc_id", raw.alias("w")).alias("d").join(candidates.alias("c"),
                                  F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), "left")
    checked = joined.select("d.doc_id", F.size("w").alias("n_words"),
                            F.array_sort(same).alias("found"))
    hit = F.aggregate(
        "found", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, c: F.struct(
            (done["n"] + F.greatest(c["start"] + c["size"] - F.greatest(done["end"], c["start"]),
                                    F.lit(0))).alias("n"),
            F.greatest(done["end"], c["start"] + c["size"]).alias("end")))["n"]
    checked = checked.select("doc_id", "n_words", F.coalesce(hit, F.lit(0)).alias("n_hit"),
                             F.array_distinct("found.window_id").alias("windows")).checkpoint()
    held = (checked.filter("n_hit > 0").select("doc_id", F.explode("windows").alias("window_id"))
            .join(sent(owners.select("window_id", "item_id")), "window_id")
            .groupBy("doc_id")
            .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (checked.alias("d").join(held.alias("h"),
                                    F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")), "left")
            .select("d.doc_id", "n_words", "n_hit",
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
