"""Joins documents whose sets of word shingles overlap, by adaptive multi-match prefixes.

Two sets with Jaccard similarity t or more share at least t of the larger one's shingles. With
all shingles in one order, rarest first, two such sets therefore share `m` shingles among each
one's first (1 - t) * n + m. A longer prefix meets more sets but demands more matches: each
document takes the `m` for which the sets met, discounted by the matches demanded, cost least.
Where two sets meet, both sizes are known and bound the places of the matches further. Without
that, texts that are mostly one common passage would all meet each other.

The work runs in this order:

1. Texts with the same words are one text from here on, under their smallest document id.
2. Texts that meet too few others within their prefixes drop out. The order is that of the hashes
   here, which needs no counts.
3. The rest are joined on their prefixes, ordered by how many texts hold each shingle.
   First every text is compared with the most central text of each of its shingles, which joins
   large groups of near copies at a cost in proportion to their size. Then only texts that are not
   yet in one component are compared with each other.
4. Every candidate pair is decided by its whole sets.

A text with fewer words than a shingle is one shingle. Null texts and texts without words link
with nothing and form components of their own. Rows without an id are left out; rows that share an
id count as one document with the links of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.shingles import shingle_set, split_words
from encore.llm.tidy import frees_shuffles
from encore.llm.worker_state import in_use

# Matches that a prefix may demand.
MOST_MATCHES = 4
# Ids are sent to every executor up to this number, about 16 MB, which saves moving the texts.
BROADCAST_IDS = 1_000_000


def shingle_columns(text: Column, size: int, percent: int, whole: bool) -> Column:
    """Per text: a key of its words, its number of shingles, and the shingles.

    With `whole` false, only the prefix in the order of the hashes themselves is given.
    """

    @F.arrow_udf("struct<words_key: binary, n_shingles: int, shingles: array<bigint>>")
    def shingle_batch(texts: pa.Array) -> pa.Array:
        in_use()
        keys, counts, sets = [], [], []
        for text in texts:
            words = split_words(text.as_py(), lower=True)
            found = shingle_set(words, size)
            n = len(found)
            keys.append(xxhash.xxh3_128_digest(b" ".join(words)))
            counts.append(n)
            keep = n if whole or not n else n - needed(n, percent) + first_matches(n)
            sets.append(found[:keep])
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        values = np.concatenate(sets) if sets else np.empty(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(counts, pa.int32()),
             pa.ListArray.from_arrays(ends, pa.array(values))],
            ["words_key", "n_shingles", "shingles"])

    return shingle_batch(text)


def needed(n: int, percent: int) -> int:
    """Shingles that a set of n shares at least with any set it links to."""
    return -(-n * percent // 100)


def first_matches(n):
    """Matches demanded in the order of the hashes: a tenth of the set, one at least.

    That many are enough to leave out texts that only share a passage or a line with others.
    """
    return 1 + n // 10


def sent_if_small(ids: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it was counted small."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def rare_first(held: DataFrame, percent: int) -> DataFrame:
    """(id, n, matches, central, shingle, after): the prefixes, rarest shingle first.

    `matches` is the number that this text demands, `after` how many of its shingles come later.
    `central` is higher the more texts hold each of its shingles: the text that a group of near copies
    was made from comes before the copies, whose changes are their own. Logarithms keep a few very
    common shingles from deciding that.
    """
    seen = held.groupBy("shingle").agg(F.count("*").alias("seen")).filter("seen > 1")
    common = held.join(seen, "shingle")
    # Shingles of one text alone come first in its order and meet nothing, so their number will do.
    able = (common.groupBy("id", "n").agg(F.count("*").alias("common"), F.sum(F.log("seen")).alias("logs"))
            .filter(100 * F.col("common") >= percent * F.col("n"))
            .select("id", (F.col("n") - F.col("common")).cast("int").alias("alone"),
                    (F.col("logs") / F.col("n")).cast("float").alias("central")))
    ordered = (common.join(sent_if_small(able), "id").groupBy("id", "n", "alone", "central")
               .agg(F.array_sort(F.collect_list(F.struct("seen", "shingle"))).alias("s")))
    free = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") - F.col("alone")
    ordered = ordered.withColumn("s", F.slice("s", F.lit(1), free + MOST_MATCHES))
    # Texts met through the first free + m shingles; a text must be met m times to count.
    met = [F.aggregate(F.slice("s", F.lit(1), free + m), F.lit(0.0),
                       lambda total, x: total + (x["seen"] - 1)) / (m * m)
           for m in range(1, MOST_MATCHES + 1)]
    # Small sets cannot demand more matches than they must share.
    most = F.least(F.ceil(F.col("n") * percent / 100).cast("int"), F.lit(MOST_MATCHES))
    costs = F.slice(F.array(*met), F.lit(1), most)
    ordered = ordered.withColumn("matches", F.array_position(costs, F.array_min(costs)).cast("int"))
    after = F.col("n") - F.col("alone") - F.col("at") - 1
    return (ordered.select("id", "n", "matches", "alone", "central", F.posexplode("s").alias("at", "x"))
            .select("id", "n", "matches", "central", F.col("x.shingle").alias("shingle"),
                    after.alias("after")))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.id"))
            .join(sets.alias("y"), F.col("b") == F.col("y.id"))
            .filter(100 * shared >= percent * (F.col("x.n") + F.col("y.n") - shared))
            .select("a", "b"))


def early(matches: int | Column, percent: int) -> Column:
    """Whether a shingle of x and y can be match number `matches`, or an earlier one, of a link.

    Two linked sets share at least percent / (100 + percent) of their sizes' sum, so in both of
    them all but `matches` of that number come later.
    """
    return ((100 + percent) * (F.least("x.after", "y.after") + matches)
            >= percent * (F.col("x.n") + F.col("y.n")))


def across_components(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share as many prefix shingles as they demand.

    `rows` are prefixes with the text's `component` and the shingle's `main` one. Pairs are formed
    where their first match may lie, and the further matches that they demand are counted then.
    """
    # The smaller text of a pair has the shorter prefix.
    small = rows.filter((100 + percent) * (F.col("after") + 1) >= 2 * percent * F.col("n"))
    stray = F.col("component") != F.col("main")

    def meet(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        return (smaller.alias("x").join(larger.alias("y"), "shingle")
                .filter((F.col("x.component") != F.col("y.component"))
                        & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id"))
                        & similar_length(F.col("x.n"), F.col("y.n"), percent)
                        & early(1, percent))
                .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))

    # Two texts of the main component are no pair, so one side is always taken from the others.
    met = meet(small.filter(stray), rows).unionAll(meet(small.filter(~stray), rows.filter(stray)))
    demand = F.least("x.matches", "y.matches")
    return (met.distinct().join(rows.alias("x"), F.col("a") == F.col("x.id"))
            .join(rows.alias("y"), (F.col("b") == F.col("y.id"))
                  & (F.col("x.shingle") == F.col("y.shingle")))
            .filter(early(demand, percent))
            .groupBy("a", "b").agg(F.count("*").alias("met"), F.min(demand).alias("demand"))
            .filter("met >= demand").select("a", "b"))


def similar_length(n: Column, other: Column, percent: int) -> Column:
    return (100 * F.least(n, other)) >= (percent * F.greatest(n, other))


@frees_shuffles
def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: n_shingles and component_id, the smallest id reachable over links."""
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"),
                                                         F.col(text_col).alias("text"))
    first = docs.select("id", shingle_columns(F.col("text"), size, percent, False).alias("s"))
    first = first.select("id", "s.words_key", F.col("s.n_shingles").alias("n"),
                         "s.shingles").checkpoint()
    groups = (first.filter("n > 0").groupBy("words_key")
              .agg(F.min("id").alias("rep"), F.first("n").alias("n")))
    tokens = first.select("id", F.explode("shingles").alias("shingle"))
    # Each text holds a shingle once, so a count tells whether others hold it too. Copies still
    # count here, which costs less than to part them from the rest before.
    shared = tokens.groupBy("shingle").count().filter("count > 1").select("shingle")
    met = (tokens.join(shared, "shingle", "left_semi").groupBy("id").count()
           .join(groups, F.col("id") == F.col("rep"))
           .filter(F.col("count") >= 1 + F.floor(F.col("n") / 10)).select("id"))
    texts = docs.join(sent_if_small(met), "id", "left_semi").select(
        "id", shingle_columns(F.col("text"), size, percent, True).alias("s"))
    sets = texts.select("id", F.col("s.n_shingles").alias("n"), "s.shingles").checkpoint()
    held = rare_first(sets.select("id", "n", F.explode("shingles").alias("shingle")), percent)
    held = held.checkpoint()

    hubs = held.groupBy("shingle").agg(F.max(F.struct("central", "id", "n")).alias("hub"),
                                       F.count("*").alias("held_by")).filter("held_by > 1")
    to_hub = (held.drop("central").join(hubs, "shingle")
              .filter((F.col("hub.id") != F.col("id"))
                      & similar_length(F.col("n"), F.col("hub.n"), percent))
              .select(F.least("hub.id", "id").alias("a"), F.greatest("hub.id", "id").alias("b")).distinct())
    links = linked(to_hub, sets, percent).checkpoint()
    labels = connected_components(links)

    held = held.join(labels, held["id"] == labels["node"], "left").select(
        "id", "n", "matches", "shingle", "after", F.coalesce("component", "id").alias("component"))
    # Only shingles that still lie in several components can hold a missing link.
    split = (held.groupBy("shingle").agg(F.min("component").alias("main"),
                                         F.max("component").alias("last")).filter("main < last"))
    open_rows = held.join(split.select("shingle", "main"), "shingle").checkpoint()
    across = across_components(open_rows, percent)
    across = across.join(links, ["a", "b"], "left_anti")
    late = linked(across, sets, percent).checkpoint()
    copies = (first.join(groups.drop("n"), "words_key").select(F.col("rep").alias("a"),
                                                     F.col("id").alias("b")))
    everything = links.unionAll(late).unionAll(copies)
    labels = connected_components(everything)
    return (first.groupBy("id").agg(F.max("n").cast("long").alias("n_shingles"))
            .join(labels, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))
