"""Totals and subtotals of listening, with distinct counts that a dashboard cannot add up itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import shuffle_partitions

ALL = "all"
KEYS = ["period", "listener", "by_genre", "genre_bucket"]
SUMS = ["plays", "ms_played", "skips"]
DISTINCT = ["tracks", "artists", "listeners", "days"]
# Stands beside the things counted, once for every play.
PLAY = "play"


def daily_track_totals(plays: DataFrame) -> DataFrame:
    """Plays, skips and milliseconds per listener, track and UTC day."""
    return plays.groupBy("listener_id", "track_id", F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum(F.coalesce("ms_played", F.lit(0))).alias("ms_played"),
        F.count_if(F.col("reason_end") == "fwdbtn").alias("skips"))


def every_total(rows: DataFrame) -> DataFrame:
    """Each row under the 6 totals of period and genre it counts for: all time, year or month; all genres
    or one bucket."""
    genres = F.array(F.struct(F.lit(False).alias("by_genre"), F.lit(ALL).alias("genre_bucket")),
                     F.struct(F.lit(True).alias("by_genre"), F.col("bucket").alias("genre_bucket")))
    rest = [name for name in rows.columns if name not in ("month", "bucket")]
    periods = F.array(F.lit(ALL), F.substring("month", 1, 4), F.col("month"))
    return (rows.withColumn("period", F.explode(periods)).withColumn("genre", F.explode(genres))
            .select("period", "genre.*", *rest))


def added_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in SUMS])


def count_things(cells: DataFrame, *who: str) -> DataFrame:
    """Sums and distinct counts for each total of ``who``.

    ``cells`` holds sums per month, bucket and thing. If all rows of a thing, or of ``who``, already lie in
    one task, things are told apart there, and no row is moved under each of its totals.
    """
    keys = [*who, "period", "by_genre", "genre_bucket"]
    return added_up(every_total(cells), *keys, "kind", "thing").groupBy(*keys).agg(
        *[F.sum(F.when(F.col("kind") == PLAY, F.col(name))).cast("bigint").alias(name) for name in SUMS],
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in DISTINCT])


def dashboard_totals(daily: DataFrame) -> DataFrame:
    """One row per total with sums and distinct counts.

    ``daily`` holds ``daily_track_totals`` with the ``artist_id`` and genre ``bucket`` of each track. The
    totals of single listeners are made where all rows of the listener lie. Those of all listeners are made
    from sums per month, bucket and thing counted, dealt out by thing, so that the grand total is spread
    over all tasks like the others.
    """
    month = F.date_format("day", "yyyy-MM").alias("month")
    rows = daily.select(month, "listener_id", "bucket", "track_id", "artist_id", "day", *SUMS)
    values = [F.lit(""), *map(F.col, ["track_id", "artist_id", "listener_id", "day"])]
    things = F.array(*[F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("thing"))
                       for kind, value in zip([PLAY, *DISTINCT], values)])

    def cells(rows: DataFrame, *who: str) -> DataFrame:
        met = rows.select(*who, "month", "bucket", *SUMS, F.explode(things).alias("t"))
        return added_up(met.select("*", "t.*").where(F.col("thing").isNotNull()),
                        *who, "month", "bucket", "kind", "thing")

    # Each task makes many more rows than it reads, so the number of tasks must not follow from their size.
    tasks = shuffle_partitions(daily.sparkSession)
    single = count_things(cells(rows.repartition(tasks, "listener_id"), "listener_id"), "listener_id")
    every = count_things(cells(rows).repartition(tasks, "kind", "thing"))
    return (single.withColumn("listener", F.col("listener_id").cast("string"))
            .unionByName(every.withColumn("listener", F.lit(ALL)), allowMissingColumns=True)
            .select(*KEYS, *SUMS, *DISTINCT).dropna(subset=KEYS))
