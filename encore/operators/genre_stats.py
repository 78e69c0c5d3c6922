"""Genre share, buckets, diversity and skip rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import pct_half_up
from encore.operators.genres import UNKNOWN


def genre_share(totals: DataFrame) -> DataFrame:
    """Each genre's share of a listener's yearly plays, ``unknown`` removed before the total.

    ``totals`` are ``listening.track_totals`` per year with ``genre_name``.
    """
    counts = (totals.where(F.col("genre_name") != UNKNOWN)
              .groupBy("listener_id", F.col("calendar_year").cast("int").alias("calendar_year"), "genre_name")
              .agg(F.sum("plays").alias("play_count")))
    total = F.sum("play_count").over(Window.partitionBy("listener_id", "calendar_year"))
    return counts.select("listener_id", "calendar_year", "genre_name", "play_count",
                         pct_half_up(F.col("play_count"), total).alias("pct"))


def genre_bucket_share(shares: DataFrame, lookup: DataFrame) -> DataFrame:
    """Genre shares re-summed into coarse buckets per listener and year (unrounded pct)."""
    mapped = shares.join(lookup, "genre_name", "left").select(
        "listener_id", "calendar_year", F.coalesce("bucket", "genre_name").alias("genre_bucket"), "play_count")
    sums = mapped.groupBy("listener_id", "calendar_year", "genre_bucket").agg(
        F.sum("play_count").cast("bigint").alias("play_count"))
    total = F.sum("play_count").over(Window.partitionBy("listener_id", "calendar_year"))
    return sums.select("listener_id", "calendar_year", "genre_bucket", "play_count",
                       (F.lit(100.0) * F.col("play_count") / total).cast("double").alias("pct"))


def top_genre_buckets(bucket_share: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest buckets per listener and year; ties go to the smaller name."""
    w = Window.partitionBy("listener_id", "calendar_year").orderBy(F.desc("play_count"), F.asc("genre_bucket"))
    return (bucket_share.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("listener_id", "calendar_year", "rank", "genre_bucket", "play_count", "pct"))


def genre_bucket_trend(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each genre bucket's share of a listener's plays per month, ``unknown`` left out.

    ``totals`` are ``listening.track_totals`` per month with ``genre_name``.
    """
    known = totals.where(F.col("genre_name") != UNKNOWN).groupBy("listener_id", "month", "genre_name").agg(
        F.sum("plays").alias("plays"))
    counts = (known.join(lookup, "genre_name", "left")
              .groupBy("listener_id", "month", F.coalesce("bucket", "genre_name").alias("genre_bucket"))
              .agg(F.sum("plays").alias("play_count")))
    total = F.sum("play_count").over(Window.partitionBy("listener_id", "month"))
    return counts.select(
        "listener_id", F.year("month").alias("calendar_year"), F.month("month").alias("calendar_month"),
        F.col("month").alias("period"), "genre_bucket", "play_count",
        (F.lit(100.0) * F.col("play_count") / total).alias("pct"))


def genre_entropy(shares: DataFrame) -> DataFrame:
    """Shannon entropy (bits) of each listener-year's genre distribution.

    Computed in one aggregation as log2(T) - sum(c * log2 c) / T, which equals
    sum(p * log2(1 / p)) with p = c / T.
    """
    agg = shares.groupBy("listener_id", "calendar_year").agg(
        F.count(F.lit(1)).alias("genres"), F.sum("play_count").alias("t"),
        F.sum(F.col("play_count") * F.log2("play_count")).alias("clogc"))
    entropy = F.log2("t") - F.col("clogc") / F.col("t")
    return agg.select("listener_id", "calendar_year", F.col("genres").cast("bigint").alias("genres"),
                      F.greatest(entropy, F.lit(0.0)).cast("double").alias("entropy_bits"))


def _skip_stats(df: DataFrame, key: str) -> DataFrame:
    grouped = df.groupBy(key).agg(F.sum("plays").alias("plays"), F.sum("skips").alias("skips"))
    return grouped.select(key, F.col("plays").cast("bigint"), F.col("skips").cast("bigint"),
                          (F.col("skips") / F.col("plays")).cast("double").alias("skip_rate"))


def skip_rate_by_artist(totals: DataFrame) -> DataFrame:
    """Share of each artist's plays ended with the forward button (the skipped flag is unused)."""
    return _skip_stats(totals.where(F.col("artist_id").isNotNull()), "artist_id")


def skip_rate_by_genre(totals: DataFrame) -> DataFrame:
    """Share of plays ended with the forward button per final genre, ``unknown`` included."""
    return _skip_stats(totals, "genre_name")


def artist_genre_profile(totals: DataFrame, artists: DataFrame, artist_primary: DataFrame,
                         lookup: DataFrame) -> DataFrame:
    """Per artist: primary genre, its bucket, plays, listeners and on-genre share of plays.

    ``totals`` are ``listening.track_totals`` with ``artist_id`` and ``genre_name``.
    """
    with_artist = totals.where(F.col("artist_id").isNotNull())
    per_genre = with_artist.groupBy("artist_id", "genre_name").agg(F.sum("plays").alias("n"))
    listeners = (with_artist.select("artist_id", "listener_id").distinct()
                 .groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners")))
    primary = artist_primary.select("artist_id", F.col("genre").alias("primary_genre"))
    plays = (per_genre.join(primary, "artist_id", "left").groupBy("artist_id").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(F.col("genre_name") == F.col("primary_genre"), F.col("n")).otherwise(0)).alias("on_genre")))
    out = (artists.select("artist_id", "artist_name").join(primary, "artist_id", "left")
           .join(lookup.withColumnRenamed("genre_name", "primary_genre"), "primary_genre", "left")
           .join(plays, "artist_id", "left").join(listeners, "artist_id", "left"))
    plays_col = F.coalesce("plays", F.lit(0)).cast("bigint")
    on_pct = F.when(F.col("primary_genre").isNotNull() & (plays_col > 0),
                    (F.lit(100.0) * F.col("on_genre") / F.col("plays")).cast("double"))
    return out.select("artist_id", "artist_name", "primary_genre", "bucket", plays_col.alias("plays"),
                      F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"),
                      on_pct.alias("on_genre_pct"))
