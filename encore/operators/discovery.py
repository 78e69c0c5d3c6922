"""Artist discovery: when each listener first heard each artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def artist_year_plays(totals: DataFrame) -> DataFrame:
    """Plays per listener, artist and UTC year, for plays with a known artist.

    ``totals`` are ``listening.track_totals`` per year with ``artist_id``.
    """
    return (totals.where(F.col("artist_id").isNotNull())
            .groupBy("listener_id", "artist_id", "calendar_year").agg(F.sum("plays").alias("plays")))


def first_year_heard(artist_years: DataFrame) -> DataFrame:
    """Each artist-year with the listener's first year for that artist.

    The window holds one (listener, artist) pair's years, a handful of rows.
    """
    w = Window.partitionBy("listener_id", "artist_id")
    return artist_years.select(
        "listener_id", "artist_id", "calendar_year", "plays",
        F.min("calendar_year").over(w).alias("first_year")
    ).withColumn("is_new_artist_this_year", F.col("calendar_year") == F.col("first_year"))


def artist_discovery(first_years: DataFrame) -> DataFrame:
    """Per listener and year: plays of artists new that year versus artists heard before."""
    new = F.sum(F.when(F.col("is_new_artist_this_year"), F.col("plays")).otherwise(0))
    grouped = first_years.groupBy("listener_id", "calendar_year").agg(
        new.cast("bigint").alias("new_artist_plays"), F.sum("plays").cast("bigint").alias("total_plays"))
    share = (F.col("new_artist_plays") / F.col("total_plays")).cast("double")
    return grouped.select(
        "listener_id", "calendar_year", "new_artist_plays",
        (F.col("total_plays") - F.col("new_artist_plays")).alias("repeat_artist_plays"), "total_plays",
        share.alias("new_artist_share"), (F.lit(1.0) - share).alias("repeat_artist_share"))


def monthly_discovery(totals: DataFrame) -> DataFrame:
    """Per listener and month: plays of newly discovered versus known artists, and new artists.

    ``totals`` are ``listening.track_totals`` per month with ``artist_id``.
    """
    per_month = (totals.where(F.col("artist_id").isNotNull())
                 .groupBy("listener_id", "artist_id", "month").agg(F.sum("plays").alias("plays")))
    w = Window.partitionBy("listener_id", "artist_id")
    marked = per_month.withColumn("is_new", F.col("month") == F.min("month").over(w))
    grouped = marked.groupBy("listener_id", "month").agg(
        F.sum(F.when(F.col("is_new"), F.col("plays")).otherwise(0)).cast("bigint").alias("new_artist_plays"),
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.count_if("is_new").cast("bigint").alias("new_artists"))
    return grouped.select(
        "listener_id", "month", "new_artist_plays",
        (F.col("total_plays") - F.col("new_artist_plays")).alias("repeat_artist_plays"),
        "total_plays", "new_artists",
        (F.col("new_artist_plays") / F.col("total_plays")).cast("double").alias("new_artist_share"))
