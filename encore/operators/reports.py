"""Per-listener summaries that combine several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import round_half_up_minutes
from encore.operators import discovery, genre_stats, listening


def year_in_review(totals: DataFrame) -> DataFrame:
    """One row per listener and year: volume, variety, top artist, top genre, new-artist share.

    Everything comes from one table, ``listening.track_totals`` per year with ``artist_id`` and
    ``genre_name``. Each part is aggregated to listener-year grain on its own before the parts are
    joined, so no step holds distinct values of a group in memory.
    """
    # One row per track, so rows are distinct tracks.
    base = totals.groupBy("listener_id", "calendar_year").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.sum("total_ms").alias("ms"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_tracks"))
    artist_ms = listening.artist_time(totals, ["calendar_year"])
    artists = artist_ms.groupBy("listener_id", "calendar_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_artists"))
    w = Window.partitionBy("listener_id", "calendar_year").orderBy(F.desc_nulls_last("total_ms"), F.asc("artist_id"))
    top_artist = (artist_ms.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
                  .select("listener_id", "calendar_year", F.col("artist_id").alias("top_artist_id")))
    shares = genre_stats.genre_share(totals)
    gw = Window.partitionBy("listener_id", "calendar_year").orderBy(F.desc("play_count"), F.asc("genre_name"))
    top_genre = (shares.withColumn("r", F.row_number().over(gw)).where(F.col("r") == 1)
                 .select("listener_id", "calendar_year", F.col("genre_name").alias("top_genre")))
    disc = discovery.artist_discovery(discovery.first_year_heard(discovery.artist_year_plays(totals))).select(
        "listener_id", "calendar_year", "new_artist_share")
    keys = ["listener_id", "calendar_year"]
    out = (base.join(artists, keys, "left").join(top_artist, keys, "left")
           .join(top_genre, keys, "left").join(disc, keys, "left"))
    return out.select(
        "listener_id", F.col("calendar_year").cast("int"), "plays",
        round_half_up_minutes("ms").alias("minutes"),
        F.coalesce("distinct_tracks", F.lit(0)).cast("bigint").alias("distinct_tracks"),
        F.coalesce("distinct_artists", F.lit(0)).cast("bigint").alias("distinct_artists"),
        "top_artist_id", "top_genre", "new_artist_share")
