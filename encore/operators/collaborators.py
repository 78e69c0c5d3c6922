"""Genres for artists without a usable tag, taken from the artists they are credited with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def credited_together(catalog: DataFrame) -> DataFrame:
    """(lineup, artist_id) for each distinct set of two or more artists credited on a track.

    Tracks of one album mostly credit the same artists, so there are far fewer sets than tracks.
    """
    ids = F.filter(F.transform("artists", lambda artist: artist["id"]), lambda name: name.isNotNull())
    lineups = catalog.select(F.array_sort(F.array_distinct(ids)).alias("ids")).where(F.size("ids") > 1).distinct()
    # Numbered in a step of its own: beside explode, each of its rows would get another number.
    numbered = lineups.withColumn("lineup", F.monotonically_increasing_id())
    return numbered.select("lineup", F.explode("ids").alias("artist_id"))


def spread_genres(catalog: DataFrame, known: DataFrame) -> DataFrame:
    """(artist_id, genre, distance): genres of ``known`` artists, passed on along shared credits.

    In each pass an artist without a genre takes the one most common among the artists it is credited
    with that have one; ties go to the shortest, then the smallest in binary order. Only artists that
    gained a genre in the pass before can bring one to others, so each pass joins just those to the
    artists still waiting. Artists that no genre reaches have no row.
    """
    waiting = credited_together(catalog).checkpoint()
    latest = known.select("artist_id", "genre", F.lit(0).alias("distance")).checkpoint()
    found = latest
    distance = 0
    while not latest.isEmpty():
        distance += 1
        # Both the artists that bring a genre and those that wait for one are in the lineups.
        bringing = waiting.join(latest, "artist_id").select("lineup", F.col("artist_id").alias("source"), "genre")
        still = waiting.join(latest, "artist_id", "left_anti").checkpoint()
        votes = (still.join(bringing, "lineup").select("artist_id", "source", "genre").distinct()
                 .groupBy("artist_id", "genre").agg(F.count(F.lit(1)).alias("votes")))
        best = F.min(F.struct(-F.col("votes"), F.length("genre"), F.col("genre").alias("genre")))["genre"]
        latest = votes.groupBy("artist_id").agg(best.alias("genre")).withColumn(
            "distance", F.lit(distance)).checkpoint()
        found = found.unionByName(latest)
        waiting = still
    return found
