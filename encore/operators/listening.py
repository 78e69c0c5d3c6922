"""Listening volume and time-pattern analyses over the play fact.

Every analysis groups by ``listener_id`` first, so many listeners are processed in
parallel. Aggregations combine map-side; windows only ever run over rows bounded by the
calendar (days, years) or over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import pct_half_up, round_half_up_minutes
from encore.schemas import WEEKDAY_NAMES


def monthly_listening(fact: DataFrame) -> DataFrame:
    """Plays and minutes (half up to 2 places) per listener and calendar month."""
    grouped = fact.groupBy("listener_id", F.year("played_at").alias("calendar_year"),
                           F.month("played_at").alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("play_count"), F.sum("ms_played").alias("ms"))
    return grouped.select(
        "listener_id", "calendar_year", "calendar_month",
        F.make_date("calendar_year", "calendar_month", F.lit(1)).alias("period"),
        "play_count", round_half_up_minutes("ms").alias("minutes_listened"))


def weekday_hour_minutes(fact: DataFrame, exact: bool = False) -> DataFrame:
    """Minutes per listener, weekday and hour.

    By default milliseconds are summed per exact timestamp and truncated to whole minutes
    before summing per cell, so a lone play under a minute adds 0. ``exact=True`` truncates
    only the cell total.
    """
    if exact:
        cells = fact.groupBy("listener_id", F.date_format("played_at", "EEEE").alias("weekday_name"),
                             F.hour("played_at").alias("play_hour")).agg(F.sum("ms_played").alias("ms"))
        return cells.select("listener_id", "weekday_name", "play_hour",
                            F.floor(F.col("ms") / 60000).cast("bigint").alias("minutes_listened"))
    per_ts = fact.groupBy("listener_id", "played_at").agg(F.sum("ms_played").alias("ms"))
    truncated = per_ts.select("listener_id", "played_at",
                              F.floor(F.col("ms") / 60000).cast("bigint").alias("m"))
    return truncated.groupBy(
        "listener_id", F.date_format("played_at", "EEEE").alias("weekday_name"),
        F.hour("played_at").alias("play_hour")).agg(F.sum("m").cast("bigint").alias("minutes_listened"))


def weekday_hour_matrix(fact: DataFrame, exact: bool = False) -> DataFrame:
    """Seven rows (Sunday..Saturday) per listener by 24 hour columns of integer minutes.

    Missing cells are 0; all 7 weekdays and all 24 hours always exist.
    """
    cells = weekday_hour_minutes(fact, exact)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    weekday_no = (F.array_position(names, F.col("weekday_name"))).cast("int")
    wide = cells.groupBy("listener_id", weekday_no.alias("weekday_no")).agg(
        *[F.sum(F.when(F.col("play_hour") == h, F.col("minutes_listened"))).alias(f"h{h:02d}")
          for h in range(24)])
    frame = (fact.select("listener_id").distinct()
             .select("listener_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_no")))
    full = frame.join(wide, ["listener_id", "weekday_no"], "left")
    return full.select(
        "listener_id", "weekday_no", F.element_at(names, F.col("weekday_no")).alias("weekday_name"),
        *[F.coalesce(F.col(f"h{h:02d}"), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)])


def daily_plays(fact: DataFrame) -> DataFrame:
    """Plays per listener and UTC day; silent days are absent."""
    return fact.groupBy("listener_id", F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("track_count"))


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """A row for every day between each listener's first and last day; silent days are 0."""
    bounds = daily.groupBy("listener_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select("listener_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar.join(daily, ["listener_id", "day"], "left").select(
        "listener_id", "day", F.coalesce("track_count", F.lit(0)).cast("bigint").alias("track_count"))


def rolling_plays(filled: DataFrame, days: int = 30) -> DataFrame:
    """Trailing mean of daily plays over the filled series (fewer days at the start).

    The window holds one listener's days, which the calendar bounds.
    """
    w = Window.partitionBy("listener_id").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.select("listener_id", "day", "track_count",
                         F.avg("track_count").over(w).cast("double").alias("rolling_mean"))


def offline_split(fact: DataFrame) -> DataFrame:
    """Plays, minutes and share of plays per listener and offline flag (null is a group)."""
    grouped = fact.groupBy("listener_id", "offline").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("ms_played").alias("ms"))
    total = F.sum("plays").over(Window.partitionBy("listener_id"))
    return grouped.select("listener_id", "offline", "plays",
                          round_half_up_minutes("ms").alias("minutes"),
                          pct_half_up(F.col("plays"), total).alias("pct"))


def mood_by_year(fact: DataFrame, tracks: DataFrame) -> DataFrame:
    """Play-weighted mean valence, energy and danceability per listener and year.

    Plays are reduced to one row per (listener, year, track) before meeting the track
    dimension, so a popular track costs one row per listener-year instead of one per play.
    """
    per_track = fact.groupBy("listener_id", F.year("played_at").alias("calendar_year"), "track_id").agg(
        F.count(F.lit(1)).alias("c"))
    feats = tracks.select("track_id", "valence", "energy", "danceability")
    joined = per_track.join(feats, "track_id", "left")

    def weighted(name):
        v = F.col(name)
        num = F.sum(v * F.col("c"))
        den = F.sum(F.when(v.isNotNull(), F.col("c")))
        return (num.cast("double") / den.cast("double")).alias(name)

    return joined.groupBy("listener_id", "calendar_year").agg(
        F.sum("c").cast("bigint").alias("plays"), weighted("valence"), weighted("energy"),
        weighted("danceability"))


def track_totals(plays: DataFrame, period: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plays, skips and listening time per listener and track, and per ``calendar_year`` or ``month``.

    Statistics of artists and genres start from these totals: what a track belongs to is joined to one
    row per listener and track instead of one per play. ``keep`` names columns that a track determines.
    """
    periods = {"calendar_year": F.year("played_at"), "month": F.trunc(F.to_date("played_at"), "month")}
    keys = [periods[period].alias(period)] if period else []
    return plays.groupBy("listener_id", "track_id", *keys, *keep).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("reason_end") == "fwdbtn").alias("skips"),
        F.sum("ms_played").alias("total_ms"))


def artist_time(totals: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    keys = ["listener_id"] + (extra_keys or [])
    return (totals.where(F.col("artist_id").isNotNull())
            .groupBy(*keys, "artist_id").agg(F.sum("total_ms").alias("total_ms")))


def top_artists_by_time(totals: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` artists with the most listening time, ties by artist id.

    ``row_number() <= k`` lets Spark keep only the top rows per group before the shuffle.
    """
    times = artist_time(totals)
    w = Window.partitionBy("listener_id").orderBy(F.desc_nulls_last("total_ms"), F.asc("artist_id"))
    ranked = times.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(artists.select("artist_id", "artist_name"), "artist_id", "left").select(
        "listener_id", F.col("rank").cast("int").alias("rank"), "artist_id", "artist_name",
        F.col("total_ms").cast("bigint").alias("total_ms"))
