"""Staging table, star-schema dimensions, bridges, the play fact and its checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import date_key, release_year
from encore.operators.ids import with_dense_ids
from encore.operators.joins import broadcast_if_small, join_hot_split
from encore.session import checkpoint_root

PLAY_FIELDS = ["played_at", "ms_played", "shuffled", "skipped", "reason_start", "reason_end", "offline"]


class DuplicateEnrichedTrack(ValueError):
    """The enriched track table holds a track id more than once."""


def assert_unique_tracks(enriched: DataFrame) -> None:
    """Fail before a join could duplicate plays: every enriched track id must be unique."""
    dup = enriched.groupBy("track_id").count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise DuplicateEnrichedTrack(
            "enriched track ids repeat: " + ", ".join(f"{r.track_id} x{r['count']}" for r in dup))


def with_play_ids(plays: DataFrame, name: str = "staging_id") -> DataFrame:
    """A distinct positive id per play, assigned in the scan stage before any shuffle.

    The ids have gaps between partitions. ``ids.close_gaps`` closes them once the plays are written.
    """
    return plays.withColumn(name, F.monotonically_increasing_id() + 1)


def staging(plays: DataFrame, enriched: DataFrame, hot_tracks: list | None = None) -> DataFrame:
    """Every music play joined to its enriched track and conformed to the staging columns.

    ``plays`` must carry ``staging_id``. The catalog title replaces the export title, even
    when null; a play whose track has no enriched row keeps null enriched columns.
    """
    left = plays.select("staging_id", "listener_id", "track_id", *PLAY_FIELDS)
    joined = join_hot_split(left, enriched, "track_id", "left", hot_tracks)
    cols = [F.col(name) for name in schemas.STAGING_COLUMNS]
    return joined.select(*cols)


def unmatched_track_ids(plays: DataFrame, enriched: DataFrame) -> DataFrame:
    """Played track ids without an enriched row, with their play counts."""
    per_track = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    return per_track.join(enriched.select("track_id"), "track_id", "left_anti")


def _earliest_per(tracks_first: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Attributes of the row with the lowest (first played_at, track_id) per ``key``."""
    best = (tracks_first.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(F.struct("first_played_at", "track_id", *attrs)).alias("r")))
    return best.select(key, *[F.col(f"r.{a}").alias(a) for a in attrs])


def track_first_play(staged: DataFrame) -> DataFrame:
    """Earliest play time per track id (a fixed-width, map-side-combined aggregate)."""
    return staged.groupBy("track_id").agg(F.min("played_at").alias("first_played_at"))


def played_tracks(staged: DataFrame, enriched: DataFrame, first_plays: DataFrame | None = None) -> DataFrame:
    """One row per played track: its first play time and enriched attributes (null if none).

    ``first_plays`` (``track_id, first_played_at``) saves the scan of ``staged`` when the
    caller already has it from the same plays.
    """
    firsts = track_first_play(staged) if first_plays is None else first_plays
    return firsts.join(enriched, "track_id", "left")


def dim_artist(tracks: DataFrame) -> DataFrame:
    """One row per artist, named from its earliest play; a missing name is ``Unknown``."""
    best = _earliest_per(tracks, "artist_id", ["artist_name"])
    return best.select("artist_id", F.coalesce("artist_name", F.lit("Unknown")).alias("artist_name"))


def dim_album(tracks: DataFrame) -> DataFrame:
    """One row per album with its attributes from its earliest play."""
    best = _earliest_per(tracks, "album_id",
                         ["album_name", "album_release_date", "album_type", "album_total_tracks"])
    return best.select(
        "album_id", F.coalesce("album_name", F.lit("Unknown")).alias("album_name"),
        release_year("album_release_date").alias("album_release_year"),
        "album_type", "album_total_tracks")


def dim_track(tracks: DataFrame) -> DataFrame:
    """One row per played track, enriched or not; a missing title is ``Unknown``."""
    cols = [F.coalesce("track_name", F.lit("Unknown")).alias("track_name") if c == "track_name" else F.col(c)
            for c in schemas.DIM_TRACK_COLUMNS]
    return tracks.select(*cols)


def dim_date(plays: DataFrame) -> DataFrame:
    """A gap-free calendar from the first play's date to the last play's date.

    The sequence steps over dates, not timestamps, so the last day is always included.
    """
    bounds = plays.agg(F.min(F.to_date("played_at")).alias("lo"), F.max(F.to_date("played_at")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.year("full_date").cast("smallint").alias("calendar_year"),
        F.month("full_date").cast("smallint").alias("calendar_month"),
        F.dayofmonth("full_date").cast("smallint").alias("calendar_day"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "EEEE").alias("weekday_name"))


def fact_listening_history(staged: DataFrame, track_keys: DataFrame, hot_tracks: list | None = None) -> DataFrame:
    """One fact row per staging row, with its date key and its track's keys.

    ``track_keys`` holds one row per played track: ``track_id, artist_id, album_id,
    genre_id`` (the enriched artist and album, and the bridge's genre id).
    """
    left = staged.select("staging_id", "listener_id", "track_id", *PLAY_FIELDS)
    joined = join_hot_split(left, track_keys, "track_id", "inner", hot_tracks)
    return joined.select(
        F.col("staging_id").alias("listen_id"), "listener_id", date_key("played_at").alias("date_key"),
        "track_id", "artist_id", "album_id", *PLAY_FIELDS, "genre_id").select(*schemas.FACT_COLUMNS)


def star_join(fact: DataFrame, dates: DataFrame, genres: DataFrame) -> DataFrame:
    """Fact rows with calendar and genre attributes (inner joins on complete dimensions)."""
    # Counted small, both dimensions go to the plays, which then need no shuffle on the genre.
    d = broadcast_if_small(dates.select("date_key", "calendar_year", "calendar_month", "weekday_name"))
    g = broadcast_if_small(genres.select("genre_id", "genre_name"))
    return (fact.join(d, "date_key").join(g, "genre_id")
            .select("listen_id", "listener_id", "played_at", "ms_played", "reason_end", "artist_id",
                    "calendar_year", "calendar_month", "weekday_name", "genre_name",
                    F.hour("played_at").alias("play_hour")))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``rows`` whose key is new to ``target`` (one per key); existing rows win.

    Append the result to the target table.
    """
    fresh = rows.dropDuplicates(keys)
    return fresh.join(target.select(*keys), keys, "left_anti").select(*rows.columns)


def upsert_keep_existing(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus the new keys of ``rows``."""
    return target.unionByName(insert_if_absent(target, rows, keys).select(*target.columns))


def upsert_dimensions(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions and bridges of ``old`` with the keys that only ``new`` has; existing rows win.

    Genres keep their ids and new names are numbered after them, so the bridge rows of ``new`` get the
    id that their genre has in the result. A track or artist with a genre keeps it.
    """
    out = {name: upsert_keep_existing(old[name], new[name], [key]) for name, key in (
        ("dim_date", "date_key"), ("dim_artist", "artist_id"), ("dim_album", "album_id"),
        ("dim_track", "track_id"))}
    last = old["dim_genre"].agg(F.max("genre_id")).first()[0] or 0
    names = insert_if_absent(old["dim_genre"], new["dim_genre"], ["genre_name"]).select("genre_name")
    added = with_dense_ids(names, ["genre_name"], "genre_id", last)
    out["dim_genre"] = old["dim_genre"].unionByName(added.withColumn("genre_id", F.col("genre_id").cast("int")))
    for name, key in (("bridge_track_genre", "track_id"), ("bridge_artist_genre", "artist_id")):
        named = new[name].join(new["dim_genre"], "genre_id").select(key, "genre_name")
        out[name] = upsert_keep_existing(old[name], named.join(out["dim_genre"], "genre_name"), [key])
    return out


def _count_rule(table: str, rule: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _pk_rules(table: str, df: DataFrame, keys: list[str]) -> list[DataFrame]:
    nulls = df.select(F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), 1)
                      .otherwise(0).alias("n"))
    dups = df.groupBy(*keys).count().where(F.col("count") > 1).select(F.col("count").alias("n"))
    name = "+".join(keys)
    return [_count_rule(table, f"{name} not null", nulls), _count_rule(table, f"{name} unique", dups)]


def _fk_rule(table: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str,
             rows: Column | None = None) -> DataFrame:
    # Reduce the child to one row per key first, so a hot key never gathers in one task.
    count = F.count(F.lit(1)) if rows is None else rows
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(count.alias("n"))
    orphans = per_key.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
    return _count_rule(table, f"{key} references {parent_key}", orphans)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every key, uniqueness, not-null and reference rule, one row per rule.

    The fact's plays are counted once per combination of track, artist, album and genre, and once per
    day, and the rules look at those few rows. Only the uniqueness of ``listen_id`` needs every play.
    """
    t = tables
    rules = []
    rules += _pk_rules("dim_date", t["dim_date"], ["date_key"])
    rules += _pk_rules("dim_artist", t["dim_artist"], ["artist_id"])
    rules += _pk_rules("dim_album", t["dim_album"], ["album_id"])
    rules += _pk_rules("dim_genre", t["dim_genre"], ["genre_id"])
    rules += _pk_rules("dim_genre", t["dim_genre"], ["genre_name"])
    rules += _pk_rules("dim_track", t["dim_track"], ["track_id"])
    rules += _pk_rules("bridge_track_genre", t["bridge_track_genre"], ["track_id", "genre_id"])
    rules += _pk_rules("bridge_artist_genre", t["bridge_artist_genre"], ["artist_id", "genre_id"])

    name, plays = "fact_listening_history", t["fact_listening_history"]
    checkpoint_root(plays.sparkSession)
    parents = {"track_id": "dim_track", "artist_id": "dim_artist", "album_id": "dim_album",
               "genre_id": "dim_genre"}
    no_key = F.col("date_key").isNull() | F.col("track_id").isNull()
    fact = plays.groupBy(*parents).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("listen_id").isNull()).alias("no_id"),
        F.count_if(no_key).alias("no_key")).checkpoint()
    repeated = (plays.where(F.col("listen_id").isNotNull()).groupBy("listen_id")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    rules.append(_count_rule(name, "listen_id not null", fact.select(F.col("no_id").alias("n"))))
    rules.append(_count_rule(name, "listen_id unique", repeated))
    rules.append(_count_rule(name, "date_key, track_id not null", fact.select(F.col("no_key").alias("n"))))
    rules.append(_fk_rule(name, plays, "date_key", t["dim_date"], "date_key"))
    rules += [_fk_rule(name, fact, key, t[parent], key, F.sum("n")) for key, parent in parents.items()]

    rules.append(_fk_rule("dim_track", t["dim_track"], "artist_id", t["dim_artist"], "artist_id"))
    rules.append(_fk_rule("dim_track", t["dim_track"], "album_id", t["dim_album"], "album_id"))
    for bridge, key, parent in (("bridge_track_genre", "track_id", "dim_track"),
                                ("bridge_artist_genre", "artist_id", "dim_artist")):
        rules.append(_fk_rule(bridge, t[bridge], key, t[parent], key))
        rules.append(_fk_rule(bridge, t[bridge], "genre_id", t["dim_genre"], "genre_id"))
    return reduce(DataFrame.unionByName, rules)
