"""Music plays, unique tracks and the audits around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import track_id_from_uri
from encore.session import shuffle_partitions

MUSIC_PLAY_COLUMNS = [
    "listener_id", "export_file", "file_pos", "track_id", "track_uri", "track_name",
    "artist_name", "album_name", "played_at", "ms_played", "shuffled", "skipped",
    "reason_start", "reason_end", "offline",
]

# Rows that one task sorts at once when it looks for copies, about 200 MB.
ROWS_TO_SORT = 500_000


def music_plays(history: DataFrame) -> DataFrame:
    """Keep rows with a non-empty track URI; derive ``track_id``; staging column names.

    Repeated rows stay. Names are the export's, unchanged.
    """
    uri = F.col("spotify_track_uri")
    return history.where(uri.isNotNull() & (uri != "")).select(
        "listener_id", "export_file", "file_pos",
        track_id_from_uri(uri).alias("track_id"),
        uri.alias("track_uri"),
        F.col("master_metadata_track_name").alias("track_name"),
        F.col("master_metadata_album_artist_name").alias("artist_name"),
        F.col("master_metadata_album_album_name").alias("album_name"),
        "played_at", "ms_played",
        F.col("shuffle").alias("shuffled"),
        "skipped", "reason_start", "reason_end", "offline",
    )


def deduplicate(play_history: DataFrame) -> DataFrame:
    """Each play once, where repeated or overlapping export files hold it several times.

    Rows are the same play if all columns but the file and the place in it agree, null with null. The
    play keeps the file and place of its first copy, and ``copies`` counts all of them.

    Spark sorts whole rows to find the copies. They are dealt out by their content before that, as
    a task that scans files may read many times more rows than it can sort in memory.
    """
    content = [c for c in play_history.columns if c not in ("export_file", "file_pos")]
    parts = play_history.count() // ROWS_TO_SORT
    many = parts > shuffle_partitions(play_history.sparkSession)
    dealt = play_history.repartition(parts, *content) if many else play_history.repartition(*content)
    first = dealt.groupBy(*content).agg(
        F.min(F.struct("export_file", "file_pos")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return first.select("first.*", *content, "copies").select(*play_history.columns, "copies")


def unique_tracks(plays: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per track from its first play in file order (export_file, then file_pos).

    The minimum is taken over a struct led by the file position, so Spark aggregates
    map-side first and a hot track never gathers in one task.
    """
    first = plays.groupBy("track_id").agg(F.min(F.struct(
        F.col("export_file"), F.col("file_pos"), F.col("track_uri"), F.col("track_name"),
        F.col("artist_name"), F.col("album_name"))).alias("f"))
    cols = ["track_id", F.col("f.track_uri").alias("track_uri"),
            F.col("f.track_name").alias("track_name"), F.col("f.artist_name").alias("artist_name"),
            F.col("f.album_name").alias("album_name")]
    if with_position:
        cols += [F.col("f.export_file").alias("first_file"), F.col("f.file_pos").alias("first_pos")]
    return first.select(*cols)


def track_summary(plays: DataFrame) -> DataFrame:
    """``unique_tracks`` with its file position plus ``plays`` and ``first_played_at``.

    One map-side-combined aggregate gives everything later steps need per track (the
    enrichment input, hot-key counts and first play times), so the plays are scanned and
    shuffled once for all three.
    """
    first = plays.groupBy("track_id").agg(
        F.min(F.struct(F.col("export_file"), F.col("file_pos"), F.col("track_uri"), F.col("track_name"),
                       F.col("artist_name"), F.col("album_name"))).alias("f"),
        F.count(F.lit(1)).alias("plays"), F.min("played_at").alias("first_played_at"))
    return first.select(
        "track_id", F.col("f.track_uri").alias("track_uri"), F.col("f.track_name").alias("track_name"),
        F.col("f.artist_name").alias("artist_name"), F.col("f.album_name").alias("album_name"),
        F.col("f.export_file").alias("first_file"), F.col("f.file_pos").alias("first_pos"),
        "plays", "first_played_at")


def first_n_tracks(plays: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` unique tracks in first-seen order; ``n = 0`` keeps them all."""
    tracks = unique_tracks(plays, with_position=True)
    if not n:
        return tracks
    return tracks.orderBy("first_file", "first_pos").limit(n)


def plays_per_track(plays: DataFrame) -> DataFrame:
    """Play count per track id (map-side combined)."""
    return plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))


def unmatched_plays(plays: DataFrame, catalog_ids: DataFrame, sample_size: int = 20) -> DataFrame:
    """Plays whose track has no metadata row: count, distinct tracks, smallest sample ids.

    Plays are first reduced to one row per track, so the anti join runs at track grain.
    The sample is a bounded top-k collected to the driver.
    """
    per_track = plays_per_track(plays)
    missing = per_track.join(catalog_ids.select("track_id").distinct(), "track_id", "left_anti")
    sample = [r.track_id for r in missing.select("track_id").orderBy("track_id").limit(sample_size).collect()]
    sample_col = (F.array(*[F.lit(s) for s in sample]) if sample
                  else F.array().cast("array<string>"))
    return missing.agg(
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("unmatched_plays"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_tracks"),
    ).select("unmatched_plays", "distinct_tracks", sample_col.alias("sample_ids"))


def missing_name_audit(enriched: DataFrame, plays: DataFrame) -> DataFrame:
    """Enriched tracks with a null artist or album name, and how often they were played."""
    flagged = enriched.where(F.col("artist_name").isNull() | F.col("album_name").isNull()).select(
        "track_id",
        F.col("artist_name").isNull().alias("missing_artist"),
        F.col("album_name").isNull().alias("missing_album"))
    return (flagged.join(plays_per_track(plays), "track_id", "left")
            .select("track_id", "missing_artist", "missing_album",
                    F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays")))
