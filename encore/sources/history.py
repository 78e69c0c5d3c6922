"""Scanning streaming-history exports.

Two layouts are accepted: the ``play_history`` table (one row per export entry, with the
listener, file and position already attached) and raw export files, each one JSON array.
Both are read with an explicit schema, and an unreadable input fails the job rather than
yielding fewer plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import utc_wall_clock

# Columns of a scanned history row, in order.
HISTORY_COLUMNS = [
    "listener_id", "export_file", "file_pos", "played_at", "ms_played", "spotify_track_uri",
    "master_metadata_track_name", "master_metadata_album_artist_name",
    "master_metadata_album_album_name", "reason_start", "reason_end", "shuffle", "skipped",
    "offline",
]


def scan_history(play_history: DataFrame) -> DataFrame:
    """Every export row as one bag, with ``played_at`` parsed; nothing dropped or merged."""
    return play_history.select(
        *[utc_wall_clock("ts").alias(c) if c == "played_at" else F.col(c) for c in HISTORY_COLUMNS])


def read_history_table(spark: SparkSession, paths) -> DataFrame:
    """Read one or more ``play_history`` Parquet paths with the fixed schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.schema(schemas.PLAY_HISTORY).parquet(*paths)
    return scan_history(raw)


def export_entries(files: DataFrame) -> DataFrame:
    """The entries of whole export files as ``play_history`` rows.

    ``files`` holds ``listener_id``, ``export_file`` and ``body``, the file's text. Each entry keeps
    its position, and fields it leaves out are null. A body that is not one complete JSON array
    raises.

    Files are dealt out before they are parsed, as one part of a table may hold the texts of many. The
    ends of a text are looked at in place: cutting them off copies it and takes longer than parsing.
    """
    entries = F.from_json("body", T.ArrayType(schemas.EXPORT_ENTRY), {"mode": "FAILFAST"})
    whole = F.regexp_like("body", F.lit(r"\A[\s\x{FEFF}]*\[")) & F.regexp_like("body", F.lit(r"\]\s*\z"))
    unreadable = F.raise_error(F.concat(F.lit("unreadable export file: "), F.col("export_file")))
    checked = F.coalesce(F.when(whole, entries), unreadable)
    dealt = files.select("listener_id", "export_file", "body").repartition("export_file")
    rows = dealt.select("listener_id", "export_file", F.posexplode(checked).alias("file_pos", "e"))
    return rows.select("listener_id", "export_file", F.col("file_pos").cast("int").alias("file_pos"), "e.*")


def latest_deliveries(new_exports: DataFrame) -> DataFrame:
    """The last delivery of each export file; only ids are compared, not the files' texts."""
    last = new_exports.groupBy("export_file").agg(F.max("export_id").alias("export_id"))
    return new_exports.join(last.select("export_id"), "export_id", "left_semi")


def read_export_files(spark: SparkSession, paths, listener_id: int | None = None) -> DataFrame:
    """Read raw export files (each a JSON array) keeping file order.

    Each file is read whole and exploded with its position, because a JSON array carries no
    row index of its own. A truncated or malformed file raises. ``listener_id`` tags the rows
    when the files belong to one listener; otherwise it is null.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.text(paths, wholetext=True).select(
        F.lit(listener_id).cast("bigint").alias("listener_id"),
        F.col("_metadata.file_path").alias("export_file"), F.col("value").alias("body"))
    return scan_history(export_entries(files))
