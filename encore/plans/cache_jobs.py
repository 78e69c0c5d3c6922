"""Jobs that bring the lookup caches of a folder of tables up to date.

The services' answers come from the table of recorded replies. ``plans.refresh.fetching`` asks a live
service in the same places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import enrich, plays
from encore.plans import refresh
from encore.session import scratch_dir
from encore.sources import caches
from encore.sources.history import scan_history
from encore.sources.tables import read_table


def _tracks(spark: SparkSession, root: str) -> DataFrame:
    return plays.unique_tracks(plays.music_plays(scan_history(read_table(spark, root, "play_history"))))


def _ask(spark: SparkSession, root: str, service: str) -> refresh.Ask:
    return refresh.recorded(service, read_table(spark, root, "service_replies"))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return enrich.merge_feature_cache(
        read_table(spark, root, "feature_cache"), read_table(spark, root, "feature_batches")
    ).withColumn("cached_at", F.current_timestamp())


def lookup_batches(spark: SparkSession, root: str) -> DataFrame:
    """Found, missing or failed for each played track without cached audio features."""
    pending = enrich.pending_feature_keys(_tracks(spark, root), read_table(spark, root, "feature_cache"))
    return _ask(spark, root, refresh.FEATURES)(pending, "track_id")


def feature_cache_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of the played tracks by the feature cache after its batches and a refresh."""
    tracks = _tracks(spark, root)
    done = refresh.refresh_feature_cache(spark, tracks, _features(spark, root), _ask(spark, root, refresh.FEATURES),
                                         scratch_dir(spark, "feature-refresh"))
    return enrich.feature_cache_coverage(tracks, done.cache)


def tag_cache_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Tag cache keys of played tracks that stay pending after a refresh: their lookups failed."""
    tracks = _tracks(spark, root)
    done = refresh.refresh_tag_cache(spark, tracks, read_table(spark, root, "tag_responses"),
                                     _ask(spark, root, refresh.TAGS), scratch_dir(spark, "tag-refresh"))
    return enrich.pending_tag_keys(tracks, done.cache)


def track_cache_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Played track ids without metadata after a refresh: not found, or their lookup failed."""
    tracks = _tracks(spark, root)
    done = refresh.refresh_track_catalog(spark, tracks, read_table(spark, root, "track_catalog"),
                                         _ask(spark, root, refresh.METADATA), scratch_dir(spark, "track-refresh"))
    return tracks.select("track_id").join(done.cache.select("track_id"), "track_id", "left_anti")


def import_caches(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three JSON cache files of ``folder``, each as (key, value) rows.

    ``metadata.json``, ``features.json`` and ``tags.json`` each hold one object from cache key to value.
    """
    return {name: caches.read_json_object_cache(spark, f"{folder}/{name}.json", schema)
            for name, schema in caches.CACHE_VALUES.items()}
