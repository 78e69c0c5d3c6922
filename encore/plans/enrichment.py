"""Enriching every played track, with lookups for what the caches lack.

The run keeps all it writes under one folder. Started again with that folder after a stop, it goes on
with the answers it already has; started again after it was done, it asks only for keys that are
still not cached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import enrich, plays
from encore.plans import refresh
from encore.sources import enriched_files, store
from encore.sources.history import export_entries, latest_deliveries, scan_history
from encore.sources.tables import Sources, read_table
from encore.session import scratch_dir

SERVICES = (refresh.METADATA, refresh.FEATURES, refresh.TAGS)


@dataclass(frozen=True)
class EnrichmentOptions:
    """What to leave out: whole lookups (their caches are still read), or all but the first tracks."""

    skip_features: bool = False
    skip_tags: bool = False
    retry_missing_features: bool = False
    first_tracks: int = 0


def recorded_lookups(replies: DataFrame) -> dict[str, refresh.Ask]:
    """Lookups of all three services in a table of recorded replies."""
    return {service: refresh.recorded(service, replies) for service in SERVICES}


def all_history(play_history: DataFrame, new_exports: DataFrame) -> DataFrame:
    """The rows of the history and of the last delivery of each newer export file."""
    return play_history.unionByName(export_entries(latest_deliveries(new_exports)))


def enrich_tracks(spark: SparkSession, sources: Sources, tracks: DataFrame, lookups: dict[str, refresh.Ask],
                  folder: str, options: EnrichmentOptions = EnrichmentOptions()) -> DataFrame:
    """One enriched row per row of ``tracks`` (as of ``unique_tracks``), and its failed lookups.

    The three caches are completed first, each written as a new snapshot under ``folder``.
    ``failed`` lists the services whose lookup failed; they give no data and stay pending.
    """
    def refreshed(service, refresh_cache, cache, skipped=False, **more):
        if skipped:
            return cache, None
        done = refresh_cache(spark, tracks, cache, lookups[service], f"{folder}/{service}", **more)
        return done.cache, done.failed

    catalog, no_metadata = refreshed(refresh.METADATA, refresh.refresh_track_catalog, sources.track_catalog)
    known = enrich.merge_feature_cache(sources.feature_cache, sources.feature_batches).withColumn(
        "cached_at", F.current_timestamp())
    features, no_features = refreshed(refresh.FEATURES, refresh.refresh_feature_cache, known,
                                      options.skip_features, retry_nulls=options.retry_missing_features)
    tags, no_tags = refreshed(refresh.TAGS, refresh.refresh_tag_cache, sources.tag_responses,
                              options.skip_tags)

    failures = enrich.with_tag_key(tracks).select("track_id", "lookup_key")
    marks = []
    for service, failed in zip(SERVICES, (no_metadata, no_features, no_tags)):
        if failed is not None:
            failures = failures.join(failed.withColumn(service, F.lit(service)), failed.columns, "left")
            marks.append(F.col(service))
    failed = failures.select("track_id", F.array_compact(F.array(*marks)).alias("failed"))
    enriched = enrich.track_enrichment(tracks, catalog, features, tags)
    path = f"{folder}/enriched"
    store.write_table(enriched.join(failed, "track_id"), path)
    return spark.read.parquet(path)


def run_enrichment(spark: SparkSession, sources: Sources, new_exports: DataFrame,
                   lookups: dict[str, refresh.Ask], folder: str,
                   options: EnrichmentOptions = EnrichmentOptions()) -> DataFrame:
    """Enriches the tracks of the history and of newly delivered export files.

    The enriched tracks are also written as JSON and CSV under ``folder``.
    """
    music = plays.music_plays(scan_history(all_history(sources.play_history, new_exports)))
    path = f"{folder}/tracks"
    store.write_table(plays.first_n_tracks(music, options.first_tracks), path)
    enriched = enrich_tracks(spark, sources, spark.read.parquet(path), lookups, folder, options)
    enriched_files.write_enriched_json(enriched, f"{folder}/enriched_json")
    enriched_files.write_enriched_csv(enriched, f"{folder}/enriched_csv")
    return enriched


def enrichment_run(spark: SparkSession, root: str) -> DataFrame:
    """Enriched tracks of all old and new plays, with recorded replies for what no cache holds."""
    return run_enrichment(spark, Sources.from_dir(spark, root), read_table(spark, root, "new_exports"),
                          recorded_lookups(read_table(spark, root, "service_replies")),
                          scratch_dir(spark, "enrichment-run")).select(*schemas.ENRICHED_COLUMNS, "failed")
