"""Bringing the track, feature and tag caches up to date through lookups.

A refresh keeps numbered folders under one folder: the answers of each round, then a new snapshot of
the cache with all of them. Pending keys are split into rounds by a hash. A refresh that was stopped
goes on from the last snapshot and the answers written since, so it never repeats a request that was
answered. Failed lookups are not cached and stay pending.

``ask(pending, key)`` does the lookups: it takes the pending keys and returns rows of
``operators.lookup.LOOKUP_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import enrich
from encore.operators.lookup import FAILED, FOUND, LOOKUP_SCHEMA, lookup_batches, recorded_lookup
from encore.sources import store

METADATA, FEATURES, TAGS = "metadata", "features", "tags"
# Requests per key before a lookup counts as failed, and keys per request.
ATTEMPTS = {METADATA: 5, FEATURES: 4, TAGS: 3}
BATCH_SIZES = {METADATA: 1, FEATURES: enrich.FEATURE_BATCH_SIZE, TAGS: 1}

TAG_PAYLOAD = T.StructType([
    T.StructField("track_toptags", T.ArrayType(schemas.WEIGHTED_TAG), True),
    T.StructField("artist_toptags", T.ArrayType(schemas.WEIGHTED_TAG), True),
])
# A track lookup answers with the service's track object; the catalog keeps these fields.
TRACK_PAYLOAD = T.StructType(
    [f for f in schemas.TRACK_CATALOG.fields if f.name not in ("track_id", "fetched_at")])

Ask = Callable[[DataFrame, str], DataFrame]


def fetching(service: str, fetch: Callable[[list], dict], **options) -> Ask:
    """Asks a function of the caller with the settings of ``service``; see ``lookup_batches``."""
    settings = {"batch_size": BATCH_SIZES[service], "attempts": ATTEMPTS[service], **options}
    return partial(lookup_batches, fetch=fetch, **settings)


def recorded(service: str, replies: DataFrame) -> Ask:
    """Asks recorded replies; see ``recorded_lookup``."""
    return partial(recorded_lookup, replies=replies, service=service, attempts=ATTEMPTS[service])


@dataclass(frozen=True)
class Refreshed:
    """A snapshot's folder, the cache it holds, and the keys whose lookup failed."""

    path: str
    cache: DataFrame
    failed: DataFrame


def _written(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete folders of a refresh, in order."""
    return [name for name in store.list_names(spark, folder)
            if store.exists(spark, f"{folder}/{name}/_SUCCESS")]


def _next_path(spark: SparkSession, folder: str, kind: str) -> str:
    return f"{folder}/{len(store.list_names(spark, folder)):06d}-{kind}"


def latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """The newest complete snapshot folder written under ``folder``, or None."""
    names = [name for name in _written(spark, folder) if name.endswith("-snapshot")]
    return f"{folder}/{names[-1]}" if names else None


def _refresh(spark: SparkSession, cache: DataFrame, key: str, pending_in: Callable[[DataFrame], DataFrame],
             ask: Ask, cached_rows: Callable[[DataFrame], DataFrame], folder: str, rounds: int) -> Refreshed:
    """Asks for the keys that ``pending_in(cache)`` lists and writes the cache with their answers."""
    start = latest_snapshot(spark, folder)
    current = spark.read.parquet(start) if start else cache

    def answers() -> DataFrame:
        since = [f"{folder}/{name}" for name in _written(spark, folder)
                 if name.endswith("-answers") and (start is None or f"{folder}/{name}" > start)]
        return spark.read.schema(LOOKUP_SCHEMA).parquet(*since) if since else spark.createDataFrame(
            [], LOOKUP_SCHEMA)

    pending = pending_in(current).select(key)
    for turn in range(rounds):
        settled = answers().where(F.col("status") != FAILED).select(F.col("key").alias(key))
        due = pending.where(F.pmod(F.xxhash64(key), F.lit(rounds)) == turn).join(settled, key, "left_anti")
        store.write_table(ask(due, key), _next_path(spark, folder, "answers"))
    settled = answers().where(F.col("status") != FAILED)
    fresh = cached_rows(settled)
    path = _next_path(spark, folder, "snapshot")
    store.write_table(current.join(fresh.select(key), key, "left_anti").unionByName(fresh), path)
    failed = (answers().where(F.col("status") == FAILED).select(F.col("key").alias(key)).distinct()
              .join(settled.select(F.col("key").alias(key)), key, "left_anti"))
    return Refreshed(path, spark.read.parquet(path), failed)


def refresh_feature_cache(spark: SparkSession, tracks: DataFrame, cache: DataFrame, ask: Ask, folder: str,
                          retry_nulls: bool = False, rounds: int = 1) -> Refreshed:
    """Looks up pending track features; a missing key is cached as null.

    A found payload is the JSON of the 11 features. ``retry_nulls`` asks for cached misses again.
    """
    def rows(settled: DataFrame) -> DataFrame:
        return settled.select(
            F.col("key").alias("track_id"),
            F.when(F.col("status") == FOUND, F.from_json("payload", schemas.FEATURES)).alias("features"),
            F.current_timestamp().alias("cached_at"))

    return _refresh(spark, cache.select("track_id", "features", "cached_at"), "track_id",
                    lambda current: enrich.pending_feature_keys(tracks, current, retry_nulls), ask, rows,
                    folder, rounds)


def refresh_tag_cache(spark: SparkSession, tracks: DataFrame, tag_cache: DataFrame, ask: Ask, folder: str,
                      rounds: int = 1) -> Refreshed:
    """Looks up the tag cache keys of ``tracks`` it does not hold; misses are cached as [].

    A found payload is JSON: ``{"track_toptags": [...], "artist_toptags": [...]}``.
    """
    keyed = enrich.with_tag_key(tracks).where(F.col("lookup_key").isNotNull())
    names = keyed.groupBy("lookup_key").agg(F.min(F.struct("artist_name", "track_name")).alias("n"))

    def rows(settled: DataFrame) -> DataFrame:
        parsed = F.from_json("payload", TAG_PAYLOAD)
        empty = F.array().cast(T.ArrayType(schemas.WEIGHTED_TAG))
        return (settled.join(names, settled["key"] == names["lookup_key"])
                .select("lookup_key", "n.artist_name", "n.track_name",
                        F.coalesce(parsed["track_toptags"], empty).alias("track_toptags"),
                        F.coalesce(parsed["artist_toptags"], empty).alias("artist_toptags"),
                        F.current_timestamp().alias("fetched_at")))

    return _refresh(spark, tag_cache.select(*schemas.TAG_RESPONSES.fieldNames()), "lookup_key",
                    lambda current: enrich.pending_tag_keys(tracks, current), ask, rows, folder, rounds)


def refresh_track_catalog(spark: SparkSession, tracks: DataFrame, catalog: DataFrame, ask: Ask,
                          folder: str, rounds: int = 1) -> Refreshed:
    """Looks up the played track ids that the catalog does not hold.

    A found payload is the JSON track object. Tracks that are not found are not cached, so the next
    refresh asks for them again.
    """
    def pending(current: DataFrame) -> DataFrame:
        return tracks.select("track_id").distinct().join(current.select("track_id"), "track_id", "left_anti")

    def rows(settled: DataFrame) -> DataFrame:
        track = settled.where(F.col("status") == FOUND).select(
            F.col("key").alias("track_id"), F.from_json("payload", TRACK_PAYLOAD).alias("t"))
        no_artists = F.array().cast(T.ArrayType(schemas.ARTIST))
        return track.select("track_id", "t.*", F.current_timestamp().alias("fetched_at")).withColumn(
            "artists", F.coalesce("artists", no_artists))

    return _refresh(spark, catalog.select(*schemas.TRACK_CATALOG.fieldNames()), "track_id", pending, ask,
                    rows, folder, rounds)
