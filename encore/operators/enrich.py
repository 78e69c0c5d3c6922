"""Track enrichment from the three lookup caches.

Metadata, audio features and tags each come from a cache table keyed by track id (or, for
tags, by artist and title). All combination happens at track grain, with one row per unique
played track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import first_or_null, id_from_href, round_decimal, tag_cache_key

FLAT_TRACK_COLUMNS = [
    "track_id", "track_name", "duration_ms", "popularity", "explicit", "track_number",
    "disc_number", "artist_id", "artist_name", "all_artist_ids", "all_artist_names", "album_id",
    "album_name", "album_release_date", "album_type", "album_total_tracks",
]

# Track payloads list at most this many tags per track and per artist.
TRACK_TAG_LIMIT = 5
ARTIST_TAG_LIMIT = 10
MIN_TAG_WEIGHT = 10
# Features are requested in batches of this many ids.
FEATURE_BATCH_SIZE = 40


def flatten_tracks(catalog: DataFrame) -> DataFrame:
    """Track payloads to 16 flat fields; the first credited artist is the primary one."""
    primary = first_or_null("artists")
    return catalog.select(
        "track_id", F.col("name").alias("track_name"), "duration_ms", "popularity", "explicit",
        "track_number", "disc_number",
        primary.getField("id").alias("artist_id"), primary.getField("name").alias("artist_name"),
        F.col("artists.id").alias("all_artist_ids"), F.col("artists.name").alias("all_artist_names"),
        F.col("album.id").alias("album_id"), F.col("album.name").alias("album_name"),
        F.col("album.release_date").alias("album_release_date"),
        F.col("album.album_type").alias("album_type"),
        F.col("album.total_tracks").alias("album_total_tracks"),
    )


def flatten_features(batches: DataFrame) -> DataFrame:
    """One feature row per (batch_id, track_id) of every successful response body.

    A body is a bare JSON array of items or an object whose ``content`` is that array. The
    track id is the last segment of the item's ``href``; items without a usable href are
    skipped, and within one batch the last item for an id wins.
    """
    items_type = T.ArrayType(schemas.FEATURE_ITEM)
    envelope_type = T.StructType([T.StructField("content", items_type, True)])
    body = F.col("body")
    is_list = F.regexp_like(body, F.lit(r"^\s*\["))
    items = F.when(is_list, F.from_json(body, items_type)).otherwise(
        F.from_json(body, envelope_type).getField("content"))
    ok = batches.where((F.col("status") == 200) & body.isNotNull()).select("batch_id", items.alias("items"))
    exploded = ok.select("batch_id", F.posexplode("items").alias("pos", "item"))
    href = F.col("item.href")
    usable = exploded.where(F.col("item").isNotNull() & href.isNotNull() & (href != "")
                            & ~href.endswith("/"))
    keyed = usable.select("batch_id", id_from_href(href).alias("track_id"), "pos",
                          *[F.col(f"item.{n}").alias(n) for n in schemas.FEATURE_NAMES])
    latest = keyed.groupBy("batch_id", "track_id").agg(
        F.max_by(F.struct(*schemas.FEATURE_NAMES), F.col("pos")).alias("f"))
    return latest.select("batch_id", "track_id", *[F.col(f"f.{n}").alias(n) for n in schemas.FEATURE_NAMES])


def merge_feature_cache(cache: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply every feature batch to the cache snapshot in (received_at, batch_id) order.

    A failed batch (status other than 200) changes nothing, so its ids stay pending. A
    successful batch sets every requested id to its parsed item, or to null (a cached miss)
    when the body has nothing usable for it; items for ids not requested are ignored. The
    newest value per key wins. Cache rows and batch results meet in one aggregation keyed by
    track id, so neither side is broadcast. Returns ``track_id, features`` like the cache.
    """
    requested = (batches.where(F.col("status") == 200)
                 .select("batch_id", "received_at", F.explode("requested_ids").alias("track_id"))
                 .dropDuplicates(["batch_id", "track_id"]))
    parsed = flatten_features(batches).withColumn("_item", F.lit(True))
    answered = requested.join(parsed, ["batch_id", "track_id"], "left").select(
        "track_id",
        F.struct(F.lit(1).alias("tier"), F.col("received_at"), F.col("batch_id")).alias("order"),
        F.when(F.col("_item"), F.struct(*schemas.FEATURE_NAMES)).alias("features"))
    cached = cache.select(
        "track_id",
        F.struct(F.lit(0).alias("tier"), F.lit(None).cast("timestamp").alias("received_at"),
                 F.lit(None).cast("bigint").alias("batch_id")).alias("order"),
        "features")
    both = cached.unionByName(answered)
    newest = both.groupBy("track_id").agg(F.max_by("features", "order").alias("features"))
    return newest.select("track_id", F.col("features").cast(schemas.FEATURES).alias("features"))


def flat_feature_cache(cache: DataFrame) -> DataFrame:
    """A cache as ``track_id, found`` and one column per feature."""
    return cache.select("track_id", F.col("features").isNotNull().alias("found"),
                        *[F.col(f"features.{n}").alias(n) for n in schemas.FEATURE_NAMES])


def top_tags(tags, limit: int, min_weight: int = MIN_TAG_WEIGHT):
    """Weighted tags to names: weight >= ``min_weight``, heaviest first, input order on ties,
    at most ``limit``, lower-cased. Weights are text and read as integers."""
    indexed = F.transform(tags, lambda t, i: F.struct(
        (-t.getField("weight").try_cast("int")).alias("neg_weight"), i.alias("idx"),
        F.lower(t.getField("name")).alias("name")))
    kept = F.filter(indexed, lambda t: t.getField("neg_weight") <= -min_weight)
    ordered = F.slice(F.array_sort(kept), 1, limit)
    return F.coalesce(F.transform(ordered, lambda t: t.getField("name")), F.array().cast("array<string>"))


def parsed_tags(tag_responses: DataFrame) -> DataFrame:
    """Each cached tag response as its top track tags and top artist tags."""
    return tag_responses.select(
        "lookup_key",
        top_tags(F.col("track_toptags"), TRACK_TAG_LIMIT).alias("track_tags"),
        top_tags(F.col("artist_toptags"), ARTIST_TAG_LIMIT).alias("artist_tags"))


def with_tag_key(tracks: DataFrame) -> DataFrame:
    return tracks.withColumn("lookup_key", tag_cache_key("artist_name", "track_name"))


def pending_feature_keys(tracks: DataFrame, cache: DataFrame, retry_nulls: bool = False) -> DataFrame:
    """Track ids without a cached feature value; cached misses too when ``retry_nulls``."""
    ids = tracks.select("track_id").distinct()
    joined = ids.join(cache.select("track_id", F.col("features").isNull().alias("is_null")),
                      "track_id", "left")
    reason = F.when(F.col("is_null").isNull(), F.lit("absent")).when(F.col("is_null"), F.lit("cached_null"))
    pending = joined.select("track_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    if not retry_nulls:
        pending = pending.where(F.col("reason") == "absent")
    return pending


def pending_tag_keys(tracks: DataFrame, tag_responses: DataFrame) -> DataFrame:
    """Tag cache keys of tracks with both names that the tag cache does not hold."""
    keyed = with_tag_key(tracks).where(F.col("lookup_key").isNotNull())
    per_key = keyed.groupBy("lookup_key").agg(F.countDistinct("track_id").alias("tracks"))
    return per_key.join(tag_responses.select("lookup_key"), "lookup_key", "left_anti")


def feature_cache_coverage(tracks: DataFrame, cache: DataFrame,
                           batch_size: int = FEATURE_BATCH_SIZE) -> DataFrame:
    """How much of the played tracks the cache answers, and the batches still needed."""
    ids = tracks.select("track_id").distinct()
    joined = ids.join(cache.select("track_id", F.lit(True).alias("cached"),
                                   F.col("features").isNotNull().alias("found")), "track_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.col("cached"), F.lit(False))).alias("cached"),
        F.count_if(F.coalesce(F.col("found"), F.lit(False))).alias("found"),
        F.count_if(F.col("cached") & ~F.col("found")).alias("cached_null"))
    pending = F.col("total") - F.col("cached")
    return counts.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("total", "cached", "found", "cached_null")],
        pending.cast("bigint").alias("pending"),
        F.ceil(pending / F.lit(batch_size)).cast("bigint").alias("batches_needed"))


def cached_tag_lookup(tracks: DataFrame, tag_responses: DataFrame) -> DataFrame:
    """Each track's tags answered from the tag cache alone; ``hit`` marks a matched key."""
    tags = parsed_tags(tag_responses).withColumn("_hit", F.lit(True))
    empty = F.array().cast("array<string>")
    joined = with_tag_key(tracks).join(tags, "lookup_key", "left")
    return joined.select(
        "track_id", "lookup_key", F.coalesce(F.col("_hit"), F.lit(False)).alias("hit"),
        F.coalesce(F.col("track_tags"), empty).alias("track_tags"),
        F.coalesce(F.col("artist_tags"), empty).alias("artist_tags"))


def track_enrichment(tracks: DataFrame, catalog: DataFrame, features: DataFrame,
                     tag_responses: DataFrame) -> DataFrame:
    """One enriched row (29 columns) per unique track; every track survives.

    ``tracks`` is ``unique_tracks``; ``features`` is a (merged) feature cache with columns
    ``track_id, features``. Missing metadata leaves null scalars and an empty artist list;
    missing tags give empty lists.
    """
    empty = F.array().cast("array<string>")
    meta = flatten_tracks(catalog).drop("all_artist_ids").withColumnRenamed("track_name", "catalog_name")
    tags = tracks.select("track_id", "track_uri", tag_cache_key("artist_name", "track_name").alias("lookup_key"))
    joined = (tags.join(meta, "track_id", "left")
              .join(features.select("track_id", "features"), "track_id", "left")
              .join(parsed_tags(tag_responses), "lookup_key", "left"))
    feature_cols = []
    for name in schemas.FEATURE_NAMES:
        value = F.col(f"features.{name}")
        if name in ("key", "mode"):
            feature_cols.append(value.cast("smallint").alias(name))
        elif name in schemas.UNIT_FEATURES:
            feature_cols.append(round_decimal(value, 4).alias(name))
        else:
            feature_cols.append(round_decimal(value, 2).alias(name))
    out = joined.select(
        "track_id", "track_uri", F.col("catalog_name").alias("track_name"), "duration_ms",
        F.col("popularity").cast("smallint").alias("popularity"), "explicit",
        F.col("track_number").cast("smallint").alias("track_number"),
        F.col("disc_number").cast("smallint").alias("disc_number"),
        "artist_id", "artist_name", F.coalesce(F.col("all_artist_names"), empty).alias("all_artist_names"),
        "album_id", "album_name", "album_release_date", "album_type",
        F.col("album_total_tracks").cast("smallint").alias("album_total_tracks"),
        *feature_cols,
        F.coalesce(F.col("track_tags"), empty).alias("track_tags"),
        F.coalesce(F.col("artist_tags"), empty).alias("artist_tags"),
    )
    return out.select(*schemas.ENRICHED_COLUMNS)
