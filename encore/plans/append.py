"""Adding newly delivered export files to a published warehouse.

Work is done per track. A summary of the plays of each track is kept with every build, and new plays
are merged into it, so that titles, first plays, artist tags and genres come from old and new plays
alike, without reading the old ones again. The dimensions are written anew from it; genres keep their
ids. Of the fact, only the years with plays of a track that changed its artist, album or genre are
written again; the other parts are taken over from the earlier build as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import plays, warehouse
from encore.operators.ids import close_gaps
from encore.operators.joins import broadcast_if_small, hot_keys_from_counts, join_hot_split
from encore.plans import build, enrichment
from encore.plans.model import StarSchema
from encore.session import checkpoint_root, scratch_dir
from encore.sources import store
from encore.sources.history import export_entries, latest_deliveries, scan_history
from encore.sources.tables import Sources, read_table

NEW_PLAYS = "new_plays"
KEYS = ["artist_id", "album_id", "genre_id"]


def cached_tracks(spark: SparkSession, sources: Sources, tracks: DataFrame, folder: str) -> DataFrame:
    """Enriched tracks from the caches alone."""
    return spark.read.parquet(build.run_enrichment(spark, sources, folder, False, tracks).enriched)


def added_plays(spark: SparkSession, root: str) -> DataFrame | None:
    """All plays added after the first build of the warehouse, with their ids and file places."""
    paths = [f"{root}/builds/{name}/{NEW_PLAYS}" for name in store.published_builds(spark, root)]
    paths = [path for path in paths if store.exists(spark, path)]
    return spark.read.parquet(*paths) if paths else None


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """One summary per track of the plays behind both."""
    seen = ["first_file", "first_pos", "track_uri", "track_name", "artist_name", "album_name"]
    merged = old.unionByName(new).groupBy("track_id").agg(
        F.min(F.struct(*seen)).alias("first"), F.sum("plays").alias("plays"),
        F.min("first_played_at").alias("first_played_at"))
    return merged.select("track_id", "first.*", "plays", "first_played_at").select(*old.columns)


def append_history(spark: SparkSession, sources: Sources, history: DataFrame, root: str,
                   enriched_tracks: Callable[..., DataFrame] = cached_tracks) -> build.WarehouseBuild:
    """Adds rows of ``play_history`` that the warehouse at ``root`` does not hold and publishes it.

    Rows are told by export file and place, so a file may come again with more entries. Without new
    plays the current build stays. ``enriched_tracks(spark, sources, tracks, folder)`` enriches the
    tracks of all plays. All tables are published together or not at all, so a stopped load leaves the
    old ones and can simply run again.
    """
    checkpoint_root(spark)
    before = store.current_build(spark, root)
    if before is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    old = build.WarehouseBuild(root, before)
    new = build.new_build(root)
    tables = old.tables(spark)
    old_fact = tables[build.FACT]

    arrived = plays.music_plays(scan_history(history))
    loaded = added_plays(spark, root)
    if loaded is not None:
        arrived = arrived.join(loaded.select("export_file", "file_pos"), ["export_file", "file_pos"], "left_anti")
    last = old_fact.agg(F.max("listen_id")).first()[0] or 0
    # Parquet takes about half the space that a checkpoint of whole plays does.
    placed = scratch_dir(spark, "placed-plays")
    store.write_table(warehouse.with_play_ids(arrived), placed)
    store.write_table(close_gaps(spark.read.parquet(placed), "staging_id", last), f"{new.base}/{NEW_PLAYS}")
    added = spark.read.parquet(f"{new.base}/{NEW_PLAYS}")
    if added.isEmpty():
        return old

    path = f"{new.base}/{build.TRACK_SUMMARY}"
    store.write_table(merge_summaries(spark.read.parquet(f"{old.base}/{build.TRACK_SUMMARY}"),
                                      plays.track_summary(added)), path)
    summary = spark.read.parquet(path)
    hot = hot_keys_from_counts(summary, "track_id", "plays")
    found = enriched_tracks(spark, sources, summary, f"{new.base}/enrichment")
    store.write_table(found.select(*schemas.ENRICHED_COLUMNS), f"{new.base}/{build.ENRICHED}")
    enriched = spark.read.parquet(f"{new.base}/{build.ENRICHED}")
    staged = warehouse.staging(added, enriched, hot)
    store.write_table(staged.select(*schemas.STAGING_COLUMNS), f"{new.base}/{build.STAGING}")

    # The calendar spans the old days and the new plays.
    days = (tables["dim_date"].select(F.col("full_date").cast("timestamp_ntz").alias("played_at"))
            .unionByName(added.select("played_at")))
    star = StarSchema(days, enriched, sources.genre_keywords, sources.blocked_tags, sources.genre_buckets,
                      hot, first_plays=summary.select("track_id", "first_played_at"),
                      known_genres=tables["dim_genre"])
    keys = build.write_dimensions(star, new.base)
    # Mostly few tracks change, and then the old plays need no shuffle to find theirs.
    changed = broadcast_if_small(changed_keys(build.track_keys(spark, old.base), keys).checkpoint())
    parts = build.fact_parts(spark, old.base)
    years = {row[0] for row in join_hot_split(
        old_fact.select("track_id", F.year("played_at").alias("play_year")), changed.select("track_id"),
        "track_id", "left_semi", hot).select("play_year").distinct().collect()}
    moved = build.read_fact(spark, [part for part in parts if part[0] in years])
    fact = warehouse.fact_listening_history(added, keys, hot).unionByName(with_keys(moved, changed, hot))
    build.write_fact(fact, new.base)
    kept = [part for part in parts if part[0] not in years]
    store.write_table(spark.createDataFrame(kept, "play_year int, path string"), f"{new.base}/{build.KEPT_PARTS}")
    return build.check_and_publish(spark, new)


def changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` whose track had another artist, album or genre in ``old``."""
    before = old.select("track_id", F.struct(*KEYS).alias("before"))
    return (new.join(before, "track_id")
            .where(~F.struct(*KEYS).eqNullSafe(F.col("before"))).select("track_id", *KEYS))


def with_keys(fact: DataFrame, changed: DataFrame, hot: list) -> DataFrame:
    """Fact rows with the changed keys of their tracks."""
    renamed = changed.select("track_id", F.struct(*KEYS).alias("now"))
    joined = join_hot_split(fact, renamed, "track_id", "left", hot)
    return joined.withColumns({key: F.when(F.col("now").isNotNull(), F.col(f"now.{key}")).otherwise(F.col(key))
                               for key in KEYS}).select(*schemas.FACT_COLUMNS)


def load_exports(spark: SparkSession, sources: Sources, new_exports: DataFrame, lookups: dict,
                 root: str) -> build.WarehouseBuild:
    """Adds delivered export files, asking ``lookups`` for what the caches lack.

    Answers are kept under ``root``, so later loads do not ask for them again.
    """
    def enriched(spark, sources, tracks, folder):
        return enrichment.enrich_tracks(spark, sources, tracks, lookups, f"{root}/lookups")

    return append_history(spark, sources, export_entries(latest_deliveries(new_exports)), root, enriched)


def loaded_plays(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of all added plays, with the place of each in its export file and its genre."""
    tables = build.published_tables(spark, root)
    places = added_plays(spark, root).select(F.col("staging_id").alias("listen_id"), "export_file", "file_pos")
    return (tables[build.FACT].join(places, "listen_id").join(tables["dim_genre"], "genre_id")
            .select("export_file", "file_pos", *[c for c in schemas.FACT_COLUMNS if c not in
                                                 ("listen_id", "genre_id")], "genre_name"))


def new_exports_load(spark: SparkSession, root: str) -> DataFrame:
    """Builds the warehouse from the history, adds the newer export files, and returns their plays."""
    sources = Sources.from_dir(spark, root)
    target = scratch_dir(spark, "warehouse")
    build.build_warehouse(spark, sources, target)
    load_exports(spark, sources, read_table(spark, root, "new_exports"),
                 enrichment.recorded_lookups(read_table(spark, root, "service_replies")), target)
    return loaded_plays(spark, target)
