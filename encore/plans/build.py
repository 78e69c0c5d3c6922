"""Jobs that write: enrichment outputs, cache snapshots, staging and the star schema.

Every table is written once and read back, which cuts the lineage for the steps after it.
Outputs go under a folder passed by the caller; the named jobs use a fresh folder under
the session's checkpoint folder.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import utc_wall_clock
from encore.operators import dashboard, discovery, enrich, genre_stats, genres, listening, plays, warehouse
from encore.operators.ids import close_gaps
from encore.operators.joins import hot_keys_from_counts, join_hot_split
from encore.plans.model import ListeningModel, StarSchema
from encore.session import scratch_dir
from encore.sources import enriched_files, store
from encore.sources.tables import Sources, read_table

log = logging.getLogger(__name__)

FACT = "fact_listening_history"
WAREHOUSE_TABLES = ["dim_date", "dim_artist", "dim_album", "dim_genre", "dim_track",
                    "bridge_track_genre", "bridge_artist_genre", FACT]
TRACK_SUMMARY = "track_summary"
# Parts of the fact that a build takes over from earlier ones.
KEPT_PARTS = "kept_fact_parts"
STAGING = "staging_listening_history"
ENRICHED = "enriched_tracks"


class ConstraintViolation(RuntimeError):
    """A built warehouse broke a key, uniqueness, not-null or reference rule."""


@dataclass
class EnrichmentOutputs:
    enriched: str
    feature_snapshot: str
    json: str
    csv: str


def write_feature_snapshot(spark: SparkSession, cache: DataFrame, batches: DataFrame, folder: str) -> str:
    """Merge all batches into the cache and write the result as a new snapshot folder."""
    path = f"{folder}/snapshot-{uuid.uuid4().hex[:12]}"
    store.write_table(enrich.merge_feature_cache(cache, batches).withColumn(
        "cached_at", F.current_timestamp()), path)
    return path


def run_enrichment(spark: SparkSession, sources: Sources, out: str, write_files: bool = True,
                   tracks: DataFrame | None = None) -> EnrichmentOutputs:
    """Unique tracks to enriched tracks from the three caches, written as Parquet, JSON, CSV.

    The feature cache is first brought up to date with every recorded batch and saved as a
    new snapshot, never over the snapshot being read. ``tracks`` saves finding the unique tracks again.
    """
    if tracks is None:
        tracks = ListeningModel(sources, materialize=False).unique_tracks
    snapshot = write_feature_snapshot(spark, sources.feature_cache, sources.feature_batches, f"{out}/feature_cache")
    features = spark.read.parquet(snapshot)
    enriched = enrich.track_enrichment(tracks, sources.track_catalog, features, sources.tag_responses)
    path = f"{out}/{ENRICHED}"
    store.write_table(enriched, path)
    json_path, csv_path = f"{out}/enriched_json", f"{out}/enriched_csv"
    if write_files:
        written = spark.read.parquet(path)
        enriched_files.write_enriched_json(written, json_path)
        enriched_files.write_enriched_csv(written, csv_path)
    return EnrichmentOutputs(path, snapshot, json_path, csv_path)


def load_staging(spark: SparkSession, music_plays: DataFrame, enriched: DataFrame, path: str,
                 summary: DataFrame | None = None) -> DataFrame:
    """Join plays to enriched tracks, check, and (re)write the staging table at ``path``.

    Fails before writing if an enriched track id repeats, logs the unmatched plays, and
    replaces any previous table at ``path``. ``summary`` (``plays.track_summary`` of the same plays)
    saves counting them per track again.
    """
    warehouse.assert_unique_tracks(enriched)
    per_track = plays.plays_per_track(music_plays) if summary is None else summary.select("track_id", "plays")
    unmatched = per_track.join(enriched.select("track_id"), "track_id", "left_anti").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("plays").alias("plays")).first()
    if unmatched and unmatched["tracks"]:
        log.warning("%s plays of %s tracks have no enriched row", unmatched["plays"], unmatched["tracks"])
    hot = hot_keys_from_counts(per_track, "track_id", "plays")
    staged = warehouse.staging(warehouse.with_play_ids(music_plays), enriched, hot)
    store.write_table(staged.select(*schemas.STAGING_COLUMNS), path)
    return spark.read.parquet(path)


def write_dimensions(star: StarSchema, base: str) -> DataFrame:
    """Write all tables but the fact under ``base``; returns the keys of each track for the fact."""
    spark = star.staged.sparkSession
    for name in WAREHOUSE_TABLES[:-1]:
        store.write_table(getattr(star, name), f"{base}/{name}")
    return track_keys(spark, base)


def track_keys(spark: SparkSession, base: str) -> DataFrame:
    """(track_id, artist_id, album_id, genre_id) of the dimensions written under ``base``."""
    return (spark.read.parquet(f"{base}/dim_track").select("track_id", "artist_id", "album_id")
            .join(spark.read.parquet(f"{base}/bridge_track_genre"), "track_id"))


def write_fact(fact: DataFrame, base: str) -> None:
    store.write_table(fact.withColumn("play_year", F.year("played_at")), f"{base}/{FACT}",
                      partition_by=["play_year"])


def fact_parts(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """(play year, folder) of the fact of the build at ``base``, which may lie in earlier builds."""
    kept = []
    if store.exists(spark, f"{base}/{KEPT_PARTS}"):
        kept = [(row.play_year, row.path) for row in spark.read.parquet(f"{base}/{KEPT_PARTS}").collect()]
    own = [name for name in store.list_names(spark, f"{base}/{FACT}") if name.startswith("play_year=")]
    return kept + [(int(name.split("=")[1]), f"{base}/{FACT}/{name}") for name in own]


def read_fact(spark: SparkSession, parts: list[tuple[int, str]]) -> DataFrame:
    paths = [path for _, path in parts]
    if not paths:
        return spark.createDataFrame([], schemas.FACT)
    return spark.read.schema(schemas.FACT).parquet(*paths)


def read_build(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_fact(spark, fact_parts(spark, base)) if name == FACT
            else spark.read.parquet(f"{base}/{name}") for name in names}


@dataclass
class WarehouseBuild:
    root: str
    build_id: str

    @property
    def base(self) -> str:
        return f"{self.root}/builds/{self.build_id}"

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return read_build(spark, self.base, WAREHOUSE_TABLES + [STAGING, ENRICHED])


def new_build(root: str) -> WarehouseBuild:
    return WarehouseBuild(root, uuid.uuid4().hex[:12])


def check_and_publish(spark: SparkSession, build: WarehouseBuild) -> WarehouseBuild:
    """Publish a written build, or raise without publishing if it breaks a rule."""
    checks = warehouse.check_constraints(read_build(spark, build.base, WAREHOUSE_TABLES))
    bad = checks.where(F.col("violations") > 0).collect()
    if bad:
        raise ConstraintViolation("; ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in bad))
    store.publish(spark, build.root, build.build_id)
    return build


def build_warehouse(spark: SparkSession, sources: Sources, root: str) -> WarehouseBuild:
    """Enrich, stage, build and check the star schema, then publish it as one unit.

    Everything is written under ``root/builds/<id>``; the build becomes current only after
    the constraint check finds no violation, so readers see all new tables or none. One summary of the
    plays per track, written first, serves the enrichment, the joins' hot keys and the dimensions.
    """
    build = new_build(root)
    base = build.base
    music = ListeningModel(sources, materialize=False).music_plays
    store.write_table(plays.track_summary(music), f"{base}/{TRACK_SUMMARY}")
    summary = spark.read.parquet(f"{base}/{TRACK_SUMMARY}")
    outputs = run_enrichment(spark, sources, base, write_files=False, tracks=summary)
    enriched = spark.read.parquet(outputs.enriched)
    staged = close_gaps(load_staging(spark, music, enriched, f"{base}/{STAGING}", summary), "staging_id")
    star = StarSchema(staged, enriched, sources.genre_keywords, sources.blocked_tags, sources.genre_buckets,
                      hot_keys_from_counts(summary, "track_id", "plays"),
                      first_plays=summary.select("track_id", "first_played_at"))
    keys = write_dimensions(star, base)
    write_fact(warehouse.fact_listening_history(staged, keys, star.hot_tracks), base)
    return check_and_publish(spark, build)


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current build of the warehouse at ``root``."""
    build_id = store.current_build(spark, root)
    if build_id is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return WarehouseBuild(root, build_id).tables(spark)


def query_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One whole table of the current published warehouse at ``root``, by name."""
    tables = published_tables(spark, root)
    if name not in tables:
        raise KeyError(f"no warehouse table named {name!r}; tables: {', '.join(sorted(tables))}")
    return tables[name]


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query(spark: SparkSession, sql: str, params: dict | None = None,
          tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL with ``:name`` parameters, after registering ``tables`` as views."""
    if tables:
        register_views(spark, tables)
    return spark.sql(sql, args=params or {})


def descriptive_report(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the tables behind the six descriptive charts and list them."""
    fact = tables["fact_listening_history"]
    totals = listening.track_totals(fact, "calendar_year", ("artist_id", "genre_id"))
    lookup = genres.genre_bucket_lookup(tables["dim_genre"], tables["_genre_buckets"])
    shares = genre_stats.genre_share(totals.join(tables["dim_genre"], "genre_id"))
    charts = {
        "monthly_listening": listening.monthly_listening(fact),
        "weekday_hour_matrix": listening.weekday_hour_matrix(fact),
        "top_genre_buckets": genre_stats.top_genre_buckets(genre_stats.genre_bucket_share(shares, lookup)),
        "genre_entropy": genre_stats.genre_entropy(shares),
        "artist_discovery": discovery.artist_discovery(discovery.first_year_heard(discovery.artist_year_plays(totals))),
        "rolling_daily_plays": listening.rolling_plays(listening.fill_missing_days(listening.daily_plays(fact))),
    }
    rows = []
    for name, df in charts.items():
        path = f"{out}/{name}"
        store.write_table(df, path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "chart string, path string, row_count bigint")


# Named jobs

def _sources(spark, root) -> Sources:
    return Sources.from_dir(spark, root)


def track_enrichment(spark: SparkSession, root: str) -> DataFrame:
    out = run_enrichment(spark, _sources(spark, root), scratch_dir(spark, "enrichment"))
    return spark.read.parquet(out.enriched).select(*schemas.ENRICHED_COLUMNS)


def merge_feature_cache(spark: SparkSession, root: str) -> DataFrame:
    s = _sources(spark, root)
    path = write_feature_snapshot(spark, s.feature_cache, s.feature_batches, scratch_dir(spark, "feature_cache"))
    return enrich.flat_feature_cache(spark.read.parquet(path))


def enriched_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    out = run_enrichment(spark, _sources(spark, root), scratch_dir(spark, "enrichment"))
    return enriched_files.read_enriched_csv(spark, out.csv).select(
        "track_id", "track_name", "artist_name", "album_name", "album_release_date",
        "all_artist_names", "track_tags", "artist_tags")


def enriched_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    out = run_enrichment(spark, _sources(spark, root), scratch_dir(spark, "enrichment"))
    return enriched_files.read_enriched_json(spark, out.json).select(
        "track_id", "track_name", "artist_name", "all_artist_names", "danceability", "track_tags", "artist_tags")


def staging_load(spark: SparkSession, root: str) -> DataFrame:
    s = _sources(spark, root)
    base = scratch_dir(spark, "staging")
    out = run_enrichment(spark, s, base, write_files=False)
    model = ListeningModel(s, materialize=False)
    staged = close_gaps(load_staging(spark, model.music_plays, spark.read.parquet(out.enriched),
                                     f"{base}/{STAGING}"), "staging_id")
    return staged.select("staging_id", "listener_id", "track_id", "track_name", "artist_id", "album_id",
                         "track_tags", "artist_tags", "played_at", "ms_played", "shuffled", "skipped",
                         "reason_start", "reason_end", "offline")


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    wh_root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, _sources(spark, root), wh_root)
    return published_tables(spark, wh_root)["fact_listening_history"]


def warehouse_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    wh_root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, _sources(spark, root), wh_root)
    tables = published_tables(spark, wh_root)
    return warehouse.check_constraints({n: tables[n] for n in WAREHOUSE_TABLES})


def adhoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per year from a given year on, as caller-written SQL."""
    wh_root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, _sources(spark, root), wh_root)
    sql = """
        SELECT d.calendar_year, g.genre_name, count(*) AS plays, count(DISTINCT f.listener_id) AS listeners
        FROM fact_listening_history f
        JOIN dim_date d ON d.date_key = f.date_key
        JOIN dim_genre g ON g.genre_id = f.genre_id
        WHERE d.calendar_year >= :from_year
        GROUP BY d.calendar_year, g.genre_name
    """
    return query(spark, sql, {"from_year": 2019}, published_tables(spark, wh_root))


def query_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from the input tables and scan its whole fact table."""
    wh_root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, _sources(spark, root), wh_root)
    return query_table(spark, wh_root, "fact_listening_history")


def descriptive_report_job(spark: SparkSession, root: str) -> DataFrame:
    s = _sources(spark, root)
    wh_root = scratch_dir(spark, "warehouse")
    build_warehouse(spark, s, wh_root)
    tables = published_tables(spark, wh_root)
    tables["_genre_buckets"] = s.genre_buckets
    return descriptive_report(spark, tables, f"{wh_root}/report")


def deduplicated_history(spark: SparkSession, root: str) -> DataFrame:
    """Each play once; written with all columns of the history, so a warehouse can be built from it."""
    path = f"{scratch_dir(spark, 'deduplicated')}/play_history.parquet"
    store.write_table(plays.deduplicate(read_table(spark, root, "play_history")), path)
    written = spark.read.parquet(path)
    return written.select("export_file", "file_pos", "listener_id", utc_wall_clock("ts").alias("played_at"),
                          "ms_played", "spotify_track_uri", "spotify_episode_uri",
                          "master_metadata_track_name", "reason_start", "reason_end", "copies")


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every total and subtotal of the dashboard, written as one table that it can read."""
    model = ListeningModel(_sources(spark, root))
    star = model.star_schema
    buckets = star.track_final_genre.join(star.genre_bucket_lookup, F.col("genre") == F.col("genre_name"))
    tracks = star.tracks.select("track_id", "artist_id").join(buckets.select("track_id", "bucket"), "track_id")
    daily = join_hot_split(dashboard.daily_track_totals(model.plays_with_ids), tracks, "track_id", "inner",
                           model.hot_tracks)
    path = scratch_dir(spark, "dashboard-totals")
    store.write_table(dashboard.dashboard_totals(daily.checkpoint()), path)
    return spark.read.parquet(path)
