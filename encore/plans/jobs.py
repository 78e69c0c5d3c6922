"""Named jobs: each takes a session and the folder of input tables and returns a DataFrame.

Analyses run over the lazy model (no intermediate writes); jobs whose purpose is to write
(staging, warehouse, caches, files) live in ``encore.plans.build`` and write under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import (collaborators, discovery, enrich, genre_stats, genres, listening, plays, related,
                              reports, sessions, warehouse)
from encore.plans.model import ListeningModel
from encore.sources import caches
from encore.sources.history import scan_history
from encore.sources.tables import Sources, read_table


def model(spark: SparkSession, root: str) -> ListeningModel:
    return ListeningModel(Sources.from_dir(spark, root))


def _plays(spark, root) -> DataFrame:
    return plays.music_plays(scan_history(read_table(spark, root, "play_history")))


# Scans and plays

def read_history(spark: SparkSession, root: str) -> DataFrame:
    return scan_history(read_table(spark, root, "play_history"))


def music_plays(spark: SparkSession, root: str) -> DataFrame:
    return _plays(spark, root)


def unique_tracks(spark: SparkSession, root: str) -> DataFrame:
    return plays.unique_tracks(_plays(spark, root))


def first_n_tracks(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return plays.first_n_tracks(_plays(spark, root), n)


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    return plays.unmatched_plays(_plays(spark, root), read_table(spark, root, "track_catalog"))


def missing_name_audit(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return plays.missing_name_audit(m.enriched, m.music_plays)


# Lookup caches

def flatten_tracks(spark: SparkSession, root: str) -> DataFrame:
    return enrich.flatten_tracks(read_table(spark, root, "track_catalog"))


def flatten_features(spark: SparkSession, root: str) -> DataFrame:
    return enrich.flatten_features(read_table(spark, root, "feature_batches"))


def parsed_tags(spark: SparkSession, root: str) -> DataFrame:
    return enrich.parsed_tags(read_table(spark, root, "tag_responses"))


def feature_cache_rows(spark: SparkSession, root: str) -> DataFrame:
    return caches.feature_cache_rows(read_table(spark, root, "feature_cache"))


def pending_feature_keys(spark: SparkSession, root: str, retry_nulls: bool = False) -> DataFrame:
    return enrich.pending_feature_keys(unique_tracks(spark, root), read_table(spark, root, "feature_cache"),
                                       retry_nulls)


def pending_tag_keys(spark: SparkSession, root: str) -> DataFrame:
    return enrich.pending_tag_keys(unique_tracks(spark, root), read_table(spark, root, "tag_responses"))


def feature_cache_coverage(spark: SparkSession, root: str) -> DataFrame:
    return enrich.feature_cache_coverage(unique_tracks(spark, root), read_table(spark, root, "feature_cache"))


def cached_tag_lookup(spark: SparkSession, root: str) -> DataFrame:
    return enrich.cached_tag_lookup(unique_tracks(spark, root), read_table(spark, root, "tag_responses"))


# Genres

def explode_tags(spark: SparkSession, root: str) -> DataFrame:
    return genres.explode_tags(model(spark, root).enriched)


def genre_like_tags(spark: SparkSession, root: str) -> DataFrame:
    s = Sources.from_dir(spark, root)
    return genres.genre_like_tags(s.tag_responses, genres.TagVocabulary(s.genre_keywords, s.blocked_tags))


def valid_track_tags(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.valid_track_tags


def valid_artist_tags(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.valid_artist_tags


def track_primary_genre(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.track_primary_genre


def artist_primary_genre(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.artist_primary_genre


def track_final_genre(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.track_final_genre


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.dim_genre


def bridge_track_genre(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.bridge_track_genre


def bridge_artist_genre(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.bridge_artist_genre


def genre_bucket_lookup(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.genre_bucket_lookup


# Dimensions

def dim_artist(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.dim_artist


def dim_album(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.dim_album


def dim_track(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.dim_track


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_date(_plays(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).star_schema.star


# Analyses over the fact

FACT_PLAY_COLUMNS = ["listen_id", "listener_id", "track_id", "played_at", "ms_played", "shuffled",
                     "skipped", "reason_start", "reason_end", "offline"]


def _fact(spark, root) -> DataFrame:
    return model(spark, root).fact_columns(*FACT_PLAY_COLUMNS)


def monthly_listening(spark: SparkSession, root: str) -> DataFrame:
    return listening.monthly_listening(_fact(spark, root))


def weekday_hour_minutes(spark: SparkSession, root: str) -> DataFrame:
    return listening.weekday_hour_minutes(_fact(spark, root))


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return listening.weekday_hour_matrix(_fact(spark, root))


def daily_plays(spark: SparkSession, root: str) -> DataFrame:
    return listening.daily_plays(_fact(spark, root))


def daily_plays_filled(spark: SparkSession, root: str) -> DataFrame:
    return listening.fill_missing_days(listening.daily_plays(_fact(spark, root)))


def rolling_daily_plays(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return listening.rolling_plays(listening.fill_missing_days(listening.daily_plays(_fact(spark, root))), days)


def offline_split(spark: SparkSession, root: str) -> DataFrame:
    return listening.offline_split(_fact(spark, root))


def mood_by_year(spark: SparkSession, root: str) -> DataFrame:
    # Features come from the enriched track row, as in the track dimension; no genre is needed,
    # so the fact is read without its genre joins.
    m = model(spark, root)
    return listening.mood_by_year(m.fact_columns("listener_id", "played_at", "track_id"), m.enriched)


def top_artists_by_time(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    m = model(spark, root)
    return listening.top_artists_by_time(m.totals("artist_id"), m.star_schema.dim_artist, k)


def genre_share(spark: SparkSession, root: str) -> DataFrame:
    return genre_stats.genre_share(model(spark, root).totals("genre_name", period="calendar_year"))


def genre_bucket_share(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    shares = genre_stats.genre_share(m.totals("genre_name", period="calendar_year"))
    return genre_stats.genre_bucket_share(shares, m.star_schema.genre_bucket_lookup)


def genre_bucket_trend(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return genre_stats.genre_bucket_trend(m.totals("genre_name", period="month"),
                                          m.star_schema.genre_bucket_lookup)


def top_genre_buckets(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return genre_stats.top_genre_buckets(genre_bucket_share(spark, root), k)


def genre_entropy(spark: SparkSession, root: str) -> DataFrame:
    return genre_stats.genre_entropy(genre_share(spark, root))


def skip_rate_by_artist(spark: SparkSession, root: str) -> DataFrame:
    return genre_stats.skip_rate_by_artist(model(spark, root).totals("artist_id"))


def skip_rate_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return genre_stats.skip_rate_by_genre(model(spark, root).totals("genre_name"))


def artist_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    star = m.star_schema
    return genre_stats.artist_genre_profile(m.totals("artist_id", "genre_name"), star.dim_artist,
                                            star.artist_primary_genre, star.genre_bucket_lookup)


def artist_year_plays(spark: SparkSession, root: str) -> DataFrame:
    return discovery.artist_year_plays(model(spark, root).totals("artist_id", period="calendar_year"))


def first_year_heard(spark: SparkSession, root: str) -> DataFrame:
    return discovery.first_year_heard(artist_year_plays(spark, root))


def artist_discovery(spark: SparkSession, root: str) -> DataFrame:
    return discovery.artist_discovery(first_year_heard(spark, root))


def monthly_discovery(spark: SparkSession, root: str) -> DataFrame:
    return discovery.monthly_discovery(model(spark, root).totals("artist_id", period="month"))


def year_in_review(spark: SparkSession, root: str) -> DataFrame:
    totals = model(spark, root).totals("artist_id", "genre_name", period="calendar_year")
    return reports.year_in_review(totals.checkpoint())


def related_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every artist the artists whose listeners overlap most with its own."""
    artists = enrich.flatten_tracks(read_table(spark, root, "track_catalog")).select("track_id", "artist_id")
    heard = _plays(spark, root).select("listener_id", "track_id").distinct()
    return related.related_artists(heard.join(artists, "track_id"), k)


def collaborator_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genres of artists, also of those without a usable tag that are credited with others."""
    return collaborators.spread_genres(read_table(spark, root, "track_catalog"), artist_primary_genre(spark, root))


def sessions_job(spark: SparkSession, root: str, gap_minutes: float = 30) -> DataFrame:
    return sessions.sessions(_fact(spark, root), gap_minutes)


def session_length_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_length_quartiles(sessions.sessions(_fact(spark, root)))


def approx_session_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return sessions.approx_session_quartiles(sessions.sessions(_fact(spark, root)))


def session_length_histogram(spark: SparkSession, root: str, width: float = 5.0) -> DataFrame:
    return sessions.session_length_histogram(sessions.sessions(_fact(spark, root)), width)


def approx_distinct_tracks_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sessions.approx_distinct_tracks_monthly(_fact(spark, root))


def staging_view(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows computed lazily (the written table is built by ``build.staging_load``)."""
    return model(spark, root).staging


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession")]
