"""The whole pipeline as one lazy plan over the input tables.

``ListeningModel`` composes the operators from raw export rows to the star schema without
writing anything: every attribute is a DataFrame that Catalyst optimises as a whole, so an
analysis that needs three columns of the fact reads only what those columns need.
``StarSchema`` builds the dimensions, bridges and fact from any table of staged plays,
either the lazy one or a written staging table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import enrich, genres, listening, plays, warehouse
from encore.operators.joins import hot_keys, hot_keys_from_counts, join_hot_split
from encore.sources.history import scan_history
from encore.session import checkpoint_root, scratch_dir
from encore.sources import store
from encore.sources.tables import Sources


class StarSchema:
    """Genres, dimensions, bridges and fact over staged plays and enriched tracks.

    ``staged`` needs ``staging_id``, ``listener_id``, ``track_id`` and the seven play
    columns; ``enriched`` is one row per track. Genre resolution runs at track grain, and
    the fact costs a single play-grain join against a four-column track table.
    """

    def __init__(self, staged: DataFrame, enriched: DataFrame, keywords: DataFrame, blocked: DataFrame,
                 buckets: DataFrame, hot_tracks: list | None = None, materialize: bool = True,
                 first_plays: DataFrame | None = None, known_genres: DataFrame | None = None):
        self.staged = staged
        self.known_genres = known_genres
        self.first_plays = first_plays
        self.enriched = enriched
        self.keywords = keywords
        self.blocked_tags = blocked
        self.buckets = buckets
        self._hot = hot_tracks
        self.materialize = materialize

    def _cut(self, df: DataFrame) -> DataFrame:
        """Write a track-grain intermediate once to the checkpoint folder and read it back,
        so the many branches that use it do not each recompute its lineage."""
        if not self.materialize:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def vocabulary(self) -> genres.TagVocabulary:
        return genres.TagVocabulary(self.keywords, self.blocked_tags)

    @cached_property
    def hot_tracks(self) -> list:
        return self._hot if self._hot is not None else hot_keys(self.staged, "track_id")

    @cached_property
    def tracks(self) -> DataFrame:
        """One row per played track: first play time plus enriched attributes."""
        return self._cut(warehouse.played_tracks(self.staged, self.enriched, self.first_plays))

    @cached_property
    def exploded_tags(self) -> DataFrame:
        return genres.explode_tags(self.enriched)

    @cached_property
    def valid_tags(self) -> DataFrame:
        return self._cut(genres.valid_tags(self.exploded_tags, self.vocabulary))

    @cached_property
    def valid_track_tags(self) -> DataFrame:
        return genres.valid_track_tags(self.valid_tags)

    @cached_property
    def valid_artist_tags(self) -> DataFrame:
        return genres.valid_artist_tags(self.valid_tags)

    @cached_property
    def track_primary_genre(self) -> DataFrame:
        return genres.primary_genre(self.valid_track_tags, "track_id")

    @cached_property
    def artist_primary_genre(self) -> DataFrame:
        return genres.primary_genre(self.valid_artist_tags, "artist_id")

    @cached_property
    def track_final_genre(self) -> DataFrame:
        return genres.track_final_genre(self.tracks, self.track_primary_genre, self.artist_primary_genre)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return self._cut(genres.dim_genre(self.track_final_genre, self.artist_primary_genre, self.known_genres))

    @cached_property
    def bridge_track_genre(self) -> DataFrame:
        return genres.bridge_track_genre(self.track_final_genre, self.dim_genre)

    @cached_property
    def bridge_artist_genre(self) -> DataFrame:
        return genres.bridge_artist_genre(self.artist_primary_genre, self.dim_genre)

    @cached_property
    def genre_bucket_lookup(self) -> DataFrame:
        return genres.genre_bucket_lookup(self.dim_genre, self.buckets)

    @cached_property
    def dim_artist(self) -> DataFrame:
        return warehouse.dim_artist(self.tracks)

    @cached_property
    def dim_album(self) -> DataFrame:
        return warehouse.dim_album(self.tracks)

    @cached_property
    def dim_track(self) -> DataFrame:
        return warehouse.dim_track(self.tracks)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.staged)

    @cached_property
    def track_keys(self) -> DataFrame:
        """track_id, artist_id, album_id, genre_id: what the fact takes from each track."""
        return self._cut(self.tracks.select("track_id", "artist_id", "album_id")
                         .join(self.bridge_track_genre, "track_id", "inner"))

    @cached_property
    def fact(self) -> DataFrame:
        staged = self.staged.select("staging_id", "listener_id", "track_id", *warehouse.PLAY_FIELDS)
        return warehouse.fact_listening_history(staged, self.track_keys, self.hot_tracks)

    @cached_property
    def star(self) -> DataFrame:
        return warehouse.star_join(self.fact, self.dim_date, self.dim_genre)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date, "dim_artist": self.dim_artist, "dim_album": self.dim_album,
            "dim_genre": self.dim_genre, "dim_track": self.dim_track,
            "bridge_track_genre": self.bridge_track_genre, "bridge_artist_genre": self.bridge_artist_genre,
            "fact_listening_history": self.fact,
        }


class ListeningModel:
    """Raw tables to enriched tracks, staging and the star schema, all lazy."""

    def __init__(self, sources: Sources, hot_tracks: list | None = None, materialize: bool = True):
        self.sources = sources
        self._hot = hot_tracks
        self.materialize = materialize

    @cached_property
    def history(self) -> DataFrame:
        return scan_history(self.sources.play_history)

    @cached_property
    def music_plays(self) -> DataFrame:
        return plays.music_plays(self.history)

    @cached_property
    def plays_with_ids(self) -> DataFrame:
        return warehouse.with_play_ids(self.music_plays)

    @cached_property
    def track_summary(self) -> DataFrame:
        """Per played track: first-seen names, play count and first play time.

        Enrichment, hot-key detection and the first play times all read this one table, so
        the plays are scanned and shuffled once for the three. It is written as Parquet in
        the shared checkpoint folder, so each reader scans only the columns it needs.
        """
        df = plays.track_summary(self.music_plays)
        if not self.materialize:
            return df
        path = scratch_dir(df.sparkSession, "track-summary")
        store.write_table(df, path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def unique_tracks(self) -> DataFrame:
        return self.track_summary.select("track_id", "track_uri", "track_name", "artist_name", "album_name")

    @cached_property
    def merged_features(self) -> DataFrame:
        return enrich.merge_feature_cache(self.sources.feature_cache, self.sources.feature_batches)

    @cached_property
    def enriched(self) -> DataFrame:
        df = enrich.track_enrichment(self.unique_tracks, self.sources.track_catalog,
                                     self.merged_features, self.sources.tag_responses)
        if not self.materialize:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def hot_tracks(self) -> list:
        if self._hot is not None:
            return self._hot
        return hot_keys_from_counts(self.track_summary, "track_id", "plays")

    @cached_property
    def staging(self) -> DataFrame:
        return warehouse.staging(self.plays_with_ids, self.enriched, self.hot_tracks)

    @cached_property
    def star_schema(self) -> StarSchema:
        s = self.sources
        return StarSchema(self.plays_with_ids, self.enriched, s.genre_keywords, s.blocked_tags,
                          s.genre_buckets, self.hot_tracks, self.materialize,
                          self.track_summary.select("track_id", "first_played_at"))

    @property
    def fact(self) -> DataFrame:
        return self.star_schema.fact

    def fact_columns(self, *columns: str) -> DataFrame:
        """Fact rows with only ``columns``, skipping the joins those columns do not need.

        Every played track has exactly one track row and one bridge row, so the fact has
        exactly one row per staged play; a column set without ``genre_id`` reads the track
        table only, and one without artist or album reads the plays alone.
        """
        needed = set(columns)
        if "genre_id" in needed:
            return self.fact.select(*columns)
        plays_cols = self.plays_with_ids.select(
            F.col("staging_id").alias("listen_id"), "listener_id", "track_id", *warehouse.PLAY_FIELDS)
        if needed & {"artist_id", "album_id"}:
            keys = self.enriched.select("track_id", "artist_id", "album_id")
            plays_cols = join_hot_split(plays_cols, keys, "track_id", "left", self.hot_tracks)
        return plays_cols.select(*columns)


    def totals(self, *names: str, period: str | None = None) -> DataFrame:
        """``listening.track_totals`` with ``artist_id`` or ``genre_name`` of each track.

        Every played track has exactly one row in the joined tables, so no play is lost or doubled.
        """
        rows = listening.track_totals(self.plays_with_ids, period)
        if "artist_id" in names:
            rows = join_hot_split(rows, self.enriched.select("track_id", "artist_id"), "track_id", "left",
                                  self.hot_tracks)
        if "genre_name" in names:
            genre = self.star_schema.track_final_genre.select("track_id", F.col("genre").alias("genre_name"))
            rows = join_hot_split(rows, genre, "track_id", "inner", self.hot_tracks)
        return rows


def fact_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("calendar_year", F.year("played_at"))
