"""Noisy tags to exactly one genre per track.

Tags are exploded once per track (not once per play), kept when they contain a genre
keyword and are not blocked, and reduced to the shortest valid tag, ties broken by binary
order. A track without a valid tag of its own takes its artist's genre, else ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import strip_all
from encore.operators.ids import with_dense_ids
from encore.operators.joins import broadcast_if_small

UNKNOWN = "unknown"


def explode_tags(enriched: DataFrame) -> DataFrame:
    """One row per (source, key_id, raw_tag): track tags keyed by track, artist tags by artist.

    Null or blank (after trimming spaces) elements are dropped; ``tag`` is the element
    lower-cased with surrounding spaces trimmed.
    """
    track = enriched.select(F.lit("track").alias("source"), F.col("track_id").alias("key_id"),
                            F.explode("track_tags").alias("raw_tag"))
    artist = (enriched.where(F.col("artist_id").isNotNull())
              .select(F.lit("artist").alias("source"), F.col("artist_id").alias("key_id"),
                      F.explode("artist_tags").alias("raw_tag")))
    rows = track.unionByName(artist).where(F.col("raw_tag").isNotNull() & (F.trim("raw_tag") != ""))
    return rows.dropDuplicates(["source", "key_id", "raw_tag"]).select(
        "source", "key_id", "raw_tag", F.lower(F.trim("raw_tag")).alias("tag"))


class TagVocabulary:
    """Genre keywords and blocked tags, resolved once for every tag test of a build.

    Both stay tables. Keywords are joined to the substrings of each distinct tag, so a vocabulary
    of any size takes the same way.
    """

    def __init__(self, keywords: DataFrame, blocked: DataFrame):
        words = keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()
        self.match_all = not words.where(F.col("keyword") == "").isEmpty()
        self.keyword_table = words.where(F.col("keyword") != "")
        self.blocked = broadcast_if_small(
            blocked.select(F.lower("tag_name").alias("_blocked_name")).distinct()
            .withColumn("_is_blocked", F.lit(True)))

    def mark(self, tags: DataFrame, name_col: str) -> DataFrame:
        """Add ``keyword_hit``, ``blocked`` and ``valid`` for the tag text in ``name_col``.

        A tag is valid when its lower-cased text contains a keyword, its lower-cased text
        is not a blocked tag (compared case-insensitively, untrimmed) and it is not blank.
        """
        lowered = F.lower(F.col(name_col))
        joined = tags.join(self.blocked, lowered == F.col("_blocked_name"), "left")
        if self.match_all:
            hit = lowered.isNotNull()
        else:
            hits = self.texts_with_keyword(tags.select(lowered.alias("_text")))
            joined = joined.join(hits, lowered == F.col("_hit_text"), "left")
            hit = F.col("_has_keyword")
        return joined.select(
            *[tags[c] for c in tags.columns],
            F.coalesce(hit, F.lit(False)).alias("keyword_hit"),
            F.coalesce(F.col("_is_blocked"), F.lit(False)).alias("blocked"),
        ).withColumn("valid", F.col("keyword_hit") & ~F.col("blocked") & (F.trim(F.col(name_col)) != ""))

    def texts_with_keyword(self, texts: DataFrame) -> DataFrame:
        """Distinct values of ``texts._text`` that contain a keyword of the keyword table.

        Each distinct text is expanded into its substrings no longer than the longest keyword
        (every start position, so whole texts are covered) and semi-joined with the keywords:
        exact, and no side is collected or broadcast.
        """
        longest = self.keyword_table.agg(F.max(F.length("keyword"))).first()[0] or 0
        if longest == 0:
            return texts.sparkSession.createDataFrame([], "_hit_text string, _has_keyword boolean")
        distinct = texts.where(F.length("_text") > 0).distinct()
        subs = distinct.select("_text", F.expr(
            f"flatten(transform(sequence(1, length(_text)), i -> "
            f"transform(sequence(1, least({int(longest)}, length(_text) - i + 1)), n -> substring(_text, i, n))))"
        ).alias("_subs"))
        exploded = subs.select("_text", F.explode(F.array_distinct("_subs")).alias("keyword"))
        matched = exploded.join(self.keyword_table, "keyword", "left_semi").select("_text").distinct()
        return matched.select(F.col("_text").alias("_hit_text"), F.lit(True).alias("_has_keyword"))


def genre_like_tags(tag_responses: DataFrame, vocab: TagVocabulary) -> DataFrame:
    """Every distinct tag name in the tag cache, with its keyword, blocklist and validity."""
    names = (tag_responses.select(F.explode("track_toptags").alias("t"))
             .unionByName(tag_responses.select(F.explode("artist_toptags").alias("t")))
             .select(F.col("t.name").alias("name")).where(F.col("name").isNotNull()).distinct())
    return vocab.mark(names, "name").select("name", "keyword_hit", "blocked", "valid")


def valid_tags(exploded: DataFrame, vocab: TagVocabulary) -> DataFrame:
    """Distinct (source, key_id, genre) of genre-like tags, tested once per distinct text."""
    distinct_raw = exploded.select("raw_tag").distinct()
    good = vocab.mark(distinct_raw, "raw_tag").where("valid").select("raw_tag")
    kept = exploded.join(good, "raw_tag", "left_semi")
    return kept.select("source", "key_id", F.col("tag").alias("genre")).distinct()


def valid_track_tags(valid: DataFrame) -> DataFrame:
    """Distinct (track_id, genre) of genre-like track tags."""
    return valid.where(F.col("source") == "track").select(F.col("key_id").alias("track_id"), "genre")


def valid_artist_tags(valid: DataFrame) -> DataFrame:
    """Distinct (artist_id, genre) of genre-like artist tags, pooled over the artist's tracks."""
    return valid.where(F.col("source") == "artist").select(F.col("key_id").alias("artist_id"), "genre")


def primary_genre(valid: DataFrame, key: str) -> DataFrame:
    """The shortest valid tag per key; ties go to the smallest in binary order."""
    best = valid.groupBy(key).agg(F.min(F.struct(F.length("genre").alias("n"), F.col("genre"))).alias("g"))
    return best.select(key, F.col("g.genre").alias("genre"))


def track_final_genre(played: DataFrame, track_primary: DataFrame, artist_primary: DataFrame) -> DataFrame:
    """Exactly one genre per played track: its own, else its artist's, else ``unknown``.

    ``played`` holds one row per played track id with the enriched ``artist_id`` (null when
    the track has no enriched row or no artist).
    """
    t = track_primary.withColumnRenamed("genre", "track_genre")
    a = artist_primary.withColumnRenamed("genre", "artist_genre")
    joined = played.select("track_id", "artist_id").join(t, "track_id", "left").join(a, "artist_id", "left")
    genre = F.coalesce("track_genre", "artist_genre", F.lit(UNKNOWN))
    source = (F.when(F.col("track_genre").isNotNull(), F.lit("track"))
              .when(F.col("artist_genre").isNotNull(), F.lit("artist")).otherwise(F.lit(UNKNOWN)))
    return joined.select("track_id", genre.alias("genre"), source.alias("genre_source"))


def dim_genre(final: DataFrame, artist_primary: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct genres of tracks and of artists, numbered 1.. in binary name order.

    With ``known`` (``genre_id, genre_name`` of an earlier build) its genres keep their ids, and new
    ones are numbered after the largest.
    """
    names = (final.select(F.col("genre").alias("genre_name"))
             .unionByName(artist_primary.select(F.col("genre").alias("genre_name")))
             .where(F.col("genre_name").isNotNull()).distinct())
    if known is None:
        return with_dense_ids(names, ["genre_name"], "genre_id").select(
            F.col("genre_id").cast("int").alias("genre_id"), "genre_name")
    kept = names.join(known.select("genre_id", "genre_name"), "genre_name").select("genre_id", "genre_name")
    last = known.agg(F.max("genre_id")).first()[0] or 0
    fresh = with_dense_ids(names.join(known, "genre_name", "left_anti"), ["genre_name"], "genre_id", last)
    return kept.unionByName(fresh.select(F.col("genre_id").cast("int").alias("genre_id"), "genre_name"))


def bridge_track_genre(final: DataFrame, genres: DataFrame) -> DataFrame:
    """Each played track linked to its final genre's id.

    The genre list is derived, so its size is only known at run time; adaptive execution
    broadcasts it when its measured size is small and sort-merge joins it otherwise.
    """
    return final.join(genres, final["genre"] == genres["genre_name"], "inner").select("track_id", "genre_id")


def bridge_artist_genre(artist_primary: DataFrame, genres: DataFrame) -> DataFrame:
    """Each artist with a primary genre linked to that genre's id."""
    return (artist_primary.join(genres, artist_primary["genre"] == genres["genre_name"], "inner")
            .select("artist_id", "genre_id"))


def genre_bucket_lookup(genres: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each genre name with its coarse bucket; an unmapped genre is its own bucket."""
    b = broadcast_if_small(buckets.select(F.col("genre").alias("_g"), "bucket"))
    names = genres.select("genre_name").distinct()
    joined = names.join(b, F.lower(strip_all("genre_name")) == F.col("_g"), "left")
    return joined.select("genre_name", F.coalesce("bucket", "genre_name").alias("bucket"))
