"""Explicit schemas for every input and every published table."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
SHORT = T.ShortType()
D64 = T.DecimalType(6, 4)
D62 = T.DecimalType(6, 2)
STR_ARRAY = T.ArrayType(S)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# One export row as stored in the play_history table (one row per JSON array element of an
# export file, with the listener, file and position that locate it).
PLAY_HISTORY = _struct(
    ("listener_id", L, False), ("export_file", S, False), ("file_pos", I, False),
    ("ts", S, False), ("platform", S, True), ("ms_played", I, True), ("conn_country", S, True),
    ("master_metadata_track_name", S, True), ("master_metadata_album_artist_name", S, True),
    ("master_metadata_album_album_name", S, True), ("spotify_track_uri", S, True),
    ("episode_name", S, True), ("spotify_episode_uri", S, True),
    ("reason_start", S, True), ("reason_end", S, True),
    ("shuffle", B, True), ("skipped", B, True), ("offline", B, True), ("incognito_mode", B, True),
)

# One element of a raw export file: the documented fields of a streaming-history entry.
EXPORT_ENTRY = _struct(
    ("ts", S, True), ("platform", S, True), ("ms_played", I, True), ("conn_country", S, True),
    ("master_metadata_track_name", S, True), ("master_metadata_album_artist_name", S, True),
    ("master_metadata_album_album_name", S, True), ("spotify_track_uri", S, True),
    ("episode_name", S, True), ("spotify_episode_uri", S, True),
    ("reason_start", S, True), ("reason_end", S, True),
    ("shuffle", B, True), ("skipped", B, True), ("offline", B, True), ("incognito_mode", B, True),
)

ARTIST = _struct(("id", S, True), ("name", S, True))
ALBUM = _struct(("id", S, True), ("name", S, True), ("release_date", S, True),
                ("album_type", S, True), ("total_tracks", I, True))

TRACK_CATALOG = _struct(
    ("track_id", S, False), ("name", S, True), ("duration_ms", I, True), ("popularity", I, True),
    ("explicit", B, True), ("track_number", I, True), ("disc_number", I, True),
    ("artists", T.ArrayType(ARTIST), False), ("album", ALBUM, True),
    ("fetched_at", T.TimestampType(), False),
)

FEATURE_NAMES = ["danceability", "energy", "valence", "tempo", "loudness", "acousticness",
                 "instrumentalness", "speechiness", "liveness", "key", "mode"]
# The seven features that live in [0, 1] and are kept to 4 places; tempo and loudness keep 2.
UNIT_FEATURES = ["danceability", "energy", "valence", "acousticness", "instrumentalness",
                 "speechiness", "liveness"]

FEATURES = _struct(*[(n, I if n in ("key", "mode") else T.DoubleType(), True) for n in FEATURE_NAMES])

FEATURE_CACHE = _struct(("track_id", S, False), ("features", FEATURES, True),
                        ("cached_at", T.TimestampType(), False))

FEATURE_BATCHES = _struct(
    ("batch_id", L, False), ("received_at", T.TimestampType(), False), ("status", I, False),
    ("requested_ids", STR_ARRAY, False), ("body", S, True),
)

# One item of a feature response body.
FEATURE_ITEM = _struct(("id", S, True), ("href", S, True),
                       *[(n, I if n in ("key", "mode") else T.DoubleType(), True) for n in FEATURE_NAMES])

WEIGHTED_TAG = _struct(("name", S, True), ("weight", S, True))
TAG_RESPONSES = _struct(
    ("lookup_key", S, False), ("artist_name", S, False), ("track_name", S, False),
    ("track_toptags", T.ArrayType(WEIGHTED_TAG), False),
    ("artist_toptags", T.ArrayType(WEIGHTED_TAG), False),
    ("fetched_at", T.TimestampType(), False),
)

# Export files as they arrive, each with the text of the whole file.
NEW_EXPORTS = _struct(
    ("export_id", L, False), ("wave", I, False), ("delivered_at", T.TimestampType(), False),
    ("listener_id", L, False), ("export_file", S, False), ("body", S, False),
)
# Recorded answers of the lookup services, one row per request.
SERVICE_REPLIES = _struct(
    ("reply_id", L, False), ("service", S, False), ("lookup_key", S, False), ("attempt", I, False),
    ("status", I, False), ("body", S, False),
)

GENRE_KEYWORDS = _struct(("keyword", S, False))
BLOCKED_TAGS = _struct(("tag_name", S, False))
GENRE_BUCKETS = _struct(("genre", S, False), ("bucket", S, False))

# The 29 columns of an enriched track, in published order, with their staging types.
ENRICHED = _struct(
    ("track_id", S, False), ("track_uri", S, True), ("track_name", S, True),
    ("duration_ms", I, True), ("popularity", SHORT, True), ("explicit", B, True),
    ("track_number", SHORT, True), ("disc_number", SHORT, True),
    ("artist_id", S, True), ("artist_name", S, True), ("all_artist_names", STR_ARRAY, True),
    ("album_id", S, True), ("album_name", S, True), ("album_release_date", S, True),
    ("album_type", S, True), ("album_total_tracks", SHORT, True),
    ("danceability", D64, True), ("energy", D64, True), ("valence", D64, True),
    ("tempo", D62, True), ("loudness", D62, True), ("acousticness", D64, True),
    ("instrumentalness", D64, True), ("speechiness", D64, True), ("liveness", D64, True),
    ("key", SHORT, True), ("mode", SHORT, True),
    ("track_tags", STR_ARRAY, True), ("artist_tags", STR_ARRAY, True),
)
ENRICHED_COLUMNS = ENRICHED.fieldNames()
ARRAY_COLUMNS = ["all_artist_names", "track_tags", "artist_tags"]

PLAY_COLUMNS = _struct(
    ("played_at", T.TimestampNTZType(), False), ("ms_played", I, True), ("shuffled", B, True),
    ("skipped", B, True), ("reason_start", S, True), ("reason_end", S, True), ("offline", B, True),
)

# Staging: a play id, the 29 enriched columns, the 7 play columns and the listener.
STAGING = T.StructType([T.StructField("staging_id", L, False)] + ENRICHED.fields
                       + PLAY_COLUMNS.fields + [T.StructField("listener_id", L, False)])
STAGING_COLUMNS = STAGING.fieldNames()

DIM_TRACK_COLUMNS = ["track_id", "track_uri", "track_name", "duration_ms", "popularity",
                     "explicit", "track_number", "disc_number"] + FEATURE_NAMES + [
                     "artist_id", "album_id", "all_artist_names"]

FACT = T.StructType(
    [T.StructField("listen_id", L, False), T.StructField("listener_id", L, False),
     T.StructField("date_key", I, False), T.StructField("track_id", S, False),
     T.StructField("artist_id", S, True), T.StructField("album_id", S, True)]
    + PLAY_COLUMNS.fields + [T.StructField("genre_id", I, True)])
FACT_COLUMNS = FACT.fieldNames()

# English names, in calendar order, used for dimension labels.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
