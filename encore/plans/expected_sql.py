"""SQL statements (DuckDB dialect) stating what the named queries return.

They read the eight input tables registered as views under their own names and are used
to test the Spark jobs against an independent engine. They are written for clarity, not
speed. Each statement is the shared CTE chain below followed by one final SELECT.
"""

from __future__ import annotations

_FEATURES = ["danceability", "energy", "valence", "tempo", "loudness", "acousticness",
             "instrumentalness", "speechiness", "liveness", "key", "mode"]
_UNIT = {"danceability", "energy", "valence", "acousticness", "instrumentalness", "speechiness", "liveness"}


def _feature_json_type() -> str:
    fields = ", ".join(f'"{n}": "{"INTEGER" if n in ("key", "mode") else "DOUBLE"}"' for n in _FEATURES)
    return '[{"id": "VARCHAR", "href": "VARCHAR", ' + fields + "}]"


def _rounded_features(prefix: str) -> str:
    out = []
    for n in _FEATURES:
        if n in ("key", "mode"):
            out.append(f'CAST({prefix}"{n}" AS SMALLINT) AS "{n}"')
        elif n in _UNIT:
            out.append(f'CAST(CAST({prefix}"{n}" AS VARCHAR) AS DECIMAL(6,4)) AS "{n}"')
        else:
            out.append(f'CAST(CAST({prefix}"{n}" AS VARCHAR) AS DECIMAL(6,2)) AS "{n}"')
    return ", ".join(out)


_FEATURE_COLS = ", ".join(f'"{n}"' for n in _FEATURES)

CTE = f"""
WITH mp AS (
  SELECT listener_id, export_file, file_pos,
         regexp_extract(spotify_track_uri, '[^:]*$') AS track_id,
         spotify_track_uri AS track_uri,
         master_metadata_track_name AS track_name,
         master_metadata_album_artist_name AS artist_name,
         master_metadata_album_album_name AS album_name,
         CAST(timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS TIMESTAMP) AS played_at,
         ms_played, shuffle AS shuffled, skipped, reason_start, reason_end, offline
  FROM play_history
  WHERE spotify_track_uri IS NOT NULL AND spotify_track_uri <> ''
),
ut AS (
  SELECT track_id, track_uri, track_name, artist_name, album_name,
         export_file AS first_file, file_pos AS first_pos
  FROM mp
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY export_file, file_pos) = 1
),
ft AS (
  SELECT track_id, name AS track_name, duration_ms, popularity, explicit, track_number, disc_number,
         artists[1].id AS artist_id, artists[1].name AS artist_name,
         [a.id FOR a IN artists] AS all_artist_ids,
         [a.name FOR a IN artists] AS all_artist_names,
         album.id AS album_id, album.name AS album_name, album.release_date AS album_release_date,
         album.album_type AS album_type, album.total_tracks AS album_total_tracks
  FROM track_catalog
),
fb_items AS (
  SELECT batch_id,
         from_json(CASE WHEN regexp_matches(body, '^\\s*\\[') THEN body
                        ELSE json_extract(body, '$.content') END, '{_feature_json_type()}') AS items
  FROM feature_batches WHERE status = 200 AND body IS NOT NULL
),
fb_pos AS (
  SELECT batch_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM fb_items
),
ff AS (
  SELECT batch_id, regexp_extract(item.href, '[^/]*$') AS track_id,
         {", ".join(f'item."{n}" AS "{n}"' for n in _FEATURES)}
  FROM fb_pos
  WHERE item IS NOT NULL AND item.href IS NOT NULL AND item.href <> '' AND NOT suffix(item.href, '/')
  QUALIFY row_number() OVER (PARTITION BY batch_id, regexp_extract(item.href, '[^/]*$') ORDER BY pos DESC) = 1
),
req AS (
  SELECT DISTINCT b.batch_id, b.received_at, r.track_id
  FROM feature_batches b, unnest(b.requested_ids) AS r(track_id)
  WHERE b.status = 200
),
latest AS (
  SELECT r.track_id, f.track_id IS NOT NULL AS found, {", ".join(f'f."{n}"' for n in _FEATURES)}
  FROM req r LEFT JOIN ff f ON f.batch_id = r.batch_id AND f.track_id = r.track_id
  QUALIFY row_number() OVER (PARTITION BY r.track_id ORDER BY r.received_at DESC, r.batch_id DESC) = 1
),
merged AS (
  SELECT * FROM latest
  UNION ALL
  SELECT c.track_id, c.features IS NOT NULL AS found, {", ".join(f'c.features."{n}"' for n in _FEATURES)}
  FROM feature_cache c WHERE c.track_id NOT IN (SELECT track_id FROM latest)
),
tag_rows AS (
  SELECT lookup_key, 'track' AS kind, unnest(track_toptags) AS t, generate_subscripts(track_toptags, 1) AS pos
  FROM tag_responses
  UNION ALL
  SELECT lookup_key, 'artist' AS kind, unnest(artist_toptags) AS t, generate_subscripts(artist_toptags, 1) AS pos
  FROM tag_responses
),
tag_ranked AS (
  SELECT lookup_key, kind, lower(t.name) AS name, pos,
         row_number() OVER (PARTITION BY lookup_key, kind ORDER BY TRY_CAST(t.weight AS INTEGER) DESC, pos) AS rn
  FROM tag_rows WHERE TRY_CAST(t.weight AS INTEGER) >= 10
),
pt AS (
  SELECT r.lookup_key,
         coalesce((SELECT list(name ORDER BY rn) FROM tag_ranked x
                   WHERE x.lookup_key = r.lookup_key AND x.kind = 'track' AND x.rn <= 5), []) AS track_tags,
         coalesce((SELECT list(name ORDER BY rn) FROM tag_ranked x
                   WHERE x.lookup_key = r.lookup_key AND x.kind = 'artist' AND x.rn <= 10), []) AS artist_tags
  FROM tag_responses r
),
enriched AS (
  SELECT u.track_id, u.track_uri, f.track_name, f.duration_ms,
         CAST(f.popularity AS SMALLINT) AS popularity, f.explicit,
         CAST(f.track_number AS SMALLINT) AS track_number, CAST(f.disc_number AS SMALLINT) AS disc_number,
         f.artist_id, f.artist_name, coalesce(f.all_artist_names, []) AS all_artist_names,
         f.album_id, f.album_name, f.album_release_date, f.album_type,
         CAST(f.album_total_tracks AS SMALLINT) AS album_total_tracks,
         {_rounded_features("m.")},
         coalesce(p.track_tags, []) AS track_tags, coalesce(p.artist_tags, []) AS artist_tags
  FROM ut u
  LEFT JOIN ft f ON f.track_id = u.track_id
  LEFT JOIN merged m ON m.track_id = u.track_id
  LEFT JOIN pt p ON p.lookup_key = lower(u.artist_name) || '||' || lower(u.track_name)
),
exploded AS (
  SELECT DISTINCT 'track' AS source, track_id AS key_id, raw_tag, lower(trim(raw_tag)) AS tag
  FROM enriched, unnest(track_tags) AS x(raw_tag)
  WHERE raw_tag IS NOT NULL AND trim(raw_tag) <> ''
  UNION
  SELECT DISTINCT 'artist' AS source, artist_id AS key_id, raw_tag, lower(trim(raw_tag)) AS tag
  FROM enriched, unnest(artist_tags) AS x(raw_tag)
  WHERE artist_id IS NOT NULL AND raw_tag IS NOT NULL AND trim(raw_tag) <> ''
),
valid AS (
  SELECT DISTINCT source, key_id, tag AS genre FROM exploded e
  WHERE EXISTS (SELECT 1 FROM genre_keywords k WHERE contains(lower(e.raw_tag), k.keyword))
    AND NOT EXISTS (SELECT 1 FROM blocked_tags b WHERE lower(e.raw_tag) = lower(b.tag_name))
),
track_primary AS (
  SELECT key_id AS track_id, genre FROM valid WHERE source = 'track'
  QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY length(genre), genre) = 1
),
artist_primary AS (
  SELECT key_id AS artist_id, genre FROM valid WHERE source = 'artist'
  QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY length(genre), genre) = 1
),
final AS (
  SELECT u.track_id, coalesce(tp.genre, ap.genre, 'unknown') AS genre,
         CASE WHEN tp.genre IS NOT NULL THEN 'track' WHEN ap.genre IS NOT NULL THEN 'artist'
              ELSE 'unknown' END AS genre_source,
         e.artist_id, e.album_id
  FROM ut u
  LEFT JOIN enriched e ON e.track_id = u.track_id
  LEFT JOIN track_primary tp ON tp.track_id = u.track_id
  LEFT JOIN artist_primary ap ON ap.artist_id = e.artist_id
),
dim_genre AS (
  SELECT CAST(row_number() OVER (ORDER BY genre_name) AS INTEGER) AS genre_id, genre_name
  FROM (SELECT genre AS genre_name FROM final UNION SELECT genre FROM artist_primary)
),
fact AS (
  SELECT m.listener_id, m.track_id, f.artist_id, f.album_id, m.played_at, m.ms_played, m.shuffled,
         m.skipped, m.reason_start, m.reason_end, m.offline, g.genre_id, g.genre_name,
         CAST(strftime(m.played_at, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(year(m.played_at) AS INTEGER) AS calendar_year
  FROM mp m JOIN final f ON f.track_id = m.track_id JOIN dim_genre g ON g.genre_name = f.genre
),
heard AS (
  SELECT listener_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS n
  FROM (SELECT DISTINCT listener_id, artist_id FROM fact WHERE artist_id IS NOT NULL)
),
sess_pts AS (
  SELECT listener_id, played_at, count(*) AS plays, sum(ms_played) AS ms FROM fact GROUP BY 1, 2
),
sess_flag AS (
  SELECT *, CASE WHEN lag(played_at) OVER w IS NULL
                   OR played_at > lag(played_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM sess_pts WINDOW w AS (PARTITION BY listener_id ORDER BY played_at)
),
sess_num AS (
  SELECT *, sum(is_start) OVER (PARTITION BY listener_id ORDER BY played_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM sess_flag
),
sessions AS (
  SELECT listener_id, min(played_at) AS session_start, max(played_at) AS last_play,
         CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(ms) AS BIGINT) AS ms_played
  FROM sess_num GROUP BY listener_id, sid
),
daily AS (
  SELECT listener_id, CAST(played_at AS DATE) AS day, count(*) AS track_count FROM fact GROUP BY 1, 2
),
daily_filled AS (
  SELECT b.listener_id, CAST(d.day AS DATE) AS day, coalesce(x.track_count, 0) AS track_count
  FROM (SELECT listener_id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS d(day)
  LEFT JOIN daily x ON x.listener_id = b.listener_id AND x.day = CAST(d.day AS DATE)
),
shares AS (
  SELECT listener_id, calendar_year, genre_name, count(*) AS play_count,
         floor((count(*) * 20000 + sum(count(*)) OVER (PARTITION BY listener_id, calendar_year))
               / (2 * sum(count(*)) OVER (PARTITION BY listener_id, calendar_year))) / 100.0 AS pct
  FROM fact WHERE genre_name <> 'unknown' GROUP BY 1, 2, 3
),
buckets AS (
  SELECT g.genre_name, coalesce(b.bucket, g.genre_name) AS bucket
  FROM dim_genre g
  LEFT JOIN genre_buckets b ON b.genre = lower(regexp_replace(g.genre_name, '^\\s+|\\s+$', '', 'g'))
),
bucket_share AS (
  SELECT listener_id, calendar_year, bucket AS genre_bucket, CAST(sum(play_count) AS BIGINT) AS play_count,
         100.0 * sum(play_count) / sum(sum(play_count)) OVER (PARTITION BY listener_id, calendar_year) AS pct
  FROM shares s JOIN buckets USING (genre_name) GROUP BY 1, 2, 3
),
artist_years AS (
  SELECT listener_id, artist_id, calendar_year, count(*) AS plays
  FROM fact WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3
),
first_years AS (
  SELECT *, min(calendar_year) OVER (PARTITION BY listener_id, artist_id) AS first_year FROM artist_years
),
discovery AS (
  SELECT listener_id, calendar_year,
         CAST(sum(CASE WHEN calendar_year = first_year THEN plays ELSE 0 END) AS BIGINT) AS new_artist_plays,
         CAST(sum(CASE WHEN calendar_year = first_year THEN 0 ELSE plays END) AS BIGINT) AS repeat_artist_plays,
         CAST(sum(plays) AS BIGINT) AS total_plays
  FROM first_years GROUP BY 1, 2
),
tracks_first AS (
  SELECT e.*, t.first_played_at
  FROM (SELECT track_id, min(played_at) AS first_played_at FROM mp GROUP BY 1) t
  LEFT JOIN enriched e USING (track_id)
)
"""

_FACT_MINUTES = "floor((sum(ms_played) + 300) / 600) / 100.0"

QUERIES = {
    "read_history": """
SELECT listener_id, export_file, file_pos,
       CAST(timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS TIMESTAMP) AS played_at, ms_played,
       spotify_track_uri, master_metadata_track_name, master_metadata_album_artist_name,
       master_metadata_album_album_name, reason_start, reason_end, shuffle, skipped, offline
FROM play_history""",
    "music_plays": "SELECT * FROM mp",
    "unique_tracks": "SELECT track_id, track_uri, track_name, artist_name, album_name FROM ut",
    "first_n_tracks": "SELECT * FROM ut ORDER BY first_file, first_pos LIMIT 50",
    "unmatched_plays": """
SELECT CAST(count(*) AS BIGINT) AS unmatched_plays, CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks,
       coalesce((SELECT list(track_id ORDER BY track_id) FROM (
           SELECT DISTINCT track_id FROM mp WHERE track_id NOT IN (SELECT track_id FROM track_catalog)
           ORDER BY track_id LIMIT 20)), []) AS sample_ids
FROM mp WHERE track_id NOT IN (SELECT track_id FROM track_catalog)""",
    "missing_name_audit": """
SELECT e.track_id, e.artist_name IS NULL AS missing_artist, e.album_name IS NULL AS missing_album,
       CAST((SELECT count(*) FROM mp WHERE mp.track_id = e.track_id) AS BIGINT) AS plays
FROM enriched e WHERE e.artist_name IS NULL OR e.album_name IS NULL""",
    "flatten_tracks": "SELECT * FROM ft",
    "flatten_features": "SELECT * FROM ff",
    "parsed_tags": "SELECT * FROM pt",
    "feature_cache_rows": """
SELECT track_id, features IS NOT NULL AS found, features, cached_at FROM feature_cache""",
    "pending_feature_keys": """
SELECT u.track_id, 'absent' AS reason FROM ut u
WHERE u.track_id NOT IN (SELECT track_id FROM feature_cache)""",
    "pending_tag_keys": """
SELECT k AS lookup_key, CAST(count(DISTINCT track_id) AS BIGINT) AS tracks
FROM (SELECT track_id, lower(artist_name) || '||' || lower(track_name) AS k FROM ut) x
WHERE k IS NOT NULL AND k NOT IN (SELECT lookup_key FROM tag_responses) GROUP BY k""",
    "feature_cache_coverage": """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(c.track_id) AS BIGINT) AS cached,
       CAST(count(*) FILTER (WHERE c.features IS NOT NULL) AS BIGINT) AS found,
       CAST(count(*) FILTER (WHERE c.track_id IS NOT NULL AND c.features IS NULL) AS BIGINT) AS cached_null,
       CAST(count(*) - count(c.track_id) AS BIGINT) AS pending,
       CAST(ceil((count(*) - count(c.track_id)) / 40.0) AS BIGINT) AS batches_needed
FROM ut u LEFT JOIN feature_cache c USING (track_id)""",
    "cached_tag_lookup": """
SELECT u.track_id, lower(u.artist_name) || '||' || lower(u.track_name) AS lookup_key,
       p.lookup_key IS NOT NULL AS hit, coalesce(p.track_tags, []) AS track_tags,
       coalesce(p.artist_tags, []) AS artist_tags
FROM ut u LEFT JOIN pt p ON p.lookup_key = lower(u.artist_name) || '||' || lower(u.track_name)""",
    "explode_tags": "SELECT * FROM exploded",
    "genre_like_tags": """
SELECT name,
       EXISTS (SELECT 1 FROM genre_keywords k WHERE contains(lower(n.name), k.keyword)) AS keyword_hit,
       EXISTS (SELECT 1 FROM blocked_tags b WHERE lower(n.name) = lower(b.tag_name)) AS blocked,
       (EXISTS (SELECT 1 FROM genre_keywords k WHERE contains(lower(n.name), k.keyword))
        AND NOT EXISTS (SELECT 1 FROM blocked_tags b WHERE lower(n.name) = lower(b.tag_name))
        AND trim(n.name) <> '') AS valid
FROM (SELECT DISTINCT t.name FROM tag_responses, unnest(track_toptags) AS x(t) WHERE t.name IS NOT NULL
      UNION SELECT DISTINCT t.name FROM tag_responses, unnest(artist_toptags) AS x(t) WHERE t.name IS NOT NULL) n""",
    "valid_track_tags": "SELECT key_id AS track_id, genre FROM valid WHERE source = 'track'",
    "valid_artist_tags": "SELECT key_id AS artist_id, genre FROM valid WHERE source = 'artist'",
    "track_primary_genre": "SELECT * FROM track_primary",
    "artist_primary_genre": "SELECT * FROM artist_primary",
    "track_final_genre": "SELECT track_id, genre, genre_source FROM final",
    "dim_genre": "SELECT * FROM dim_genre",
    "bridge_track_genre": """
SELECT f.track_id, g.genre_id FROM final f JOIN dim_genre g ON g.genre_name = f.genre""",
    "bridge_artist_genre": """
SELECT a.artist_id, g.genre_id FROM artist_primary a JOIN dim_genre g ON g.genre_name = a.genre""",
    "genre_bucket_lookup": "SELECT * FROM buckets",
    "dim_artist": """
SELECT artist_id, coalesce(artist_name, 'Unknown') AS artist_name FROM tracks_first
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY first_played_at, track_id) = 1""",
    "dim_album": """
SELECT album_id, coalesce(album_name, 'Unknown') AS album_name,
       TRY_CAST(substr(album_release_date, 1, 4) AS SMALLINT) AS album_release_year,
       album_type, album_total_tracks
FROM tracks_first WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY first_played_at, track_id) = 1""",
    "dim_track": f"""
SELECT track_id, track_uri, coalesce(track_name, 'Unknown') AS track_name, duration_ms, popularity,
       explicit, track_number, disc_number, {_FEATURE_COLS}, artist_id, album_id, all_artist_names
FROM tracks_first""",
    "dim_date": """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS SMALLINT) AS calendar_year, CAST(month(d) AS SMALLINT) AS calendar_month,
       CAST(day(d) AS SMALLINT) AS calendar_day, strftime(d, '%B') AS month_name, strftime(d, '%A') AS weekday_name
FROM (SELECT min(CAST(played_at AS DATE)) AS lo, max(CAST(played_at AS DATE)) AS hi FROM mp) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)""",
    "star_join": """
SELECT NULL AS listen_id, listener_id, played_at, ms_played, reason_end, artist_id,
       CAST(year(played_at) AS SMALLINT) AS calendar_year, CAST(month(played_at) AS SMALLINT) AS calendar_month,
       strftime(played_at, '%A') AS weekday_name, genre_name, CAST(hour(played_at) AS INTEGER) AS play_hour
FROM fact""",
    "monthly_listening": f"""
SELECT listener_id, CAST(year(played_at) AS INTEGER) AS calendar_year,
       CAST(month(played_at) AS INTEGER) AS calendar_month,
       make_date(CAST(year(played_at) AS INTEGER), CAST(month(played_at) AS INTEGER), 1) AS period,
       count(*) AS play_count, {_FACT_MINUTES} AS minutes_listened
FROM fact GROUP BY 1, 2, 3""",
    "weekday_hour_minutes": """
SELECT listener_id, strftime(played_at, '%A') AS weekday_name, CAST(hour(played_at) AS INTEGER) AS play_hour,
       CAST(sum(m) AS BIGINT) AS minutes_listened
FROM (SELECT listener_id, played_at, sum(ms_played) // 60000 AS m FROM fact GROUP BY 1, 2) GROUP BY 1, 2, 3""",
    "weekday_hour_matrix": """
SELECT l.listener_id, w.weekday_no,
       ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][w.weekday_no] AS weekday_name,
""" + ",\n".join(
        f"       CAST(coalesce(sum(c.m) FILTER (WHERE c.h = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24)) + """
FROM (SELECT DISTINCT listener_id FROM fact) l
CROSS JOIN (SELECT unnest(range(1, 8)) AS weekday_no) w
LEFT JOIN (SELECT listener_id, dayofweek(played_at) + 1 AS wd, hour(played_at) AS h, sum(ms_played) // 60000 AS m
           FROM fact GROUP BY listener_id, played_at) c
  ON c.listener_id = l.listener_id AND c.wd = w.weekday_no
GROUP BY 1, 2, 3""",
    "daily_plays": "SELECT * FROM daily",
    "daily_plays_filled": "SELECT * FROM daily_filled",
    "rolling_daily_plays": """
SELECT listener_id, day, track_count,
       avg(track_count) OVER (PARTITION BY listener_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
         AS rolling_mean
FROM daily_filled""",
    "offline_split": f"""
SELECT listener_id, offline, count(*) AS plays, {_FACT_MINUTES} AS minutes,
       floor((count(*) * 20000 + sum(count(*)) OVER (PARTITION BY listener_id))
             / (2 * sum(count(*)) OVER (PARTITION BY listener_id))) / 100.0 AS pct
FROM fact GROUP BY 1, 2""",
    "mood_by_year": """
SELECT f.listener_id, f.calendar_year, count(*) AS plays,
       avg(CAST(t.valence AS DOUBLE)) AS valence, avg(CAST(t.energy AS DOUBLE)) AS energy,
       avg(CAST(t.danceability AS DOUBLE)) AS danceability
FROM fact f JOIN enriched t USING (track_id) GROUP BY 1, 2""",
    "top_artists_by_time": """
SELECT x.listener_id, CAST(x.rank AS INTEGER) AS rank, x.artist_id, d.artist_name, x.total_ms
FROM (SELECT listener_id, artist_id, CAST(sum(ms_played) AS BIGINT) AS total_ms,
             row_number() OVER (PARTITION BY listener_id ORDER BY sum(ms_played) DESC NULLS LAST, artist_id) AS rank
      FROM fact WHERE artist_id IS NOT NULL GROUP BY 1, 2) x
LEFT JOIN (SELECT artist_id, coalesce(artist_name, 'Unknown') AS artist_name FROM tracks_first
           WHERE artist_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY first_played_at, track_id) = 1) d
  USING (artist_id)
WHERE x.rank <= 10""",
    "genre_share": "SELECT * FROM shares",
    "genre_bucket_share": "SELECT * FROM bucket_share",
    "top_genre_buckets": """
SELECT listener_id, calendar_year, CAST(rank AS INTEGER) AS rank, genre_bucket, play_count, pct FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id, calendar_year ORDER BY play_count DESC, genre_bucket) AS rank
  FROM bucket_share) WHERE rank <= 10""",
    "genre_entropy": """
SELECT listener_id, calendar_year, count(*) AS genres,
       sum(-(play_count / t) * log2(play_count / t)) AS entropy_bits
FROM (SELECT *, sum(play_count) OVER (PARTITION BY listener_id, calendar_year) AS t FROM shares) GROUP BY 1, 2""",
    "skip_rate_by_artist": """
SELECT artist_id, count(*) AS plays, count(*) FILTER (WHERE reason_end = 'fwdbtn') AS skips,
       count(*) FILTER (WHERE reason_end = 'fwdbtn') / count(*) AS skip_rate
FROM fact WHERE artist_id IS NOT NULL GROUP BY 1""",
    "skip_rate_by_genre": """
SELECT genre_name, count(*) AS plays, count(*) FILTER (WHERE reason_end = 'fwdbtn') AS skips,
       count(*) FILTER (WHERE reason_end = 'fwdbtn') / count(*) AS skip_rate
FROM fact GROUP BY 1""",
    "artist_genre_profile": """
SELECT a.artist_id, a.artist_name, ap.genre AS primary_genre, b.bucket,
       CAST(coalesce(p.plays, 0) AS BIGINT) AS plays, CAST(coalesce(p.listeners, 0) AS BIGINT) AS listeners,
       CASE WHEN ap.genre IS NOT NULL AND coalesce(p.plays, 0) > 0
            THEN CAST(100 AS DOUBLE) * p.on_genre / p.plays END AS on_genre_pct
FROM (SELECT artist_id, coalesce(artist_name, 'Unknown') AS artist_name FROM tracks_first
      WHERE artist_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY first_played_at, track_id) = 1) a
LEFT JOIN artist_primary ap ON ap.artist_id = a.artist_id
LEFT JOIN buckets b ON b.genre_name = ap.genre
LEFT JOIN (SELECT f.artist_id, count(*) AS plays, count(DISTINCT f.listener_id) AS listeners,
                  count(*) FILTER (WHERE f.genre_name = fp.genre) AS on_genre
           FROM fact f LEFT JOIN artist_primary fp ON fp.artist_id = f.artist_id
           WHERE f.artist_id IS NOT NULL GROUP BY 1) p ON p.artist_id = a.artist_id""",
    "artist_year_plays": "SELECT * FROM artist_years",
    "first_year_heard": """
SELECT listener_id, artist_id, calendar_year, plays, first_year, calendar_year = first_year AS is_new_artist_this_year
FROM first_years""",
    "artist_discovery": """
SELECT *, new_artist_plays / total_plays AS new_artist_share, 1 - new_artist_plays / total_plays AS repeat_artist_share
FROM discovery""",
    "monthly_discovery": """
SELECT listener_id, month,
       CAST(sum(CASE WHEN month = first_month THEN plays ELSE 0 END) AS BIGINT) AS new_artist_plays,
       CAST(sum(CASE WHEN month = first_month THEN 0 ELSE plays END) AS BIGINT) AS repeat_artist_plays,
       CAST(sum(plays) AS BIGINT) AS total_plays,
       CAST(count(*) FILTER (WHERE month = first_month) AS BIGINT) AS new_artists,
       sum(CASE WHEN month = first_month THEN plays ELSE 0 END) / sum(plays) AS new_artist_share
FROM (SELECT *, min(month) OVER (PARTITION BY listener_id, artist_id) AS first_month FROM (
        SELECT listener_id, artist_id, CAST(date_trunc('month', played_at) AS DATE) AS month, count(*) AS plays
        FROM fact WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3))
GROUP BY 1, 2""",
    "sessions": "SELECT * FROM sessions",
    "session_length_quartiles": """
SELECT listener_id, count(*) AS sessions, min(ms_played / 60000.0) AS min_minutes,
       quantile_cont(ms_played / 60000.0, 0.25) AS q1, quantile_cont(ms_played / 60000.0, 0.5) AS median,
       quantile_cont(ms_played / 60000.0, 0.75) AS q3, max(ms_played / 60000.0) AS max_minutes
FROM sessions GROUP BY 1""",
    "session_length_histogram": """
SELECT listener_id, 5.0 * floor(ms_played / 60000.0 / 5.0) AS bin_start, count(*) AS sessions
FROM sessions GROUP BY 1, 2""",
    "year_in_review": f"""
SELECT b.listener_id, b.calendar_year, b.plays, b.minutes, b.distinct_tracks, b.distinct_artists,
       ta.artist_id AS top_artist_id, tg.genre_name AS top_genre,
       d.new_artist_plays / d.total_plays AS new_artist_share
FROM (SELECT listener_id, calendar_year, count(*) AS plays, {_FACT_MINUTES} AS minutes,
             count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT artist_id) AS distinct_artists
      FROM fact GROUP BY 1, 2) b
LEFT JOIN (SELECT listener_id, calendar_year, artist_id FROM fact WHERE artist_id IS NOT NULL
           GROUP BY 1, 2, 3
           QUALIFY row_number() OVER (PARTITION BY listener_id, calendar_year
                                      ORDER BY sum(ms_played) DESC NULLS LAST, artist_id) = 1) ta
  USING (listener_id, calendar_year)
LEFT JOIN (SELECT listener_id, calendar_year, genre_name FROM shares
           QUALIFY row_number() OVER (PARTITION BY listener_id, calendar_year ORDER BY play_count DESC, genre_name) = 1) tg
  USING (listener_id, calendar_year)
LEFT JOIN discovery d USING (listener_id, calendar_year)""",
}


_STAGING_PLAY = ("m.played_at, m.ms_played, m.shuffled, m.skipped, m.reason_start, m.reason_end, m.offline, "
                 "m.listener_id")

QUERIES.update({
    "merge_feature_cache": "SELECT * FROM merged",
    "track_enrichment": "SELECT * FROM enriched",
    "staging_load": f"""
SELECT e.* EXCLUDE (track_id), m.track_id, {_STAGING_PLAY}
FROM mp m LEFT JOIN enriched e ON e.track_id = m.track_id""",
    "warehouse_build": """
SELECT listener_id, date_key, track_id, artist_id, album_id, played_at, ms_played, shuffled, skipped,
       reason_start, reason_end, offline, genre_id
FROM fact""",
    "enriched_json_round_trip": "SELECT * FROM enriched",
    "enriched_csv_round_trip": """
SELECT track_id, nullif(track_name, '') AS track_name, nullif(artist_name, '') AS artist_name,
       nullif(album_name, '') AS album_name, nullif(album_release_date, '') AS album_release_date,
""" + ",\n".join(
        f"""       CASE WHEN coalesce(array_to_string({c}, '|'), '') = '' THEN []
            ELSE [regexp_replace(x, '^\\s+|\\s+$', '', 'g') FOR x IN string_split(array_to_string({c}, '|'), '|')]
       END AS {c}""" for c in ("all_artist_names", "track_tags", "artist_tags")) + """
FROM enriched""",
})

QUERIES.update({
})

QUERIES.update({
    "genre_bucket_trend": """
SELECT listener_id, calendar_year, CAST(month(played_at) AS INTEGER) AS calendar_month,
       CAST(date_trunc('month', played_at) AS DATE) AS period,
       coalesce(b.bucket, f.genre_name) AS genre_bucket, count(*) AS play_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY listener_id, date_trunc('month', played_at)) AS pct
FROM fact f LEFT JOIN genre_buckets b ON b.genre = lower(trim(f.genre_name))
WHERE f.genre_name <> 'unknown'
GROUP BY listener_id, calendar_year, calendar_month, date_trunc('month', played_at), genre_bucket""",
    "dashboard_totals": """
SELECT period, listener, by_genre, CASE WHEN by_genre THEN bucket ELSE 'all' END AS genre_bucket,
       count(*) AS plays, CAST(sum(coalesce(ms_played, 0)) AS BIGINT) AS ms_played,
       count(*) FILTER (reason_end = 'fwdbtn') AS skips, count(DISTINCT track_id) AS tracks,
       count(DISTINCT artist_id) AS artists, count(DISTINCT listener_id) AS listeners,
       count(DISTINCT CAST(played_at AS DATE)) AS days
FROM (SELECT *, unnest(['all', strftime(played_at, '%Y'), strftime(played_at, '%Y-%m')]) AS period
      FROM fact JOIN buckets USING (genre_name)) f,
     (VALUES (false), (true)) AS g(by_genre), (VALUES (false), (true)) AS o(one),
     LATERAL (SELECT CASE WHEN one THEN CAST(f.listener_id AS VARCHAR) ELSE 'all' END AS listener)
GROUP BY ALL""",
    "related_artists": """
SELECT artist_id, CAST(rank AS INTEGER) AS rank, related_artist_id, common_listeners, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id) AS rank FROM (
    SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS common_listeners,
           count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
    FROM heard a JOIN heard b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id HAVING count(*) >= 2))
WHERE rank <= 10""",
    "deduplicated_history": """
SELECT arg_min(export_file, (export_file, file_pos)) AS export_file,
       arg_min(file_pos, (export_file, file_pos)) AS file_pos, listener_id,
       CAST(timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS TIMESTAMP) AS played_at, ms_played, spotify_track_uri,
       spotify_episode_uri, master_metadata_track_name, reason_start, reason_end, count(*) AS copies
FROM play_history
GROUP BY listener_id, ts, platform, ms_played, conn_country, master_metadata_track_name,
         master_metadata_album_artist_name, master_metadata_album_album_name, spotify_track_uri, episode_name,
         spotify_episode_uri, reason_start, reason_end, shuffle, skipped, offline, incognito_mode""",
})

# Queries whose ids are open (any distinct positive value): compared without the id column.
OPEN_ID_COLUMNS = {"star_join": "listen_id", "staging_load": "staging_id", "warehouse_build": "listen_id"}


def statement(name: str) -> str:
    """The full SQL statement for ``name``: shared CTEs plus its final SELECT."""
    return CTE + QUERIES[name]


def statements() -> dict[str, str]:
    return {name: statement(name) for name in QUERIES}
