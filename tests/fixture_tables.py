"""A ten-play listening history with hand-worked expected results.

Every name, id and tag below is made up for the test. Rows 1-4 sit in one export file and
rows 5-10 in another; track ``tN`` has the URI ``x:track:tN``.
"""

from __future__ import annotations

import datetime as dt

from encore import schemas

FILE_A = "u1/Streaming_History_Audio_2020_0.json"
FILE_B = "u1/Streaming_History_Audio_2021_0.json"

# (file, pos, ts, track, ms_played)
PLAYS = [
    (FILE_A, 0, "2020-12-30T22:00:00Z", "t1", 119999),
    (FILE_A, 1, "2020-12-30T22:00:00Z", "t2", 30001),
    (FILE_A, 2, "2020-12-30T22:10:00Z", None, 900000),
    (FILE_A, 3, "2020-12-31T09:00:00Z", "t1", 30300),
    (FILE_B, 0, "2021-01-02T07:00:00Z", "t1", 59999),
    (FILE_B, 1, "2021-01-02T07:05:00Z", "t3", 200000),
    (FILE_B, 2, "2021-01-02T07:10:00Z", "t4", 60000),
    (FILE_B, 3, "2021-01-02T07:50:00Z", "t5", 45000),
    (FILE_B, 4, "2021-01-02T08:00:00Z", "t6", 125001),
    (FILE_B, 5, "2021-01-02T08:05:00Z", "", 1000),
]

ARTIST_OF = {"t1": "a1", "t2": "a1", "t3": "a2", "t4": "a3", "t5": "a9", "t6": "a2"}
TRACK_TAGS = {"t1": [" Indie Rock ", "rock", "seen live"], "t2": [], "t3": ["pop", "emo"],
              "t4": ["favorite", ""], "t6": ["hard rock"]}
ARTIST_TAGS = {"a1": ["alternative", "grunge"], "a2": ["hip hop"], "a3": ["british"]}
KEYWORDS = ["rock", "pop", "emo", "hip hop", "grunge", "alternative"]
BLOCKED = ["seen live", "favorite"]
BUCKETS = [("rock", "Rock"), ("hard rock", "Rock"), ("indie rock", "Rock"), ("grunge", "Grunge"),
           ("emo", "Emo"), ("hip hop", "Hip Hop")]
FETCHED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _weighted(names):
    return [(n, str(100 - 10 * i)) for i, n in enumerate(names)]


def write_tables(spark, root: str, plays=PLAYS) -> str:
    history = []
    for file, pos, ts, track, ms in plays:
        uri = None if track is None else ("" if track == "" else f"x:track:{track}")
        podcast = track is None
        name = None if not track else track.upper()
        artist = None if not track else ARTIST_OF[track].upper()
        history.append((1, file, pos, ts, "web", ms, "SE", name, artist, None if not track else "Album",
                        uri, "Episode" if podcast else None, "x:episode:e1" if podcast else None,
                        "clickrow", "fwdbtn" if track == "t3" else "trackdone", False, None, False, False))
    catalog = []
    for t in ["t1", "t2", "t3", "t4", "t6"]:
        a = ARTIST_OF[t]
        catalog.append((t, t.upper(), 180000, 50, False, 1, 1, [(a, a.upper())],
                        (f"al{t}", "Album", "1997-05-21", "album", 10), FETCHED))
    features = [("t1", (0.5, 0.6, 0.7, 120.0, -5.0, 0.1, 0.0, 0.05, 0.1, 5, 1), FETCHED),
                ("t2", None, FETCHED)]
    tags = []
    for t in ["t1", "t2", "t3", "t4", "t6"]:
        a = ARTIST_OF[t]
        tags.append((f"{a}||{t}", a.upper(), t.upper(), _weighted(TRACK_TAGS[t]),
                     _weighted(ARTIST_TAGS[a]), FETCHED))
    frames = {
        "play_history": spark.createDataFrame(history, schemas.PLAY_HISTORY),
        "track_catalog": spark.createDataFrame(catalog, schemas.TRACK_CATALOG),
        "feature_cache": spark.createDataFrame(features, schemas.FEATURE_CACHE),
        "feature_batches": spark.createDataFrame([], schemas.FEATURE_BATCHES),
        "tag_responses": spark.createDataFrame(tags, schemas.TAG_RESPONSES),
        "genre_keywords": spark.createDataFrame([(k,) for k in KEYWORDS], schemas.GENRE_KEYWORDS),
        "blocked_tags": spark.createDataFrame([(b,) for b in BLOCKED], schemas.BLOCKED_TAGS),
        "genre_buckets": spark.createDataFrame(BUCKETS, schemas.GENRE_BUCKETS),
    }
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
