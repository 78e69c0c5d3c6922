"""End-to-end results on the ten-play fixture, worked out by hand."""

import pytest

from encore.plans import build, jobs
from fixture_tables import write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_listening(spark, root):
    out = rows(jobs.monthly_listening(spark, root), "calendar_year", "calendar_month", "play_count", "minutes_listened")
    assert out == [(2020, 12, 3, 3.01), (2021, 1, 5, 8.17)]


def test_weekday_hour_minutes_truncate_per_timestamp(spark, root):
    out = rows(jobs.weekday_hour_minutes(spark, root), "weekday_name", "play_hour", "minutes_listened")
    assert out == [("Saturday", 7, 4), ("Saturday", 8, 2), ("Thursday", 9, 0), ("Wednesday", 22, 2)]


def test_weekday_hour_matrix_is_full(spark, root):
    m = jobs.weekday_hour_matrix(spark, root).orderBy("weekday_no").collect()
    assert [r.weekday_no for r in m] == list(range(1, 8))
    assert m[0].weekday_name == "Sunday" and m[6].weekday_name == "Saturday"
    assert m[6].h07 == 4 and m[6].h08 == 2 and m[3].h22 == 2 and m[4].h09 == 0
    assert sum(r[f"h{h:02d}"] for r in m for h in range(24)) == 8


def test_genres_per_track(spark, root):
    out = dict(rows(jobs.track_final_genre(spark, root), "track_id", "genre"))
    assert out == {"t1": "rock", "t2": "grunge", "t3": "emo", "t4": "unknown", "t5": "unknown", "t6": "hard rock"}
    sources = dict(rows(jobs.track_final_genre(spark, root), "track_id", "genre_source"))
    assert sources["t2"] == "artist" and sources["t5"] == "unknown" and sources["t1"] == "track"


def test_dim_genre_ids_in_name_order(spark, root):
    out = rows(jobs.dim_genre(spark, root), "genre_id", "genre_name")
    assert out == [(1, "emo"), (2, "grunge"), (3, "hard rock"), (4, "hip hop"), (5, "rock"), (6, "unknown")]


def test_genre_share_and_entropy(spark, root):
    share = rows(jobs.genre_share(spark, root), "calendar_year", "genre_name", "play_count", "pct")
    assert share == [(2020, "grunge", 1, 33.33), (2020, "rock", 2, 66.67), (2021, "emo", 1, 33.33),
                     (2021, "hard rock", 1, 33.33), (2021, "rock", 1, 33.33)]
    ent = rows(jobs.genre_entropy(spark, root), "calendar_year", "genres", "entropy_bits")
    assert ent[0][:2] == (2020, 2) and ent[0][2] == pytest.approx(0.918296, abs=1e-6)
    assert ent[1][:2] == (2021, 3) and ent[1][2] == pytest.approx(1.584963, abs=1e-6)


def test_bucket_share_and_top(spark, root):
    out = rows(jobs.genre_bucket_share(spark, root), "calendar_year", "genre_bucket", "play_count")
    assert out == [(2020, "Grunge", 1), (2020, "Rock", 2), (2021, "Emo", 1), (2021, "Rock", 2)]
    top = rows(jobs.top_genre_buckets(spark, root), "calendar_year", "rank", "genre_bucket")
    assert top == [(2020, 1, "Rock"), (2020, 2, "Grunge"), (2021, 1, "Rock"), (2021, 2, "Emo")]


def test_artist_discovery(spark, root):
    out = rows(jobs.artist_discovery(spark, root), "calendar_year", "new_artist_plays", "repeat_artist_plays")
    assert out == [(2020, 3, 0), (2021, 3, 1)]


def test_daily_and_rolling(spark, root):
    out = jobs.rolling_daily_plays(spark, root).orderBy("day").collect()
    assert [r.track_count for r in out] == [2, 1, 0, 5]
    assert [r.rolling_mean for r in out] == [2.0, 1.5, 1.0, 2.0]


def test_sessions(spark, root):
    out = jobs.sessions_job(spark, root).orderBy("session_start").collect()
    assert [r.plays for r in out] == [2, 1, 3, 2]


def test_unmatched_plays(spark, root):
    r = jobs.unmatched_plays(spark, root).first()
    assert (r.unmatched_plays, r.distinct_tracks, list(r.sample_ids)) == (1, 1, ["t5"])


def test_skip_rates(spark, root):
    by_genre = dict(rows(jobs.skip_rate_by_genre(spark, root), "genre_name", "skip_rate"))
    assert by_genre["emo"] == 1.0 and by_genre["rock"] == 0.0


def test_warehouse_build_counts_and_checks(spark, root, scratch):
    from encore.sources.tables import Sources

    b = build.build_warehouse(spark, Sources.from_dir(spark, root), scratch)
    t = build.published_tables(spark, scratch)
    counts = {n: t[n].count() for n in build.WAREHOUSE_TABLES}
    assert counts == {"dim_date": 4, "dim_artist": 3, "dim_album": 5, "dim_genre": 6, "dim_track": 6,
                      "bridge_track_genre": 6, "bridge_artist_genre": 2, "fact_listening_history": 8}
    assert t["staging_listening_history"].count() == 8
    assert b.build_id
    fact = t["fact_listening_history"]
    assert fact.select("listen_id").distinct().count() == 8
    assert fact.agg({"ms_played": "sum"}).first()[0] == 119999 + 30001 + 30300 + 59999 + 200000 + 60000 + 45000 + 125001
    whole = build.query_table(spark, scratch, "dim_genre")
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in t["dim_genre"].collect())
    with pytest.raises(KeyError):
        build.query_table(spark, scratch, "no_such_table")
