"""The hot-key split gives the same rows as plain shuffle joins."""

from encore.operators import genre_stats
from encore.operators.joins import HOT_KEY_ROWS_CONF
from encore.plans.model import ListeningModel
from encore.sources.tables import Sources


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hot_track_split_matches_plain_joins(spark, data_dir):
    sources = Sources.from_dir(spark, f"{data_dir}/sf0.001")
    spark.conf.set(HOT_KEY_ROWS_CONF, "3")
    try:
        split = ListeningModel(sources)
        hot = split.hot_tracks
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    plain = ListeningModel(sources, hot_tracks=[])
    assert len(hot) > 0
    counts = {r.track_id: r.plays for r in split.track_summary.collect()}
    assert all(counts[t] >= 3 for t in hot)
    assert hot == sorted(hot, key=lambda t: (-counts[t], t))

    cols = ["listener_id", "track_id", "played_at", "ms_played", "artist_id", "album_id", "genre_id"]
    assert _rows(split.fact.select(*cols)) == _rows(plain.fact.select(*cols))
    staged_cols = ["listener_id", "track_id", "played_at", "track_name", "artist_name", "valence"]
    assert _rows(split.staging.select(*staged_cols)) == _rows(plain.staging.select(*staged_cols))
    assert _rows(genre_stats.genre_share(split.totals("genre_name", period="calendar_year"))) == \
        _rows(genre_stats.genre_share(plain.totals("genre_name", period="calendar_year")))
