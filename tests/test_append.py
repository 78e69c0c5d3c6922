"""Warehouses that grow by waves of export files equal those built at once."""

import pytest
from pyspark.sql import functions as F

from encore.operators import ids, warehouse
from encore.plans import append, build, enrichment
from encore.sources.tables import Sources, read_table

BY_GENRE = {"fact_listening_history": "listen_id", "bridge_track_genre": None, "bridge_artist_genre": None}


def content(tables):
    """The rows of every warehouse table without surrogate ids."""
    genres = tables["dim_genre"]
    out = {"dim_genre": sorted(row.genre_name for row in genres.collect())}
    for name in build.WAREHOUSE_TABLES:
        if name in BY_GENRE:
            rows = tables[name].join(genres, "genre_id").drop("genre_id", BY_GENRE[name] or "genre_id")
            out[name] = sorted(map(repr, rows.select(*sorted(rows.columns)).collect()))
        elif name != "dim_genre":
            out[name] = sorted(map(repr, tables[name].collect()))
    return out


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return Sources.from_dir(spark, f"{data_dir}/sf0.001")


def test_waves_with_a_stopped_load_equal_one_build(spark, sources, scratch):
    history = sources.play_history
    # The first wave lacks half of all tracks, and the later ones repeat some of its files' entries.
    late = F.pmod(F.xxhash64("spotify_track_uri"), F.lit(2)) == 1
    second = F.coalesce(late, F.lit(False)) & (F.col("ts") < "2022")
    first = build.build_warehouse(spark, sources.replace(
        play_history=history.where(~F.coalesce(late, F.lit(False)))), f"{scratch}/waves")
    genres = {row.genre_name: row.genre_id for row in first.tables(spark)["dim_genre"].collect()}
    before = first.tables(spark)[build.FACT].select("listen_id", "track_id", "played_at")

    append.append_history(spark, sources, history.where(second), f"{scratch}/waves")

    def stopped(*args):
        raise RuntimeError("the load was stopped")

    rest = history.where(F.coalesce(late, F.lit(False)))
    with pytest.raises(RuntimeError, match="stopped"):
        append.append_history(spark, sources, rest, f"{scratch}/waves", stopped)
    done = append.append_history(spark, sources, rest, f"{scratch}/waves")
    assert append.append_history(spark, sources, rest, f"{scratch}/waves").build_id == done.build_id

    tables = build.published_tables(spark, f"{scratch}/waves")
    whole = build.build_warehouse(spark, sources, f"{scratch}/whole").tables(spark)
    assert content(tables) == content(whole)
    now = {row.genre_name: row.genre_id for row in tables["dim_genre"].collect()}
    assert all(now.get(name, number) == number for name, number in genres.items())
    assert before.join(tables[build.FACT], ["listen_id", "track_id", "played_at"], "left_anti").count() == 0
    span = tables[build.FACT].agg(F.min("listen_id"), F.max("listen_id"), F.count_distinct("listen_id")).first()
    assert tuple(span) == (1, tables[build.FACT].count(), tables[build.FACT].count())


def test_new_exports_equal_a_build_of_all_plays(spark, data_dir, sources, scratch):
    root = f"{data_dir}/sf0.001"
    exports = read_table(spark, root, "new_exports")
    lookups = enrichment.recorded_lookups(read_table(spark, root, "service_replies"))
    build.build_warehouse(spark, sources, f"{scratch}/waves")
    for wave in (F.col("wave") == 1, F.col("wave") > 1):
        append.load_exports(spark, sources, exports.where(wave), lookups, f"{scratch}/waves")

    every = sources.replace(play_history=enrichment.all_history(sources.play_history, exports))
    first = build.build_warehouse(spark, every.replace(play_history=every.play_history.limit(0)),
                                  f"{scratch}/whole")
    assert first.tables(spark)[build.FACT].count() == 0
    append.append_history(spark, every, every.play_history, f"{scratch}/whole",
                          lambda spark, sources, tracks, folder: enrichment.enrich_tracks(
                              spark, sources, tracks, lookups, folder))
    assert (content(build.published_tables(spark, f"{scratch}/waves"))
            == content(build.published_tables(spark, f"{scratch}/whole")))
    loaded = append.loaded_plays(spark, f"{scratch}/waves")
    new_files = exports.select("export_file").distinct()
    music = every.play_history.join(new_files, "export_file", "left_semi").where("spotify_track_uri != ''")
    places = ["export_file", "file_pos"]
    assert sorted(loaded.select(*places).collect()) == sorted(music.select(*places).collect())


def test_added_plays_are_not_checkpointed_whole(spark, sources, scratch, monkeypatch):
    build.build_warehouse(spark, sources.replace(play_history=sources.play_history.where("ts < '2020'")), scratch)
    seen, frame = [], type(sources.play_history)
    checkpoint = frame.checkpoint

    def noted(self, *args, **options):
        seen.append(set(self.columns))
        return checkpoint(self, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", noted)
    append.append_history(spark, sources, sources.play_history, scratch)
    assert seen and not any({"file_pos", "ms_played"} <= columns for columns in seen)


def test_upserts_keep_existing_rows(spark):
    def star(rows):
        """Tables of tracks (id, artist, name, genre id) and genres, made up for the test."""
        tracks, genres = rows
        table = spark.createDataFrame(tracks, "track_id string, artist_id string, name string, genre_id int")
        return {"dim_track": table.select("track_id", "name"),
                "dim_artist": table.select("artist_id", "name"), "dim_album": table.select(
                    F.col("artist_id").alias("album_id"), "name"),
                "dim_date": table.select(F.col("genre_id").alias("date_key")),
                "dim_genre": spark.createDataFrame(genres, "genre_id int, genre_name string"),
                "bridge_track_genre": table.select("track_id", "genre_id"),
                "bridge_artist_genre": table.select("artist_id", "genre_id")}

    old = star(([("t1", "a1", "old", 1)], [(1, "rock"), (2, "jazz")]))
    new = star(([("t1", "a1", "new", 3), ("t2", "a2", "new", 2), ("t3", "a3", "new", 1)],
                [(1, "ambient"), (2, "rock"), (3, "zouk")]))
    out = {name: sorted(map(tuple, table.collect())) for name, table in
           warehouse.upsert_dimensions(old, new).items()}
    assert out["dim_track"] == [("t1", "old"), ("t2", "new"), ("t3", "new")]
    assert out["dim_genre"] == [(1, "rock"), (2, "jazz"), (3, "ambient"), (4, "zouk")]
    assert out["bridge_track_genre"] == [("t1", 1), ("t2", 1), ("t3", 3)]
    assert out["bridge_artist_genre"] == [("a1", 1), ("a2", 1), ("a3", 3)]


def test_dense_ids_follow_the_order_over_many_partitions(spark):
    names = spark.range(1000).select(F.format_string("%04d", 999 - F.col("id")).alias("name")).repartition(16)
    rows = ids.with_dense_ids(names, ["name"], "number", 5).collect()
    assert {row.name: row.number for row in rows} == {f"{i:04d}": i + 6 for i in range(1000)}
    assert ids.with_dense_ids(names.limit(0), ["name"], "number").count() == 0
