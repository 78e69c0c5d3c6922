"""Parsers, caches and column functions on small hand-made inputs (all values made up)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import pct_half_up, release_year, round_half_up_minutes, split_list, track_id_from_uri
from encore.operators import enrich, genres, plays, warehouse
from encore.operators.joins import join_hot_split
from encore.sources import enriched_files
from encore.sources.history import read_export_files

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_top_tags_weight_order_and_limit(spark):
    df = spark.createDataFrame(
        [("k", [("A", "9"), ("B", "50"), ("C", "10"), ("D", "50"), ("E", "x")], [], TS)],
        "lookup_key string, t array<struct<name:string,weight:string>>, a array<struct<name:string,weight:string>>, f timestamp")
    out = df.select(enrich.top_tags(F.col("t"), 5).alias("x")).first().x
    assert out == ["b", "d", "c"]
    assert df.select(enrich.top_tags(F.col("a"), 5).alias("x")).first().x == []


def test_flatten_features_both_envelopes_and_bad_items(spark):
    good = {"href": "https://h/v1/track/abc", "danceability": 0.5, "key": 3}
    items = [None, {"danceability": 0.1}, {"href": "https://h/v1/track/", "energy": 0.2}, good]
    rows = [(1, TS, 200, ["abc"], json.dumps(items)),
            (2, TS, 200, ["abc"], json.dumps({"content": items})),
            (3, TS, 500, ["abc"], None),
            (4, TS, 200, ["abc"], json.dumps([{"href": "x/abc", "energy": 0.3}, {"href": "x/abc", "energy": 0.4}]))]
    df = spark.createDataFrame(rows, schemas.FEATURE_BATCHES)
    out = {(r.batch_id, r.track_id): r for r in enrich.flatten_features(df).collect()}
    assert set(out) == {(1, "abc"), (2, "abc"), (4, "abc")}
    assert out[(1, "abc")].danceability == 0.5 and out[(1, "abc")].key == 3
    assert out[(2, "abc")].danceability == 0.5
    assert out[(4, "abc")].energy == 0.4


def test_merge_feature_cache_order_misses_and_failures(spark):
    cache = spark.createDataFrame([("a", (0.1,) + (None,) * 10, TS), ("b", None, TS), ("c", (0.3,) + (None,) * 10, TS)],
                                  schemas.FEATURE_CACHE)
    later = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    batches = spark.createDataFrame([
        (10, later, 200, ["a", "b", "d"], json.dumps([{"href": "u/b", "danceability": 0.9}])),
        (11, later, 503, ["c"], None),
        (9, TS, 200, ["b"], json.dumps([{"href": "u/b", "danceability": 0.2}])),
    ], schemas.FEATURE_BATCHES)
    out = {r.track_id: r for r in enrich.flat_feature_cache(enrich.merge_feature_cache(cache, batches)).collect()}
    assert not out["a"].found
    assert out["b"].found and out["b"].danceability == 0.9
    assert out["c"].danceability == 0.3
    assert not out["d"].found


def test_pending_feature_keys_retry_nulls(spark):
    tracks = spark.createDataFrame([("a",), ("b",), ("c",)], "track_id string")
    cache = spark.createDataFrame([("a", (0.1,) + (None,) * 10, TS), ("b", None, TS)], schemas.FEATURE_CACHE)
    assert {r.track_id for r in enrich.pending_feature_keys(tracks, cache).collect()} == {"c"}
    got = {(r.track_id, r.reason) for r in enrich.pending_feature_keys(tracks, cache, retry_nulls=True).collect()}
    assert got == {("b", "cached_null"), ("c", "absent")}


def test_release_year_rounding_and_uri(spark):
    df = spark.createDataFrame([("1997",), ("1997-05",), ("1997-05-21",), ("0000",), ("",), (None,), ("abcd",)], "d string")
    assert [r.y for r in df.select(release_year("d").alias("y")).collect()] == [1997, 1997, 1997, 0, None, None, None]
    one = spark.range(1).select(round_half_up_minutes(F.lit(60300)).alias("m"),
                                round_half_up_minutes(F.lit(180300)).alias("n"),
                                pct_half_up(F.lit(2), F.lit(3)).alias("p"),
                                track_id_from_uri(F.lit("abc")).alias("u"),
                                track_id_from_uri(F.lit("x:track:t1")).alias("v")).first()
    assert (one.m, one.n, one.p, one.u, one.v) == (1.01, 3.01, 66.67, "abc", "t1")


def test_keyword_substrings_and_blocklist_case(spark):
    vocab = genres.TagVocabulary(spark.createDataFrame([("rap",), ("emo",), ("pop",)], "keyword string"),
                                 spark.createDataFrame([("pop",)], "tag_name string"))
    names = spark.createDataFrame([("therapy",), ("demo",), ("chill",), ("Pop",), (" pop ",), ("   ",)], "name string")
    out = {r.name: r.valid for r in vocab.mark(names, "name").collect()}
    assert out == {"therapy": True, "demo": True, "chill": False, "Pop": False, " pop ": True, "   ": False}


def test_keywords_of_any_number_mark_the_tags_that_contain_one(spark):
    words = ["rap", "emo", "pop", "hip hop"]
    many = words + [f"unused keyword {i}" for i in range(5000)]
    blocked = spark.createDataFrame([("pop",)], "tag_name string")
    names = ["therapy", "demo", "chill", "Pop", " pop ", "   ", "", None, "underground hip hop", "hip",
             "k-pop", "épopée"]
    tags = spark.createDataFrame([(name,) for name in names], "name string")
    expected = {name: any(word in (name or "").lower() for word in words) for name in names}
    for keywords in (words, many):
        vocab = genres.TagVocabulary(
            spark.createDataFrame([(word,) for word in keywords], "keyword string"), blocked)
        assert {row.name: row.keyword_hit for row in vocab.mark(tags, "name").collect()} == expected


def test_genre_bucket_lookup_keeps_unmapped(spark):
    g = spark.createDataFrame([(1, "swedish pop"), (2, "rock\t")], "genre_id int, genre_name string")
    b = spark.createDataFrame([("rock", "Rock")], schemas.GENRE_BUCKETS)
    out = dict((r.genre_name, r.bucket) for r in genres.genre_bucket_lookup(g, b).collect())
    assert out == {"swedish pop": "swedish pop", "rock\t": "Rock"}


def test_duplicate_enriched_track_fails(spark):
    enriched = spark.createDataFrame([("t1",), ("t1",)], "track_id string")
    with pytest.raises(warehouse.DuplicateEnrichedTrack):
        warehouse.assert_unique_tracks(enriched)


def test_unique_tracks_keep_first_file_title(spark):
    rows = [(1, "u1/b.json", 0, "x:track:t1", "Second title"), (1, "u1/a.json", 5, "x:track:t1", "First title")]
    df = spark.createDataFrame(rows, "listener_id bigint, export_file string, file_pos int, uri string, title string")
    p = df.select("listener_id", "export_file", "file_pos", track_id_from_uri("uri").alias("track_id"),
                  F.col("uri").alias("track_uri"), F.col("title").alias("track_name"),
                  F.lit("A").alias("artist_name"), F.lit("B").alias("album_name"))
    assert plays.unique_tracks(p).first().track_name == "First title"


def test_truncated_export_file_fails(spark, scratch):
    good = f"{scratch}/good.json"
    bad = f"{scratch}/bad.json"
    with open(good, "w") as f:
        json.dump([{"ts": "2020-01-01T00:00:00Z", "ms_played": 1, "spotify_track_uri": "x:track:a"}], f)
    with open(bad, "w") as f:
        f.write('[{"ts": "2020-01-01T00:00:00Z", "ms_played": 1,')
    assert read_export_files(spark, [good]).count() == 1
    with pytest.raises(Exception):
        read_export_files(spark, [good, bad]).count()


def test_split_list(spark):
    df = spark.createDataFrame([(" a | b ",), ("",), (None,), ("x||y",)], "s string")
    assert [r.l for r in df.select(split_list("s").alias("l")).collect()] == [["a", "b"], [], [], ["x", "", "y"]]


def test_hot_split_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot",)] * 50 + [("cold",)] * 3 + [(None,)], "track_id string")
    small = spark.createDataFrame([("hot", 1), ("cold", 2)], "track_id string, v int")
    plain = sorted(big.join(small, "track_id", "left").collect(), key=str)
    split = sorted(join_hot_split(big, small, "track_id", "left", hot=["hot"]).collect(), key=str)
    assert plain == split


def test_csv_and_json_round_trip(spark, scratch):
    # Odd text values made up for the test: commas, quotes, newlines, tabs, spaces, Arabic, NA.
    row = {c: None for c in schemas.ENRICHED_COLUMNS}
    row.update(track_id="t1", track_name=' a, "b"\nc\td ', artist_name="NA", album_name="مرحبا",
               album_release_date="null", all_artist_names=["x", " y "], track_tags=[], artist_tags=None)
    df = spark.createDataFrame([tuple(row[c] for c in schemas.ENRICHED_COLUMNS)], schemas.ENRICHED)
    enriched_files.write_enriched_csv(df, f"{scratch}/csv")
    back = enriched_files.read_enriched_csv(spark, f"{scratch}/csv").first()
    assert back.track_name == row["track_name"] and back.artist_name == "NA" and back.album_name == "مرحبا"
    assert back.album_release_date == "null" and back.all_artist_names == ["x", "y"]
    assert back.track_tags == [] and back.artist_tags == []
    enriched_files.write_enriched_json(df, f"{scratch}/json")
    j = enriched_files.read_enriched_json(spark, f"{scratch}/json").first()
    assert j.asDict() == df.first().asDict()
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/json/*.json"))
    assert '"duration_ms":null' in text


def test_empty_csv_input_writes_header_only(spark, scratch):
    empty = spark.createDataFrame([], schemas.ENRICHED)
    enriched_files.write_enriched_csv(empty, f"{scratch}/csv")
    assert enriched_files.read_enriched_csv(spark, f"{scratch}/csv").count() == 0


def test_copies_are_looked_for_after_plays_are_dealt_out(spark, monkeypatch):
    """No task sorts all the rows that it scans, and each gets a bounded share of them."""
    rows = spark.range(400).select(
        F.lit("file").alias("export_file"), F.col("id").cast("int").alias("file_pos"),
        (F.col("id") % 200).alias("listener_id"), (F.col("id") % 5).cast("string").alias("reason_end"))
    monkeypatch.setattr(plays, "ROWS_TO_SORT", 20)
    once = plays.deduplicate(rows)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1]
    assert once.rdd.getNumPartitions() == 20
    assert {(r.listener_id, r.file_pos, r.copies) for r in once.collect()} == {(i, i, 2) for i in range(200)}
