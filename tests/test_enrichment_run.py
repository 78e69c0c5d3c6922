"""Enrichment with lookups for what the caches lack: recorded replies, resumed runs and options."""

import json

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import enrich, plays
from encore.operators.lookup import lookup_batches, recorded_lookup
from encore.plans import cache_jobs, enrichment, refresh
from encore.sources import caches
from encore.sources.history import export_entries, latest_deliveries, scan_history
from encore.sources.tables import Sources, read_table


def test_recorded_replies_are_walked_attempt_by_attempt(spark):
    """The replies are made up; a key's name says what should come of it."""
    replies = [("found", 1, 500), ("found", 2, 200), ("missing", 1, 404), ("failed", 1, 429), ("failed", 2, 500),
               ("failed", 3, 503), ("late", 1, 500), ("late", 2, 500), ("late", 3, 500), ("late", 4, 200),
               ("gap", 1, 500), ("gap", 3, 200)]
    table = spark.createDataFrame([("tags", key, attempt, status, f"{key}{attempt}") for key, attempt, status in replies],
                                  "service string, lookup_key string, attempt int, status int, body string")
    keys = spark.createDataFrame([(k,) for k in ("found", "missing", "failed", "late", "gap", "unasked", None, "found")],
                                 "k string")
    rows = {row.key: row for row in recorded_lookup(keys, "k", table, "tags", 3).collect()}
    assert {key: (row.status, row.payload, row.attempts) for key, row in rows.items()} == {
        "found": ("found", "found2", 2), "missing": ("missing", None, 1), "failed": ("failed", None, 3),
        "late": ("failed", None, 3), "gap": ("missing", None, 2), "unasked": ("missing", None, 1)}
    assert rows["failed"].error == "failed3"


def test_batches_retry_connection_errors_only(spark):
    keys = spark.range(10).select(F.col("id").cast("string").alias("k"))

    def fetch(asked):
        if "3" in asked:
            raise ConnectionError("no answer")
        return {key: "{}" for key in asked if key != "5"}

    rows = {row.key: row for row in lookup_batches(keys, "k", fetch, batch_size=1, attempts=2).collect()}
    assert (rows["3"].status, rows["3"].attempts, rows["3"].error) == ("failed", 2, "ConnectionError: no answer")
    assert rows["5"].status == "missing" and rows["4"].status == "found"

    def faulty(asked):
        return {}["no such key"]

    with pytest.raises(Exception, match="no such key"):
        lookup_batches(keys, "k", faulty).collect()


def plain_answers(replies, service, attempts):
    """(found bodies, keys without data, failed keys) of recorded replies, one request at a time."""
    by_key = {}
    for row in replies:
        if row.service == service:
            by_key.setdefault(row.lookup_key, {})[row.attempt] = row
    found, failed = {}, set()
    for key, asked in by_key.items():
        for attempt in range(1, attempts + 1):
            row = asked.get(attempt)
            if row is None or row.status == 404:
                break
            if row.status == 200:
                found[key] = json.loads(row.body)
                break
        else:
            failed.add(key)
    return found, failed


def test_enrichment_equals_caches_completed_by_hand(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    sources, exports = Sources.from_dir(spark, root), read_table(spark, root, "new_exports")
    replies = read_table(spark, root, "service_replies")
    found = enrichment.run_enrichment(spark, sources, exports, enrichment.recorded_lookups(replies), scratch)

    music = plays.music_plays(scan_history(enrichment.all_history(sources.play_history, exports)))
    tracks = plays.unique_tracks(music)
    rows = replies.collect()
    metadata, no_metadata = plain_answers(rows, "metadata", 5)
    features, no_features = plain_answers(rows, "features", 4)
    tags, no_tags = plain_answers(rows, "tags", 3)

    def completed(cache, key, answers, value_schema):
        texts = [(name, json.dumps(value)) for name, value in answers.items()]
        new = spark.createDataFrame(texts, f"{key} string, body string").join(cache, key, "left_anti")
        return new.select(key, F.from_json("body", value_schema).alias("v"))

    catalog = sources.track_catalog.drop("fetched_at").unionByName(completed(
        sources.track_catalog, "track_id", metadata, refresh.TRACK_PAYLOAD).select("track_id", "v.*"))
    merged = enrich.merge_feature_cache(sources.feature_cache, sources.feature_batches)
    known = merged.unionByName(completed(merged, "track_id", features, schemas.FEATURES)
                               .select("track_id", F.col("v").alias("features")))
    tagged = sources.tag_responses.select("lookup_key", "track_toptags", "artist_toptags")
    tagged = tagged.unionByName(completed(tagged, "lookup_key", tags, refresh.TAG_PAYLOAD).select("lookup_key", "v.*"))
    expected = enrich.track_enrichment(tracks, catalog, known, tagged)
    assert sorted(map(repr, found.drop("failed").collect())) == sorted(map(repr, expected.collect()))

    cached = {"metadata": {r.track_id for r in sources.track_catalog.collect()},
              "features": {r.track_id for r in merged.collect()},
              "tags": {r.lookup_key for r in sources.tag_responses.collect()}}
    keyed = {r.track_id: r.lookup_key for r in enrich.with_tag_key(tracks).collect()}
    for row in found.select("track_id", "failed").collect():
        keys = (("metadata", row.track_id, no_metadata), ("features", row.track_id, no_features),
                ("tags", keyed[row.track_id], no_tags))
        assert row.failed == [name for name, key, failed in keys if key in failed - cached[name]]


def test_stopped_refresh_repeats_no_answered_request(spark, scratch):
    tracks = spark.range(40).select(F.format_string("t%d", "id").alias("track_id"))
    cache = spark.createDataFrame([], schemas.FEATURE_CACHE)
    asked = []

    def ask(pending, key):
        keys = [row[key] for row in pending.select(key).collect()]
        if len(asked) == 2:
            asked.append(None)
            raise RuntimeError("stopped")
        asked.append(keys)
        rows = [(k, '{"energy": 0.5}' if k != "t7" else None, "missing" if k == "t7" else "found", 1, None) for k in keys]
        return spark.createDataFrame(rows, "key string, payload string, status string, attempts int, error string")

    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_feature_cache(spark, tracks, cache, ask, scratch, rounds=4)
    done = refresh.refresh_feature_cache(spark, tracks, cache, ask, scratch, rounds=4)
    keys = [key for some in asked if some for key in some]
    assert sorted(keys) == sorted({row.track_id for row in tracks.collect()})
    assert done.cache.where("features is null").select("track_id").collect() == [("t7",)]
    before = len(asked)
    refresh.refresh_feature_cache(spark, tracks, cache, ask, scratch)
    assert asked[before:] == [[]]
    refresh.refresh_feature_cache(spark, tracks, cache, ask, scratch, retry_nulls=True)
    assert asked[-1] == ["t7"]


def test_options_skip_lookups_and_limit_tracks(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lookups = enrichment.recorded_lookups(read_table(spark, root, "service_replies"))
    lookups["features"] = lookups["tags"] = None
    few = enrichment.run_enrichment(
        spark, Sources.from_dir(spark, root), read_table(spark, root, "new_exports"), lookups, scratch,
        enrichment.EnrichmentOptions(skip_features=True, skip_tags=True, first_tracks=5))
    assert few.count() == 5
    assert spark.read.json(f"{scratch}/enriched_json").count() == 5


@pytest.mark.parametrize("body", ["[{}", '[{"ts": "x"', "{}", "", "null", '[{"ts": "x"}] x'])
def test_half_an_export_file_fails(spark, body):
    """Bodies of deliveries, cut off on purpose."""
    files = spark.createDataFrame([(1, "f", body)], "listener_id long, export_file string, body string")
    with pytest.raises(Exception):
        export_entries(files).collect()


def test_files_of_one_part_are_parsed_by_many_tasks(spark):
    files = spark.range(40).coalesce(1).selectExpr(
        "id AS listener_id", "concat('f', id) AS export_file", """'[{"ts": "x"}]' AS body""")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        tasks = export_entries(files).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(merged, before)
    assert tasks > 1


def test_only_the_last_delivery_of_a_file_counts(spark):
    rows = [(1, "a", '[{"ts": "1"}]'), (3, "a", ' [{"ts": "1"}, {"ts": "2", "other": 1}]\n'), (2, "b", "[]")]
    exports = spark.createDataFrame([(i, 9, f, b) for i, f, b in rows],
                                    "export_id long, listener_id long, export_file string, body string")
    got = export_entries(latest_deliveries(exports)).select("export_file", "file_pos", "ts", "platform").collect()
    assert sorted(map(tuple, got)) == [("a", 0, "1", None), ("a", 1, "2", None)]


def test_json_caches_keep_keys_and_values_exactly(spark, scratch):
    odd = {' "NA"\n\\': None, "null||é\U0001f600": {"track_tags": [], "artist_tags": ["a b", "null", ""]},
           "": {"track_tags": None, "artist_tags": ["x"]}}
    with open(f"{scratch}/tags.json", "w", encoding="utf-8") as file:
        json.dump(odd, file, ensure_ascii=False, indent=1)
    with open(f"{scratch}/features.json", "w", encoding="utf-8") as file:
        file.write('{"t1": {"energy": 0.25, "key": 3}, "t2": null, "t1": {"energy": 0.5}}')
    found = cache_jobs.import_caches(spark, scratch)
    rows = {row.key: row.value and row.value.asDict() for row in found["tags"].collect()}
    assert rows == odd
    features = {row.key: row.value and (row.value.energy, row.value.key) for row in found["features"].collect()}
    assert features == {"t1": (0.5, None), "t2": None}
    assert found["metadata"].count() == 0
    assert {row.cache for row in caches.all_cache_rows(found).collect()} == {"tags", "features"}
    with open(f"{scratch}/features.json", "w", encoding="utf-8") as file:
        file.write('{"t1": {"energy": 0.25}, "t2": nul')
    with pytest.raises(Exception):
        cache_jobs.import_caches(spark, scratch)["features"].collect()


def test_json_objects_are_read_piece_by_piece():
    """Only a few pieces may be taken before the first entry comes out."""
    taken = []

    def pieces():
        for i in range(1000):
            taken.append(i)
            yield f'{"," if i else "{"} "k{i}'
            yield '": {"a,}": "\\"'
            yield f':", "b": [{i}]}}'
        yield " } \n"

    entries = caches.object_entries(pieces())
    assert next(entries) == ("k0", '{"a,}": "\\":", "b": [0]}')
    assert len(taken) < 5
    assert [key for key, _ in entries] == [f"k{i}" for i in range(1, 1000)]
    assert list(caches.object_entries([" ", "{", " }"])) == []


@pytest.mark.parametrize("text", ["", "{", '{"a"', '{"a":', '{"a": 1', '{"a": 1,', '{"a": 1,}', '{"a": 1} x', "[]", '{"a" 1}'])
def test_half_a_json_object_fails(text):
    """Texts cut off or spoilt on purpose."""
    with pytest.raises(ValueError):
        list(caches.object_entries([text[:3], text[3:]]))


def test_a_cache_file_of_many_blocks_is_read_in_order(spark, scratch):
    with open(f"{scratch}/features.json", "w", encoding="utf-8") as file:
        json.dump({f"t{i % 3000}:{i // 6000}": {"key": i} for i in range(9000)}, file)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        found = cache_jobs.import_caches(spark, scratch)["features"].select("key", "value.key").collect()
    finally:
        spark.conf.set(size, before)
    assert dict(map(tuple, found)) == {f"t{i % 3000}:{i // 6000}": i for i in range(9000)}
