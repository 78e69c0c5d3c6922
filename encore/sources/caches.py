"""Lookup caches as key/value tables.

A cache is a table of (key, value) rows. A null value is a cached miss ("looked up, nothing
found") and is kept as a row, never dropped.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from json.decoder import scanstring

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.sources import store

# The values of the three JSON cache files: a flat track, its audio features, its ranked tags.
CACHE_VALUES = {
    "metadata": T.StructType([
        T.StructField(name, dtype, True) for name, dtype in (
            ("track_id", schemas.S), ("track_name", schemas.S), ("duration_ms", schemas.I),
            ("popularity", schemas.I), ("explicit", schemas.B), ("track_number", schemas.I),
            ("disc_number", schemas.I), ("artist_id", schemas.S), ("artist_name", schemas.S),
            ("all_artist_ids", schemas.STR_ARRAY), ("all_artist_names", schemas.STR_ARRAY),
            ("album_id", schemas.S), ("album_name", schemas.S), ("album_release_date", schemas.S),
            ("album_type", schemas.S), ("album_total_tracks", schemas.I))]),
    "features": schemas.FEATURES,
    "tags": T.StructType([T.StructField("track_tags", schemas.STR_ARRAY, True),
                          T.StructField("artist_tags", schemas.STR_ARRAY, True)]),
}
SPACE = re.compile(r"[ \t\n\r]*")
ENTRIES_AT_ONCE = 5_000


def feature_cache_rows(feature_cache: DataFrame) -> DataFrame:
    """The feature cache snapshot as rows; ``found`` tells a hit from a cached miss."""
    return feature_cache.select(
        "track_id", F.col("features").isNotNull().alias("found"), "features", "cached_at")


def object_entries(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """(key, JSON text of the value) of one JSON object; anything else, or half of one, raises.

    The object's text comes in pieces, none of which ends within a number. Only entries that are not
    finished are kept.
    """
    pieces, value, text, at = iter(pieces), json.JSONDecoder(), "", 0

    def more() -> bool:
        """Takes on at least as much as is left, so that a long entry is not read over and over."""
        nonlocal text, at
        got, size = [text[at:]], 0
        for piece in pieces:
            got.append(piece)
            size += len(piece)
            if size > len(got[0]):
                break
        text, at = "".join(got), 0
        return size > 0

    def at_end() -> bool:
        nonlocal at
        while (at := SPACE.match(text, at).end()) == len(text):
            if not more():
                return True
        return False

    def mark(expected: str) -> str:
        nonlocal at
        if at_end() or text[at] not in expected:
            raise ValueError(f"not a complete JSON object: expected one of {expected} before {text[at:at + 20]!r}")
        at += 1
        return text[at - 1]

    mark("{")
    found = mark('"}')
    while found == '"':
        try:
            key, end = scanstring(text, at)
            colon = SPACE.match(text, end).end()
            if text[colon] != ":":
                raise ValueError(f"not a complete JSON object: no value for {key!r}")
            start = SPACE.match(text, colon + 1).end()
            end = value.raw_decode(text, start)[1]
        except (ValueError, IndexError) as error:
            if not more():
                raise ValueError("not a complete JSON object: its last entry is cut off or not JSON") from error
            continue
        yield key, text[start:end]
        at = end
        found = mark(",}")
        if found == ",":
            found = mark('"')
    if not at_end():
        raise ValueError(f"text after the end of a JSON object: {text[at:at + 20]!r}")


def read_json_object_cache(spark: SparkSession, path: str, value_schema: T.DataType,
                           key_name: str = "key", value_name: str = "value") -> DataFrame:
    """Import a cache stored as one JSON object ``{key: value, ...}``.

    Null values survive as rows with a null value. If a key repeats, its last value counts. A missing
    file is an empty cache and a truncated one raises.

    One task walks through the file's text entry by entry and hands the entries on in small batches;
    their values are parsed where the rows go next. The text is read in pieces that end at colons, as
    each entry has one, so the task holds a few entries at a time and a file may have any size.
    """
    if not store.exists(spark, path):
        return spark.createDataFrame([], T.StructType([
            T.StructField(key_name, T.StringType(), False), T.StructField(value_name, value_schema, True)]))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        before = None
        for batch in batches:
            blocks = batch["block"].to_numpy()
            if (np.diff(blocks, prepend=before or 0) < 0).any():
                raise ValueError(f"the parts of {path} were read out of order")
            pieces = pa.ListArray.from_arrays([0, len(blocks)], batch["value"])
            text = pc.binary_join(pieces, ":")[0].as_py()
            yield text.removeprefix("\ufeff") if before is None else f":{text}"
            before = blocks[-1]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = enumerate(object_entries(texts(batch for batch in batches if batch.num_rows)))
        while some := list(islice(entries, ENTRIES_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(
                [{"place": place, "key": key, "value": value} for place, (key, value) in some],
                pa.schema([("place", pa.int64()), ("key", pa.string()), ("value", pa.string())]))

    entries = (spark.read.text(path, lineSep=":").select("value", F.col("_metadata.file_block_start").alias("block"))
               .coalesce(1).mapInArrow(split, "place bigint, key string, value string"))
    last = entries.groupBy("key").agg(F.max_by("value", "place").alias("value"))
    parsed = F.when(F.col("value") != "null", F.from_json("value", value_schema, {"mode": "FAILFAST"}))
    return last.select(F.col("key").alias(key_name), parsed.alias(value_name))


def all_cache_rows(imported: dict[str, DataFrame]) -> DataFrame:
    """The imported caches in one table, with the fields of all values as columns."""
    fields = {field.name: field.dataType for schema in CACHE_VALUES.values() for field in schema.fields
              if field.name != "track_id"}

    def rows(name: str) -> DataFrame:
        own = CACHE_VALUES[name].fieldNames()
        return imported[name].select(
            F.lit(name).alias("cache"), F.col("key").alias("cache_key"),
            F.col("value").isNotNull().alias("found"),
            *[(F.col(f"value.{field}") if field in own else F.lit(None)).cast(dtype).alias(field)
              for field, dtype in fields.items()])

    return reduce(DataFrame.unionByName, map(rows, CACHE_VALUES))


def enrichment_caches(imported: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The imported caches in the form of the tables that enrichment reads, by table name.

    Ranked tags get equal weights, so they keep their order.
    """
    track, now = F.col("value"), F.current_timestamp()
    credits = F.coalesce(F.arrays_zip(track["all_artist_ids"], track["all_artist_names"]), F.array())
    album = F.when(F.coalesce(*[track[f"album_{name}"].cast("string") for name in
                                ("id", "name", "release_date", "type", "total_tracks")]).isNotNull(),
                   F.struct(track["album_id"], track["album_name"], track["album_release_date"],
                            track["album_type"], track["album_total_tracks"]))
    catalog = imported["metadata"].where(track.isNotNull()).select(
        F.col("key").alias("track_id"), track["track_name"].alias("name"),
        *[track[name].alias(name) for name in ("duration_ms", "popularity", "explicit", "track_number", "disc_number")],
        credits.cast(T.ArrayType(schemas.ARTIST)).alias("artists"), album.cast(schemas.ALBUM).alias("album"),
        now.alias("fetched_at"))

    def weighted(name: str):
        tags = F.transform(track[name], lambda tag: F.struct(tag.alias("name"), F.lit("100").alias("weight")))
        return F.coalesce(tags, F.array().cast(T.ArrayType(schemas.WEIGHTED_TAG)))

    tags = imported["tags"].select(
        F.col("key").alias("lookup_key"), F.substring_index("key", "||", 1).alias("artist_name"),
        F.substring_index("key", "||", -1).alias("track_name"), weighted("track_tags").alias("track_toptags"),
        weighted("artist_tags").alias("artist_toptags"), now.alias("fetched_at"))
    features = imported["features"].select(
        F.col("key").alias("track_id"), F.col("value").alias("features"), now.alias("cached_at"))
    return {"track_catalog": catalog, "feature_cache": features, "tag_responses": tags}
