"""The input tables of one warehouse build, read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore import schemas

TABLES = {
    "play_history": schemas.PLAY_HISTORY,
    "track_catalog": schemas.TRACK_CATALOG,
    "feature_cache": schemas.FEATURE_CACHE,
    "feature_batches": schemas.FEATURE_BATCHES,
    "tag_responses": schemas.TAG_RESPONSES,
    "genre_keywords": schemas.GENRE_KEYWORDS,
    "blocked_tags": schemas.BLOCKED_TAGS,
    "genre_buckets": schemas.GENRE_BUCKETS,
}

# Tables that a build does not need: files and answers that arrive later.
ARRIVING = {"new_exports": schemas.NEW_EXPORTS, "service_replies": schemas.SERVICE_REPLIES}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    schema = TABLES[name] if name in TABLES else ARRIVING[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class Sources:
    """Handles on the eight input tables; every attribute is a lazy DataFrame."""

    play_history: DataFrame
    track_catalog: DataFrame
    feature_cache: DataFrame
    feature_batches: DataFrame
    tag_responses: DataFrame
    genre_keywords: DataFrame
    blocked_tags: DataFrame
    genre_buckets: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(**{name: read_table(spark, root, name) for name in TABLES})

    def replace(self, **frames: DataFrame) -> "Sources":
        values = {name: getattr(self, name) for name in TABLES}
        values.update(frames)
        return Sources(**values)
