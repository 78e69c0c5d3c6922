"""Removing listeners who withdraw their data, with everything that only they brought.

The history and the warehouse are written anew into a folder of their own. Nothing there ever held a
removed row, and the earlier folders stay as they were for their owner to delete once the new warehouse
is in use. Plays and genres keep their ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import plays, warehouse
from encore.operators.joins import broadcast_if_small, hot_keys_from_counts
from encore.plans import append, build
from encore.plans.model import StarSchema
from encore.session import checkpoint_root, scratch_dir
from encore.sources import store
from encore.sources.history import scan_history
from encore.sources.tables import Sources, read_table

HISTORY = "play_history.parquet"


def remove_listeners(spark: SparkSession, sources: Sources, root: str, listeners: Iterable[int], target: str,
                     enriched_tracks: Callable[..., DataFrame] = append.cached_tracks) -> build.WarehouseBuild:
    """Publishes under ``target`` the warehouse of ``root`` without the plays of ``listeners``.

    ``sources.play_history`` is the history that the warehouse was first built from; what remains of it is
    written beside the new warehouse. Titles, first plays, tags and genres follow from the remaining
    plays, those appended later included. If no row belongs to the listeners, the current build is
    returned and nothing is written. A stopped run publishes nothing and can run again.
    """
    checkpoint_root(spark)
    gone = broadcast_if_small(spark.createDataFrame([(name,) for name in set(listeners)], "listener_id bigint"))
    before = store.current_build(spark, root)
    if before is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    old = build.WarehouseBuild(root, before)
    tables = old.tables(spark)

    def held(rows: DataFrame) -> bool:
        return not rows.join(gone, "listener_id", "left_semi").isEmpty()

    def remaining(rows: DataFrame) -> DataFrame:
        return rows.join(gone, "listener_id", "left_anti").select(*rows.columns)

    if not held(sources.play_history) and not held(tables[build.FACT]):
        return old

    new = build.new_build(target)
    store.write_table(remaining(sources.play_history), f"{target}/{HISTORY}")
    history = spark.read.parquet(f"{target}/{HISTORY}")
    summary = plays.track_summary(plays.music_plays(scan_history(history)))
    added = append.added_plays(spark, root)
    if added is not None:
        store.write_table(remaining(added), f"{new.base}/{append.NEW_PLAYS}")
        summary = append.merge_summaries(summary, plays.track_summary(
            spark.read.parquet(f"{new.base}/{append.NEW_PLAYS}")))
    store.write_table(summary, f"{new.base}/{build.TRACK_SUMMARY}")
    summary = spark.read.parquet(f"{new.base}/{build.TRACK_SUMMARY}")
    hot = hot_keys_from_counts(summary, "track_id", "plays")

    found = enriched_tracks(spark, sources, summary, f"{new.base}/enrichment")
    store.write_table(found.select(*schemas.ENRICHED_COLUMNS), f"{new.base}/{build.ENRICHED}")
    enriched = spark.read.parquet(f"{new.base}/{build.ENRICHED}")
    kept = remaining(tables[build.FACT]).withColumnRenamed("listen_id", "staging_id")
    store.write_table(warehouse.staging(kept, enriched, hot), f"{new.base}/{build.STAGING}")
    staged = spark.read.parquet(f"{new.base}/{build.STAGING}")
    star = StarSchema(staged, enriched, sources.genre_keywords, sources.blocked_tags, sources.genre_buckets,
                      hot, first_plays=summary.select("track_id", "first_played_at"),
                      known_genres=tables["dim_genre"])
    keys = build.write_dimensions(star, new.base)
    build.write_fact(warehouse.fact_listening_history(staged, keys, hot), new.base)
    return build.check_and_publish(spark, new)


def busiest_listener(history: DataFrame) -> list[int]:
    """The listener with the most rows, or none for an empty history."""
    rows = history.groupBy("listener_id").count().orderBy(F.desc("count"), "listener_id")
    return [row.listener_id for row in rows.limit(1).collect()]


def listener_removal(spark: SparkSession, root: str, listeners: Iterable[int] | None = None) -> DataFrame:
    """Builds the warehouse, removes listeners, and returns the remaining plays with their genre.

    Without ``listeners`` the one with the most rows in the history is removed.
    """
    sources = Sources.from_dir(spark, root)
    if listeners is None:
        listeners = busiest_listener(read_table(spark, root, "play_history"))
    first = scratch_dir(spark, "warehouse")
    build.build_warehouse(spark, sources, first)
    tables = remove_listeners(spark, sources, first, listeners, scratch_dir(spark, "warehouse")).tables(spark)
    return (tables[build.FACT].join(broadcast_if_small(tables["dim_genre"]), "genre_id")
            .select(*[name for name in schemas.FACT_COLUMNS if name != "genre_id"], "genre_name"))
