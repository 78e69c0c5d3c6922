"""Writing and publishing tables on any Hadoop-compatible file system.

Tables are Parquet folders. A warehouse build is published by creating an empty marker
file named after the build; readers take the newest marker. Markers are only ever added,
so publishing never deletes or renames anything and a failed build is simply never seen.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Bulk-append rows to a Parquet table; an empty input writes nothing."""
    if df.isEmpty():
        return
    df.write.mode("append").parquet(path)


def publish(spark: SparkSession, root: str, build_id: str) -> str:
    """Make ``build_id`` the current build of the warehouse at ``root``."""
    name = f"{time.time_ns():020d}-{build_id}"
    fs, p = _fs(spark, f"{root}/{PUBLISHED}/{name}")
    fs.create(p, False).close()
    return name


def published_builds(spark: SparkSession, root: str) -> list[str]:
    """Ids of all published builds of the warehouse at ``root``, oldest first."""
    names = [n for n in list_names(spark, f"{root}/{PUBLISHED}") if not n.startswith(".")]
    return [n.split("-", 1)[1] for n in names]


def current_build(spark: SparkSession, root: str) -> str | None:
    return next(reversed(published_builds(spark, root)), None)
