"""Saves disk between the steps of an operator."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from encore.session import scratch_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Has Spark delete the shuffle files of each checkpoint that the operator takes once it is
    written. Without this they stay until the driver collects garbage. The session's own setting
    holds again afterwards."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(FREE_SHUFFLES, "false")
        conf.set(FREE_SHUFFLES, "true")
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(FREE_SHUFFLES, before)

    return run


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written as Parquet in the shared checkpoint folder and read back.

    This cuts their lineage as a checkpoint does and takes a fraction of its disk.
    """
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
