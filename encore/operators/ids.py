"""Numbering rows from 1 without gaps and without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root

# monotonically_increasing_id keeps the row's place in its partition in these low bits.
PLACE_BITS = 33


def close_gaps(df: DataFrame, name: str, last: int = 0) -> DataFrame:
    """``df`` with the values of ``name`` turned into ids ``last + 1``, ``last + 2``, ...

    ``name`` holds ``monotonically_increasing_id() + 1``, written or checkpointed, so that every reader
    sees the same values. The driver only gets one count per partition, from which each
    partition has its first id.
    """
    place = F.col(name) - 1
    part = F.shiftright(place, PLACE_BITS)
    counts = {row["part"]: row["count"] for row in df.groupBy(part.alias("part")).count().collect()}
    firsts, total = [], last + 1
    for i in range(max(counts, default=-1) + 1):
        firsts.append(F.lit(total).cast("bigint"))
        total += counts.get(i, 0)
    first = F.get(F.array(*firsts).cast("array<bigint>"), part.cast("int"))
    return df.withColumn(name, first + place.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))


def with_dense_ids(df: DataFrame, order: list[str], name: str, last: int = 0) -> DataFrame:
    """``df`` with ids ``last + 1``, ``last + 2``, ... in the order of ``order``.

    Rows are dealt to partitions by range and sorted there.
    """
    checkpoint_root(df.sparkSession)
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(name, F.monotonically_increasing_id() + 1).checkpoint())
    return close_gaps(placed, name, last)
