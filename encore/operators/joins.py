"""Join helpers that keep hot keys and unbounded broadcasts out of single tasks.

Plays are heavily skewed by track: one track can hold a large share of all plays. A shuffle
join on ``track_id`` would send every play of that track to one task. ``join_hot_split``
finds the hot keys with a map-side-combined count, joins their rows against a broadcast of
just those keys' dimension rows, and shuffle-joins the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it alone holds at least this many rows of the big side. The value is
# read from the session so that tests and large clusters can tune it.
HOT_KEY_ROWS_CONF = "spark.encore.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
# At most this many hot keys are split off; any key beyond that takes the shuffle path,
# which is exact, only slower.
MAX_HOT_KEYS = 1000
# Largest row count a dimension-like side may have to be broadcast as a whole.
BROADCAST_ROWS_CONF = "spark.encore.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000


def _conf_int(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def hot_keys(df: DataFrame, key: str, min_rows: int | None = None,
             max_keys: int = MAX_HOT_KEYS) -> list:
    """Keys of ``df`` holding at least ``min_rows`` rows, largest first, at most ``max_keys``."""
    if min_rows is None:
        min_rows = _conf_int(df, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return hot_keys_from_counts(counts, key, "count", min_rows, max_keys)


def hot_keys_from_counts(counts: DataFrame, key: str, count_col: str, min_rows: int | None = None,
                         max_keys: int = MAX_HOT_KEYS) -> list:
    """``hot_keys`` over a table that already holds one row and one row count per key."""
    if min_rows is None:
        min_rows = _conf_int(counts, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)
    top = (counts.where(F.col(key).isNotNull() & (F.col(count_col) >= min_rows))
           .orderBy(F.desc(count_col), F.asc(key)).limit(max_keys))
    return [row[key] for row in top.select(key).collect()]


def join_hot_split(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   hot: list | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` served by a broadcast.

    ``small`` must hold at most one row per key, so the broadcast part has at most
    ``len(hot)`` rows. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if hot is None:
        hot = hot_keys(big, key)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``max_rows``.

    Used for vocabularies and calendars; a larger input is returned unmarked and joined by
    shuffle.
    """
    if max_rows is None:
        max_rows = _conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
