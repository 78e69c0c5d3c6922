"""Scalar column expressions.

Each helper returns a ``Column`` made only of built-in functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "track_id_from_uri", "id_from_href", "tag_cache_key", "split_list", "join_list",
    "strip_all", "release_year", "utc_wall_clock", "date_key", "minutes_hundredths",
    "round_half_up_minutes", "pct_half_up", "first_or_null", "round_decimal",
]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def track_id_from_uri(uri) -> Column:
    """The text after the last ':' of a URI, or the whole text when it has none."""
    return F.substring_index(col_of(uri), ":", -1)


def id_from_href(href) -> Column:
    """The text after the last '/' of a URL."""
    return F.substring_index(col_of(href), "/", -1)


def tag_cache_key(artist, title) -> Column:
    """Tag cache key: lower-cased artist, two pipes, lower-cased title; null if either is null."""
    return F.concat(F.lower(col_of(artist)), F.lit("||"), F.lower(col_of(title)))


# White space as Python's str.strip() sees it: Unicode white space plus the four
# information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"


def strip_all(c) -> Column:
    """Remove surrounding white space of every kind (tabs and newlines too)."""
    return F.regexp_replace(col_of(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def split_list(c) -> Column:
    """Pipe-separated text back to a list of stripped items; null or empty text gives []."""
    text = col_of(c)
    items = F.transform(F.split(text, r"\|", -1), strip_all)
    return F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).otherwise(items)


def join_list(c) -> Column:
    """A list as pipe-joined text."""
    return F.array_join(col_of(c), "|")


def release_year(c) -> Column:
    """The first four characters of a release date as a smallint; null when not a number."""
    return F.substring(col_of(c), 1, 4).try_cast("smallint")


def utc_wall_clock(ts) -> Column:
    """Parse ISO-8601 text as an instant and keep its UTC wall clock as ``timestamp_ntz``.

    Computed as epoch microseconds added to the NTZ epoch, so the result does not depend on
    the session time zone.
    """
    micros = F.unix_micros(F.to_timestamp(col_of(ts)))
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def date_key(ts) -> Column:
    """yyyymmdd of a timestamp or date as an integer."""
    c = col_of(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def minutes_hundredths(ms_sum) -> Column:
    """Milliseconds to minutes in whole hundredths, rounded half up (60300 ms -> 101)."""
    return F.floor((col_of(ms_sum) + F.lit(300)) / F.lit(600))


def round_half_up_minutes(ms_sum) -> Column:
    """Milliseconds as minutes rounded half up to 2 places, as a double."""
    return (minutes_hundredths(ms_sum) / F.lit(100.0)).cast("double")


def pct_half_up(part, whole) -> Column:
    """100 * part / whole rounded half up to 2 places, computed in exact integer arithmetic."""
    p, w = col_of(part).cast("long"), col_of(whole).cast("long")
    hundredths = F.floor((p * F.lit(20000) + w) / (w * F.lit(2)))
    return F.when(w > 0, (hundredths / F.lit(100.0)).cast("double"))


def first_or_null(arr) -> Column:
    """The first element of an array, or null when it is empty or null."""
    return F.get(col_of(arr), 0)


def round_decimal(c, scale: int, precision: int = 6) -> Column:
    """Round half up into DECIMAL(precision, scale); an out-of-range value raises."""
    return col_of(c).cast(f"decimal({precision},{scale})")
