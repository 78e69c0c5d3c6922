"""Column expressions over document texts that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of anything but ASCII white space. Java matches listed ranges faster than excluded ones.
SPACED_WORD = r"[\x00-\x08\x0E-\x1F\x21-\x{10FFFF}]+"


def words(text: Column, pattern: str = SPACED_WORD) -> Column:
    """All matches of `pattern` in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(slow)
