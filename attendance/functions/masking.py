"""Repeatable fake national ids for exported lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_LOW = 10_000_000
MASK_SPAN = 89_999_999  # values run from 10000000 to 99999998


def mask_national_id(key: Column | str, salt: str) -> Column:
    """An 8-digit integer derived from ``salt`` and a booking key only.

    The first 15 hex digits of an MD5 digest are read as a 60-bit integer, so
    the value is the same on every run and partitioning. It is a masking
    helper, not anonymisation: it only keeps the real id out of exports.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), k.cast("string")))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return (F.lit(MASK_LOW) + h % F.lit(MASK_SPAN)).cast("long")
