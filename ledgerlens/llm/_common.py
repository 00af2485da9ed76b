"""Small pieces that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a few dozen bytes that every executor can hold many times over.
BROADCAST_ROWS = 500_000


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; NULL text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it is counted to hold at most ``max_rows`` rows.

    Larger frames are returned as they are and joined with a shuffle.  Pass a
    written or otherwise cheap frame, since it is counted.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def uniform(*parts: Column) -> Column:
    """A repeatable number in (0, 1), evenly spread over the values of ``parts``."""
    top_53_bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (top_53_bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def without_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in the only column of ``keys``, all columns kept.

    Rows with a NULL key cannot be named and stay.
    """
    keys = broadcast_if_small(written(keys.toDF("__dropped").distinct()))
    return df.join(keys, df[key] == keys["__dropped"], "left_anti")
