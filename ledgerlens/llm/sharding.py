"""Rendezvous hashing: records choose their shard by the highest weighted score.

Each (record key, shard) pair gets a repeatable score and a record goes to the
shard with the highest one.  A shard's score does not depend on the others, so
adding a shard moves only the records that the new shard wins, and removing
one moves only its own.  Scores are ``-weight / ln(u)``, which gives every
shard a share of the records in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ._common import uniform


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of each ``key``; a weight of 0 closes a shard."""
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    scores = [F.struct((F.lit(-float(w)) / F.log(uniform(key, F.lit(shard)))).alias("score"), F.lit(shard).alias("shard"))
              for shard, w in enumerate(weights) if w > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def stable_key(df: DataFrame, key: str) -> Column:
    """``key`` as text, or a digest of the whole row where it is NULL, so that such rows spread too."""
    whole_row = F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in df.columns]).cast("string")
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("row:"), whole_row))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard_col: str = "shard") -> DataFrame:
    """Add ``shard_col``; no row moves.

    Rows with equal keys share a shard.  A NULL key is replaced by a digest of
    the row.  An empty frame stays empty, and a column already called
    ``shard_col`` is replaced.
    """
    return df.withColumn(shard_col, rendezvous_shard(stable_key(df, key), weights))


def number_within_shards(df: DataFrame, shard_col: str, order: Sequence[str], slot_col: str = "slot") -> DataFrame:
    """Add ``slot_col``: positions from 0 without gaps inside each shard.

    Rows are dealt into sections by a hash of ``order``, about the square root of a
    shard's rows each, so that neither a section nor the list of sections becomes one
    large task; a section starts where the rows before it end.
    Rows that agree in all of ``order`` are numbered in any order.
    """
    rows = df.count()
    sections = max(1, int((rows / 8) ** 0.5))
    dealt = df.withColumn("__section", F.pmod(F.xxhash64(*order, F.lit("section")), F.lit(sections)))
    counts = dealt.groupBy(shard_col, "__section").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(shard_col).orderBy("__section").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(shard_col).alias("__shard"), F.col("__section").alias("__in"),
                           F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(shard_col, "__section").orderBy(*order)
    return (dealt.withColumn("__row", F.row_number().over(inside))
            .join(starts, (F.col(shard_col) == F.col("__shard")) & (F.col("__section") == F.col("__in")))
            .withColumn(slot_col, F.col("__start") + F.col("__row") - 1)
            .drop("__section", "__row", "__shard", "__in", "__start"))
