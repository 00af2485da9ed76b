"""Skew-safe equi-joins.

A single key (for example the bank's clearing account) can hold a large share
of all transactions, and NULL keys all hash to one partition.  Adaptive
execution splits such partitions of a batch join at run time, so by default the
join is a plain one.  Where it does not (streams), or for callers who know their
hot keys, they can be salted: hot keys are found from a bounded sample; their rows on the large side are spread over ``salts``
sub-partitions by a seeded random salt, and the matching rows of the other
side are replicated once per salt, so whichever salt a row draws (also on a
task retry) it meets every matching row exactly once.  NULL keys are spread the same way (they
match nothing, but outer and anti joins keep them).  Everything stays in one
plan with one scan of each input, so the result is identical to the plain
join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys that hold at least ``min_share`` of a column's rows, and a salt count.

    ``spread_nulls`` asks outer and anti joins to spread NULL keys (which all
    hash alike) over all tasks even when no key is hot.
    """

    keys: tuple = ()
    shares: dict = field(default_factory=dict)
    salts: int = 1
    spread_nulls: bool = True

    @property
    def empty(self) -> bool:
        return not self.keys


NO_HOT_KEYS = HotKeys(spread_nulls=False)


def detect_hot_keys(df: DataFrame, key: str, *, min_share: float = 0.01,
                    sample_rows: int = 2_000_000, target_partitions: int | None = None,
                    max_salts: int = 512, seed: int = 7) -> HotKeys:
    """Find keys holding at least ``min_share`` of the rows of ``df``.

    Reads the key column only.  The sample is sized to about ``sample_rows``
    rows, so at most ``1 / min_share`` keys come back to the driver.  The salt
    count spreads the hottest key over roughly its share of
    ``target_partitions`` (default: ``spark.sql.shuffle.partitions``).
    """
    keyed = df.select(F.col(key).alias("k"))
    total = keyed.count()
    if total == 0:
        return NO_HOT_KEYS
    fraction = min(1.0, sample_rows / total)
    sampled = keyed.sample(withReplacement=False, fraction=fraction, seed=seed) if fraction < 1.0 else keyed
    expected = total * fraction
    threshold = max(1.0, min_share * expected)
    rows = (sampled.where(F.col("k").isNotNull()).groupBy("k").count()
            .where(F.col("count") >= F.lit(threshold))
            .orderBy(F.col("count").desc(), F.col("k")).collect())
    if not rows:
        return NO_HOT_KEYS
    shares = {r["k"]: r["count"] / expected for r in rows}
    if target_partitions is None:
        target_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = max(shares.values())
    salts = max(2, min(max_salts, math.ceil(top * target_partitions)))
    return HotKeys(tuple(shares), shares, salts)


def _salt_for(key: Column, hot: HotKeys, null_salts: int, seed: int) -> Column:
    """NULL keys match nothing, so they are spread over all tasks at no cost to the other side."""
    salts = F.when(key.isNull(), null_salts).when(key.isin(list(hot.keys)), hot.salts).otherwise(1)
    return F.floor(F.rand(seed) * salts).cast("int")


def hashed(right: DataFrame) -> DataFrame:
    """``right`` marked as the side to hash in a join of shuffled rows.

    For lookups much smaller than the rows that are joined to them: those are
    then neither sorted nor spilled, and the work grows in proportion to them.
    """
    return right.hint("shuffle_hash")


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "inner", hot: HotKeys = NO_HOT_KEYS, seed: int = 11) -> DataFrame:
    """``left JOIN right ON left[left_key] = right[right_key]`` with hot keys salted.

    ``left`` is the large side.  ``how`` is ``inner``, ``left`` or
    ``left_anti``.  The result has the same rows as the plain join; column
    names of both sides must not collide except through the caller's select.

    Spark splits a hot key's partition only if each side is shuffled for the
    join itself.  A ``right`` that was just grouped by its key is not, unless a
    salt is part of the join: pass ``HotKeys()`` for it.
    """
    lk, rk = F.col(left_key), F.col(right_key)
    if hot.empty and (how == "inner" or not hot.spread_nulls):
        return left.join(right, lk == rk, how)
    null_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = left.withColumn(_SALT, _salt_for(lk, hot, null_salts, seed))
    one = F.array(F.lit(0))
    copies = (F.when(rk.isin(list(hot.keys)), F.sequence(F.lit(0), F.lit(hot.salts - 1))).otherwise(one)
              if hot.keys else one)
    right_salted = right.where(rk.isNotNull()).withColumn(_SALT + "_r", F.explode(copies))
    cond = (lk == rk) & (F.col(_SALT) == F.col(_SALT + "_r"))
    joined = salted_left.join(right_salted, cond, how)
    return joined.drop(_SALT, _SALT + "_r")
