"""SimHash near-duplicates by deletion-variant signatures.

A document's 64-bit fingerprint holds the majority of each bit over the hashes
of its word shingles, so similar texts differ in few bits.  Fingerprints are
linked when at most two bits differ.  Cut into two segments, one segment then
differs in at most one bit, and two fingerprints agree in it once that bit is
left out.  Each segment is indexed with every bit left out in turn,
fingerprints that meet are compared in full, and links join documents to
groups.

Where more than two different fingerprints meet, as in a large family of near
copies, comparing all pairs would grow with the square of the family.  They
are linked through the values one bit away from them instead: two fingerprints differ
in at most two bits exactly if some value is within one bit of both, and
no value has more than 65 such neighbours.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.session import written

from ._common import broadcast_if_small
from .components import connected_components

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 3
BITS = 64
MOST_DIFFERENT = 2

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of one text as a signed 64-bit number.

    Words are what ASCII white space separates, A-Z in lower case.  A text with fewer words than a
    shingle is one shingle, and one without words (or None) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else iter([words])
    total, ones = max(1, len(words) - shingle + 1), np.zeros(BITS, np.int64)
    for at in range(0, total, _HASHES_AT_ONCE):
        n = min(_HASHES_AT_ONCE, total - at)
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, (next(runs) for _ in range(n)))), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    """``fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(partial(fingerprint, shingle=shingle)).astype("int64")
    return fingerprints(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(value: Column) -> Column:
    """A key for each half of the fingerprint with each of its bits left out.

    Keys are hashed; what meets by chance is sorted out by the comparison.
    """
    half = BITS // 2
    keys = []
    for low in (0, half):
        for bit in range(low, low + half):
            others = (((1 << half) - 1) << low) & ~(1 << bit)
            keys.append(F.xxhash64(value.bitwiseAND(F.lit(_signed(others))), F.lit(bit)))
    return F.array(*keys)


def _within_one_bit(value: Column) -> Column:
    return F.array(value, *[value.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(BITS)])


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints with at most two different bits.

    ``values`` has distinct longs in ``value``.  Every link is between such a pair's group:
    fingerprints that are linked through others need no link of their own.
    """
    variants = values.select("value", F.explode(_variants(F.col("value"))).alias("key"))
    met = written(variants.groupBy("key").agg(F.min("value").alias("a"), F.max("value").alias("b"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1"))
    pairs = (met.where(F.col("n") == 2).select("a", "b").distinct()
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_DIFFERENT))
    crowded = broadcast_if_small(met.where("n > 2").select("key"))
    families = variants.join(crowded, "key", "left_semi").select("value").distinct()
    around = (families.select("value", F.explode(_within_one_bit(F.col("value"))).alias("centre"))
              .groupBy("centre").agg(F.collect_list("value").alias("members")).where(F.size("members") > 1))
    through_centres = around.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()
    return pairs.unionByName(through_centres)


def near_duplicate_groups(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: ``key``, ``value`` (its fingerprint, a long) and ``component_id``.

    ``component_id`` is the smallest key that links reach, the document's own included.
    Documents without words share fingerprint 0 and are linked like any others; rows with equal
    keys keep one row each, and an empty frame gives an empty result.
    """
    prints = written(docs.select(F.col(key).alias("key"), fingerprint_column(F.col(text), shingle).alias("value")))
    values = written(prints.groupBy("value").agg(F.min("key").alias("first")))
    groups = connected_components(fingerprint_links(values.select("value")))
    grouped = values.join(groups, F.col("value") == F.col("node"), "left").withColumn("of", F.coalesce("component", "value"))
    firsts = grouped.groupBy("of").agg(F.min("first").alias("component_id"))
    lookup = grouped.select(F.col("value").alias("of_value"), "of").join(firsts, "of").select("of_value", "component_id")
    return (prints.join(broadcast_if_small(written(lookup)), F.col("value") == F.col("of_value"))
            .select(F.col("key").alias(key), "value", "component_id"))


def hexadecimal(value: Column) -> Column:
    """A fingerprint as 16 lower-case digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
