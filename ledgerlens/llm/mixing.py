"""Mixing sources to target weights.

Every source gets a token target from its weight.  Whole passes over a source
come first; what remains of the target is filled by Efraimidis-Spirakis
sampling: each document draws an exponential key divided by its quality
weight, and documents are taken in key order until the remaining tokens are
used up.  Draws are hashes of the document key, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import written

from ._common import broadcast_if_small, uniform

LEAST_QUALITY = 0.05


def clean_share(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the squared share of letters and spaces in the text."""
    symbols = F.regexp_count(text, F.lit(r"[^\p{L} \n]"))
    share = F.lit(1.0) - symbols / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(LEAST_QUALITY))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, take ``weights`` in turn and share the total
    of all sizes.  No target exceeds ``most_epochs`` times its source; the excess goes
    to the others by weight.  That is the level L with sum(min(cap, weight * L)) = total:
    with sources ordered by cap / weight, L is the largest of
    (total - caps before) / (weights from here on).
    """
    everywhere = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size").cast("double") * most_epochs
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap)
    by_fill = everywhere.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    caps_before = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_from = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) - caps_before) / weights_from
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everywhere)))
            .drop("weight", "cap", "level"))


def mix_sources(docs: DataFrame, *, key: str, source: str, size: Column, quality: Column,
                weights: Sequence[float] = (5.0, 2.0, 1.0), most_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, ``size``, ``source_size``, ``target`` (of the source) and ``copies``
    (0 to ``most_epochs``), one row per row of ``docs``.  ``quality`` must be above 0 and
    at most 1.  NULL sources form a source of their own; documents without tokens count
    nothing; an empty frame gives an empty result.  Rows with the same key draw the same
    number and are told apart by size.

    Only the part of a source around its cut is ranked: running sums over key ranges, about
    as many as the square root of its rows, find the range in which the tokens run out.
    """
    base = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.cast("long").alias("size"),
                               (-F.log(uniform(F.col(key), F.lit(seed))) / quality).alias("draw")))
    totals = base.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (source_targets(totals, weights, most_epochs).withColumn("epochs", epochs.cast("int"))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    plan = broadcast_if_small(written(plan.withColumnRenamed("source", "of")))
    planned = (base.join(plan, F.col("source").eqNullSafe(F.col("of")))
               .withColumn("range", F.floor(F.col("draw") * F.sqrt("rows"))))

    ranges = planned.groupBy("of", "rest", "range").agg(F.sum("size").alias("range_size"))
    running = Window.partitionBy("of").orderBy("range")
    cuts = (ranges.withColumn("before", F.sum("range_size").over(running) - F.col("range_size"))
            .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("range_size")))
            .select(F.col("of").alias("cut_of"), F.col("range").alias("cut_range"), "before"))
    cuts = broadcast_if_small(written(cuts))
    placed = planned.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")

    columns = ["key", "size", "source_size", "target"]
    copies = F.col("epochs") + F.coalesce(F.col("range") < F.col("cut_range"), F.lit(False)).cast("int")
    at_cut = F.coalesce(F.col("range") == F.col("cut_range"), F.lit(False))
    whole = placed.where(~at_cut).select(*columns, copies.alias("copies"))
    # The document in which the tokens run out is taken if that brings the source nearer to its target.
    sizes_before = F.sum("size").over(Window.partitionBy("of").orderBy("draw", "key", "size").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size")
    chosen = F.col("before") + sizes_before + F.col("size") / 2 <= F.col("rest")
    ranked = placed.where(at_cut).select(*columns, (F.col("epochs") + chosen.cast("int")).alias("copies"))
    return whole.unionByName(ranked).withColumnRenamed("key", key)
