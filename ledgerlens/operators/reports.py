"""The tables behind charts and reports, computed on Spark.

Charts themselves are drawn elsewhere; these operators return the (small)
DataFrames a chart needs, so no per-customer data is collected to a driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.money import round_half_up

SUMMARY_STATS = ["count", "mean", "stddev", "min", "max"]


def monthly_series(monthly: DataFrame) -> DataFrame:
    """Monthly trend with month as the date of its first day (UTC)."""
    return monthly.withColumn("month", utc_date("month"))


def round_columns(df: DataFrame, scales: Mapping[str, int]) -> DataFrame:
    """Round the named columns half-up at the given scales (as doubles)."""
    return df.withColumns({c: round_half_up(F.col(c), s) for c, s in scales.items()})


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, as doubles.

    One aggregate pass; the five statistics are then stacked into rows.
    NULLs are skipped; empty input gives count 0 and NULL statistics.
    """
    stats = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    agg = df.agg(*[fn(F.col(c)).cast("double").alias(f"{s}__{i}")
                   for s, fn in stats.items() for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(s).alias("summary"),
                     *[F.col(f"{s}__{i}").alias(c) for i, c in enumerate(columns)])
            for s in stats]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _edge(k, bins: int):
    """The k-th of ``bins + 1`` equally spaced edges from lo0 to hi0."""
    return F.col("lo0") + (F.col("hi0") - F.col("lo0")) * k / F.lit(bins)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins per column: (metric, bin, lo, hi, count).

    Bin edges span each column's own non-NULL minimum to maximum (a constant
    value v spans v - 0.5 to v + 0.5); the maximum falls in the last bin and
    empty bins are listed with count 0.  The per-metric extremes are a
    one-row aggregate joined by broadcast; counting is a grouped aggregate
    over (metric, bin), so at most ``bins`` rows per metric come out.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    bounds = long.groupBy("metric").agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    bounds = bounds.select(
        "metric",
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo0"),
        F.when(F.col("vmin") == F.col("vmax"), F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi0"))
    guess = F.least(F.lit(bins), F.greatest(F.lit(1), F.floor(
        (F.col("v") - F.col("lo0")) * F.lit(bins) / (F.col("hi0") - F.col("lo0"))) + 1))
    # Nudge the guess so that each value lies in [lo, hi) of the reported edges.
    fixed = (F.when((guess > 1) & (F.col("v") < _edge(guess - 1, bins)), guess - 1)
             .when((guess < bins) & (F.col("v") >= _edge(guess, bins)), guess + 1)
             .otherwise(guess))
    binned = (long.join(F.broadcast(bounds), "metric")
              .select("metric", fixed.cast("int").alias("bin")))
    counts = binned.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("metric", "lo0", "hi0", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["metric", "bin"], "left")
            .select("metric", "bin",
                    F.when(F.col("bin") == 1, F.col("lo0")).otherwise(_edge(F.col("bin") - 1, bins)).alias("lo"),
                    F.when(F.col("bin") == bins, F.col("hi0")).otherwise(_edge(F.col("bin"), bins)).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
