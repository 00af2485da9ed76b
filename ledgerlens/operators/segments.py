"""RFM quintile scores, rule-based segments and segment value reports.

Scores are exact equal-count quintiles over all customers, computed with the
global rank of ``operators.ranking`` (no single-partition window).
Ties are broken by customer id, so scores do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum, mean_of_sum, round_half_up, to_money
from ledgerlens.operators.ranking import OrderBy, approximate_tiles, equal_tiles

TILES = 5

# Segment names, checked in this order; the first rule that holds wins.
CHAMPIONS = "Champions"
LOYAL = "Loyal"
NEW_PROMISING = "New / Promising"
AT_RISK_HIGH_VALUE = "At Risk (High Value)"
STANDARD = "Standard"


def _score_order(metric: str, key: str) -> list[OrderBy]:
    return [OrderBy(metric), OrderBy(key)]


def rfm_scores(rfm: DataFrame, key: str = "customerId", tiles: int = TILES, partitions: int | None = None,
               by: str | None = None) -> DataFrame:
    """Adds r_score, f_score, m_score: ascending equal-count tiles, NULL first,
    ties by ``key``; the recency score is ``tiles + 1`` minus its tile.

    With ``by`` each of its values is scored by itself.  ``rfm`` is read several times; pass a materialized frame.
    """
    scored = equal_tiles(rfm, {"r_score": "recency_days", "f_score": "frequency", "m_score": "monetary"}, key, tiles, by, partitions)
    return scored.withColumn("r_score", F.lit(tiles + 1) - F.col("r_score"))


def approx_rfm_scores(rfm: DataFrame, key: str = "customerId", tiles: int = TILES,
                      sample_rows: int = 200_000) -> DataFrame:
    """Scores from sampled cut points, with no sort and no window; missing measures score as the lowest."""
    scored = rfm
    for metric, score, invert in (("recency_days", "r_score", True),
                                  ("frequency", "f_score", False),
                                  ("monetary", "m_score", False)):
        tile_col = f"__tile_{score}"
        scored = approximate_tiles(scored, _score_order(metric, key), tile_col, tiles, sample_rows)
        tile = F.when(F.col(metric).isNull(), 1).otherwise(F.col(tile_col))
        scored = scored.withColumn(score, (F.lit(tiles + 1) - tile if invert else tile).cast("int")) \
                       .drop(tile_col)
    return scored


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """The segment name of one score triple (first matching rule)."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), CHAMPIONS)
            .when((r >= 4) & (f >= 3), LOYAL)
            .when((r >= 4) & (f <= 2), NEW_PROMISING)
            .when((r <= 2) & (m >= 4), AT_RISK_HIGH_VALUE)
            .otherwise(STANDARD))


def rfm_segments(scored: DataFrame) -> DataFrame:
    """gold_customer_segments: scored rows plus ``segment``."""
    return scored.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (NULL one group) as (column, count)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def _segment_money(segments: DataFrame, rfm: DataFrame) -> DataFrame:
    """Segments joined to RFM monetary by customer id; the NULL customer drops out."""
    seg = segments.select("customerId", "segment").where(F.col("customerId").isNotNull())
    money = rfm.select("customerId", "monetary")
    return seg.join(money, "customerId", "inner")


def segment_value(segments: DataFrame, rfm: DataFrame) -> DataFrame:
    """Per segment: distinct customers, total and mean monetary, unrounded."""
    joined = _segment_money(segments, rfm)
    agg = joined.groupBy("segment").agg(
        F.count_distinct("customerId").alias("customers"),
        exact_sum("monetary").alias("__sum"), F.count("monetary").alias("__n"))
    return agg.select("segment", "customers", F.col("__sum").cast("double").alias("total_spend"),
                      mean_of_sum(F.col("__sum"), F.col("__n")).alias("avg_spend_per_customer"))


def format_money(df: DataFrame, columns: Sequence[str], scale: int = 2) -> DataFrame:
    """Money columns as display text: grouped thousands, ``scale`` decimals, half-even."""
    return df.withColumns({c: F.format_number(F.col(c), scale) for c in columns})


def segment_spend(segments: DataFrame, rfm: DataFrame) -> DataFrame:
    """Per segment: joined rows, total and mean monetary rounded half-up to cents."""
    joined = _segment_money(segments, rfm)
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_sum("monetary").alias("__sum"), F.count("monetary").alias("__n"))
    return agg.select(
        "segment", "customers",
        round_half_up(F.col("__sum")).alias("total_spend"),
        round_half_up(F.when(F.col("__n") > 0, F.col("__sum") / F.col("__n"))).alias("avg_spend_per_customer"))


def uplift(df: DataFrame, column: str = "total_spend", pct: float = 10,
           out: str | None = None) -> DataFrame:
    """What-if: ``column`` raised by ``pct`` percent, rounded half-up to cents."""
    name = out or f"what_if_{pct:g}pct_uplift"
    exact = to_money(column) * F.lit(1 + pct / 100).cast("decimal(10,6)")
    return df.withColumn(name, F.coalesce(round_half_up(exact), round_half_up(F.col(column) * (1 + pct / 100))))


def segment_vs_overall(segments: DataFrame, rfm: DataFrame) -> DataFrame:
    """Segment mean spend (rounded) against the unrounded mean over all customers.

    The overall mean is a scalar subquery, so the plan stays lazy; it
    includes the NULL customer.
    """
    overall = rfm.agg(exact_sum("monetary").alias("__osum"), F.count("monetary").alias("__on"))
    overall_mean = overall.select(mean_of_sum(F.col("__osum"), F.col("__on")).alias("overall")).scalar()
    joined = _segment_money(segments, rfm)
    agg = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_sum("monetary").alias("__sum"), F.count("monetary").alias("__n"))
    per = agg.select(
        "segment", "customers",
        round_half_up(F.when(F.col("__n") > 0, F.col("__sum") / F.col("__n"))).alias("avg_spend"),
        round_half_up(F.col("__sum")).alias("total_spend"))
    both = per.withColumn("overall_avg_spend", overall_mean)
    delta = round_half_up(F.col("avg_spend") - F.col("overall_avg_spend"))
    return both.select(
        "segment", "customers", "avg_spend", "total_spend", "overall_avg_spend",
        delta.alias("delta_vs_overall"),
        F.when(delta >= 0, F.lit("Above avg")).otherwise(F.lit("Below avg")).alias("above_below"))
