"""RFM scores, rule-based segments and the segment reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import segments as seg
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF
from ledgerlens.plans.gold import customer_rfm
from ledgerlens.session import materialize


def _rfm(spark: SparkSession, bronze_dir: str, as_of) -> DataFrame:
    # Read by the count, the cut-point sample, the bucket counts and three
    # rank windows: materialize once in the shared checkpoint folder.
    return materialize(customer_rfm(spark, bronze_dir, as_of))


def rfm_scores(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """customer_rfm plus exact quintile scores r_score, f_score, m_score."""
    return seg.rfm_scores(_rfm(spark, bronze_dir, as_of))


def rfm_segments(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Scored customers with their rule-based segment (gold_customer_segments)."""
    return seg.rfm_segments(rfm_scores(spark, bronze_dir, as_of))


def _segments_and_rfm(spark, bronze_dir, as_of):
    rfm = _rfm(spark, bronze_dir, as_of)
    return seg.rfm_segments(seg.rfm_scores(rfm)), rfm


def segment_counts(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per segment (the NULL customer included), largest first."""
    segments = rfm_segments(spark, bronze_dir, as_of)
    return seg.value_counts(segments, "segment").orderBy(F.col("count").desc(), F.col("segment"))


def segment_value(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per segment: distinct customers, total and mean spend, unrounded."""
    segments, rfm = _segments_and_rfm(spark, bronze_dir, as_of)
    return seg.segment_value(segments, rfm).orderBy(F.col("total_spend").desc_nulls_last(), "segment")


def segment_value_formatted(spark: SparkSession, bronze_dir: str,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """segment_value with money as display text such as 1,234.50."""
    return seg.format_money(segment_value(spark, bronze_dir, as_of),
                            ["total_spend", "avg_spend_per_customer"])


def segment_vs_overall(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Segment mean spend against the mean over all customers, flagged above/below."""
    segments, rfm = _segments_and_rfm(spark, bronze_dir, as_of)
    return seg.segment_vs_overall(segments, rfm).orderBy(F.col("avg_spend").desc_nulls_last(), "segment")


def segment_spend(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per segment: rows, total and mean spend rounded to cents."""
    segments, rfm = _segments_and_rfm(spark, bronze_dir, as_of)
    return seg.segment_spend(segments, rfm).orderBy(F.col("total_spend").desc_nulls_last(), "segment")


def segment_uplift(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                   pct: float = 10) -> DataFrame:
    """segment_spend plus the rounded total raised by ``pct`` percent."""
    return seg.uplift(segment_spend(spark, bronze_dir, as_of), "total_spend", pct)


def approx_rfm_scores(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                      sample_rows: int = 200_000) -> DataFrame:
    """Quintile scores from sampled cut points: no global sort or window."""
    rfm = _rfm(spark, bronze_dir, as_of)
    return seg.approx_rfm_scores(rfm, sample_rows=sample_rows).select(
        "customerId", "r_score", "f_score", "m_score")


# Reference SQL (DuckDB dialect): scores with the built-in ntile over a
# total order, segments and segment reports.

_SEGMENTS = _sql.with_ctes(*_sql.GOLD_BASE, _sql.CUSTOMER_RFM, _sql.RFM_SCORES)

RFM_SCORES_SQL = _SEGMENTS + "SELECT * FROM rfm_scores"
RFM_SEGMENTS_SQL = _SEGMENTS + "SELECT * FROM rfm_segments"
SEGMENT_COUNTS_SQL = _SEGMENTS + "SELECT segment, CAST(count(*) AS BIGINT) AS count FROM rfm_segments GROUP BY segment"
SEGMENT_VALUE_SQL = _SEGMENTS + """
SELECT segment, CAST(count(DISTINCT customerId) AS BIGINT) AS customers, sum(monetary) AS total_spend,
       avg(monetary) AS avg_spend_per_customer
FROM segment_money GROUP BY segment"""
SEGMENT_SPEND_SQL = _SEGMENTS + f"""
SELECT segment, CAST(count(*) AS BIGINT) AS customers, {_sql.cents('sum(monetary)')} AS total_spend,
       {_sql.cents('avg(monetary)')} AS avg_spend_per_customer
FROM segment_money GROUP BY segment"""
SEGMENT_UPLIFT_SQL = _SEGMENTS + f"""
SELECT *, {_sql.cents('CAST(total_spend AS DECIMAL(38, 9)) * 1.10')} AS what_if_10pct_uplift FROM (
  SELECT segment, CAST(count(*) AS BIGINT) AS customers, {_sql.cents('sum(monetary)')} AS total_spend,
         {_sql.cents('avg(monetary)')} AS avg_spend_per_customer
  FROM segment_money GROUP BY segment)"""
SEGMENT_VS_OVERALL_SQL = _SEGMENTS + f"""
SELECT segment, customers, avg_spend, total_spend, overall_avg_spend,
       {_sql.cents('avg_spend - overall_avg_spend')} AS delta_vs_overall,
       CASE WHEN {_sql.cents('avg_spend - overall_avg_spend')} >= 0 THEN 'Above avg' ELSE 'Below avg' END AS above_below
FROM (
  SELECT segment, CAST(count(*) AS BIGINT) AS customers, {_sql.cents('avg(monetary)')} AS avg_spend,
         {_sql.cents('sum(monetary)')} AS total_spend,
         (SELECT avg(monetary) FROM customer_rfm) AS overall_avg_spend
  FROM segment_money GROUP BY segment)"""
