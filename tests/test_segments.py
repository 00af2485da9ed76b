"""Segment rules and the segment reports' rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.segments import format_money, segment_of, uplift


def test_all_score_triples(spark):
    triples = spark.range(125).select(
        (F.col("id") / 25 + 1).cast("int").alias("r"), (F.col("id") / 5 % 5 + 1).cast("int").alias("f"),
        (F.col("id") % 5 + 1).cast("int").alias("m"))
    counts = {r.s: r["count"] for r in triples.select(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
              .groupBy("s").count().collect()}
    assert counts == {"Champions": 8, "Loyal": 22, "New / Promising": 20, "At Risk (High Value)": 20,
                      "Standard": 55}


def test_recency_score_three_is_always_standard(spark):
    df = spark.createDataFrame([(3, f, m) for f in range(1, 6) for m in range(1, 6)], "r int, f int, m int")
    assert {r[0] for r in df.select(segment_of(F.col("r"), F.col("f"), F.col("m"))).collect()} == {"Standard"}


def test_money_text_rounds_half_even(spark):
    df = spark.createDataFrame([(1234.5, -1234567.125), (0.125, None)], "a double, b double")
    got = format_money(df, ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [("1,234.50", "-1,234,567.12"), ("0.12", None)]


def test_uplift_starts_from_rounded_total(spark):
    df = spark.createDataFrame([(80.0,), (0.05,), (None,)], "total_spend double")
    got = [r[1] for r in uplift(df, "total_spend", 10).collect()]
    assert got == [88.0, 0.06, None]
