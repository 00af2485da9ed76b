"""Exact distributed ranks and tiles against Spark's single-partition windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import OrderBy, approximate_tiles, global_rank, tile_of_rank, top_n
from ledgerlens.operators.segments import approx_rfm_scores, rfm_scores


def _frame(spark, n, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        value = rnd.choice([None, 1.0, 2.0, 2.0, 3.5, rnd.uniform(-5, 5)])
        rows.append((f"K{i:05d}" if i % 97 else None if i == 97 else f"K{i:05d}", value, rnd.randint(0, 3)))
    return spark.createDataFrame(rows, "id string, v double, small int").repartition(5)


@pytest.mark.parametrize("partitions", [None, 1, 10, 143])
def test_global_rank_matches_row_number(spark, partitions):
    df = _frame(spark, 1000)
    order = [OrderBy("v", descending=True, nulls_first=False), OrderBy("id")]
    got = global_rank(df, order, "rank", partitions)
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("id").asc_nulls_first())
    expected = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("n", list(range(1, 61)))
def test_tile_of_rank_is_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rank")
    got = df.select(tile_of_rank(F.col("rank"), n, 5).alias("t")).orderBy("rank")
    expected = df.select(F.ntile(5).over(Window.orderBy("rank")).alias("t"))
    assert [r.t for r in got.collect()] == [r.t for r in expected.collect()]


def test_small_tile_sets(spark):
    seven = spark.createDataFrame([(f"C{i}", i) for i in range(7)], "customerId string, v int")
    ranked = global_rank(seven, [OrderBy("v"), OrderBy("customerId")], "r")
    tiles = ranked.select(tile_of_rank(F.col("r"), 7, 5).alias("t")).orderBy("t")
    assert [r.t for r in tiles.collect()] == [1, 1, 2, 2, 3, 4, 5]
    three = spark.range(3).select((F.col("id") + 1).alias("rank"))
    assert [r[0] for r in three.select(tile_of_rank(F.col("rank"), 3, 5)).orderBy(F.col("rank")).collect()] == [1, 2, 3]


def test_scores_do_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    rows = [(f"C{i:04d}", rnd.choice([None, 3, 10, 40]), rnd.choice([1, 1, 2, 5]), rnd.choice([None, 10.0, 99.5]), 1.0)
            for i in range(600)]
    schema = "customerId string, recency_days int, frequency bigint, monetary double, avg_txn_amount double"
    base = spark.createDataFrame(rows, schema)
    first = {tuple(r) for r in rfm_scores(base.repartition(1), partitions=12).collect()}
    second = {tuple(r) for r in rfm_scores(base.repartition(7, "monetary"), partitions=12).collect()}
    assert first == second


def test_top_n_orders_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), (None, 5.0), ("c", None), ("d", 1.0)], "k string, v double")
    got = top_n(df, [OrderBy("v", descending=True, nulls_first=False), OrderBy("k")], 4).collect()
    assert [r.k for r in got] == [None, "a", "b", "d"]


def test_approximate_tiles_are_monotone_and_close(spark):
    df = spark.range(5000).select(F.format_string("C%05d", "id").alias("id"), (F.col("id") % 37).alias("v"))
    order = [OrderBy("v"), OrderBy("id")]
    approx = approximate_tiles(df, order, "t", 5, sample_rows=100_000)
    exact = global_rank(df, order, "r").withColumn("e", tile_of_rank(F.col("r"), 5000, 5))
    joined = approx.join(exact.select("id", "e", "r"), "id")
    assert joined.where("t <> e").count() == 0
    by_value = joined.groupBy("v").agg(F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("v").collect()
    assert all(a.hi <= b.lo for a, b in zip(by_value, by_value[1:]))


@pytest.mark.parametrize("n", [1, 4, 7, 23, 59])
def test_approximate_scores_of_few_customers_are_exact(spark, n):
    rows = [(f"C{i}", i * 7 % n, i, None if i % 2 else float(i)) for i in range(n)]
    rfm = spark.createDataFrame(rows, "customerId string, recency_days int, frequency long, monetary double")
    approx = {r.customerId: r for r in approx_rfm_scores(rfm).collect()}
    for exact in rfm_scores(rfm).collect():
        got = approx[exact.customerId]
        assert (got.r_score, got.f_score) == (exact.r_score, exact.f_score)
        assert got.m_score == (1 if exact.monetary is None else exact.m_score)


def test_approx_branch_summary_bounds(spark, sf01):
    from ledgerlens.plans import gold, reports
    exact = {r.branchNumber: r for r in gold.branch_summary(spark, sf01).collect()}
    approx = {r.branchNumber: r for r in reports.approx_branch_summary(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for b, e in exact.items():
        a = approx[b]
        assert (a.transactions, a.total_amount) == (e.transactions, e.total_amount)
        for col in ("customers", "accounts"):
            true, est = e[col], a[col]
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true
