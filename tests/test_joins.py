"""Salted joins return exactly the rows of the plain join."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.joins import HotKeys, detect_hot_keys, salted_join


@pytest.fixture(scope="module")
def sides(spark):
    rnd = random.Random(9)
    keys = ["HOT"] * 400 + [None] * 50 + [f"K{rnd.randint(0, 60)}" for _ in range(550)]
    left = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, row int")
    right = spark.createDataFrame([("HOT", "x"), ("HOT", "y"), ("K1", "a"), ("K1", "b"), ("K2", "c"),
                                   (None, "n")] + [(f"K{i}", "z") for i in range(3, 40)], "rk string, attr string")
    return left, right


def test_detects_the_hot_key(sides):
    left, _ = sides
    hot = detect_hot_keys(left, "k", min_share=0.2, target_partitions=8)
    assert hot.keys == ("HOT",) and hot.salts >= 2
    assert detect_hot_keys(left, "k", min_share=0.5).empty


@pytest.mark.parametrize("hot", [HotKeys(("HOT",), {"HOT": 0.4}, 4), HotKeys(), HotKeys(spread_nulls=False)])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_plain_join(sides, how, hot):
    left, right = sides
    got = salted_join(left, right, "k", "rk", how, hot)
    plain = left.join(right, F.col("k") == F.col("rk"), how)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_repeated_parent_rows_multiply_exactly(spark):
    from tests.fixtures import account, txn, write_bronze
    from ledgerlens.plans import clusters, gold
    # Made-up account delivered 50 times, plus one delivered with a different customer.
    accounts = [account("A1", "C1", "1")] * 50 + [account("A1", "C2", "1"), account("A2", "C3", "2")]
    transactions = [txn("A1", "1.00", "2021-01-01 00:00:00")] * 3 + [txn("A2", "2.00", "2021-01-02 00:00:00"),
                                                                     txn("A9", "5.00", None)]
    folder = write_bronze(spark, [], accounts, transactions)
    assert gold.tx_enriched(spark, folder, view_name=None).count() == 3 * 51 + 1
    rfm = {r.customerId: (r.frequency, r.monetary) for r in gold.customer_rfm(spark, folder).collect()}
    assert rfm == {"C1": (150, 150.0), "C2": (3, 3.0), "C3": (1, 2.0)}
    assert clusters.tx_with_customer(spark, folder).count() == 3 * 51 + 1 + 1
