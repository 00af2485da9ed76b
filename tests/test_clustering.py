"""k-means: profile-ordered ids, repeatable fits, centroid laws and NULL features."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.reports import histogram
from ledgerlens.plans import clusters

SCHEMA = "customerId string, recency_days int, frequency bigint, monetary double, avg_txn_amount double"


def _groups(spark, per_group=40, seed=5):
    # Five well separated made-up customer profiles (recency, frequency, monetary).
    centers = {"vip": (10, 60, 90000.0), "dormant": (700, 5, 900.0), "cooling": (300, 8, 1500.0),
               "busy": (5, 400, 20000.0), "core": (40, 30, 5000.0)}
    rnd = random.Random(seed)
    rows = []
    for name, (r, f, m) in centers.items():
        for i in range(per_group):
            rows.append((f"{name}-{i:03d}", r + rnd.randint(0, 3), f + rnd.randint(0, 2), m * (1 + rnd.random() / 100), 1.0))
    return spark.createDataFrame(rows, SCHEMA)


def test_separated_groups_get_profile_ids(spark):
    run = clusters.ClusterRun.fit(_groups(spark), fit_partitions=4)
    assigned = run.assigned()
    by_group = (assigned.withColumn("g", F.split("customerId", "-")[0])
                .groupBy("g").agg(F.collect_set("cluster").alias("ids")).collect())
    ids = {r.g: r.ids for r in by_group}
    assert ids == {"vip": [4], "dormant": [1], "busy": [3], "cooling": [2], "core": [0]}


def test_fit_does_not_depend_on_input_partitioning(spark):
    df = _groups(spark, per_group=30, seed=8)
    a = clusters.ClusterRun.fit(df.repartition(1), fit_partitions=4).model
    b = clusters.ClusterRun.fit(df.repartition(7, "monetary"), fit_partitions=4).model
    assert a.centers.keys() == b.centers.keys()
    for k in a.centers:
        assert all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a.centers[k], b.centers[k]))


def test_null_feature_gets_null_cluster(spark):
    df = _groups(spark, per_group=10).unionByName(
        spark.createDataFrame([("no-money", 3, 2, None, None)], SCHEMA))
    assigned = clusters.ClusterRun.fit(df, fit_partitions=2).assigned()
    row = assigned.where(F.col("customerId") == "no-money").first()
    assert row.cluster is None
    assert assigned.count() == 51


@pytest.mark.parametrize("values,expected_bins", [([5.0, 5.0, 5.0], {16: 3}), ([0.0, 1.0, 2.0, 3.0], {1: 1, 11: 1, 21: 1, 30: 1})])
def test_histogram_edges(spark, values, expected_bins):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    rows = sorted(histogram(df, ["x"], 30).collect(), key=lambda r: r.bin)
    assert len(rows) == 30 and sum(r["count"] for r in rows) == len(values)
    assert {r.bin: r["count"] for r in rows if r["count"]} == expected_bins
    assert rows[0].lo == min(values) - (0.5 if len(set(values)) == 1 else 0)
