"""Snapshots, cohorts, merged customers, cluster counts and churn against slow or reference versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.segments import rfm_scores
from ledgerlens.plans import customers, retention, silver
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(retention.segment_migration, retention.SEGMENT_MIGRATION_SQL),
                                     (retention.cohort_retention, retention.COHORT_RETENTION_SQL),
                                     (customers.customer_master, customers.CUSTOMER_MASTER_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(sql, data_dir)[1])


def test_disputed_records_are_for_review(spark, data_root, store):
    master = customers.customer_master(spark, f"{data_root}/odd", store=store)
    disputed = master.where(F.size("conflicts") > 0).agg(F.sum("records")).first()[0] or 0
    typed = silver.silver_customers(spark, f"{data_root}/odd")
    assert store.read(customers.REVIEW_TABLE).count() == disputed + typed.where("id IS NULL").count()
    assert master.agg(F.sum("records")).first()[0] == typed.where("id IS NOT NULL").count()


@pytest.mark.parametrize("n", [0, 1, 3, 5, 7, 61])
def test_scores_equal_ntile(spark, n):
    draw = random.Random(n)
    rows = [(f"c{i}" if i else None, draw.choice([None, 1, 5]), draw.randint(1, 3), draw.choice([None, 1.5, -2.0])) for i in range(n)]
    frame = spark.createDataFrame(rows, "customerId string, recency_days int, frequency long, monetary double")
    frame.createOrReplaceTempView("scored_by_hand")
    order = "{} NULLS FIRST, customerId NULLS FIRST"
    tiles = ", ".join(f"ntile(5) OVER (ORDER BY {order.format(c)})" for c in ("recency_days", "frequency", "monetary"))
    expected = [(r[0], 6 - r[1], r[2], r[3]) for r in spark.sql(f"SELECT customerId, {tiles} FROM scored_by_hand").collect()]
    assert_same_rows(rfm_scores(frame).select("customerId", "r_score", "f_score", "m_score").collect(), expected)


def _slow_silhouette(points, centers):
    def distance(p, q):
        return sum((a - b) ** 2 for a, b in zip(p, q))

    groups = [[] for _ in centers]
    for p in points:
        groups[min(range(len(centers)), key=lambda i: distance(p, centers[i]))].append(p)
    total = 0.0
    for i, group in enumerate(groups):
        for p in group:
            if len(group) > 1:
                a = sum(distance(p, q) for q in group) / (len(group) - 1)
                b = min(sum(distance(p, q) for q in other) / len(other) for j, other in enumerate(groups) if j != i)
                total += (b - a) / max(a, b) if max(a, b) else 0
    return total / len(points)


def _chance_above(rows, score):
    """Chance that a lost customer has a higher score than a kept one."""
    ranked = sorted((score(r), r.churned) for r in rows)
    above, kept, i = 0.0, 0, 0
    while i < len(ranked):
        same = [c for s, c in ranked if s == ranked[i][0]]
        above += sum(same) * (kept + (len(same) - sum(same)) / 2)
        kept, i = kept + len(same) - sum(same), i + len(same)
    return above / (kept * (len(ranked) - kept))


def test_churn_scores(spark, sf01, store):
    counts = retention.churn_counts(retention.Layers(spark, sf01), retention.DEFAULT_CUTOFF, retention.dt.timedelta(days=90))
    scored = {r.customerId: r for r in retention.churn_scores(spark, sf01, store=store).collect()}
    rows = {r.customerId: r for r in counts.where("rows_now > 0").collect()}
    assert set(scored) == set(rows)
    by_rows = _chance_above(list(scored.values()), lambda r: -rows[r.customerId].rows_now)
    assert _chance_above(list(scored.values()), lambda r: r.churn_score) >= by_rows - 0.03
    earlier = [r.after_then == 0 for r in rows.values() if r.rows_then > 0]
    assert abs(sum(r.churn_score for r in scored.values()) / len(scored) - sum(earlier) / len(earlier)) < 0.1
    # What happens after the cutoff changes no score.
    later = counts.withColumn("after_now", F.lit(1))
    again = retention.score_churn(later, retention.fit_churn(later.repartition(3))).collect()
    assert {r.customerId: r.churn_score for r in again} == {i: r.churn_score for i, r in scored.items()}


def test_churn_with_one_outcome_or_none(spark):
    columns = [f"{c}_{d}" for d in ("then", "now") for c in ("rows", "recent", "after", "quiet_days")]
    for rows in ([("a", *[1] * 8), ("b", *[2] * 8)], []):
        counts = spark.createDataFrame(rows, "customerId string, " + ", ".join(f"{c} long" for c in columns))
        assert all(0 < r.churn_score <= 0.5 for r in retention.score_churn(counts, retention.fit_churn(counts)).collect())
