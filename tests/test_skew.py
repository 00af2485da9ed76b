"""Joins and groupings of raw rows stay even when one account holds many of them."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens.plans import audit, clusters, gold, gold_extras, postings
from ledgerlens.sources.bronze import TRANSACTIONS_SCHEMA
from tests.fixtures import account, txn, write_bronze

# Partitions of a few KB count as large, and no side is small enough to be sent to all tasks.
SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def small_partitions(spark):
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    yield
    for key in SMALL_PARTITIONS:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def one_busy_account(spark) -> str:
    """Made-up tables: account HOT has 4,000 of 4,420 transactions, 20 have an unknown account or none."""
    transactions = [txn("HOT", f"{i}.25", "2021-01-01 00:00:00", f"M{i * 7919 % 10007}") for i in range(4000)]
    transactions += [txn(f"A{i % 200}", f"{i}.50", "2021-01-02 00:00:00") for i in range(400)]
    transactions += [txn("A999" if i % 2 else None, "1.00", "2021-01-03 00:00:00") for i in range(20)]
    folder = write_bronze(spark, [], [account("HOT", "C0")] * 2 + [account(f"A{i}", f"C{i}") for i in range(200)])
    rows = spark.createDataFrame(transactions, TRANSACTIONS_SCHEMA).repartition(8)
    rows.write.mode("overwrite").parquet(f"{folder}/bronze_transactions.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [
    (audit.bronze_orphan_transactions, 20),
    (audit.silver_orphan_transactions, 20),
    (gold_extras.flag_transactions, 4420),
    (clusters.tx_with_customer, 8420),
    (lambda spark, folder: gold.tx_enriched(spark, folder, view_name=None), 8400)])
def test_a_busy_account_is_split_and_not_sorted(spark, small_partitions, one_busy_account, job, rows):
    joined = job(spark, one_busy_account)
    assert len(joined.collect()) == rows
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain()
    final = out.getvalue().split("Initial Plan")[0]
    assert "ShuffledHashJoin(skew=true)" in final and "Sort " not in final


def test_whole_rows_are_shuffled_before_they_are_grouped(spark):
    rows = spark.createDataFrame([txn("A1", "1.00", None)] * 3 + [txn("A1", "1.0", None)], TRANSACTIONS_SCHEMA)
    counted = postings.counted_once(rows)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        counted.explain()
    assert out.getvalue().rindex("HashAggregate") < out.getvalue().index("Exchange")
    assert {r.currencyAmount: r.postings for r in counted.collect()} == {"1.00": 3, "1.0": 1}
