"""Extreme amounts, empty inputs, stopped merges and restarts."""

from __future__ import annotations

import pytest

from ledgerlens.functions.money import exact_sum
from ledgerlens.functions.parse import parse_instant, parse_int, parse_mdy_date
from ledgerlens.plans import catalog, gold, gold_extras, incremental
from ledgerlens.plans._common import Layers
from ledgerlens.sources.tables import TableStore
from tests.fixtures import account, txn, write_bronze


@pytest.mark.parametrize("amounts", [[1e30, 5.0], [1e-12, 2e-12], [None, 7.0], [None], [1e300, -1e300, 3.0], [0.1] * 10, [9e14] * 5])
def test_sums_lose_no_amount(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    known = [a for a in amounts if a is not None]
    assert df.agg(exact_sum("amount")).first()[0] == (pytest.approx(sum(known), rel=1e-12) if known else None)


def test_large_amounts_reach_the_customer(spark):
    folder = write_bronze(spark, [], [account("A1", "C1", "1")], [txn("A1", "1e30", "2021-01-01 00:00:00"), txn("A1", "5", None)])
    row = gold.customer_rfm(spark, folder).first()
    assert (row.monetary, row.avg_txn_amount) == (1e30, 5e29)


def test_text_after_a_line_break_is_not_accepted(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00\n", "1/2/2021\n", "5\n")], "t string, d string, n string")
    assert tuple(df.select(parse_instant("t"), parse_mdy_date("d"), parse_int("n")).first()) == (None, None, None)


def test_quarantine_without_clean_rows(spark, store):
    folder = write_bronze(spark, [], [account("A1", "C1", "1")], [txn("A9", "1", None), txn("A1", "junk", None)])
    assert gold_extras.transaction_quarantine(spark, folder, store=store).count() == 2
    assert store.read("silver_transactions_clean").count() == 0


def test_attaching_raw_files_leaves_existing_tables_alone(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    spark.range(3).write.saveAsTable("kept.bronze_accounts")
    assert catalog.table_scan(spark, sf001, database="kept").count() == 3


def test_tables_outlive_the_catalog(spark, store):
    store.publish(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "t")
    # As in a new session whose catalog knows nothing.
    later = TableStore(spark, database=f"{store.database}_later", location=store.location)
    table = later.upsert(spark.createDataFrame([("b", 3)], "k string, v int"), "t", "k")
    assert sorted(map(tuple, table.collect())) == [("a", 1), ("b", 3)]


def test_a_stopped_load_can_be_repeated(spark, store, monkeypatch):
    folder = write_bronze(spark, [], [account("A1", "C1", "1")], [txn("A1", "5", "2023-01-01 00:00:00")])
    layers = Layers(spark, folder)
    incremental.load_delivery(store, layers.accounts, layers.transactions, "first", first=True)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(TableStore, "_commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        incremental.load_delivery(store, layers.accounts.limit(0), layers.transactions, "second")
    assert store.read("gold_customer_rfm").first().frequency == 1
    for _ in range(2):
        incremental.load_delivery(store, layers.accounts.limit(0), layers.transactions, "second")
        row = store.read("gold_customer_rfm").first()
        assert (row.customerId, row.frequency, row.monetary) == ("C1", 2, 10.0)
