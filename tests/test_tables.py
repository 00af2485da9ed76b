"""Table publishing, keyed upserts and the full refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import builds, gold, incremental
from ledgerlens.plans._common import Layers
from ledgerlens.sources import tables
from tests.compare import assert_same_rows, duckdb_rows
from tests.fixtures import account, txn, write_bronze


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_inserts_replaces_and_is_idempotent(spark, store):
    store.publish(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), "t")
    changes = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    for _ in range(2):
        assert _rows(store.upsert(changes, "t", "k")) == sorted([("a", 1), ("b", 20), ("c", 30), (None, 40)], key=str)
    assert _rows(spark.table(store.qualified("t"))) == _rows(store.read("t"))


def test_the_last_of_many_changes_counts(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 3)
    for i in range(8):
        store.upsert(spark.createDataFrame([("same", i), (f"k{i}", i)], "k string, v int"), "t", "k")
    assert _rows(store.read("t")) == sorted([("same", 7), *((f"k{i}", i) for i in range(8))])
    assert len(store._state("t").folders) <= 3


def test_a_small_change_writes_little(spark, store):
    store.publish(spark.range(100_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("v")), "big")
    store.upsert(spark.createDataFrame([(5, 0)], "k long, v long"), "big", "k")
    assert spark.read.parquet(store._state("big").folders[-1]).count() == 1
    assert store.read("big").where("k = 5").first().v == 0 and store.read("big").count() == 100_000


def test_earlier_versions_stay_readable(spark, store):
    one, two = (spark.createDataFrame([(i,)], "v int") for i in (1, 2))
    first = store.publish_all({"a": one, "b": one})
    second = store.publish_all({"a": two, "b": two})
    assert [store.read(t, version=first).first().v for t in "ab"] == [1, 1]
    assert [store.read(t).first().v for t in "ab"] == [2, 2]
    store.restore(first)
    assert [store.read(t).first().v for t in "ab"] == [1, 1]
    assert store.read("a", version=second).first().v == 2


@pytest.mark.parametrize("stop_at", ["_write", "_commit"])
def test_a_stopped_publication_changes_nothing(spark, store, monkeypatch, stop_at):
    frames = {t: spark.createDataFrame([(1,)], "v int") for t in "ab"}
    store.publish_all(frames)
    write = tables.TableStore._write

    def stopping(self, *args):
        if stop_at == "_commit" or args[1] == "b":
            raise RuntimeError("stopped")
        return write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(tables.TableStore, stop_at, stopping)
        store.publish_all({t: df.selectExpr("v + 1 AS v") for t, df in frames.items()})
    assert [store.read(t).first().v for t in "ab"] == [1, 1]


def test_writers_at_the_same_time(spark, store):
    store.publish(spark.createDataFrame([("old", 0)], "k string, v int"), "t")
    with ThreadPoolExecutor(4) as pool:
        frames = [spark.createDataFrame([(f"w{i}", i)], "k string, v int") for i in range(4)]
        list(pool.map(lambda df: store.upsert(df, "t", "k"), frames))
        assert _rows(store.read("t")) == [("old", 0), ("w0", 0), ("w1", 1), ("w2", 2), ("w3", 3)]
        versions = list(pool.map(lambda df: store.publish_all({"x": df, "y": df}), frames))
    assert len(versions) == 4 and _rows(store.read("x")) == _rows(store.read("y")) and store.read("x").count() == 1


def test_a_view_shows_the_newest_rows_when_its_writer_was_overtaken(spark, store, monkeypatch):
    ensure = tables.TableStore.ensure_database

    def overtaken(self):
        monkeypatch.setattr(tables.TableStore, "ensure_database", ensure)
        store.publish(spark.createDataFrame([(2,)], "v int"), "t")

    monkeypatch.setattr(tables.TableStore, "ensure_database", overtaken)
    store.publish(spark.createDataFrame([(1,)], "v int"), "t")
    assert store.read("t").first().v == spark.table(store.qualified("t")).first().v == 2


def test_full_refresh_on_empty_then_full_database(spark, sf001, store):
    first = {r.table_name: r.row_count for r in builds.full_refresh(spark, sf001, store=store).collect()}
    assert list(first) == builds.SILVER_TABLES + builds.GOLD_TABLES + [builds.SEGMENT_TABLE] + builds.CLUSTER_TABLES
    second = {r.table_name: r.row_count for r in builds.full_refresh(spark, sf001, store=store).collect()}
    assert first == second
    assert_same_rows(store.read("gold_customer_rfm").collect(), gold.customer_rfm(spark, sf001).collect())
    assert_same_rows(store.read("gold_branch_summary").collect(), gold.branch_summary(spark, sf001).collect())
    assert_same_rows(store.read("gold_monthly_trend").collect(), gold.monthly_trend(spark, sf001).collect())
    clusters_a = sorted(map(tuple, store.read("gold_customer_clusters").collect()), key=str)
    builds.cluster_build(spark, sf001, store=store)
    assert sorted(map(tuple, store.read("gold_customer_clusters").collect()), key=str) == clusters_a


def test_refresh_after_a_partial_run(spark, sf001, store):
    builds.silver_build(spark, sf001, store=store)
    # A stopped run left a damaged gold table; the next run replaces it whole.
    store.publish(spark.createDataFrame([("junk", 1)], "customerId string, recency_days int"), "gold_customer_rfm")
    builds.full_refresh(spark, sf001, store=store)
    assert_same_rows(store.read("gold_customer_rfm").collect(), gold.customer_rfm(spark, sf001).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries_give_the_tables_of_a_rebuild(spark, data_root, store, folder):
    data_dir = f"{data_root}/{folder}"
    report = incremental.gold_incremental_load(spark, data_dir, store=store).collect()
    assert_same_rows(report, duckdb_rows(incremental.GOLD_INCREMENTAL_LOAD_SQL, data_dir)[1])
    for table, query in (("gold_customer_rfm", gold.customer_rfm), ("gold_branch_summary", gold.branch_summary),
                         ("gold_monthly_trend", gold.monthly_trend)):
        assert_same_rows(store.read(table).collect(), query(spark, data_dir).collect())
    version = store.log()[-1].version
    layers = Layers(spark, data_dir)
    assert set(incremental.load_delivery(store, layers.accounts, layers.transactions, "second").values()) == {0}
    assert store.log()[-1].version == version


def test_late_accounts_match_earlier_transactions(spark, store):
    # Accounts and transactions are made up for the test.
    folder = write_bronze(spark, [], [account("A1", "C1", "1"), account("A1", "C2", "2")],
                          [txn("A1", "2", "2021-01-05 00:00:00"), txn("A1", "3", None), txn("A2", "9", None)])
    layers = Layers(spark, folder)
    incremental.load_delivery(store, layers.accounts.limit(0), layers.transactions, "only transactions", first=True)
    assert store.read("gold_customer_rfm").count() == 0
    updated = incremental.load_delivery(store, layers.accounts, layers.transactions.limit(0), "accounts")
    assert updated == {"gold_customer_rfm": 2, "gold_branch_summary": 2, "gold_monthly_trend": 2}
    assert {(r.customerId, r.frequency, r.monetary) for r in store.read("gold_customer_rfm").collect()} == {("C1", 2, 5.0), ("C2", 2, 5.0)}


def test_merged_rfm_equals_rebuild(spark, sf01, store):
    merged = incremental.customer_rfm_upsert(spark, sf01, store=store)
    assert merged.columns == gold.customer_rfm(spark, sf01).columns
    assert_same_rows(merged.collect(), gold.customer_rfm(spark, sf01).collect())


def test_table_scan_and_publish(spark, sf001, store):
    from ledgerlens.plans import catalog, silver
    from tests.compare import assert_same_rows
    scanned = catalog.table_scan(spark, sf001)
    assert scanned.count() == spark.read.parquet(f"{sf001}/bronze_accounts.parquet").count()
    published = catalog.table_publish(spark, sf001, store=store)
    assert_same_rows(published.collect(), silver.silver_accounts(spark, sf001).collect())


def test_quarantine_split_is_complete(spark, sf001, store):
    from ledgerlens.plans import gold_extras, silver
    typed = silver.silver_transactions(spark, sf001)
    quarantined = gold_extras.transaction_quarantine(spark, sf001, store=store)
    clean = store.read("silver_transactions_clean")
    assert clean.columns == typed.columns
    assert quarantined.columns == typed.columns + ["reason"]
    assert clean.count() + quarantined.count() == typed.count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= set(gold_extras.QUARANTINE_REASONS)


def test_gold_build_tables_equal_the_queries(spark, data_root, store):
    import os
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        builds.gold_build(spark, data_dir, store=store)
        assert_same_rows(store.read("gold_customer_rfm").collect(), gold.customer_rfm(spark, data_dir).collect())
        assert_same_rows(store.read("gold_branch_summary").collect(), gold.branch_summary(spark, data_dir).collect())
        assert_same_rows(store.read("gold_monthly_trend").collect(), gold.monthly_trend(spark, data_dir).collect())
