"""Streams over raw files arriving in several drops, with restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import gold, silver
from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming import gold as stream_gold
from ledgerlens.streaming import ingest
from tests.compare import assert_same_rows


@pytest.fixture()
def landing(spark, sf01):
    """A raw folder whose transactions arrive as files, latest times first."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-landing-")
    for t in ("bronze_accounts", "bronze_customers"):
        spark.read.parquet(f"{sf01}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    os.makedirs(f"{folder}/bronze_transactions.parquet")
    raw = spark.read.parquet(f"{sf01}/bronze_transactions.parquet").withColumn(
        "drop", F.when(F.col("originationDateTime") >= "2023", 0).when(F.col("originationDateTime") >= "2022", 1)
        .otherwise(2))
    return folder, raw


def _deliver(raw, folder, drop):
    part = raw.where(F.col("drop") == drop).drop("drop")
    part.write.mode("append").parquet(f"{folder}/bronze_transactions.parquet")


@pytest.mark.parametrize("job,batch", [(stream_gold.stream_monthly_trend, gold.monthly_trend),
                                       (stream_gold.stream_customer_rfm, gold.customer_rfm),
                                       (stream_gold.stream_branch_summary, gold.branch_summary)])
def test_gold_streams_match_batch_across_restarts(spark, landing, job, batch):
    folder, raw = landing
    store = TableStore(spark, database="s_" + os.path.basename(folder).replace("-", "_"),
                       location=f"{folder}/tables")
    for drop in (0, 1, 2):  # older rows arrive last, so every later drop is late
        _deliver(raw, folder, drop)
        job(spark, folder, store=store)
    got = job(spark, folder, store=store)  # a restart with nothing new
    assert_same_rows(got.collect(), batch(spark, folder).collect())


def test_ingest_is_exactly_once(spark, landing):
    folder, raw = landing
    store = TableStore(spark, database="i_" + os.path.basename(folder).replace("-", "_"),
                       location=f"{folder}/tables")
    for drop in (0, 1):
        _deliver(raw, folder, drop)
        ingest.transactions_stream_ingest(spark, folder, store=store)
    _deliver(raw, folder, 2)
    ingest.transactions_stream_ingest(spark, folder, store=store)
    got = ingest.transactions_stream_ingest(spark, folder, store=store)
    assert_same_rows(got.collect(), silver.silver_transactions(spark, folder).collect())
