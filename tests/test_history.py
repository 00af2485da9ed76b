"""Published versions and the customer change log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.enrich import enriched_activity
from ledgerlens.plans import clusters, gold, history, silver
from ledgerlens.plans._common import Layers
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(history.gold_version_history, history.GOLD_VERSION_HISTORY_SQL),
                                     (history.customer_change_log, history.CUSTOMER_CHANGE_LOG_SQL)])
def test_matches_reference_sql(spark, data_root, store, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir, store=store).collect(), duckdb_rows(sql, data_dir)[1])


def test_changes_logged_month_by_month(spark, data_root, store):
    folder = f"{data_root}/odd"
    layers = Layers(spark, folder)
    activity = enriched_activity(layers.transactions, layers.accounts, by_month=True).cache()
    early = F.coalesce(F.col("month") < "2022-06-01", F.lit(False))
    history.log_customer_changes(store, activity.where(early))
    log = history.customer_change_log(spark, folder, store=store)
    assert_same_rows(log.collect(), duckdb_rows(history.CUSTOMER_CHANGE_LOG_SQL, folder)[1])
    # Nothing is new the second time, and merging the files changes nothing.
    version = store.log()[-1].version
    history.log_customer_changes(store, activity)
    assert store.log()[-1].version == version
    current = history.current_customers(store.read(history.CHANGES)).select("customerId", "rows", "amount_sum")
    store.compact(history.CHANGES)
    for rows in (current, history.current_customers(store.read(history.CHANGES)).select("customerId", "rows", "amount_sum")):
        assert_same_rows(rows.collect(), gold.customer_rfm(spark, folder).select("customerId", "frequency", "monetary").collect())


def test_previews_and_cluster_points(spark, sf001):
    typed = {tuple(map(str, r)) for r in silver.silver_accounts(spark, sf001).collect()}
    preview = silver.table_preview(spark, sf001).collect()
    assert preview and {tuple(map(str, r)) for r in preview} <= typed
    points = clusters.cluster_points(spark, sf001)
    labelled = clusters.cluster_labels(spark, sf001).groupBy("cluster", "cluster_label").count()
    assert points.columns == ["frequency", "monetary", "cluster", "cluster_label"]
    assert_same_rows(points.groupBy("cluster", "cluster_label").count().collect(), labelled.collect())
