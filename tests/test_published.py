"""Reports from saved tables against the same reports from raw data."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans import postings, published, reports, segments
from tests.compare import assert_same_rows


def test_reports_from_saved_tables_equal_those_from_raw_data(spark, sf001, store):
    rows = published.report_refresh(spark, sf001, store=store).collect()
    values = {(r.report, r.item, r.measure): r.value for r in rows}
    assert len(values) == len(rows)

    def saved(report, measure):
        return [(item, value) for (name, item, of), value in values.items() if (name, of) == (report, measure)]

    counts = segments.segment_counts(spark, sf001).select("segment", F.col("count").cast("double"))
    assert_same_rows(saved("segment_counts", "count"), counts.collect())
    branches = reports.branch_report(spark, sf001).select(F.col("branchNumber").cast("string"), "total_amount")
    assert_same_rows(saved("branch_report", "total_amount"), branches.collect())
    bins = reports.rfm_histogram(spark, sf001).select(F.concat_ws("/", "metric", "bin"), F.col("count").cast("double"))
    assert_same_rows(saved("rfm_histogram", "count"), bins.collect())
    customers = store.read("gold_customer_clusters").count()
    for table, column in (("cluster_summary", "customers"), ("cluster_label_counts", "count")):
        assert store.read(table).agg(F.sum(column)).first()[0] == customers


def test_table_without_repeated_postings_is_complete(spark, data_root, store):
    raw = spark.read.parquet(f"{data_root}/odd/bronze_transactions.parquet")
    repeated = postings.double_postings(spark, f"{data_root}/odd", store=store)
    excess = repeated.agg(F.sum(F.col("postings") - 1)).first()[0] or 0
    assert store.read("silver_transactions_once").count() + excess == raw.count()
