"""Reports computed from saved gold tables instead of from raw data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions.dates import utc_date
from ledgerlens.operators import clustering as cl
from ledgerlens.operators import segments as seg
from ledgerlens.operators.reports import describe, histogram, round_columns
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.plans.builds import build_clusters, build_gold, build_segments
from ledgerlens.plans.reports import RFM_MEASURES
from ledgerlens.sources.tables import TableStore


def _long(name: str, report: DataFrame, item: Column, keys: tuple[str, ...]) -> DataFrame:
    """One row per report row and numeric column that is not part of its key."""
    numbers = [f.name for f in report.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return report.select(F.lit(name).alias("report"), item.cast("string").alias("item"), F.inline(values))


def reports_from_tables(store: TableStore) -> DataFrame:
    """Segment, month, branch and RFM reports of the saved gold tables, in long form."""
    rfm, segments = store.read("gold_customer_rfm"), store.read("gold_customer_segments")
    months = round_columns(store.read("gold_monthly_trend"), {"total_amount": 2})
    branches = round_columns(store.read("gold_branch_summary"), {"total_amount": 2, "avg_txn_amount": 2})
    segment = F.col("segment")
    return reduce(DataFrame.unionByName, [
        _long("segment_counts", seg.value_counts(segments, "segment"), segment, ("segment",)),
        _long("segment_vs_overall", seg.segment_vs_overall(segments, rfm), segment, ("segment",)),
        _long("segment_uplift", seg.uplift(seg.segment_spend(segments, rfm)), segment, ("segment",)),
        _long("monthly_volume_series", months, utc_date("month"), ("month",)),
        _long("branch_report", branches, F.col("branchNumber"), ("branchNumber",)),
        _long("rfm_summary", describe(rfm, RFM_MEASURES), F.col("summary"), ("summary",)),
        _long("rfm_histogram", histogram(rfm, ["recency_days", "frequency", "monetary"]),
              F.concat_ws("/", "metric", "bin"), ("metric", "bin")),
    ])


def report_refresh(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                   store: TableStore | None = None) -> DataFrame:
    """Save the six gold tables once, then compute every report from them.

    Columns: ``report``, ``item`` (the key of the report's row), ``measure`` and ``value``.  The cluster
    reports are written as the tables ``cluster_summary`` and ``cluster_label_counts``; one fit serves both.
    """
    store = store or TableStore(spark, database="ledgerlens_reports")
    layers = Layers(spark, bronze_dir, as_of)
    build_gold(store, layers.transactions, layers.accounts, as_of)
    build_segments(store, store.read("gold_customer_rfm"))
    build_clusters(store, layers.transactions, layers.accounts)
    store.publish(cl.cluster_summary(store.read("gold_cluster_profile")), "cluster_summary")
    labelled = cl.label_clusters(store.read("gold_customer_clusters"))
    store.publish(seg.value_counts(labelled, "cluster_label"), "cluster_label_counts")
    return reports_from_tables(store)
