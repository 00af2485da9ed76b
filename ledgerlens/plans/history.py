"""Earlier states: published versions of the KPI tables, and a log of customer changes."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.money import exact_sum, mean_of_sum
from ledgerlens.operators.enrich import ACTIVITY_MEASURES, account_activity, attach_accounts, enriched_activity
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.plans.incremental import KPI_TABLES, kpi_rows, kpi_totals
from ledgerlens.session import written
from ledgerlens.sources.tables import TableStore

DEFAULT_CUTOFFS = (dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))
CHANGES = "customer_changes"


def gold_version_history(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                         cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS, store: TableStore | None = None) -> DataFrame:
    """Publish the KPI tables as of each cutoff and over all rows, then describe every version from the saved tables.

    The three tables of a version change together (``TableStore.publish_all``); ``store.read(table, version)`` reads an earlier
    one and ``store.restore(version)`` makes it current again.  Transactions are read once for all versions.
    """
    store = store or TableStore(spark, database="ledgerlens_history")
    layers, cutoffs = Layers(spark, bronze_dir, as_of), sorted(cutoffs)
    # Rows without a time are part of the last version only.
    passed = sum((F.coalesce((F.col("txn_time") >= F.lit(c)).cast("int"), F.lit(1)) for c in cutoffs), F.lit(0))
    activity = written(attach_accounts(account_activity(layers.transactions.withColumn("passed", passed), by_month=True, by="passed"),
                                       layers.accounts))
    report = []
    for i in range(len(cutoffs) + 1):
        rows = activity.where(F.col("passed") <= i)
        version = store.publish_all({table: kpi_rows(table, rows, as_of) for table in KPI_TABLES})
        report += [kpi_totals(store.read(table, version), table).select(F.lit(i + 1).alias("version"), "*") for table in KPI_TABLES]
    return reduce(DataFrame.unionByName, report)


def current_customers(changes: DataFrame) -> DataFrame:
    """The last entry of every customer in a change log."""
    order = F.struct(F.col("delivery").isNull(), "delivery")
    return (changes.groupBy("customerId").agg(F.max_by(F.struct(*changes.columns), order).alias("last")).select("last.*"))


def log_customer_changes(store: TableStore, activity: DataFrame) -> None:
    """Add the changes of all deliveries (months) in ``activity`` that the table ``customer_changes`` does not have yet.

    ``activity`` are enriched partials by month.  One entry per delivery and customer with a transaction in it holds the totals
    up to then, so entries are written for changed customers only.  Deliveries must come in order, rows without a time last.
    """
    deliveries = activity.groupBy("customerId", utc_date("month").alias("delivery")).agg(
        F.max("last_time").alias("last_time"), *[F.sum(c).alias(c) if c != "amount_sum" else exact_sum(c).alias(c)
                                                 for c in ACTIVITY_MEASURES[1:]]).withColumn("known", F.lit(False))
    if store.exists(CHANGES):
        log = store.read(CHANGES)
        months = log.select(F.col("delivery").alias("done")).distinct()
        deliveries = deliveries.join(F.broadcast(months), F.col("delivery").eqNullSafe(F.col("done")), "left_anti")
        touched = deliveries.select(F.col("customerId").alias("touched")).distinct()
        before = current_customers(log).join(touched, F.col("customerId").eqNullSafe(F.col("touched")), "left_semi")
        deliveries = deliveries.unionByName(before.select("customerId", "delivery", *ACTIVITY_MEASURES, F.lit(True).alias("known")))
    # One row per customer and month.
    order = Window.partitionBy("customerId").orderBy(F.col("known").desc(), F.col("delivery").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = {"last_time": F.max("last_time").over(so_far), **{c: F.sum(c).over(so_far) for c in ACTIVITY_MEASURES[1:]}}
    entries = written(deliveries.withColumns({**totals, "change": F.when(F.row_number().over(order) == 1, "insert").otherwise("update")})
                      .where(~F.col("known")).drop("known"))
    if not entries.isEmpty():
        store.change({}, {CHANGES: entries})


def customer_change_log(spark: SparkSession, bronze_dir: str, store: TableStore | None = None) -> DataFrame:
    """Which customers each month's transactions change, with their totals up to then.

    Columns: ``delivery``, ``customerId``, ``change``, ``frequency``, ``monetary``, ``avg_txn_amount``, ``last_txn_date``.
    """
    # Logs of different sources never meet.
    store = store or TableStore(spark, database=f"ledgerlens_changes_{hashlib.sha1(bronze_dir.rstrip('/').encode()).hexdigest()[:8]}")
    layers = Layers(spark, bronze_dir)
    log_customer_changes(store, enriched_activity(layers.transactions, layers.accounts, by_month=True))
    return store.read(CHANGES).select(
        "delivery", "customerId", "change", F.col("rows").alias("frequency"), F.col("amount_sum").alias("monetary"),
        mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_txn_amount"), utc_date("last_time").alias("last_txn_date"))


# Reference SQL (DuckDB dialect).

_VERSIONS = " UNION ALL ".join(
    f"SELECT {i + 1} AS version, * FROM tx_enriched" + (f" WHERE txn_time < TIMESTAMP '{cutoff}'" if cutoff else "")
    for i, cutoff in enumerate([f"{c:%Y-%m-%d %H:%M:%S}" for c in DEFAULT_CUTOFFS] + [""]))
GOLD_VERSION_HISTORY_SQL = _sql.with_ctes(*_sql.GOLD_BASE, f"versions AS ({_VERSIONS})") + " UNION ALL ".join(f"""
SELECT version, '{table}' AS table_name, CAST(count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS transactions, sum(amount) AS total_amount FROM versions GROUP BY version"""
    for table, key in (("gold_customer_rfm", "customerId"), ("gold_branch_summary", "branchNumber"),
                       ("gold_monthly_trend", "date_trunc('month', txn_time)")))

CUSTOMER_CHANGE_LOG_SQL = _sql.with_ctes(*_sql.GOLD_BASE, """monthly AS (
  SELECT customerId, CAST(date_trunc('month', txn_time) AS DATE) AS delivery, count(*) AS n, sum(amount) AS amount, count(amount) AS amounts,
         CAST(max(txn_time) AS DATE) AS last_day
  FROM tx_enriched GROUP BY ALL)""") + """
SELECT delivery, customerId, CASE WHEN row_number() OVER so_far = 1 THEN 'insert' ELSE 'update' END AS change,
       CAST(sum(n) OVER so_far AS BIGINT) AS frequency, sum(amount) OVER so_far AS monetary,
       CASE WHEN sum(amounts) OVER so_far > 0 THEN sum(amount) OVER so_far / sum(amounts) OVER so_far END AS avg_txn_amount,
       max(last_day) OVER so_far AS last_txn_date
FROM monthly WINDOW so_far AS (PARTITION BY customerId ORDER BY delivery NULLS LAST ROWS UNBOUNDED PRECEDING)"""
