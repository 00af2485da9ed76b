"""Gold tables maintained from the transaction stream.

Each stream is typed, joined to the static typed accounts (a stream-static
inner join, as in the batch enrichment, with hot accounts salted), and
aggregated by its key with Spark's state store.  In update mode every micro-batch emits the complete
current aggregate of each key it touched; ``foreachBatch`` upserts those rows
into the gold table.  Because rows carry full values rather than deltas, a
micro-batch replayed after a failure rewrites the same values: restarts never
double count.  No watermark is set, so a late row updates its key however
late it arrives (month keys are bounded; customer and account state grows
with the customer base, which is what a RocksDB state store is for).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import utc_date, utc_month_start
from ledgerlens.functions.money import exact_sum, mean_of_sum
from ledgerlens.operators.conform import as_date_literal, conform_accounts
from ledgerlens.operators.enrich import account_lookup, repeat_copies, weighted
from ledgerlens.operators.joins import HotKeys, detect_hot_keys, salted_join
from ledgerlens.plans._common import DEFAULT_AS_OF
from ledgerlens.sources.bronze import BronzeSource
from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming.sources import default_stream_store, stream_checkpoint, typed_transaction_stream

def _measures() -> list:
    return [F.max("txn_time").alias("last_time"), F.count(F.lit(1)).alias("rows"),
            exact_sum("amount").alias("amount_sum"), F.count("amount").alias("amount_n")]


def enriched_stream(spark: SparkSession, bronze_dir: str, accounts: DataFrame | None = None,
                    hot: HotKeys | None = None) -> DataFrame:
    """Typed transaction stream joined to the static typed accounts (orphans dropped).

    Hot account ids are taken from the files present when the stream starts
    (or passed in); their rows are salted across tasks in every micro-batch,
    and repeated account records are joined once with a weight.
    """
    source = BronzeSource(bronze_dir)
    if accounts is None:
        accounts = conform_accounts(source.accounts(spark))
    if hot is None:
        hot = detect_hot_keys(source.transactions(spark), "accountId")
    tx = typed_transaction_stream(spark, bronze_dir).where(F.col("accountId").isNotNull())
    lookup = weighted(account_lookup(accounts), "__account_id")
    joined = salted_join(tx, lookup, "accountId", "__account_id", "inner", hot)
    return repeat_copies(joined).drop("__account_id")


def _run(aggregated: DataFrame, name: str, store: TableStore, on_batch, available_now: bool) -> StreamingQuery:
    store.ensure_database()
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", stream_checkpoint(store, name))
              .foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_monthly_trend(spark: SparkSession, bronze_dir: str, store: TableStore,
                        table: str = "gold_monthly_trend", available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the monthly trend of all transactions seen so far."""
    months = (enriched_stream(spark, bronze_dir)
              .groupBy(utc_month_start("txn_time").alias("month")).agg(*_measures()[1:]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "month", F.col("rows").cast("bigint").alias("transactions"),
            F.col("amount_sum").cast("double").alias("total_amount"),
            mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_amount"))
        store.upsert(rows, table, "month")

    return _run(months, f"monthly_{table}", store, upsert, available_now)


def start_customer_rfm(spark: SparkSession, bronze_dir: str, store: TableStore,
                       as_of: dt.date | str = DEFAULT_AS_OF, table: str = "gold_customer_rfm",
                       available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to customer RFM over all transactions seen so far."""
    per_customer = enriched_stream(spark, bronze_dir).groupBy("customerId").agg(*_measures())
    anchor = as_date_literal(as_of)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "customerId", F.datediff(anchor, utc_date("last_time")).cast("int").alias("recency_days"),
            F.col("rows").cast("bigint").alias("frequency"),
            F.col("amount_sum").cast("double").alias("monetary"),
            mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_txn_amount"))
        store.upsert(rows, table, "customerId")

    return _run(per_customer, f"rfm_{table}", store, upsert, available_now)


def start_branch_summary(spark: SparkSession, bronze_dir: str, store: TableStore,
                         table: str = "gold_branch_summary", available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the branch summary, with exact distinct counts.

    Streaming aggregation has no distinct aggregates, so the state is kept
    per (branch, customer, account) and upserted into ``{table}_activity``;
    each micro-batch then recomputes only the branches it touched from that
    table and upserts them into ``table``.
    """
    activity_table = f"{table}_activity"
    fine = enriched_stream(spark, bronze_dir).groupBy("branchNumber", "customerId", "accountId").agg(*_measures()[1:])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keys = ["branchNumber", "customerId", "accountId"]
        activity = store.upsert(batch, activity_table, keys)
        touched = batch.select("branchNumber").distinct()
        rows = (activity.join(touched, activity["branchNumber"].eqNullSafe(touched["branchNumber"]), "left_semi")
                .groupBy("branchNumber").agg(
                    F.count_distinct("customerId").alias("customers"),
                    F.count_distinct("accountId").alias("accounts"),
                    F.sum("rows").alias("rows"), exact_sum("amount_sum").alias("amount_sum"),
                    F.sum("amount_n").alias("amount_n"))
                .select("branchNumber", "customers", "accounts",
                        F.col("rows").cast("bigint").alias("transactions"),
                        F.col("amount_sum").cast("double").alias("total_amount"),
                        mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_txn_amount")))
        store.upsert(rows, table, "branchNumber")

    return _run(fine, f"branch_{table}", store, upsert, available_now)


def _finish(query: StreamingQuery, store: TableStore, table: str) -> DataFrame:
    query.awaitTermination()
    return store.read(table)


def stream_monthly_trend(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                         table: str = "gold_monthly_trend") -> DataFrame:
    """Run the monthly-trend stream over all available files; return the table."""
    store = store or default_stream_store(spark, bronze_dir)
    return _finish(start_monthly_trend(spark, bronze_dir, store, table), store, table)


def stream_customer_rfm(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                        store: TableStore | None = None, table: str = "gold_customer_rfm") -> DataFrame:
    """Run the customer-RFM stream over all available files; return the table."""
    store = store or default_stream_store(spark, bronze_dir)
    return _finish(start_customer_rfm(spark, bronze_dir, store, as_of, table), store, table)


def stream_branch_summary(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                          table: str = "gold_branch_summary") -> DataFrame:
    """Run the branch-summary stream over all available files; return the table."""
    store = store or default_stream_store(spark, bronze_dir)
    return _finish(start_branch_summary(spark, bronze_dir, store, table), store, table)
