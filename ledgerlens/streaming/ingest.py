"""Streaming ingest of raw transaction files into silver_transactions.

The file sink records every committed micro-batch in its own log, and the
stream checkpoint records which source files were consumed; together they
give exactly-once delivery: a stop and restart neither loses nor repeats a
row.  Late rows (older event times) are typed and appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming.sources import default_stream_store, stream_checkpoint, typed_transaction_stream


def start_ingest(spark: SparkSession, bronze_dir: str, store: TableStore, table: str = "silver_transactions",
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending typed transactions to ``table``; returns the running query."""
    store.ensure_database()
    typed = typed_transaction_stream(spark, bronze_dir, max_files_per_trigger=max_files_per_trigger)
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("path", store.path(table))
              .option("checkpointLocation", stream_checkpoint(store, f"ingest_{table}")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def transactions_stream_ingest(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                               table: str = "silver_transactions") -> DataFrame:
    """Ingest all available raw transaction files, then return the typed table.

    Reading the sink folder goes through the sink's commit log, so only
    committed rows are visible.  By default the table lives in a stream
    database of its own (see ``default_stream_store``): a folder fed by the
    file sink must not also be overwritten by a batch build.
    """
    store = store or default_stream_store(spark, bronze_dir)
    start_ingest(spark, bronze_dir, store, table).awaitTermination()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {store.qualified(table)} USING parquet LOCATION '{store.path(table)}'")
    return spark.read.parquet(store.path(table))
