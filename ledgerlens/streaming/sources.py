"""Reading raw transaction files as a stream."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.conform import conform_transactions
from ledgerlens.sources.bronze import TRANSACTIONS_SCHEMA, BronzeSource
from ledgerlens.sources.tables import TableStore


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A streaming file source watches folders; a table delivered as a single
    file is addressed through a one-character glob so that its parent folder
    becomes the base path.  A folder of files matches itself.
    """
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{tail[:-1]}[{tail[-1]}]" if tail else path


def raw_transaction_stream(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transactions as a stream of files, read with the declared schema."""
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(BronzeSource(bronze_dir).path("transactions")))


def typed_transaction_stream(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """The raw transaction stream, typed exactly as silver_transactions."""
    return conform_transactions(raw_transaction_stream(spark, bronze_dir, **options))


def default_stream_store(spark: SparkSession, bronze_dir: str) -> TableStore:
    """Default home of the tables a stream over ``bronze_dir`` maintains.

    Stream-fed tables never share a folder with batch builds, and streams over
    different source folders never share state: the database name carries a
    short digest of the source path.
    """
    digest = hashlib.sha1(bronze_dir.rstrip("/").encode()).hexdigest()[:8]
    return TableStore(spark, database=f"ledgerlens_stream_{digest}")


def stream_checkpoint(store: TableStore, name: str) -> str:
    """Checkpoint folder of a stream, kept beside the tables it maintains.

    A stream and its target tables are restarted together; keeping them in
    one place means a fresh table folder also starts a fresh stream.
    """
    return f"{store.root}/_streams/{name}"
