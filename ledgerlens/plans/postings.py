"""Transactions that were posted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.conform import transaction_columns
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import Layers
from ledgerlens.session import written
from ledgerlens.sources.tables import TableStore


def counted_once(raw: DataFrame) -> DataFrame:
    """The different rows of ``raw``, each with ``postings``, the number of times it occurs.

    Rows are shuffled before they are grouped, so that a task holds the groups of one partition, not
    those of a whole piece of an input file, which may be many times larger in memory.
    """
    return raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("postings"))


def double_postings(spark: SparkSession, bronze_dir: str, store: TableStore | None = None,
                    table: str = "silver_transactions_once") -> DataFrame:
    """Raw transactions that agree in every column, once each, with how often they were posted.

    Also replaces ``table`` with all typed transactions without their repeats.  Rows are compared
    before typing: 28 and 28.00 are two postings.
    """
    once = counted_once(Layers(spark, bronze_dir).bronze_transactions)
    typed = written(once.select(*[column.alias(name) for name, column in transaction_columns().items()], "postings"))
    (store or TableStore(spark)).publish(typed.drop("postings"), table)
    return typed.where("postings > 1").withColumn("excess_amount", F.col("amount") * (F.col("postings") - 1))


# Reference SQL (DuckDB dialect).

DOUBLE_POSTINGS_SQL = f"""
SELECT accountId, description, {_sql.number('currencyAmount')} AS amount, {_sql.instant('originationDateTime')} AS txn_time,
       categoryTags, locationRegion, locationCity, merchantId, postings,
       {_sql.number('currencyAmount')} * (postings - 1) AS excess_amount
FROM (SELECT *, count(*) AS postings FROM bronze_transactions GROUP BY ALL) WHERE postings > 1"""
