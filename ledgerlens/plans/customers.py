"""One standard record per customer from repeated and conflicting deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.conform import plausible_age
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers
from ledgerlens.session import written
from ledgerlens.sources.tables import TableStore

REVIEW_TABLE = "customer_review"


def merge_customers(customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per id: each column's only value, or NULL where deliveries disagree, as named in ``conflicts``.

    Nothing tells which delivery is newer, so none wins.  ``records`` counts the rows; age follows from the merged birth date.
    """
    merged = [c for c in customers.columns if c not in ("id", "age")]
    # A column has one value exactly if its smallest and its largest are the same.
    bounds = [bound(c).alias(f"{name}_{c}") for c in merged for name, bound in (("least", F.min), ("most", F.max))]
    grouped = customers.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("records"), *bounds)
    differs = {c: F.col(f"least_{c}") != F.col(f"most_{c}") for c in merged}
    values = {c: F.when(~differs[c], F.col(f"least_{c}")) for c in merged}
    values["age"] = plausible_age(values["birthDate"], as_of)
    conflicts = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in merged]))
    return grouped.select("id", *[values[c].alias(c) for c in customers.columns if c != "id"], "records", conflicts.alias("conflicts"))


def customer_master(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF,
                    store: TableStore | None = None) -> DataFrame:
    """The merged record of every customer.

    Delivered records that disagree, or that have no id, are written to the table ``customer_review``.
    """
    store = store or TableStore(spark, database="ledgerlens_customers")
    customers = Layers(spark, bronze_dir, as_of).customers
    master = written(merge_customers(customers, as_of))
    disputed = master.where(F.size("conflicts") > 0).select(F.col("id").alias("disputed"))
    review = customers.join(disputed, F.col("id") == F.col("disputed"), "left_semi").unionByName(customers.where(F.col("id").isNull()))
    store.publish(review, REVIEW_TABLE)
    return master


# Reference SQL (DuckDB dialect).

_MERGED = ("type", "gender", "birthDate", "workActivity", "occupationIndustry", "totalIncome", "relationshipStatus",
           "habitationStatus", "province", "schoolAttendance", "schools")

CUSTOMER_MASTER_SQL = _sql.with_ctes(_sql.SILVER_CUSTOMERS, f"""merged AS (
  SELECT id, count(*) AS records, {', '.join(f'CASE WHEN count(DISTINCT {c}) = 1 THEN any_value({c}) END AS {c}' for c in _MERGED)},
         list_filter([{', '.join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in _MERGED)}], lambda x: x IS NOT NULL) AS conflicts
  FROM silver_customers WHERE id IS NOT NULL GROUP BY id)""") + f"""
SELECT id, type, gender, birthDate, CASE WHEN {_sql.age('birthDate')} BETWEEN 18 AND 100 THEN {_sql.age('birthDate')} END AS age,
       workActivity, occupationIndustry, totalIncome, relationshipStatus, habitationStatus, province, schoolAttendance, schools,
       CAST(records AS BIGINT) AS records, conflicts
FROM merged"""
