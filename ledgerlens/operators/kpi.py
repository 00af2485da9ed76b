"""Customer, branch and month KPIs over enriched activity.

Inputs are activity rows (see ``enrich.enriched_activity``): partial
aggregates that can be summed in any grouping.  Money is summed exactly and
returned as double; means are the exact total over the non-NULL count.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_date
from ledgerlens.functions.money import exact_sum, mean_of_sum
from ledgerlens.operators.conform import as_date_literal

RFM_COLUMNS = ["customerId", "recency_days", "frequency", "monetary", "avg_txn_amount"]
BRANCH_COLUMNS = ["branchNumber", "customers", "accounts", "transactions", "total_amount", "avg_txn_amount"]
MONTHLY_COLUMNS = ["month", "transactions", "total_amount", "avg_amount"]


def _rolled() -> list:
    return [F.max("last_time").alias("last_time"), F.sum("rows").alias("rows"),
            exact_sum("amount_sum").alias("amount_sum"), F.sum("amount_n").alias("amount_n")]


def _rfm_select(grouped: DataFrame, anchor, *keys: str) -> DataFrame:
    return grouped.select(
        *keys, "customerId",
        F.datediff(anchor, utc_date("last_time")).cast("int").alias("recency_days"),
        F.col("rows").cast("bigint").alias("frequency"),
        F.col("amount_sum").cast("double").alias("monetary"),
        mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_txn_amount"))


def customer_rfm(activity: DataFrame, as_of: dt.date | str) -> DataFrame:
    """gold_customer_rfm: per customer (NULL customer one row) recency to ``as_of``,
    frequency, monetary and mean amount."""
    grouped = activity.groupBy("customerId").agg(*_rolled())
    return _rfm_select(grouped, as_date_literal(as_of))


def customer_rfm_at(activity: DataFrame, day: str) -> DataFrame:
    """``customer_rfm`` of the activity rows of each ``day`` (a date column), with recency to that day."""
    return _rfm_select(activity.groupBy(day, "customerId").agg(*_rolled()), F.col(day), day)


def rfm_snapshot(activity: DataFrame, materialize_groups: bool = True) -> DataFrame:
    """RFM with recency from the newest time in the data (no run date).

    ``activity`` must hold only rows with a customer and a time.  The anchor
    is a scalar subquery over the per-customer aggregate.  That aggregate
    feeds both the anchor and the result; it is materialized once (one row
    per customer) so the transactions are read a single time.
    """
    timed = activity.where(F.col("customerId").isNotNull())
    grouped = timed.groupBy("customerId").agg(*_rolled())
    if materialize_groups:
        from ledgerlens.session import materialize
        grouped = materialize(grouped)
    anchor = grouped.agg(F.max("last_time").alias("anchor")).scalar()
    return _rfm_select(grouped, utc_date(anchor))


def branch_summary(activity: DataFrame) -> DataFrame:
    """gold_branch_summary: exact distinct transacting customers and accounts per branch."""
    per_branch = activity.groupBy("branchNumber").agg(
        F.count_distinct("customerId").alias("customers"),
        F.count_distinct("accountId").alias("accounts"),
        *_rolled()[1:])
    return per_branch.select(
        "branchNumber", "customers", "accounts",
        F.col("rows").cast("bigint").alias("transactions"),
        F.col("amount_sum").cast("double").alias("total_amount"),
        mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_txn_amount"))


def monthly_trend(activity_by_month: DataFrame) -> DataFrame:
    """gold_monthly_trend: count, total and mean per UTC calendar month (NULL month one row)."""
    grouped = activity_by_month.groupBy("month").agg(*_rolled()[1:])
    return grouped.select(
        "month", F.col("rows").cast("bigint").alias("transactions"),
        F.col("amount_sum").cast("double").alias("total_amount"),
        mean_of_sum(F.col("amount_sum"), F.col("amount_n")).alias("avg_amount"))


@dataclass(frozen=True)
class GoldTables:
    customer_rfm: DataFrame
    branch_summary: DataFrame
    monthly_trend: DataFrame


def gold_rollup(activity_by_month: DataFrame) -> DataFrame:
    """The partials behind all three gold tables in one aggregation, tagged by ``grp``.

    Two grouping sets share one scan and one shuffle of the activity rows:
    (customerId, branchNumber, accountId) -- one row per account record the
    transactions touched, from which customer and branch figures (including
    exact distinct counts) follow -- and (month).  The result is small (about
    one row per account plus one per month) and is meant to be materialized.
    """
    keys = ["customerId", "branchNumber", "accountId", "month"]
    sets = [["customerId", "branchNumber", "accountId"], ["month"]]
    return activity_by_month.groupingSets(sets, *keys).agg(F.grouping_id(*keys).alias("grp"), *_rolled())


# grouping_id bits follow the key order (customerId, branchNumber, accountId, month);
# a bit is 1 when that key is NOT part of the set.
_GID_ACCOUNT_ROWS = 0b0001
_GID_MONTH = 0b1110


def gold_from_rollup(rollup: DataFrame, as_of: dt.date | str) -> GoldTables:
    """Derive the three gold tables from a (materialized) ``gold_rollup`` result."""
    fine = rollup.where(F.col("grp") == _GID_ACCOUNT_ROWS)
    rfm = _rfm_select(fine.groupBy("customerId").agg(*_rolled()), as_date_literal(as_of))
    branch = branch_summary(fine)
    monthly = monthly_trend(rollup.where(F.col("grp") == _GID_MONTH))
    return GoldTables(rfm, branch, monthly)
