"""Attaching account attributes to transactions.

Two shapes are offered:

* row level (``enrich``, ``attach_customer``): one output row per pair of a
  transaction and an account row with the same id, with hot
  accounts salted if the caller names them;
* pre-aggregated (``account_activity`` + ``enriched_activity``): transactions
  are first reduced per account (and optionally month) with map-side
  combining, then joined.  Every KPI in this library is a sum, count or max,
  so joining the per-account partials gives exactly the row-level answer
  while the join moves one row per account instead of one per transaction,
  and a hot account collapses to a handful of rows.

Ids match as exact text: case and white space matter, NULL matches nothing.
An account id delivered twice doubles its transactions, as a plain join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import utc_month_start
from ledgerlens.functions.money import exact_sum
from ledgerlens.operators.joins import NO_HOT_KEYS, HotKeys, hashed, salted_join

ENRICHED_COLUMNS = ["accountId", "customerId", "branchNumber", "accountType", "amount", "txn_time",
                    "categoryTags", "merchantId", "locationRegion", "locationCity"]
WITH_CUSTOMER_COLUMNS = ["accountId", "description", "amount", "txn_time", "categoryTags",
                         "locationRegion", "locationCity", "merchantId", "customerId"]
ACTIVITY_MEASURES = ["last_time", "rows", "amount_sum", "amount_n"]

_ACCOUNT_KEY = "__account_id"


def account_lookup(accounts: DataFrame) -> DataFrame:
    """The account attributes a transaction picks up, keyed by ``__account_id``."""
    return accounts.select(F.col("id").alias(_ACCOUNT_KEY), F.col("cust_id").alias("customerId"),
                           "branchNumber", F.col("type").alias("accountType"))


def weighted(lookup: DataFrame, key: str) -> DataFrame:
    """Identical rows of ``lookup`` collapsed into one with a ``__copies`` count.

    Rows with a NULL ``key`` match nothing and are dropped.  Joining the
    collapsed rows and then repeating each output row ``__copies`` times
    (``repeat_copies``) gives exactly the rows of the plain join, but the
    shuffle never carries the copies of a repeated parent row, however many
    there are: they are combined on the map side.
    """
    return lookup.where(F.col(key).isNotNull()).groupBy(*lookup.columns).agg(
        F.count(F.lit(1)).alias("__copies"))


def repeat_copies(joined: DataFrame, outer: bool = False) -> DataFrame:
    """Repeat each joined row by its ``__copies`` weight (unmatched rows once, if ``outer``)."""
    times = F.sequence(F.lit(1), F.col("__copies").cast("int"))
    repeated = F.explode_outer(times) if outer else F.explode(times)
    return joined.withColumn("__copy", repeated).drop("__copy", "__copies")


def enrich(transactions: DataFrame, accounts: DataFrame, hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """tx_enriched: customer, branch and account type on each matched transaction."""
    lookup = weighted(account_lookup(accounts), _ACCOUNT_KEY)
    joined = salted_join(transactions, hashed(lookup), "accountId", _ACCOUNT_KEY, "inner", hot)
    return repeat_copies(joined).select(*ENRICHED_COLUMNS)


def attach_customer(transactions: DataFrame, accounts: DataFrame, hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """tx_with_customer: every transaction with its account's customer; unmatched get NULL."""
    lookup = weighted(accounts.select(F.col("id").alias(_ACCOUNT_KEY), F.col("cust_id").alias("customerId")),
                      _ACCOUNT_KEY)
    joined = salted_join(transactions, hashed(lookup), "accountId", _ACCOUNT_KEY, "left", hot)
    return repeat_copies(joined, outer=True).select(*WITH_CUSTOMER_COLUMNS)


def tx_features(with_customer: DataFrame) -> DataFrame:
    """Clustering input: rows with both a customer and a time (amount may be NULL)."""
    return (with_customer
            .where(F.col("customerId").isNotNull() & F.col("txn_time").isNotNull())
            .select("customerId", F.col("txn_time").alias("txn_ts"), "amount"))


def _measures() -> list:
    return [F.max("txn_time").alias("last_time"),
            F.count(F.lit(1)).alias("rows"),
            exact_sum("amount").alias("amount_sum"),
            F.count("amount").alias("amount_n")]


def account_activity(transactions: DataFrame, by_month: bool = False, timed_only: bool = False,
                     by: str | None = None) -> DataFrame:
    """Per account id (and UTC month, and column ``by``): latest time, rows, exact amount sum, non-NULL amounts.

    Rows without an account id are dropped: they can match no account.
    ``timed_only`` keeps only rows with a time (the snapshot RFM input).
    """
    tx = transactions.where(F.col("accountId").isNotNull())
    if timed_only:
        tx = tx.where(F.col("txn_time").isNotNull())
    keys = [F.col("accountId")]
    if by_month:
        keys.append(utc_month_start("txn_time").alias("month"))
    if by:
        keys.append(F.col(by))
    return tx.groupBy(*keys).agg(*_measures())


def attach_accounts(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Partials of ``account_activity`` joined to every account row with that id.

    Columns: customerId, branchNumber, accountId, [further keys of the partials], last_time,
    rows, amount_sum, amount_n.  Summing any measure over any
    grouping of these rows equals the same aggregate over ``enrich`` rows.
    """
    lookup = weighted(account_lookup(accounts), _ACCOUNT_KEY)
    joined = repeat_copies(activity.join(lookup, F.col("accountId") == F.col(_ACCOUNT_KEY), "inner"))
    keys = [c for c in activity.columns if c not in ("accountId", *ACTIVITY_MEASURES)]
    return joined.select("customerId", "branchNumber", "accountId", *keys, *ACTIVITY_MEASURES)


def enriched_activity(transactions: DataFrame, accounts: DataFrame, by_month: bool = False,
                      timed_only: bool = False) -> DataFrame:
    """Transactions reduced per account (and month), with the attributes of ``attach_accounts``."""
    return attach_accounts(account_activity(transactions, by_month, timed_only), accounts)
