"""Reference-data profiles of the raw extracts: currencies and provinces.

Raw codes arrive with case, spacing and spelling variants.  These jobs show
how the variants group under one normalized code, and what money sits under
each account currency (amounts are never converted between currencies).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum, mean_of_sum
from ledgerlens.operators.enrich import account_activity, repeat_copies, weighted
from ledgerlens.plans import _duckdb as _sql
from ledgerlens.plans._common import DEFAULT_AS_OF, Layers

# Canadian province and territory codes with their English and French names.
PROVINCE_NAMES = {
    "AB": ["ALBERTA"],
    "BC": ["BRITISH COLUMBIA", "COLOMBIE-BRITANNIQUE"],
    "MB": ["MANITOBA"],
    "NB": ["NEW BRUNSWICK", "NOUVEAU-BRUNSWICK"],
    "NL": ["NEWFOUNDLAND AND LABRADOR", "TERRE-NEUVE-ET-LABRADOR"],
    "NS": ["NOVA SCOTIA", "NOUVELLE-ECOSSE"],
    "NT": ["NORTHWEST TERRITORIES", "TERRITOIRES DU NORD-OUEST"],
    "NU": ["NUNAVUT"],
    "ON": ["ONTARIO"],
    "PE": ["PRINCE EDWARD ISLAND", "ILE-DU-PRINCE-EDOUARD"],
    "QC": ["QUEBEC"],
    "SK": ["SASKATCHEWAN"],
    "YT": ["YUKON"],
}


def normalized_code(c: Column | str) -> Column:
    """Upper-cased, trimmed text without dots or accents; full names mapped to codes.

    Unrecognized text stays as normalized; NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    plain = F.upper(F.trim(F.regexp_replace(col, r"\.", "")))
    plain = F.translate(plain, "ÀÂÄÉÈÊËÎÏÔÖÙÛÜÇ", "AAAEEEEIIOOUUUC")
    names = {name: code for code, spelled in PROVINCE_NAMES.items() for name in spelled}
    mapping = F.create_map(*[x for name, code in sorted(names.items()) for x in (F.lit(name), F.lit(code))])
    return F.coalesce(F.try_element_at(mapping, plain), plain)


def province_normalization_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw province values grouped under their normalized code, with customer rows each."""
    customers = Layers(spark, bronze_dir).bronze_customers
    raw = F.col("addresses_principalResidence_province")
    return (customers.groupBy(normalized_code(raw).alias("province_code"), raw.alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("customers")))


def currency_exposure(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per normalized account currency: account rows, balance total, transactions and amount.

    Balances come from the typed accounts; transactions are the enriched rows
    (orphans out, repeated account records multiply) of accounts in that
    currency.  Both sides are aggregated before they meet, on the currency.
    """
    layers = Layers(spark, bronze_dir)
    accounts = layers.accounts.withColumn("ccy", normalized_code("currency"))
    balances = accounts.groupBy("ccy").agg(F.count(F.lit(1)).alias("accounts"),
                                          exact_sum("balance").alias("balance_sum"))
    lookup = weighted(accounts.select(F.col("id").alias("__account_id"), "ccy"), "__account_id")
    activity = account_activity(layers.transactions)
    joined = repeat_copies(activity.join(lookup, F.col("accountId") == F.col("__account_id"), "inner"))
    moved = joined.groupBy("ccy").agg(F.sum("rows").alias("rows"), exact_sum("amount_sum").alias("amount_sum"),
                                     F.sum("amount_n").alias("amount_n"))
    b, m = balances.alias("b"), moved.alias("m")
    both = b.join(m, F.col("b.ccy").eqNullSafe(F.col("m.ccy")), "full_outer")
    return both.select(
        F.coalesce(F.col("b.ccy"), F.col("m.ccy")).alias("currency"),
        F.coalesce(F.col("b.accounts"), F.lit(0)).cast("bigint").alias("accounts"),
        F.col("b.balance_sum").cast("double").alias("total_balance"),
        F.coalesce(F.col("m.rows"), F.lit(0)).cast("bigint").alias("transactions"),
        F.col("m.amount_sum").cast("double").alias("total_amount"),
        mean_of_sum(F.col("m.amount_sum"), F.col("m.amount_n")).alias("avg_amount"))


# Reference SQL (DuckDB dialect).

def _normalized_sql(x: str) -> str:
    plain = f"translate(upper(trim(replace({x}, '.', ''))), 'ÀÂÄÉÈÊËÎÏÔÖÙÛÜÇ', 'AAAEEEEIIOOUUUC')"
    cases = " ".join(f"WHEN '{name}' THEN '{code}'" for code, spelled in PROVINCE_NAMES.items() for name in spelled)
    return f"(CASE {plain} {cases} ELSE {plain} END)"


PROVINCE_NORMALIZATION_AUDIT_SQL = f"""
SELECT {_normalized_sql('addresses_principalResidence_province')} AS province_code,
       addresses_principalResidence_province AS raw_value, CAST(count(*) AS BIGINT) AS customers
FROM bronze_customers GROUP BY 1, 2"""

CURRENCY_EXPOSURE_SQL = _sql.with_ctes(*_sql.GOLD_BASE) + f""", acc AS (
  SELECT *, {_normalized_sql('currency')} AS ccy FROM silver_accounts),
b AS (SELECT ccy, count(*) AS accounts, sum(balance) AS total_balance FROM acc GROUP BY ccy),
m AS (SELECT a.ccy, count(*) AS transactions, sum(t.amount) AS total_amount, avg(t.amount) AS avg_amount
      FROM silver_transactions t JOIN acc a ON t.accountId = a.id GROUP BY a.ccy)
SELECT coalesce(b.ccy, m.ccy) AS currency, CAST(coalesce(b.accounts, 0) AS BIGINT) AS accounts, b.total_balance,
       CAST(coalesce(m.transactions, 0) AS BIGINT) AS transactions, m.total_amount, m.avg_amount
FROM b FULL OUTER JOIN m ON b.ccy IS NOT DISTINCT FROM m.ccy"""


def account_open_cohorts(spark: SparkSession, bronze_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Accounts per open-date year, product type and the owner's RFM segment.

    Product type is normalized like other codes (case and spacing); accounts
    whose owner has no segment (no transactions, or orphan accounts) fall
    under a NULL segment.  Segments are joined once per customer id, so an
    account row appears once.
    """
    from ledgerlens.plans.segments import rfm_segments
    segments = rfm_segments(spark, bronze_dir, as_of).select(
        F.col("customerId").alias("__owner"), "segment").where(F.col("__owner").isNotNull())
    accounts = Layers(spark, bronze_dir).accounts.select(
        F.year("openDate").alias("open_year"), F.lower(F.trim(F.col("type"))).alias("account_type"), "cust_id")
    # Counted per owner first: accounts without an owner, or of one busy owner, meet the segments as a few rows.
    accounts = accounts.groupBy("open_year", "account_type", "cust_id").agg(F.count(F.lit(1)).alias("n"))
    joined = accounts.join(segments, F.col("cust_id") == F.col("__owner"), "left")
    return joined.groupBy("open_year", "account_type", "segment").agg(F.sum("n").alias("accounts"))


ACCOUNT_OPEN_COHORTS_SQL = _sql.with_ctes(*_sql.GOLD_BASE, _sql.CUSTOMER_RFM, _sql.RFM_SCORES) + """
SELECT CAST(year(a.openDate) AS INTEGER) AS open_year, lower(trim(a.type)) AS account_type, s.segment,
       CAST(count(*) AS BIGINT) AS accounts
FROM silver_accounts a LEFT JOIN (SELECT customerId, segment FROM rfm_segments WHERE customerId IS NOT NULL) s
  ON a.cust_id = s.customerId
GROUP BY 1, 2, 3"""
