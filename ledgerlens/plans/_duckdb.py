"""Reference SQL building blocks in the DuckDB dialect.

The reference SQL of a job states what the job returns independently of
Spark, so tests can compare the two on the same Parquet files.  These fragments spell
out the parsing rules of the typed layer; views named after the raw tables
(``bronze_accounts``, ``bronze_customers``, ``bronze_transactions``) are
expected to exist.
"""

from __future__ import annotations

AS_OF = "DATE '2024-01-01'"

_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INSTANT_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")


def number(x: str) -> str:
    """Trimmed plain decimal text as a finite double, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({x}), '{_NUMBER_RE}') "
            f"AND isfinite(TRY_CAST(trim({x}) AS DOUBLE)) THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def integer(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}) AS INTEGER) END)")


def mdy_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(TRY_STRPTIME({x}, '%m/%d/%Y') AS DATE) END)")


def instant(x: str) -> str:
    """UTC timestamp of ISO-like text; zone-less text is UTC."""
    base = f"TRY_CAST(replace(substr({x}, 1, 19), 'T', ' ') AS TIMESTAMP)"
    frac = (f"to_microseconds(CAST(round(coalesce(TRY_CAST('0' || regexp_extract({x}, '(\\.[0-9]+)', 1) "
            f"AS DOUBLE), 0) * 1000000) AS BIGINT))")
    offset = (f"(CASE WHEN regexp_matches({x}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN to_minutes(CAST("
              f"(CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER)) AS BIGINT)) "
              f"ELSE to_minutes(0) END)")
    return f"(CASE WHEN regexp_full_match({x}, '{_INSTANT_RE}') THEN {base} + {frac} - {offset} END)"


def age(birth: str, as_of: str = AS_OF) -> str:
    return f"CAST(floor(date_diff('day', {birth}, {as_of}) / 365) AS BIGINT)"


SILVER_ACCOUNTS = f"""silver_accounts AS (
  SELECT {integer('branchNumber')} AS branchNumber, type, {mdy_date('openDate')} AS openDate, id,
         {number('balance')} AS balance, currency, cust_id
  FROM bronze_accounts)"""

SILVER_CUSTOMERS = f"""customers_parsed AS (
  SELECT *, {mdy_date('birthDate')} AS birth FROM bronze_customers),
silver_customers AS (
  SELECT id, type, gender, birth AS birthDate,
         CASE WHEN {age('birth')} BETWEEN 18 AND 100 THEN {age('birth')} END AS age,
         workActivity, occupationIndustry, {number('totalIncome')} AS totalIncome,
         relationshipStatus, habitationStatus, addresses_principalResidence_province AS province,
         schoolAttendance, schools
  FROM customers_parsed)"""

SILVER_TRANSACTIONS = f"""silver_transactions AS (
  SELECT accountId, description, {number('currencyAmount')} AS amount,
         {instant('originationDateTime')} AS txn_time,
         categoryTags, locationRegion, locationCity, merchantId
  FROM bronze_transactions)"""

TX_ENRICHED = """tx_enriched AS (
  SELECT t.accountId, a.cust_id AS customerId, a.branchNumber, a.type AS accountType, t.amount,
         t.txn_time, t.categoryTags, t.merchantId, t.locationRegion, t.locationCity
  FROM silver_transactions t JOIN silver_accounts a ON t.accountId = a.id)"""

CUSTOMER_RFM = f"""customer_rfm AS (
  SELECT customerId,
         CAST(date_diff('day', CAST(max(txn_time) AS DATE), {AS_OF}) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, sum(amount) AS monetary, avg(amount) AS avg_txn_amount
  FROM tx_enriched GROUP BY customerId)"""

BRANCH_SUMMARY = """branch_summary AS (
  SELECT branchNumber, CAST(count(DISTINCT customerId) AS BIGINT) AS customers,
         CAST(count(DISTINCT accountId) AS BIGINT) AS accounts, CAST(count(*) AS BIGINT) AS transactions,
         sum(amount) AS total_amount, avg(amount) AS avg_txn_amount
  FROM tx_enriched GROUP BY branchNumber)"""

MONTHLY_TREND = """monthly_trend AS (
  SELECT date_trunc('month', txn_time) AS month, CAST(count(*) AS BIGINT) AS transactions,
         sum(amount) AS total_amount, avg(amount) AS avg_amount
  FROM tx_enriched GROUP BY 1)"""

TX_FEATURES = """tx_with_customer AS (
  SELECT t.accountId, t.description, t.amount, t.txn_time, t.categoryTags, t.locationRegion,
         t.locationCity, t.merchantId, a.cust_id AS customerId
  FROM silver_transactions t LEFT JOIN silver_accounts a ON t.accountId = a.id),
tx_features AS (
  SELECT customerId, txn_time AS txn_ts, amount FROM tx_with_customer
  WHERE customerId IS NOT NULL AND txn_time IS NOT NULL)"""

RFM_SNAPSHOT = """rfm_snapshot AS (
  SELECT customerId,
         CAST(date_diff('day', CAST(max(txn_ts) AS DATE),
                        CAST((SELECT max(txn_ts) FROM tx_features) AS DATE)) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, sum(amount) AS monetary, avg(amount) AS avg_txn_amount
  FROM tx_features GROUP BY customerId)"""

RFM_SCORES = """rfm_scores AS (
  SELECT *,
         CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS FIRST, customerId ASC NULLS FIRST) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customerId ASC NULLS FIRST) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customerId ASC NULLS FIRST) AS INTEGER) AS m_score
  FROM customer_rfm),
rfm_segments AS (
  SELECT *, CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
    WHEN r_score <= 2 AND m_score >= 4 THEN 'At Risk (High Value)'
    ELSE 'Standard' END AS segment
  FROM rfm_scores),
segment_money AS (
  SELECT s.customerId, s.segment, r.monetary FROM rfm_segments s JOIN customer_rfm r ON s.customerId = r.customerId)"""


def cents(x: str) -> str:
    """Half-up rounding to cents on the decimal value, as a double."""
    return f"CAST(round(CAST({x} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


GOLD_BASE = (SILVER_ACCOUNTS, SILVER_TRANSACTIONS, TX_ENRICHED)
