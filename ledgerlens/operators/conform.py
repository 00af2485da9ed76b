"""Typing the raw tables into the silver layer.

Each transform is a pure projection: no row is removed or added, so raw
duplicates and orphans reach the typed layer and the audits can count them.
Values that do not parse become NULL (or raise with ``strict=True``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import (finite, parse_instant, parse_int, parse_mdy_date, parse_number,
                                        parse_number_unchecked)

AGE_MIN = 18
AGE_MAX = 100
DAYS_PER_YEAR = 365

def as_date_literal(as_of: dt.date | str) -> Column:
    """A run date as a literal, so Catalyst folds it into every expression."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def raw_age(birth: Column, as_of: dt.date | str) -> Column:
    """Whole 365-day years from ``birth`` to ``as_of``; negative for future dates."""
    return F.floor(F.datediff(as_date_literal(as_of), birth) / F.lit(DAYS_PER_YEAR))


def plausible_age(birth: Column, as_of: dt.date | str,
                  lo: int = AGE_MIN, hi: int = AGE_MAX) -> Column:
    """Age in 365-day years, NULL outside ``lo..hi`` inclusive or without a date."""
    age = raw_age(birth, as_of)
    return F.when(age.between(lo, hi), age)


def account_columns(strict: bool = False) -> dict[str, Column]:
    """silver_accounts column expressions over raw account columns."""
    return {
        "branchNumber": parse_int("branchNumber", strict),
        "type": F.col("type"),
        "openDate": parse_mdy_date("openDate", strict),
        "id": F.col("id"),
        "balance": parse_number("balance", strict),
        "currency": F.col("currency"),
        "cust_id": F.col("cust_id"),
    }


def customer_columns(as_of: dt.date | str, strict: bool = False) -> dict[str, Column]:
    """silver_customers column expressions over raw customer columns."""
    birth = parse_mdy_date("birthDate", strict)
    return {
        "id": F.col("id"), "type": F.col("type"), "gender": F.col("gender"),
        "birthDate": birth,
        "age": plausible_age(birth, as_of),
        "workActivity": F.col("workActivity"), "occupationIndustry": F.col("occupationIndustry"),
        "totalIncome": parse_number("totalIncome", strict),
        "relationshipStatus": F.col("relationshipStatus"), "habitationStatus": F.col("habitationStatus"),
        "province": F.col("addresses_principalResidence_province"),
        "schoolAttendance": F.col("schoolAttendance"), "schools": F.col("schools"),
    }


def transaction_columns(strict: bool = False) -> dict[str, Column]:
    """silver_transactions column expressions over raw transaction columns."""
    return {
        "accountId": F.col("accountId"), "description": F.col("description"),
        "amount": parse_number("currencyAmount", strict),
        "txn_time": parse_instant("originationDateTime", strict),
        "categoryTags": F.col("categoryTags"), "locationRegion": F.col("locationRegion"),
        "locationCity": F.col("locationCity"), "merchantId": F.col("merchantId"),
    }


# Typed numeric columns: parsed once in a first projection, then checked for
# finiteness (and strictness) in a second one, so the pattern match and cast
# run once per row.  Catalyst keeps the two projections apart because the
# parsed value is costly and referenced twice.
_NUMBER_SOURCES = {"balance": "balance", "totalIncome": "totalIncome", "amount": "currencyAmount"}


def _project(df: DataFrame, exprs: dict[str, Column], strict: bool = False) -> DataFrame:
    numbers = {name: src for name, src in _NUMBER_SOURCES.items() if name in exprs and src in df.columns}
    if not numbers:
        return df.select(*[e.alias(name) for name, e in exprs.items()])
    staged = df.select("*", *[parse_number_unchecked(src).alias(f"__num_{name}") for name, src in numbers.items()])
    final = []
    for name, e in exprs.items():
        if name in numbers:
            checked = finite(f"__num_{name}")
            if strict:
                raw = F.col(numbers[name])
                checked = F.when(raw.isNotNull() & checked.isNull(),
                                 F.raise_error(F.concat(F.lit("not a valid number: "), raw))).otherwise(checked)
            final.append(checked.alias(name))
        else:
            final.append(e.alias(name))
    return staged.select(*final)


def conform_accounts(accounts: DataFrame, strict: bool = False) -> DataFrame:
    """silver_accounts: branch as int, open date as date, balance as double; iban dropped."""
    return _project(accounts, account_columns(strict), strict)


def conform_customers(customers: DataFrame, as_of: dt.date | str, strict: bool = False) -> DataFrame:
    """silver_customers: birth date, age, income as double, province renamed."""
    return _project(customers, customer_columns(as_of, strict), strict)


def customer_age(customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """id, parsed birthDate and plausible age, one row per raw customer row."""
    cols = customer_columns(as_of)
    return _project(customers, {k: cols[k] for k in ("id", "birthDate", "age")})


def conform_transactions(transactions: DataFrame, strict: bool = False) -> DataFrame:
    """silver_transactions: amount as double, origination time as a UTC instant."""
    return _project(transactions, transaction_columns(strict), strict)
