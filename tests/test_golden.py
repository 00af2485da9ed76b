"""A small worked example checked by hand, with duplicates, orphans and NULLs.

All ids, dates and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import audit, clusters, gold, reports, segments, silver
from tests.fixtures import account, customer, txn, write_bronze

AS_OF = "2020-04-01"


@pytest.fixture(scope="module")
def bronze(spark):
    customers = [customer("C1", "1/15/1980"), customer("C2", "4/5/2002"), customer("C3", "6/1/2010"),
                 customer("C4", "1/1/1900"), customer("C4", "1/1/1900")]
    accounts = [account("A1", "C1", "10"), account("A2", "C1", "20"), account("A3", "C2", "10"),
                account("A3", "C2", "10"), account("A4", "C9", "20"), account("A5", None, "20")]
    transactions = [txn("A1", "100.00", "2020-01-31 23:59:00"), txn("A1", "-20.00", "2020-02-01 00:01:00"),
                    txn("A2", None, "2020-03-10 12:00:00"), txn("A3", "30.00", "2020-03-15 08:00:00"),
                    txn("A4", "50.00", None), txn("A5", "10.00", "2020-03-20 09:00:00"),
                    txn("A9", "999.00", "2020-03-25 10:00:00")]
    return write_bronze(spark, customers, accounts, transactions)


def test_ages(spark, bronze):
    rows = {(r.id, r.age) for r in silver.customer_age(spark, bronze, AS_OF).collect()}
    assert rows == {("C1", 40), ("C2", 18), ("C3", None), ("C4", None)}
    rng = audit.bronze_range_age_income(spark, bronze, AS_OF).first()
    assert (rng.min_age_years, rng.max_age_years) == (9, 120)


def test_audits(spark, bronze):
    assert {(r.id, r.cnt) for r in audit.bronze_dup_accounts(spark, bronze).collect()} == {("A3", 2)}
    assert {(r.id, r.cnt) for r in audit.bronze_dup_customers(spark, bronze).collect()} == {("C4", 2)}
    assert sorted(r.id for r in audit.bronze_orphan_accounts(spark, bronze).collect()) == ["A4", "A5"]
    assert [r.accountId for r in audit.bronze_orphan_transactions(spark, bronze).collect()] == ["A9"]
    assert gold.tx_enriched(spark, bronze).count() == 7


def test_customer_rfm_and_segments(spark, bronze):
    rows = {r.customerId: r for r in segments.rfm_segments(spark, bronze, AS_OF).collect()}
    expect = {
        "C1": (22, 3, 80.0, 40.0, 2, 4, 4, "At Risk (High Value)"),
        "C2": (17, 2, 60.0, 30.0, 3, 3, 3, "Standard"),
        "C9": (None, 1, 50.0, 50.0, 5, 2, 2, "New / Promising"),
        None: (12, 1, 10.0, 10.0, 4, 1, 1, "New / Promising"),
    }
    got = {k: (r.recency_days, r.frequency, r.monetary, r.avg_txn_amount, r.r_score, r.f_score, r.m_score,
               r.segment) for k, r in rows.items()}
    assert got == expect


def test_snapshot_differs_from_dated_rfm(spark, bronze):
    rows = {r.customerId: tuple(r)[1:] for r in clusters.rfm_snapshot(spark, bronze).collect()}
    assert rows == {"C1": (5, 3, 80.0, 40.0), "C2": (0, 2, 60.0, 30.0)}


def test_branch_and_month(spark, bronze):
    branch = {r.branchNumber: tuple(r)[1:] for r in gold.branch_summary(spark, bronze).collect()}
    assert branch == {10: (2, 2, 4, 140.0, 35.0), 20: (2, 3, 3, 60.0, 30.0)}
    months = {r.month: tuple(r)[1:] for r in gold.monthly_trend(spark, bronze).collect()}
    assert months[None] == (1, 50.0, 50.0)
    assert months[dt.datetime(2020, 1, 1)] == (1, 100.0, 100.0)
    assert months[dt.datetime(2020, 2, 1)] == (1, -20.0, -20.0)
    assert months[dt.datetime(2020, 3, 1)][:2] == (4, 70.0)


def test_segment_reports(spark, bronze):
    counts = {r.segment: r["count"] for r in segments.segment_counts(spark, bronze, AS_OF).collect()}
    assert counts == {"New / Promising": 2, "At Risk (High Value)": 1, "Standard": 1}
    overall = segments.segment_vs_overall(spark, bronze, AS_OF).collect()
    assert {r.overall_avg_spend for r in overall} == {50.0}
    assert sorted(r.delta_vs_overall for r in overall) == [0.0, 10.0, 30.0]
    assert {r.above_below for r in overall} == {"Above avg"}
    uplift = sorted(r.what_if_10pct_uplift for r in segments.segment_uplift(spark, bronze, AS_OF).collect())
    assert uplift == [55.0, 66.0, 88.0]


def test_summary_of_empty_input_counts_zero(spark):
    empty = write_bronze(spark)
    rows = {r.summary: r for r in reports.rfm_summary(spark, empty).collect()}
    assert rows["count"].frequency == 0.0 and rows["mean"].frequency is None
    nulls = audit.bronze_nulls_accounts(spark, empty).first()
    assert set(nulls.asDict().values()) == {0}
    assert [tuple(r) for r in audit.bronze_row_counts(spark, empty).collect()] == [
        ("accounts", 0), ("customers", 0), ("transactions", 0)]
