"""Properties over random raw tables (all values made up by the generator)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.plans import gold, segments, silver
from tests.fixtures import write_bronze

ids = st.sampled_from(["A1", "A2", "A3", "A3 ", "a1", None])
customers = st.sampled_from(["C1", "C2", "C3", None])
amounts = st.sampled_from(["10.00", "-5.5", "1e3", "n/a", "NaN", "", None, "12,50", " 7 "])
times = st.sampled_from(["2021-03-01 10:00:00", "2021-03-31T23:59:59Z", "2021-04-01T01:00:00+02:00",
                         "2022-02-30 12:00:00", None, "not available", "2020-12-31 23:59:59"])
branches = st.sampled_from(["1", " 2", "HQ", None, "3"])

raw_accounts = st.lists(st.tuples(branches, st.just("chequing"), st.just("1/1/2020"), ids, st.none(),
                                  amounts, st.just("CAD"), customers), max_size=8)
raw_transactions = st.lists(st.tuples(st.just("TEST"), amounts, ids, times), max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(accounts=raw_accounts, transactions=raw_transactions)
def test_totals_agree_and_typing_keeps_rows(spark, accounts, transactions):
    folder = write_bronze(spark, [], accounts, transactions)
    assert silver.silver_transactions(spark, folder).count() == len(transactions)
    assert silver.silver_accounts(spark, folder).count() == len(accounts)
    enriched = gold.tx_enriched(spark, folder, view_name=None)
    n = enriched.count()
    rfm = gold.customer_rfm(spark, folder).agg(F.sum("frequency"), F.sum("monetary")).first()
    branch = gold.branch_summary(spark, folder).agg(F.sum("transactions"), F.sum("total_amount")).first()
    month = gold.monthly_trend(spark, folder).agg(F.sum("transactions"), F.sum("total_amount")).first()
    total = enriched.agg(F.sum("amount")).first()[0]
    for counted, money in (rfm, branch, month):
        assert (counted or 0) == n
        assert (money is None and total is None) or math.isclose(money, total, abs_tol=1e-6)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(accounts=raw_accounts, transactions=raw_transactions)
def test_tiles_are_balanced(spark, accounts, transactions):
    folder = write_bronze(spark, [], accounts, transactions)
    scored = segments.rfm_scores(spark, folder)
    n = scored.count()
    for score in ("r_score", "f_score", "m_score"):
        sizes = [r["count"] for r in scored.groupBy(score).count().collect()]
        if n >= 5:
            assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
