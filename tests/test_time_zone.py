"""Results do not depend on the session time zone: dates and months are UTC."""

from __future__ import annotations

import pytest

from ledgerlens.plans import audit, clusters, gold, reports
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", [gold.monthly_trend, gold.customer_rfm, audit.bronze_range_txn,
                                 audit.silver_range_txn, clusters.rfm_snapshot, reports.monthly_amount_series])
def test_same_result_in_another_session_zone(spark, sf001, job):
    expected = job(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        got = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, expected)
