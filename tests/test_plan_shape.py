"""Physical-plan checks: pruned scans, no Python evaluation, no single-task windows."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens.operators.ranking import OrderBy, global_rank
from ledgerlens.plans import audit, clusters, gold, reports, segments


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [gold.customer_rfm, gold.branch_summary, gold.monthly_trend, gold.tx_enriched,
                                 audit.bronze_orphan_transactions, clusters.rfm_snapshot, reports.rfm_histogram,
                                 segments.segment_vs_overall])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_kpi_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(gold.customer_rfm(spark, sf001))
    assert "description" not in plan and "iban" not in plan and "categoryTags" not in plan


def test_ranks_never_use_a_single_partition(spark):
    df = spark.range(5000).selectExpr("cast(id as string) as id", "id % 7 as v")
    ranked = global_rank(df, [OrderBy("v"), OrderBy("id")], "r")
    plan = _plan(ranked)
    assert "SinglePartition" not in plan
    assert ranked.select("r").distinct().count() == 5000
