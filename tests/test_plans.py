"""Physical plans of the core queries: no Python in the hot path, no cartesian products, and
filters and column pruning reach the parquet scan."""

from __future__ import annotations

import pytest

from tally.plans import audits, ledger_views, reconciliation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = {
    "prepare_erp": reconciliation.prepare_erp,
    "reconcile_b2w": reconciliation.reconcile_b2w,
    "reconcile_carrefour": reconciliation.reconcile_carrefour_query,
    "reconcile_colombo": reconciliation.reconcile_colombo,
    "reconcile_viavarejo": reconciliation.reconcile_viavarejo,
    "reconcile_zoom": reconciliation.reconcile_zoom,
    "parse_reject_report": ledger_views.parse_reject_report,
    "coverage_summary": audits.coverage_summary,
}


@pytest.mark.parametrize("name", sorted(CORE))
def test_core_plan_shape(spark, sf0001, name):
    plan = _plan(CORE[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scan_prunes_and_pushes(spark, sf0001):
    text = _plan(reconciliation.prepare_erp(spark, sf0001))
    assert "PushedFilters: [IsNotNull(nota_fiscal), IsNotNull(dt_abertura)]" in text
    assert "descricao" not in text and "sku" not in text  # unused columns are not read


def test_all_marketplaces_share_one_roll_up(spark, sf0001, monkeypatch):
    reads = []
    read_erp = reconciliation.read_erp
    monkeypatch.setattr(reconciliation, "read_erp", lambda *a: reads.append(a) or read_erp(*a))
    plan = _plan(audits.coverage_summary(spark, sf0001))
    assert len(reads) == 1
    assert "erp_lines.parquet" not in plan  # the joins read the stored order table
