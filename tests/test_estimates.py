"""Approximate queries against exact answers, and arrival counts against pandas."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tally.plans import audits, ledger_views, reconciliation


def test_distinct_key_estimates_within_five_percent(spark, sf001):
    est = {(r.source, r.report_date): r.distinct_keys_estimate
           for r in audits.approx_distinct_keys(spark, sf001).collect()}
    erp = reconciliation.prepare_erp(spark, sf001).select(
        F.lit("erp").alias("source"), "report_date", F.col("cod_pedido_comprador_num").alias("key"))
    keys = erp.unionByName(ledger_views.settlement_keys(spark, sf001))
    exact = {(r.source, r.report_date): r.n for r in keys.groupBy("source", "report_date")
             .agg(F.count_distinct("key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_rate_quantiles_within_rank_bounds(spark, sf001):
    got = {(r.marketplace, r.year): r for r in audits.commission_rate_quantiles(spark, sf001).collect()}
    rates = {}
    for name, col in (("carrefour", "percentual_comissao_sem_frete"), ("colombo", "percentual_comissao")):
        for r in reconciliation.settlement(spark, sf001, name).select("report_date", col).collect():
            if r[1] is not None:
                rates.setdefault((name, r[0][:4]), []).append(float(r[1]))
    assert got.keys() == rates.keys()
    for k, values in rates.items():
        v = np.sort(values)
        n = len(v)
        assert got[k].n == n
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90)):
            lo = v[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = v[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            exact = v[max(0, math.ceil(q * n) - 1)]
            assert lo <= est <= hi or abs(est - exact) <= 0.05 * abs(exact), (k, q, est, lo, hi)


def test_risk_model_beats_chance_on_held_out_batches(spark, sf001):
    scored = audits.mismatch_risk_model(spark, sf001)
    rows = scored.collect()
    assert rows and 0.6 < rows[0].holdout_auc <= 1.0
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    newest = {r.report_date for r in rows}
    history = {r.report_date for r in reconciliation.prepare_erp(spark, sf001).select("report_date").distinct().collect()}
    assert newest and newest < history  # only the newest batches are scored
    assert len({r[:6] for r in rows}) == len(rows)  # one score an order
    assert any(r.marketplace == "viavarejo" and r.settled_differently is None for r in rows)


def test_clusters_match_union_find_on_real_tables(spark, sf0001):
    from collections import defaultdict
    from decimal import Decimal

    clusters = {(r.report_date, r.cluster_key): r for r in audits.fanout_clusters(spark, sf0001).collect()}
    orders = reconciliation.prepare_erp(spark, sf0001).where(
        F.col("marketplace").isin("B2W_NEW_API", "LOJAS AMERICANAS", "SHOPTIME", "SUBMARINO")).collect()
    pivot = ledger_views.pivot_b2w(spark, sf0001).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o in orders:
        a, b = find((o.report_date, "k", o.cod_pedido_comprador_num)), find((o.report_date, "n", o.nota_fiscal))
        parent[a] = b
    members = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), []])
    for o in orders:
        m = members[find((o.report_date, "k", o.cod_pedido_comprador_num))]
        m[0] += 1; m[2] += o.total_filial_fup; m[4].append(o.cod_pedido_comprador_num)
    for p in pivot:
        m = members[find((p.report_date, "k", p.entrega))]
        m[1] += 1; m[3] += p.venda_marketplace; m[4].append(p.entrega)
    want = {(root[0], min(m[4])): (m[0], m[1], m[2], m[3]) for root, m in members.items()}
    got = {k: (r.erp_rows, r.settlement_rows, r.erp_total, r.settlement_total) for k, r in clusters.items()}
    assert got == want
