"""The five reconciliations on a hand-made batch with hand-derived results."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tests import golden
from tally.operators.erp import erp_orders
from tally.plans.reconciliation import reconcile_lines


def _d(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def erp(spark):
    return golden.frame(spark, "erp_lines")


def test_erp_orders(spark, erp):
    rows = {
        (r.cod_pedido_comprador, r.nota_fiscal): r for r in erp_orders(erp).collect()
    }
    assert len(rows) == 13  # two lines summed, one without invoice, two rejected
    sub = rows[(" SUBMARINO -1001", "1")]
    assert (sub.marketplace, sub.cod_pedido_comprador_num) == ("SUBMARINO", "1001")
    assert sub.total_com_ipi == D("1200.50") and sub.total_filial_fup == D("1220.50")
    assert rows[("LOJAS AMERICANAS-1003", "3")].frete == D("0.00")
    assert str(rows[("LOJAS AMERICANAS-1003", "3")].dt_abertura) == "2020-04-01"
    assert rows[("CARREFOUR-2002-A", "6")].cod_pedido_comprador_num == "2002-A"
    assert rows[("", "14")].marketplace == "" and rows[("", "14")].cod_pedido_comprador_num == ""


def _result(spark, erp, marketplace, table, erp_col, settle_key, settle_amount):
    out = reconcile_lines(marketplace, erp, golden.frame(spark, table)).collect()
    return sorted(
        (r["cod_pedido_comprador_num"] or r[settle_key], _d(r[erp_col]), _d(r[settle_amount]), r["status"])
        for r in out
    )


def test_b2w(spark, erp):
    got = _result(spark, erp, "b2w", "b2w_ledger", "total_filial_fup", "entrega", "venda_marketplace")
    assert got == sorted([
        ("1001", D("1220.50"), D("1220.50"), "matched"),
        ("1002", D("110.00"), D("100.00"), "mismatch"),
        ("1003", D("50.00"), None, "erp_only"),
        ("1004", None, D("77.00"), "settlement_only"),
        ("-1", None, D("0.00"), "settlement_only"),
    ])


def test_carrefour(spark, erp):
    out = reconcile_lines("carrefour", erp, golden.frame(spark, "carrefour_ledger")).collect()
    got = sorted((r.cod_pedido_comprador_num or r.cod_pedido, r.status) for r in out)
    assert got == [("2001", "matched"), ("2002", "settlement_only"), ("2002-A", "erp_only")]
    first = [r for r in out if r.cod_pedido == "2001"][0]
    assert first.valor_do_pedido == D("300.00")  # '300.00' and '300.0' collapse in the dedupe
    assert first.percentual_comissao_sem_frete == D("0.1600")
    assert first.percentual_comissao_com_frete == D("0.1455")


def test_colombo(spark, erp):
    out = reconcile_lines("colombo", erp, golden.frame(spark, "colombo_ledger")).collect()
    got = sorted((r.cod_pedido_comprador_num or r.numero_entrega, _d(r.total), r.status) for r in out)
    assert got == [
        ("3001", D("300.00"), "matched"),
        ("3002", D("400.00"), "mismatch"),
        ("3003", D("0.00"), "settlement_only"),
    ]
    rates = {r.numero_entrega: r.percentual_comissao for r in out}
    assert rates["3001"] == D("0.1200") and rates["3003"] is None


def test_viavarejo(spark, erp):
    out = reconcile_lines("viavarejo", erp, golden.frame(spark, "viavarejo_ledger")).collect()
    got = sorted((r.numero_pedido, r.marketplace, r.status) for r in out)
    # 4002 has no settlement: absent. 1002 pairs with a B2W order. 4003 nets to zero.
    assert got == [
        ("1002", "SHOPTIME", "matched"),
        ("4001", "VIAVAREJO", "matched"),
        ("4003", None, "settlement_only"),
    ]


def test_zoom(spark, erp):
    out = reconcile_lines("zoom", erp, golden.frame(spark, "zoom_ledger")).collect()
    got = sorted((r.cod_pedido_comprador_num, _d(r.total_filial_fup), _d(r.valor_ciclo), r.status) for r in out)
    assert got == sorted([
        ("5001", D("0.30"), D("0.30"), "matched"),
        ("5002", D("60.00"), D("60.00"), "matched"),
        ("5002", D("60.00"), D("15.00"), "mismatch"),
        ("5002", D("15.00"), D("60.00"), "mismatch"),
        ("5002", D("15.00"), D("15.00"), "matched"),
    ])


def test_strict_mode_fails_on_bad_text(spark, erp):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    with pytest.raises((PySparkException, Py4JJavaError)):
        erp_orders(erp, on_error="fail").collect()


def test_strict_ledger_preparation_fails_on_bad_text(spark):
    from tally.operators.ledgers import pivot_b2w

    ledger = golden.frame(spark, "b2w_ledger")  # holds a delivery number that is not an integer
    assert pivot_b2w(ledger).count() == 4
    with pytest.raises(Exception, match="B2W ledger"):
        pivot_b2w(ledger, on_error="fail").collect()
