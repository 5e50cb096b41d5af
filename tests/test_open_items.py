"""Payments shared out over the invoices of an order: the shares' laws, on all rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal as D
from fractions import Fraction

import pytest

from tally.plans.open_items import allocate_order_payments, allocate_payments


def _check(rows) -> None:
    shares = defaultdict(list)
    for r in rows:
        if r.allocated is None:
            assert r.order_paid is None or not r.order_total
            continue
        exact = Fraction(r.total_filial_fup) * Fraction(r.order_paid) / Fraction(r.order_total)
        assert abs(Fraction(r.allocated) - exact) < Fraction(1, 100)
        shares[(r.order_key, r.order_paid)].append(r.allocated)
    assert shares and all(sum(parts) == paid for (_, paid), parts in shares.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_of_all_orders(spark, data_root, folder):
    _check(allocate_order_payments(spark, str(data_root / folder)).collect())


def test_shares_with_refunds_and_missing_sides(spark):
    # Made-up invoices: order 1 has a refund among its sales, 2 is not paid, 3 adds up to nothing.
    invoices = [("1", "a", "10.00"), ("1", "b", "-3.33"), ("1", "c", "0.01"), ("2", "d", "5.00"),
                ("3", "e", "4.00"), ("3", "f", "-4.00"), ("5", "g", "-9.99"), ("5", "h", "-0.02")]
    erp = spark.createDataFrame(
        [(k, f"M-{k}", n, None, D(v)) for k, n, v in invoices],
        "cod_pedido_comprador_num string, cod_pedido_comprador string, nota_fiscal string, dt_abertura date, "
        "total_filial_fup decimal(18,2)")
    paid = spark.createDataFrame([("1", D("7.77")), ("1", None), ("3", D("1.00")), ("4", D("2.00")), ("5", D("3.34"))],
                                 "order_key string, valor decimal(18,2)")
    rows = allocate_payments(erp, paid).collect()
    _check(rows)
    assert {(r.order_key, r.status) for r in rows} == {
        ("1", "mismatch"), ("2", "erp_only"), ("3", "mismatch"), ("4", "settlement_only"), ("5", "mismatch")}
    assert len(rows) == len(invoices) + 1
