"""Payouts, payments and order numbers against searches of every possibility. All rows are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tally.operators.assignment import cheapest_pairs, smallest_subset
from tally.plans import unmatched
from tally.plans.reconciliation import b2w_history_reconcile


def test_smallest_subset_equals_trying_all():
    draw = random.Random(1)
    for _ in range(1500):
        totals, target = [draw.randint(-6, 12) for _ in range(draw.randint(1, 7))], draw.randint(-8, 30)
        fewest = next((k for k in range(1, 8) if any(sum(c) == target for c in itertools.combinations(totals, k))), None)
        found = smallest_subset(totals, target)
        assert (len(found) if found else None) == fewest
        assert not found or len(set(found)) == fewest and sum(totals[i] for i in found) == target


def test_cheapest_pairs_equal_trying_all():
    draw = random.Random(2)
    for _ in range(1500):
        amounts, cut = draw.sample(range(14), 14), draw.randint(1, 6)
        fewer = draw.choices(amounts[:cut], k=draw.randint(1, 4))
        more = draw.choices(amounts[cut:], k=len(fewer) + draw.randint(0, 3))
        pairs = cheapest_pairs(list(Counter(fewer).items()), list(Counter(more).items()))
        least = min(sum(abs(a - b) for a, b in zip(fewer, p)) for p in itertools.permutations(more, len(fewer)))
        assert sum(abs(a - b) * n for a, b, n in pairs) == least
        assert Counter(fewer) == sum((Counter({a: n}) for a, _, n in pairs), Counter())
        assert not sum((Counter({b: n}) for _, b, n in pairs), Counter()) - Counter(more)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payouts_are_covered_by_their_own_invoices(spark, data_root, folder):
    data = str(data_root / folder)
    history = b2w_history_reconcile(spark, data).where(F.col("status").isin("matched", "mismatch")).collect()
    own, matched = defaultdict(list), set()
    for r in history:
        key = (r.nome_fantasia, r.data_pedido, r.ref_pedido, r.entrega)
        own[key].append((r.nota_fiscal, r.total_filial_fup))
        matched |= {key} if r.total_igual else set()
    rows = unmatched.payouts_over_invoices(spark, data).collect()
    assert {tuple(r)[:4] for r in rows} == set(own) and len(rows) == len(own)
    for r in rows:
        invoices = own[tuple(r)[:4]]
        assert (r.covered == 1) == (tuple(r)[:4] in matched)
        fewest = next((k for k in range(1, len(invoices) + 1) if any(
            sum(t for _, t in c) == r.venda_marketplace for c in itertools.combinations(invoices, k))), None)
        assert (r.covered, r.invoices, r.invoiced) == (fewest, len(invoices), sum(t for _, t in invoices))
        assert (r.covered_invoices is None) == (fewest is None)
        assert not fewest or any(sorted(n for n, _ in c) == sorted(r.covered_invoices) and sum(t for _, t in c) == r.venda_marketplace
                                 for c in itertools.combinations(invoices, fewest))


def test_keys_one_edit_apart(spark):
    draw = random.Random(3)
    keys = {"".join(draw.choices("12é ", k=draw.randint(0, 4))) for _ in range(150)} | {"2111", "x", "-1"}
    left, right = set(draw.sample(sorted(keys), len(keys) // 2)), keys

    def apart(a, b):
        cuts = lambda s: {s[:i] + s[i + 1 :] for i in range(len(s))}
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return replaced or a in cuts(b) or b in cuts(a)

    table = lambda side: spark.createDataFrame([(k,) for k in sorted(side)], "key string")
    found = [tuple(r) for r in unmatched.keys_one_edit_apart(table(left), table(right)).collect()]
    assert sorted(found) == sorted((a, b) for a in left for b in right if apart(a, b))


def _check_pairs(rows, unpaired, payments):
    orders = defaultdict(list)
    for r in rows:
        orders[r.order_key].append(r)
    spare = defaultdict(Counter)
    for r in unpaired:
        spare[r.order_key][r.valor] += 1
    given = defaultdict(Counter)
    for key, valor in payments:
        given[key][valor] += 1
    for key, own in orders.items():
        used = Counter(r.paid for r in own if r.paid is not None)
        assert used + spare[key] == given[key]  # every payment once
        n, m = len(own), given[key].total()
        assert used.total() == min(n, m) and {(r.order_invoices, r.order_payments) for r in own} == {(n, m)}
        totals = Counter(r.total_filial_fup for r in own)
        assert {r.equal_pairs for r in own} == {(totals & given[key]).total()} == {sum(r.paid == r.total_filial_fup for r in own)}
        assert {r.order_difference for r in own} == {sum((abs(r.paid - r.total_filial_fup) for r in own if r.paid is not None), D(0))}
        fewer, more = sorted((list(totals.elements()), list(given[key].elements())), key=len)
        if len(more) <= 7:
            least = min(sum(abs(a - b) for a, b in zip(fewer, p)) for p in itertools.permutations(more, len(fewer)))
            assert own[0].order_difference == least
    assert all(key in orders or not given[key] - spare[key] for key in given)


def test_payments_pair_one_to_one(spark):
    draw = random.Random(4)
    money = lambda: D(draw.randint(-3, 12)) / 4
    invoices = [(str(draw.randint(0, 30)), f"M-{i % 7}", str(i), None, money()) for i in range(120)] + [("big", "M", str(i), None, money()) for i in range(300)]
    payments = [(str(draw.randint(0, 33)), money()) for _ in range(120)] + [("big", money()) for _ in range(250)]
    erp = spark.createDataFrame(invoices, "cod_pedido_comprador_num string, cod_pedido_comprador string, nota_fiscal string, "
                                          "dt_abertura date, total_filial_fup decimal(18,2)")
    found, unpaired = unmatched.one_to_one(erp, spark.createDataFrame(payments, "order_key string, valor decimal(18,2)"))
    rows = found.collect()
    assert len(rows) == len(invoices)
    _check_pairs(rows, unpaired.collect(), payments)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_invoice_of_the_tables_is_listed_once(spark, data_root, folder):
    rows = unmatched.one_to_one_matches(spark, str(data_root / folder)).collect()
    assert len({tuple(r)[:4] for r in rows}) == len(rows) > 0
    orders = defaultdict(list)
    for r in rows:
        orders[r.order_key].append(r)
    for own in orders.values():
        assert sum((abs(r.paid - r.total_filial_fup) for r in own if r.paid is not None), D(0)) == own[0].order_difference
        assert sum(r.paid is not None for r in own) == min(own[0].order_invoices, own[0].order_payments)
