"""Commission rates: planted changes, and periods against a nested loop. All rows are made up."""

from __future__ import annotations

import random
from datetime import date, timedelta

from tally.plans import commissions


def test_planted_rate_changes_are_found_to_the_day(spark):
    draw = random.Random(6)
    day = lambda n: date(2020, 1, 1) + timedelta(days=n)
    planted = {"a": [(0, 0.12), (90, 0.16), (97, 0.12), (300, 0.11)], "b": [(0, 0.15)], "c": [(0, 0.1), (1, 0.2)]}
    rows = []
    for name, levels in planted.items():
        for n in range(400 if name != "c" else 3):
            rate = [r for since, r in levels if since <= n][-1]
            rows += [(name, day(n), min(0.99, draw.gauss(rate, 0.004))) for _ in range(draw.randint(5, 40))]
    rows += [("a", day(50), 7.0), ("one", day(1), 0.1)]
    found = commissions.rate_periods(spark.createDataFrame(rows, "marketplace string, day date, ratio double")).collect()
    changes = {(r.marketplace, r.since): r for r in found}
    assert set(changes) == {(m, day(n)) for m, levels in planted.items() for n, _ in levels} | {("one", day(1))}
    for name, levels in planted.items():
        for (n, rate), before in zip(levels, [None, *levels]):
            r = changes[name, day(n)]
            assert abs(r.rate - rate) < 0.003 and (r.rate_before is None if not before else abs(r.rate_before - before[1]) < 0.003)
    assert sum(r.orders for r in found) == len(rows) - 1


def test_periods_equal_a_nested_loop(spark):
    draw = random.Random(7)
    day = lambda: date(2020, 1, 1) + timedelta(days=draw.randrange(200))
    rows = [(draw.choice("ab"), day(), i) for i in range(200)]
    periods = [(draw.choice("ab"), *sorted((day(), day())), i) for i in range(20)] + [("a", date(2020, 3, 2), date(2020, 3, 1), 99)]
    joined = commissions.within_periods(
        spark.createDataFrame(rows, "m string, day date, row int"),
        spark.createDataFrame(periods, "m string, since date, until date, period int"), "m", "day",
    )
    assert "Cartesian" not in joined._jdf.queryExecution().toString() and "NestedLoop" not in joined._jdf.queryExecution().toString()
    expected = sorted((i, p) for m, d, i in rows for n, since, until, p in periods if m == n and since <= d <= until)
    assert sorted((r.row, r.period) for r in joined.collect()) == expected


def test_every_charge_has_the_rate_of_its_day(spark, sf001):
    charges = commissions.commission_charges(spark, sf001)
    found = commissions.charges_at_valid_rate(spark, sf001).collect()
    assert len(found) == charges.count() > 0
    assert all(abs(float(r.due) - abs(float(r.sale)) * r.valid_rate) < 0.01 for r in found)
