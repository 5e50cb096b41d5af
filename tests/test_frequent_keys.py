"""Frequent keys from merged sketches against exact counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.plans import frequent_keys
from tally.plans.frequent_keys import ERROR, SHARE, key_sketches


def test_bounds_hold_with_more_keys_than_counters(spark):
    # Made-up lines: 40,000 keys that occur a few times, and some whose share is about the least one.
    draw = random.Random(4)
    keys = [str(draw.randrange(40_000)) for _ in range(100_000)]
    for k in range(60):
        keys += [f"often {k}"] * (60 + 3 * k)
    draw.shuffle(keys)
    rows = [(f"2020-0{1 + n % 4}-01", key) for n, key in enumerate(keys)] + [("2020-01-01", None)] * 500
    lines = spark.createDataFrame(rows, "report_date string, k string").repartition(5)
    found = frequent_keys.frequent_keys(key_sketches(lines, F.col("k"))).collect()
    count = Counter(keys)
    assert {r.all_lines for r in found} == {len(keys)}
    assert all(r.lines_at_least <= count[r.order_key] <= r.lines_at_most for r in found)
    names = {r.order_key for r in found}
    assert {k for k, n in count.items() if n >= SHARE * len(keys)} <= names
    assert names <= {k for k, n in count.items() if n >= (SHARE - ERROR) * len(keys)}
    assert len(names) == len(found) > 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_few_keys_are_counted_exactly(spark, data_root, folder):
    data = str(data_root / folder)
    quarter = F.expr("concat(year(report_date), '-Q', quarter(report_date))")
    found = {tuple(r)[:3]: r for r in frequent_keys.frequent_order_keys(spark, data).collect()}
    for table, (column, key) in frequent_keys.ORDER_KEYS.items():
        rows = spark.read.parquet(f"{data}/{table}.parquet").groupBy(quarter, key(F.col(column))).count().collect()
        rows = [tuple(r) for r in rows if r[1] is not None]
        total = Counter()
        for period, _, n in rows:
            total[period] += n
        want = {(table, period, name): n for period, name, n in rows if n >= SHARE * total[period]}
        assert want == {k: r.lines_at_most for k, r in found.items() if k[0] == table}
