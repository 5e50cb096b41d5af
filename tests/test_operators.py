"""Operators checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from tally.operators.clusters import fanout_clusters
from tally.operators.erp import parsed_erp_lines
from tally.operators.joins import outer_join
from tally.operators.ranking import global_rank
from tally.operators.rejects import parse_rejects


def test_global_rank_matches_sorted_positions(spark):
    rows = [(i % 7, (i * 37) % 11 if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int")
    ranked = global_rank(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], partitions=5)
    key = lambda r: (r[0], -1 if r[1] is None else r[1])
    got = sorted(((r.a, r.b, r.position) for r in ranked.collect()), key=lambda t: (key(t), t[2]))
    ordered = sorted(rows, key=key)
    want = []
    for i, r in enumerate(ordered):
        first = next(j for j, s in enumerate(ordered) if key(s) == key(r))
        want.append((r[0], r[1], first + 1))
    assert got == sorted(want, key=lambda t: (key(t), t[2]))


def test_outer_joins_equal_those_of_spark(spark):
    left = spark.createDataFrame(
        [("d", "hot", i) for i in range(40)] + [("d", "k1", 1), ("d", "k2", 2), ("d", "k2", 2), ("d", None, 3)],
        "ld string, lk string, lv int")
    right = spark.createDataFrame(
        [("d", "hot", 100), ("d", "hot", 101), ("d", "k1", 5), ("d", "k3", 6), ("e", "k2", 7), (None, None, 8)]
        + [("d", "rhot", i) for i in range(30)], "rd string, rk string, rv int")
    for how in ("full_outer", "left_outer", "right_outer", "inner"):
        plain = left.join(right, (left.ld == right.rd) & (left.lk == right.rk), how)
        got = outer_join(left, right, [("ld", "rd"), ("lk", "rk")], how)
        assert got.columns == plain.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how


def _status_rows(spark, rows):
    return spark.createDataFrame(rows, "marketplace string, report_date string, order_key string, "
                                       "settlement_key string, status string, has_erp boolean, has_settlement boolean")


def test_fanout_clusters_match_union_find(spark):
    orders = spark.createDataFrame([
        ("d", "k1", "n1", D("10.00")), ("d", "k2", "n1", D("5.00")),  # k1, k2 share invoice n1
        ("d", "k2", "n2", D("1.00")), ("d", "k3", "n2", D("1.00")),  # chain k1-n1-k2-n2-k3
        ("d", "k9", "n9", D("7.00")), ("e", "k1", "n1", D("3.00")),
    ], "report_date string, cod_pedido_comprador_num string, nota_fiscal string, total_filial_fup decimal(18,2)")
    pivot = spark.createDataFrame([
        ("d", "k3", D("17.00")), ("d", "k5", D("2.00")), ("e", "k1", D("3.00")),
    ], "report_date string, entrega string, venda_marketplace decimal(18,2)")
    got = sorted(tuple(r) for r in fanout_clusters(orders, pivot).collect())

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in orders.collect():
        a, b = find((r[0], "k", r[1])), find((r[0], "n", r[2]))
        parent[a] = b
    members = defaultdict(lambda: [0, 0, D("0"), D("0"), []])
    for r in orders.collect():
        m = members[find((r[0], "k", r[1]))]
        m[0] += 1; m[2] += r[3]; m[4].append(r[1])
    for r in pivot.collect():
        m = members[find((r[0], "k", r[1]))]
        m[1] += 1; m[3] += r[2]; m[4].append(r[1])
    want = sorted(
        (root[0], min(m[4]), m[0], m[1], m[2], m[3], m[0] > 0 and m[1] > 0 and m[2] == m[3])
        for root, m in members.items()
    )
    assert got == want


def test_fanout_clusters_join_a_long_chain(spark):
    # Made-up chain: key i shares invoice i with key i+1, sixty links long, plus a lone order.
    rows = [("d", f"k{i:03d}", f"n{i:03d}", D("1.00")) for i in range(60)]
    rows += [("d", f"k{i + 1:03d}", f"n{i:03d}", D("1.00")) for i in range(60)]
    rows.append(("d", "z", "nz", D("2.00")))
    orders = spark.createDataFrame(rows, "report_date string, cod_pedido_comprador_num string, "
                                         "nota_fiscal string, total_filial_fup decimal(18,2)")
    pivot = spark.createDataFrame([("d", "k060", D("120.00"))], "report_date string, entrega string, "
                                                               "venda_marketplace decimal(18,2)")
    got = sorted((r.cluster_key, r.erp_rows, r.settlement_rows, r.total_igual)
                 for r in fanout_clusters(orders, pivot).collect())
    assert got == [("k000", 120, 1, True), ("z", 1, 0, False)]


def test_each_text_of_an_erp_line_is_parsed_once(spark):
    lines = spark.createDataFrame(
        [("2020-09-01", "made_up.csv", 2, "SUBMARINO-1", "7", "1/9/2020", "1,50", None),
         ("2020-09-01", "made_up.csv", 3, "SUBMARINO-2", "8", "31/2/2020", "x", "2,00")],
        "report_date string, source_file string, line_no int, cod_pedido_comprador string, nota_fiscal string, "
        "dt_abertura string, total_com_ipi string, frete string")
    kept, rejected = parsed_erp_lines(lines), parse_rejects(lines, "erp")
    for found in (kept, rejected):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("gettimestamp(") == 1 and plan.count("try_cast(") == 2
    assert [(r.nota_fiscal, str(r.total_com_ipi), r.frete) for r in kept.collect()] == [("7", "1.50", None)]
    assert [(r.line_no, r.column_name) for r in rejected.collect()] == [(3, "total_com_ipi"), (3, "dt_abertura")]
