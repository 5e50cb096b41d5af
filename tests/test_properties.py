"""Laws the reshapes and writers keep, checked on the tables and on generated inputs."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.plans import audits, batch_files, ledger_views
from tally.sinks.buckets import with_buckets
from tally.plans.reconciliation import all_reconciled


def test_b2w_pivot_keeps_the_ledger_total(spark, sf001):
    pivot = ledger_views.pivot_b2w(spark, sf001).groupBy("report_date").agg(
        F.sum(F.col("venda_marketplace") + F.col("frete_b2w_entrega") + F.col("comissao")
              + F.col("other_entries")).alias("t"))
    totals = ledger_views.entry_type_totals(spark, sf001).groupBy("report_date").agg(F.sum("total").alias("t"))
    assert {r.report_date: r.t for r in pivot.collect()} == {r.report_date: r.t for r in totals.collect()}


def test_verdict_buckets_partition_the_rows(spark, sf001):
    rows = all_reconciled(spark, sf001)
    bucketed = with_buckets(rows)
    per_bucket = bucketed.groupBy("marketplace", "report_date", "year", "month_name", "verdict").count()
    assert per_bucket.agg(F.sum("count")).first()[0] == rows.count()
    matched = audits.matched_count(spark, sf001).agg(F.sum("matched")).first()[0]
    assert bucketed.where(F.col("verdict") == "IGUAL").count() == matched


HEADER = ["Cod Pedido Comprador", "Nota Fiscal", "Dt Abertura", "Total com IPI", "Frete", "Filial"]
ROWS = [["SUBMARINO-1", "1", "01/02/2020", "1.000,00", "2,00", "F1"],
        ["ZOOM-2", "2", "3/4/2020", "5,00", "", "F2"]]  # made-up export lines


@settings(max_examples=4, deadline=None)
@given(st.permutations(range(len(HEADER))))
def test_column_order_does_not_matter(spark, tmp_path_factory, order):
    root = str(tmp_path_factory.mktemp("perm"))
    path = os.path.join(root, "reports/b2w/2020-02-16/fup/a.csv")
    os.makedirs(os.path.dirname(path))
    lines = [";".join(HEADER[i] for i in order)] + [";".join(r[i] for i in order) for r in ROWS]
    with open(path, "wb") as fh:
        fh.write("\r\n".join(lines).encode("latin-1"))
    got = batch_files.scan_erp(spark, root).drop("marketplace", "report_date", "file_path").collect()
    assert Counter(map(tuple, got)) == Counter([
        (1, "SUBMARINO-1", "1", "01/02/2020", "1.000,00", "2,00"),
        (2, "ZOOM-2", "2", "3/4/2020", "5,00", None),
    ])
