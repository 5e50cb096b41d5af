"""Result files: buckets hold every row once, reruns leave nothing stale, and the spreadsheet
export has Brazilian text."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import golden
from tally.plans import outputs, reconciliation
from tally.sinks import buckets


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_verdict_buckets_hold_every_row_once(spark, tables, tmp_path):
    rows = reconciliation.reconcile_b2w(spark, tables)
    path = str(tmp_path / "out")
    buckets.write_by_verdict(rows, path)
    schema = buckets.schema_with(rows, buckets.BUCKET_TYPES)
    back = spark.read.schema(schema).parquet(path).select(*rows.columns)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, rows.collect()))
    got = {(r.month_name, r.verdict): r.rows for r in outputs.write_by_verdict(spark, tables).collect()}
    assert got == {("MARÇO", "IGUAL"): 1, ("MARÇO", "DIFERENTE"): 1, ("ABRIL", "DIFERENTE"): 1,
                   ("ERRO", "DIFERENTE"): 2}


def test_replace_leaves_only_the_last_run(spark, tables):
    want = sorted(map(tuple, outputs.write_by_verdict(spark, tables).collect()))
    got = sorted(map(tuple, outputs.replace_batch_output(spark, tables).select(
        "report_date", "year", "month_name", "verdict", "rows").collect()))
    assert got == want


def test_month_outputs(spark, tables):
    got = {(r.year, r.month_name): r.rows for r in outputs.write_by_month(spark, tables).collect()}
    assert got == {(2020, "MARÇO"): 2, (2020, "ABRIL"): 1, (0, "ERRO"): 2}


def test_export_report_text(spark, tables):
    rows = outputs.export_report(spark, tables).collect()
    sub = [r for r in rows if r.cod_pedido_comprador == " SUBMARINO -1001"][0]
    assert (sub.total_com_ipi, sub.total_filial_fup, sub.dt_abertura, sub.total_igual) == (
        "1.200,50", "1.220,50", "05/03/2020", "True")
    lonely = [r for r in rows if r.entrega == "-1"][0]
    assert lonely.cod_pedido_comprador is None and lonely.total_igual == "False"


def test_manifest_names(spark, tables):
    names = {r.output_name for r in outputs.report_manifest(spark, tables).collect()}
    assert f"{golden.BATCH}-zoom-MARÇO-consolidado-IGUAL" in names
    assert f"{golden.BATCH}-b2w-ERRO-consolidado-DIFERENTE" in names


def test_triage_export_round_trip(spark, tables):
    from tally.plans import audits

    exported = audits.triage_order(spark, tables)
    ranked = audits.triage_rows(spark, tables)
    assert Counter(map(tuple, exported.collect())) == Counter(map(tuple, ranked.collect()))
    first = exported.orderBy("position").first()
    assert first.total_igual is False and first.faltando_em_erp is False


def test_exports_keep_empty_text_null_and_line_breaks(spark, tmp_path):
    from tally.sinks.report_csv import read_report, write_report

    rows = [("", "a"), (None, "b"), ("two\nlines; and \"quotes\"", "c")]
    write_report(spark.createDataFrame(rows, "text string, name string"), str(tmp_path / "report"))
    got = read_report(spark, str(tmp_path / "report"), ["text", "name"]).orderBy("name").collect()
    assert [tuple(r) for r in got] == rows


def test_a_failed_run_leaves_the_last_results_and_the_next_replaces_them(spark, tmp_path):
    from datetime import date

    folder = tmp_path / "resultado"
    rows = spark.createDataFrame([("2020-01-01", date(2020, 1, 2), True)], "report_date string, dt_abertura date, total_igual boolean")
    buckets.replace_batch_results(rows.union(rows), str(folder))
    broken = rows.selectExpr("report_date", "dt_abertura", "cast(raise_error('stop') as boolean) as total_igual")
    with pytest.raises(Exception):
        buckets.replace_batch_results(broken, str(folder))
    assert [f.name for f in tmp_path.iterdir()] == ["resultado"] and spark.read.parquet(str(folder)).count() == 2
    buckets.replace_batch_results(rows, str(folder))
    assert spark.read.option("recursiveFileLookup", True).parquet(str(folder)).count() == 1


def test_ranks_hold_without_a_shared_shuffle(spark):
    from pyspark.sql import functions as F

    from tally.operators.ranking import global_rank

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_rank(spark.range(400_000).select(F.xxhash64("id").alias("x")), [F.col("x")], partitions=8)
        assert ranked.agg(F.countDistinct("position"), F.max("position")).first() == (400_000, 400_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
