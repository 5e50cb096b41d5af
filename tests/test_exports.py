"""Batch folders of CSV exports: listing, dialects, header binding, bad lines and files, and the
batch job. Every file here is made up for the test."""

from __future__ import annotations

import csv
import os

import pytest

from tally.plans import batch_files as B

ERP_A = (
    " Cod Pedido Comprador ;Nota Fiscal;Dt Abertura;Total com IPI;Frete;Descrição\r\n"
    "SUBMARINO-1001;1;05/03/2020;1.000,00;20,00;\"mesa; com \"\"tampo\"\"\"\r\n"
    "SUBMARINO-1001;1;05/03/2020;200,50;0,00;\"linha\r\nquebrada\"\r\n"
    "Shoptime-1002;2;06/03/2020;100,00;10,00;x;EXTRA\r\n"  # one field too many
    "LOJAS AMERICANAS-1003;3;1/4/2020;50,00\r\n"  # short: freight and text missing
)
ERP_B = (  # same columns in another order, no description
    "Frete;Total com IPI;Dt Abertura;Nota Fiscal;Cod Pedido Comprador\r\n"
    "7,00;70,00;02/04/2020;4;B2W_NEW_API-1004\r\n"
)
B2W = (
    "Nome Fantasia;Data pedido;Ref. Pedido;Entrega;Lançamento;Valor\r\n"
    "Submarino;05/03/2020;R1;1001;Venda Marketplace;1.220,50\r\n"
    "Shoptime;06/03/2020;R2;1002;Venda Marketplace;100,00\r\n"
    "Americanas;02/04/2020;R4;1004.0;Venda Marketplace;77,00\r\n"
)
CARREFOUR = (
    "N° do pedido;Quantidade;Tipo;Quantidade;Débito;Crédito\r\n"
    "2001-A;1;Valor do pedido;300.00;;300.00\r\n"
)
ZOOM = '﻿Número do Pedido,Valor do Ciclo,Valor Comissão,Valor de Repasse\r\n5001,"1.000,30","0,03","0,27"\r\n'


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    r = str(tmp_path_factory.mktemp("exports"))
    b = "reports/b2w/2020-03-16"
    _write(r, f"{b}/fup/a.csv", ERP_A.encode("latin-1"))
    _write(r, f"{b}/fup/b.csv", ERP_B.encode("latin-1"))
    _write(r, f"{b}/fup/empty.csv", b"")
    _write(r, f"{b}/fup/upper.CSV", ERP_B.encode("latin-1"))  # not taken: upper-case extension
    _write(r, f"{b}/marketplace/ledger.csv", B2W.encode("latin-1"))
    _write(r, f"{b}/marketplace/leia-me.txt", b"arquivo\r\n")
    _write(r, f"{b}/marketplace/antigos/old.csv", B2W.encode("latin-1"))  # subfolder: not taken
    _write(r, "reports/b2w/2020-02-01/fup/a.csv", ERP_B.encode("latin-1"))
    c = "reports/carrefour/2020-04-16/marketplace"
    _write(r, f"{c}/c.csv", CARREFOUR.encode("utf-8"))
    _write(r, f"{c}/c_latin.csv", CARREFOUR.encode("latin-1"))  # wrong encoding
    _write(r, "reports/zoom/2021-10-16/marketplace/z.csv", ZOOM.encode("utf-8"))
    _write(r, "reports/colombo/2022-02-16/marketplace/notas.txt", b"\r\n")
    return r


def test_latest_batch(spark, root):
    got = {r.marketplace: r.latest_report_date for r in B.latest_batch(spark, root).collect()}
    assert got == {"b2w": "2020-03-16", "carrefour": "2020-04-16", "zoom": "2021-10-16",
                   "colombo": "2022-02-16"}


def test_batch_scan_counts_records(spark, root):
    got = {r.file_path.rsplit("/", 2)[-2] + "/" + r.file_path.rsplit("/", 1)[-1]: r.data_records
           for r in B.batch_scan(spark, root).collect() if "2020-03-16" in r.file_path}
    assert got == {"fup/a.csv": 4, "fup/b.csv": 1, "fup/empty.csv": 0, "marketplace/ledger.csv": 3}


def test_erp_scan_binds_by_trimmed_name(spark, root):
    rows = {(r.file_path.rsplit("/", 1)[-1], r.record_no): r
            for r in B.scan_erp(spark, root, policy=B.TOLERANT, marketplace="b2w",
                                report_date="2020-03-16").collect()}
    assert ("a.csv", 3) not in rows  # the long record is left out
    first = rows[("a.csv", 1)]
    assert first.cod_pedido_comprador == "SUBMARINO-1001" and first.total_com_ipi == "1.000,00"
    assert rows[("a.csv", 4)].frete is None  # short record padded with nulls
    assert rows[("b.csv", 1)].cod_pedido_comprador == "B2W_NEW_API-1004"
    assert rows[("b.csv", 1)].frete == "7,00"


def test_erp_strict_policy_fails(spark, root):
    with pytest.raises(Exception):
        B.scan_erp(spark, root, policy=B.STRICT, marketplace="b2w").collect()


def test_bad_lines_and_files(spark, root):
    lines = [(r.file_path.rsplit("/", 1)[-1], r.record_no, r.fields, r.header_fields)
             for r in B.bad_line_policy(spark, root).collect()]
    assert lines == [("a.csv", 3, 7, 6)]
    files = [r.file_path for r in B.bad_file_policy(spark, root).collect()]
    assert files == ["reports/b2w/2020-03-16/fup/empty.csv"]


def test_trim_headers(spark, root):
    got = {(r.position, r.raw_name, r.trimmed_name) for r in B.trim_headers(spark, root).collect()
           if r.file_path.endswith("2020-03-16/fup/a.csv")}
    assert (1, " Cod Pedido Comprador ", "Cod Pedido Comprador") in got


def test_settlement_cells(spark, root):
    cells = B.scan_settlement(spark, root, ["carrefour", "zoom", "b2w"], policy=B.TOLERANT).collect()
    names = {(r.marketplace, r.column_name) for r in cells}
    assert ("carrefour", "Quantidade.1") in names and ("b2w", "Lançamento") in names
    assert ("zoom", "Número do Pedido") in names  # BOM dropped
    ciclo = [r.value for r in cells if r.column_name == "Valor do Ciclo"]
    assert ciclo == ["1.000,30"]  # the quoted comma stays inside the field


def test_misencoded_files(spark, root):
    got = [r.file_path for r in B.misencoded_files(spark, root).collect()]
    assert got == ["reports/carrefour/2020-04-16/marketplace/c_latin.csv"]


def test_union_by_name(spark, root):
    got = {(r.column_name, r.files_with_column, r.files_in_folder)
           for r in B.union_by_name(spark, root).collect()
           if r.report_date == "2020-03-16" and r.side == "fup"}
    assert ("Descrição", 1, 2) in got and ("Frete", 2, 2) in got


def test_batch_job_writes_buckets_and_replaces(spark, root, tmp_path):
    out = str(tmp_path)
    run = B.run_batch(spark, root, "B2W", "2020-03-16", erp_policy=B.TOLERANT, output_root=out)
    got = sorted((r.year, r.month_name, r.verdict, r.rows) for r in run.buckets.collect())
    # 1001 matched (two lines summed); 1002 skipped as a long record, so its sale is
    # settlement-only; 1003 has no settlement; 1004 matched.
    assert got == [(0, "ERRO", "DIFERENTE", 1), (2020, "ABRIL", "DIFERENTE", 1),
                   (2020, "ABRIL", "IGUAL", 1), (2020, "MARÇO", "IGUAL", 1)]
    names = {r.output_name for r in run.buckets.collect()}
    assert "2020-03-16-b2w-MARÇO-consolidado-IGUAL" in names
    assert [r.file_path for r in run.skipped_files.collect()] == ["reports/b2w/2020-03-16/fup/empty.csv"]
    # A rerun replaces the batch's folder: nothing of the first run is left.
    again = B.run_batch(spark, root, "b2w", "2020-03-16", erp_policy=B.TOLERANT, output_root=out)
    assert sorted(tuple(r) for r in again.buckets.collect()) == sorted(tuple(r) for r in run.buckets.collect())
    assert spark.read.option("recursiveFileLookup", True).parquet(again.result_folders["2020-03-16"]).count() == 4
    with pytest.raises(Exception):
        B.run_batch(spark, root, "b2w", "2020-03-16", output_root=out).buckets.collect()  # strict


def test_unknown_marketplace_fails_before_reading(spark, root):
    with pytest.raises(ValueError):
        B.run_batch(spark, root, "amazon")


def test_command_line_runs_a_batch(spark, root, tmp_path):
    from tally.__main__ import main

    assert main([root, "b2w", "2020-03-16", "--tolerant", "--output-root", str(tmp_path)]) == 0
    assert (tmp_path / "reports/b2w/2020-03-16/resultado/_SUCCESS").exists()


def test_all_folders_skip_a_batch_missing_columns(spark, tmp_path):
    root = str(tmp_path / "exports")
    erp = "Cod Pedido Comprador;Nota Fiscal;Dt Abertura;Total com IPI;Frete\r\nCOLOMBO-1;1;01/01/2020;10,00;0,00\r\n"
    good = ("Número do pedido;Número da Entrega;Data do Pedido;Parcelas total;Tipo Lançamento;Valor\r\n"
            "9;1;01/01/2020;1;Venda Marketplace;10.00\r\n")
    lacking = "Número do pedido;Número da Entrega;Data do Pedido;Tipo Lançamento;Valor\r\n9;1;01/01/2020;Comissão;-1.00\r\n"
    for batch, ledger in (("2020-01-01", lacking), ("2020-01-16", good)):
        _write(root, f"reports/colombo/{batch}/fup/a.csv", erp.encode("latin-1"))
        _write(root, f"reports/colombo/{batch}/marketplace/m.csv", ledger.encode("utf-8"))
    rows = B.reconcile_batches(spark, root, output_root=str(tmp_path / "out")).collect()
    assert {(r.report_date, r.verdict, r.rows) for r in rows} == {("2020-01-16", "IGUAL", 1)}
    run = B.run_batches(spark, root, "colombo", ["2020-01-01", "2020-01-16"],
                        output_root=str(tmp_path / "out3"), skip_failing_batches=True)
    assert [tuple(r)[1:] for r in run.failures.collect()] == [("2020-01-01", "marketplace", "missing_column", "Parcelas total")]
    with pytest.raises(ValueError):
        B.run_batch(spark, root, "colombo", "2020-01-01", output_root=str(tmp_path / "out2"))


ERP_HEADER = "Cod Pedido Comprador;Nota Fiscal;Dt Abertura;Total com IPI;Frete\r\n"
COLOMBO_HEADER = "Número do pedido;Número da Entrega;Data do Pedido;Parcelas total;Tipo Lançamento;Valor\r\n"


def test_a_bad_settlement_export_fails_only_its_batch(spark, tmp_path):
    erp = (ERP_HEADER + "COLOMBO-1;1;01/01/2020;10,00;0,00\r\n").encode("latin-1")
    sale = COLOMBO_HEADER + "9;1;01/01/2020;1;Venda Marketplace;10.00\r\n"
    for batch, encoding in (("2020-01-01", "latin-1"), ("2020-01-16", "utf-8")):
        _write(str(tmp_path), f"reports/colombo/{batch}/fup/a.csv", erp)
        _write(str(tmp_path), f"reports/colombo/{batch}/marketplace/m.csv", sale.encode("utf-8"))
    _write(str(tmp_path), "reports/colombo/2020-01-01/marketplace/n.csv", (sale + "8;2;01/01/2020;1;Comissão;1.00\r\n").encode("latin-1"))
    run = B.run_all_batches(spark, str(tmp_path), output_root=str(tmp_path / "out"))["colombo"]
    assert [r.report_date for r in run.buckets.collect()] == ["2020-01-16"]
    assert [tuple(r)[1:4] for r in run.failures.collect()] == [("2020-01-01", "marketplace", "bad_encoding")]


def test_empty_erp_exports_leave_the_settlements(spark, tmp_path):
    _write(str(tmp_path), "reports/colombo/2020-01-01/fup/a.csv", b"")
    sale = COLOMBO_HEADER + "9;1;01/01/2020;1;Venda Marketplace;10.00\r\n"
    _write(str(tmp_path), "reports/colombo/2020-01-01/marketplace/m.csv", sale.encode("utf-8"))
    run = B.run_all_batches(spark, str(tmp_path), output_root=str(tmp_path / "out"))["colombo"]
    assert [(r.year, r.verdict, r.rows) for r in run.buckets.collect()] == [(0, "DIFERENTE", 1)]
    assert run.skipped_files.count() == 1


def test_unparseable_money_fails_a_strict_run_and_is_listed_by_a_tolerant_one(spark, tmp_path):
    erp = ERP_HEADER + "COLOMBO-1;1;01/01/2020;R$ 100,00;0,00\r\nCOLOMBO-2;2;01/01/2020;5,00;0,00\r\n"
    sale = COLOMBO_HEADER + "9;1;01/01/2020;1;Venda Marketplace;10.00\r\n"
    _write(str(tmp_path), "reports/colombo/2020-01-01/fup/a.csv", erp.encode("latin-1"))
    _write(str(tmp_path), "reports/colombo/2020-01-01/marketplace/m.csv", sale.encode("utf-8"))
    with pytest.raises(Exception):
        B.run_batch(spark, str(tmp_path), "colombo", output_root=str(tmp_path / "out"))
    run = B.run_batch(spark, str(tmp_path), "colombo", erp_policy=B.TOLERANT, output_root=str(tmp_path / "out"))
    assert run.rejected_lines.count() == 1


def test_records_keep_long_fields_and_line_breaks(spark, tmp_path):
    long = "x" * 200_000
    text = (" \r\n" + ERP_HEADER + f'COLOMBO-1;"1\r\n2";;"{long}";"a ""b; c"""\r\n'
            + "\r\n  \r\n" + 'COLOMBO-2;2;;;;"d"";e"\r\n' + 'COLOMBO-3;3;01/01/2020;"5,00";"6,00"')
    _write(str(tmp_path), "reports/colombo/2020-01-01/fup/a b+c%20[1].csv", text.encode("latin-1"))
    rows = B.scan_erp(spark, str(tmp_path), policy=B.TOLERANT).orderBy("record_no").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (1, "COLOMBO-1", "1\r\n2", None, long, 'a "b; c"'),
        (3, "COLOMBO-3", "3", "01/01/2020", "5,00", "6,00"),
    ]
    assert [(r.record_no, r.fields) for r in B.bad_line_policy(spark, str(tmp_path)).collect()] == [(2, 6)]


def test_lines_of_separators_are_records_whatever_else_is_read(spark, tmp_path):
    text = ERP_HEADER + "COLOMBO-1;1;01/01/2020;5,00;0,00\r\n;;;;\r\n  \r\n;;;;;;\r\nCOLOMBO-2;2;01/01/2020;5,00;0,00\r\n"
    _write(str(tmp_path), "reports/colombo/2020-01-01/fup/a.csv", text.encode("latin-1"))
    for wider in (False, True):
        if wider:
            _write(str(tmp_path), "reports/colombo/2020-01-01/fup/b.csv", (ERP_HEADER[:-2] + ";A;B\r\n").encode("latin-1"))
        counts = {r.file_path[-5:]: r.data_records for r in B.batch_scan(spark, str(tmp_path)).collect()}
        assert counts["a.csv"] == 4
        rows = B.scan_erp(spark, str(tmp_path), policy=B.TOLERANT).orderBy("record_no").collect()
        assert [(r.record_no, r.cod_pedido_comprador) for r in rows] == [(1, "COLOMBO-1"), (2, None), (4, "COLOMBO-2")]
        assert [(r.record_no, r.fields) for r in B.bad_line_policy(spark, str(tmp_path)).collect()] == [(3, 7)]


COLOMBO_ERP = ERP_HEADER + "COLOMBO-1;1;01/01/2020;10,00;0,00\r\nCOLOMBO-1;2;01/01/2020;4,00;1,00\r\n"
COLOMBO_SALE = COLOMBO_HEADER + "9;1;01/01/2020;1;Venda Marketplace;10.00\r\n"


def test_strict_runs_name_the_first_reason_of_each_failed_batch(spark, tmp_path):
    batches = {
        "written": (COLOMBO_ERP, COLOMBO_SALE),
        "no_input": (None, COLOMBO_SALE),
        "unreadable_file": (" \r\n", COLOMBO_SALE),
        "long_record": (COLOMBO_ERP + "COLOMBO-9;;x;;;;\r\n", COLOMBO_SALE),
        "bad_encoding": (COLOMBO_ERP, (COLOMBO_SALE, "latin-1")),
        "missing_column": (COLOMBO_ERP.replace("Frete", "Envio"), COLOMBO_SALE),
        # The record has no invoice and takes no part, but its text counts.
        "bad_value": (COLOMBO_ERP + "COLOMBO-9;;01/01/2020;R$ 1,00;\r\n", COLOMBO_SALE),
    }
    for i, (erp, sale) in enumerate(batches.values()):
        if erp:
            _write(str(tmp_path), f"reports/colombo/{i}/fup/a.csv", erp.encode("latin-1"))
        sale, encoding = sale if isinstance(sale, tuple) else (sale, "utf-8")
        _write(str(tmp_path), f"reports/colombo/{i}/marketplace/m.csv", sale.encode(encoding))
        _write(str(tmp_path), f"out/reports/colombo/{i}/resultado/old.txt", b"earlier")
    rows = B.strict_outcomes(spark, str(tmp_path), output_root=str(tmp_path / "out")).collect()
    assert {r.report_date: (r.outcome, r.reason, r.rows, r.matched_rows) for r in rows} == {
        "0": ("written", None, 2, 1), **{str(i): ("failed", reason, 0, 0) for i, reason in enumerate(batches) if i}
    }
    left = [(tmp_path / f"out/reports/colombo/{i}/resultado/old.txt").exists() for i in range(len(batches))]
    assert left == [False] + [True] * (len(batches) - 1)
    with pytest.raises(ValueError, match="long_record.*fup/a.csv, record 3"):
        B.run_batch(spark, str(tmp_path), "colombo", "3")


def test_batch_statistics(spark, root, tmp_path):
    _write(str(tmp_path), "reports/colombo/2020-01-01/fup/a.csv", COLOMBO_ERP.encode("latin-1"))
    money = lambda r: None if r.total_com_ipi is None else (float(r.total_com_ipi), float(r.frete))
    found = {(r.statistic, r.item): (r.rows, money(r)) for r in B.job_statistics(spark, str(tmp_path)).collect()}
    assert found == {("channel_total", "COLOMBO"): (2, (14.0, 1.0)), ("duplicate_key", "1"): (2, (14.0, 1.0))}
    run = B.run_batch(spark, root, "b2w", "2020-03-16", erp_policy=B.TOLERANT, output_root=str(tmp_path))
    found = {(r.statistic, r.item): r.rows for r in run.statistics.collect() if r.total_com_ipi is None}
    assert found == {("entry_type", "Venda Marketplace"): 3, ("matched_rows", ""): 2}


def test_spreadsheets_hold_every_row_and_replace_the_folder(spark, tmp_path):
    odd = '"COLOMBO-1; ""x""\r\n"'
    erp = COLOMBO_ERP + f"{odd};3;01/01/2021;1.000,00;1,50\r\n" + "COLOMBO-7;\" a\nb \";02/02/2020;-3,00;\r\n"
    _write(str(tmp_path), "reports/colombo/2020-01-01/fup/a.csv", erp.encode("latin-1"))
    _write(str(tmp_path), "reports/colombo/2020-01-01/marketplace/m.csv", COLOMBO_SALE.encode("utf-8"))
    folder = tmp_path / "reports/colombo/2020-01-01/resultado"
    _write(str(folder), "old/part.parquet", b"earlier")
    for _ in range(2):
        rows = B.result_spreadsheets(spark, str(tmp_path)).collect()
        name = "2020-01-01-colombo-{}-consolidado-{}"
        assert {(r.output_name, r.rows, float(r.erp_total)) for r in rows} == {
            (name.format("JANEIRO", "IGUAL"), 1, 10.0), (name.format("JANEIRO", "DIFERENTE"), 2, 1006.5),
            (name.format("FEVEREIRO", "DIFERENTE"), 1, -3.0),
        }
        assert sorted(f.name for f in folder.iterdir()) == sorted(r.output_name + ".csv" for r in rows)
    with open(folder / (name.format("FEVEREIRO", "DIFERENTE") + ".csv"), newline="", encoding="utf-8") as file:
        header, record = csv.reader(file, delimiter=";")
    found = dict(zip(header, record, strict=True))
    assert (found["nota_fiscal"], found["total_com_ipi"], found["dt_abertura"]) == (" a\nb ", "-3,00", "02/02/2020")


def test_a_failed_spreadsheet_run_changes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F

    from tally.sinks.spreadsheets import write_files

    write = lambda rows: write_files(rows, str(tmp_path), F.lit("a/resultado"), F.concat("name", F.lit(".csv")), ["x"])
    good = spark.createDataFrame([("one", "1"), ("two", "2")], "name string, x string")
    write(good)
    before = {f: f.read_text() for f in tmp_path.rglob("*") if f.is_file()}
    with pytest.raises(Exception):
        write(good.withColumn("x", F.when(F.col("name") == "two", F.raise_error(F.lit("stop"))).otherwise(F.lit("new"))))
    assert {f: f.read_text() for f in tmp_path.rglob("*") if f.is_file()} == before
    write(good.where("name = 'one'"))
    assert [f.name for f in (tmp_path / "a/resultado").iterdir()] == ["one.csv"]
