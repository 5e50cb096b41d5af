"""A whole batch folder of made-up CSV exports, in their real dialects, through the batch job
for all five marketplaces, with hand-derived statuses."""

from __future__ import annotations

import os

import pytest

from tally.plans.batch_files import TOLERANT, run_batch

BATCH = "2020-03-16"

ERP = """ Cod Pedido Comprador ;Nota Fiscal;Dt Abertura;Total com IPI;Frete
SUBMARINO-1001;1;05/03/2020;1.000,00;20,00
SUBMARINO-1001;1;05/03/2020;200,50;0,00
Shoptime-1002;2;06/03/2020;100,00;10,00
LOJAS AMERICANAS-1003;3;1/4/2020;50,00;
B2W_NEW_API-1004;;02/04/2020;70,00;7,00
CARREFOUR-2001;5;10/03/2020;300,00;30,00
CARREFOUR-2002-A;6;10/03/2020;80,00;8,00
COLOMBO-3001;7;11/03/2020;280,00;20,00
COLOMBO-3002;8;11/03/2020;200,00;0,00
VIAVAREJO-4001;9;12/03/2020;90,00;10,00
VIAVAREJO-4002;10;12/03/2020;40,00;5,00
ZOOM-5001;11;13/03/2021;0,10;0,20
ZOOM-5002;12;13/03/2020;60,00;0,00
ZOOM-5002;13;13/03/2020;15,00;0,00
;14;14/03/2020;9,00;1,00
"""

SETTLEMENTS = {
    "b2w": ("latin-1", """Nome Fantasia;Data pedido;Ref. Pedido;Entrega;Lançamento;Valor
Submarino;05/03/2020;R1;1001;Venda Marketplace;1.220,50
Submarino;05/03/2020;R1;1001;Frete B2W Entrega;-20,00
Shoptime;06/03/2020;R2;1002;Venda Marketplace;100,00
Americanas;02/04/2020;R4;1004;Venda Marketplace;77,00
Americanas;03/04/2020;R9;;Tarifa;-5,00
"""),
    "carrefour": ("utf-8", """N° do pedido;Quantidade;Tipo;Quantidade;Débito;Crédito
2001-A;1;Valor do pedido;300.00;;300.00
2001-A;1;Valor do pedido;300.00;;300.00
2001-A;1;Valor do envio do pedido;30.00;;30.00
2001-A;1;Taxas de comissão;-48.00;48.00;
2002-A;1;Valor do pedido;80.00;;80.00
2002-A;1;Valor do envio do pedido;8.00;;8.00
;;Pagamento;-370.00;370.00;
"""),
    "colombo": ("utf-8", """Número do pedido;Número da Entrega;Data do Pedido;Parcelas total;Tipo Lançamento;Valor
31;3001;11/03/2020;3;Venda Marketplace;100.00
31;3001;11/03/2020;3;Comissão;-12.00
32;3002;11/03/2020;2;Venda Marketplace;100.00
32;3002;11/03/2020;2;Venda Marketplace;100.00
33;3003;12/03/2020;1;Comissão;-4.00
"""),
    "viavarejo": ("utf-8", """Número do Pedido;Valor da Transação;Valor da Comissão Aplicado Via Varejo;Valor da Comissão original;Valor do Repasse
4001;-100,00;-10,00;10;-90,00
1002;110,00;11,00;10;99,00
4003;25,00;2,50;10;22,50
4003;-25,00;-2,50;10;-22,50
"""),
    "zoom": ("utf-8", """Número do Pedido,Valor do Ciclo,Valor Comissão,Valor de Repasse
5001,"0,30","0,03","0,27"
5002,"60,00","6,00","54,00"
5002,"15,00","1,50","13,50"
,"75,30","7,53","67,77"
"""),
}

KEYS = {"b2w": "entrega", "carrefour": "cod_pedido", "colombo": "numero_entrega",
        "viavarejo": "numero_pedido", "zoom": "numero_pedido"}

EXPECTED = {
    "b2w": [("1001", "matched"), ("1002", "mismatch"), ("1003", "erp_only"),
            ("1004", "settlement_only"), ("-1", "settlement_only")],
    "carrefour": [("2001", "matched"), ("2002-A", "erp_only"), ("2002", "settlement_only")],
    "colombo": [("3001", "matched"), ("3002", "mismatch"), ("3003", "settlement_only")],
    "viavarejo": [("4001", "matched"), ("1002", "matched"), ("4003", "settlement_only")],
    "zoom": [("5001", "matched"), ("5002", "matched"), ("5002", "mismatch"), ("5002", "mismatch"),
             ("5002", "matched")],
}


def _write(path: str, text: str, encoding: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.replace("\n", "\r\n").encode(encoding))


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    r = str(tmp_path_factory.mktemp("golden-exports"))
    for m, (encoding, text) in SETTLEMENTS.items():
        _write(f"{r}/reports/{m}/{BATCH}/fup/fup.csv", ERP, "latin-1")
        _write(f"{r}/reports/{m}/{BATCH}/marketplace/{m}.csv", text, encoding)
    return r


@pytest.mark.parametrize("marketplace", sorted(EXPECTED))
def test_golden_batch(spark, root, tmp_path, marketplace):
    run = run_batch(spark, root, marketplace, erp_policy=TOLERANT, output_root=str(tmp_path))
    folder = run.result_folders[BATCH]
    files = spark.read.parquet(folder)  # rows as written, bucket columns from the folder names
    key = KEYS[marketplace]
    got = sorted((r.cod_pedido_comprador_num or r[key], r.status) for r in files.collect())
    assert got == sorted(EXPECTED[marketplace])
    if marketplace == "b2w":
        counts = {(r.year, r.month_name, r.verdict): r.rows for r in run.buckets.collect()}
        assert counts == {(2020, "MARÇO", "IGUAL"): 1, (2020, "MARÇO", "DIFERENTE"): 1,
                          (2020, "ABRIL", "DIFERENTE"): 1, (0, "ERRO", "DIFERENTE"): 2}
