"""A small hand-made batch in the line-table layout, with hand-derived results.

Every row below is made up for the tests. All five marketplaces share the ERP lines.
"""

from __future__ import annotations

BATCH = "2020-03-16"

ERP = [
    # cod_pedido_comprador, nota_fiscal, dt_abertura, total_com_ipi, frete
    (" SUBMARINO -1001", "1", "05/03/2020", "1.000,00", "20,00"),
    (" SUBMARINO -1001", "1", "05/03/2020", "200,50", "0,00"),
    ("Shoptime-1002", "2", "06/03/2020", "100,00", "10,00"),
    ("LOJAS AMERICANAS-1003", "3", "1/4/2020", "50,00", None),
    ("B2W_NEW_API-1004", None, "02/04/2020", "70,00", "7,00"),
    ("CARREFOUR-2001", "5", "10/03/2020", "300,00", "30,00"),
    ("CARREFOUR-2002-A", "6", "10/03/2020", "80,00", "8,00"),
    ("COLOMBO-3001", "7", "11/03/2020", "280,00", "20,00"),
    ("COLOMBO-3002", "8", "11/03/2020", "200,00", "0,00"),
    ("VIAVAREJO-4001", "9", "12/03/2020", "90,00", "10,00"),
    ("VIAVAREJO-4002", "10", "12/03/2020", "40,00", "5,00"),
    ("ZOOM-5001", "11", "13/03/2021", "0,10", "0,20"),
    ("ZOOM-5002", "12", "13/03/2020", "60,00", "0,00"),
    ("ZOOM-5002", "13", "13/03/2020", "15,00", "0,00"),
    (None, "14", "14/03/2020", "9,00", "1,00"),
    ("SUBMARINO-1009", "15", "31/02/2020", "9,00", "1,00"),  # impossible date: rejected
    ("SUBMARINO-1010", "16", "15/03/2020", "R$ 9,00", "1,00"),  # currency sign: rejected
]

B2W = [
    # nome_fantasia, data_pedido, ref_pedido, entrega, lancamento, valor
    ("Submarino", "05/03/2020", "R1", "1001", "Venda Marketplace", "1.220,50"),
    ("Submarino", "05/03/2020", "R1", "1001.0", "Frete B2W Entrega", "-20,00"),
    ("Shoptime", "06/03/2020", "R2", "1002", "Venda Marketplace", "100,00"),
    ("Americanas", "02/04/2020", "R4", "01004", "Venda Marketplace", "77,00"),
    ("Americanas", "03/04/2020", "R9", None, "Tarifa", "-5,00"),
    ("Americanas", "03/04/2020", "R9", "12x", "Tarifa", "-5,00"),  # not an integer: rejected
]

CARREFOUR = [
    # numero_pedido, tipo, quantidade_paga
    ("2001-A", "Valor do pedido", "300.00"),
    ("2001-A", "Valor do pedido", "300.0"),
    ("2001-A", "Valor do envio do pedido", "30.00"),
    ("2001-A", "Taxas de comissão", "-48.00"),
    ("2002-A", "Valor do pedido", "80.00"),
    ("2002-A", "Valor do envio do pedido", "8.00"),
    (None, "Pagamento", "-370.00"),
]

COLOMBO = [
    # numero_pedido, numero_entrega, data_pedido, parcelas_total, tipo_lancamento, valor
    ("31", "3001", "11/03/2020", "3", "Venda Marketplace", "100.00"),
    ("31", "3001", "11/03/2020", "3", "Comissão", "-12.00"),
    ("32", "3002", "11/03/2020", "2", "Venda Marketplace", "100.00"),
    ("32", "3002", "11/03/2020", "2", "Venda Marketplace", "100.00"),
    ("33", "003003.0", "12/03/2020", "1", "Comissão", "-4.00"),
]

VIAVAREJO = [
    # numero_pedido, tipo_transacao, valor_transacao, valor_comissao_aplicado,
    # valor_comissao_original, valor_repasse
    ("4001", "VENDA", "-100,00", "-10,00", "10", "-90,00"),
    ("1002", "VENDA", "110,00", "11,00", "10", "99,00"),
    ("4003", "VENDA", "25,00", "2,50", "10", "22,50"),
    ("4003", "CANCELAMENTO", "-25,00", "-2,50", "10,5", "-22,50"),
]

ZOOM = [
    # numero_pedido, valor_ciclo, valor_comissao, valor_repasse
    ("5001", "0,30", "0,03", "0,27"),
    ("5002", "60,00", "6,00", "54,00"),
    ("5002", "15,00", "1,50", "13,50"),
    (None, "75,30", "7,53", "67,77"),
]

FIELDS = {
    "erp_lines": "cod_pedido_comprador string, nota_fiscal string, dt_abertura string, total_com_ipi string, frete string",
    "b2w_ledger": "nome_fantasia string, data_pedido string, ref_pedido string, entrega string, lancamento string, valor string",
    "carrefour_ledger": "numero_pedido string, tipo string, quantidade_paga string",
    "colombo_ledger": "numero_pedido string, numero_entrega string, data_pedido string, parcelas_total string, tipo_lancamento string, valor string",
    "viavarejo_ledger": "numero_pedido string, tipo_transacao string, valor_transacao string, valor_comissao_aplicado string, valor_comissao_original string, valor_repasse string",
    "zoom_ledger": "numero_pedido string, valor_ciclo string, valor_comissao string, valor_repasse string",
}
ROWS = {
    "erp_lines": ERP,
    "b2w_ledger": B2W,
    "carrefour_ledger": CARREFOUR,
    "colombo_ledger": COLOMBO,
    "viavarejo_ledger": VIAVAREJO,
    "zoom_ledger": ZOOM,
}


def frame(spark, table: str, batch: str = BATCH):
    """The golden rows of one table with lineage columns (line 1 is the header)."""
    rows = [(batch, f"{table}.csv", i + 2) + r for i, r in enumerate(ROWS[table])]
    schema = "report_date string, source_file string, line_no int, " + FIELDS[table]
    return spark.createDataFrame(rows, schema)


def write_tables(spark, folder: str) -> str:
    """Write the golden tables as parquet into ``folder`` and return it."""
    for table in ROWS:
        frame(spark, table).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder
