"""Readers for the line tables.

Each table holds raw export text, one row per file line, plus lineage: ``report_date`` (the
batch), ``source_file``, ``line_no`` and ``received_at``. Readers select only the columns a job
needs so the parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINEAGE = ["report_date", "source_file", "line_no"]

ERP_FIELDS = ["cod_pedido_comprador", "nota_fiscal", "dt_abertura", "total_com_ipi", "frete"]
B2W_FIELDS = ["nome_fantasia", "data_pedido", "ref_pedido", "entrega", "lancamento", "valor"]
CARREFOUR_FIELDS = ["numero_pedido", "tipo", "quantidade_paga"]
COLOMBO_FIELDS = [
    "numero_pedido", "numero_entrega", "data_pedido", "parcelas_total", "tipo_lancamento", "valor",
]
VIAVAREJO_FIELDS = [
    "numero_pedido", "tipo_transacao", "valor_transacao", "valor_comissao_aplicado",
    "valor_comissao_original", "valor_repasse",
]
ZOOM_FIELDS = ["numero_pedido", "valor_ciclo", "valor_comissao", "valor_repasse"]

TABLE_FIELDS = {
    "erp_lines": ERP_FIELDS,
    "b2w_ledger": B2W_FIELDS,
    "carrefour_ledger": CARREFOUR_FIELDS,
    "colombo_ledger": COLOMBO_FIELDS,
    "viavarejo_ledger": VIAVAREJO_FIELDS,
    "zoom_ledger": ZOOM_FIELDS,
}

# The ledger table of each marketplace profile.
LEDGER_OF = {
    "b2w": "b2w_ledger",
    "carrefour": "carrefour_ledger",
    "colombo": "colombo_ledger",
    "viavarejo": "viavarejo_ledger",
    "zoom": "zoom_ledger",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The whole table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(
    spark: SparkSession, data_dir: str, name: str, *, received_at: bool = False
) -> DataFrame:
    """Lineage plus the fields the reconciliation reads from one line table."""
    cols = LINEAGE + TABLE_FIELDS[name] + (["received_at"] if received_at else [])
    return read_table(spark, data_dir, name).select(*cols)


def read_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "erp_lines")


def read_ledger(spark: SparkSession, data_dir: str, marketplace: str) -> DataFrame:
    return read_lines(spark, data_dir, LEDGER_OF[marketplace])
