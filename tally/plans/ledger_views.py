"""Views of one side at a time: ERP order statistics, settlement reshapes and reject reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import id_to_string, integer_id, strip_order_suffix
from tally.operators import ledgers, rejects
from tally.operators.erp import channel_totals, duplicate_order_keys, duplicated_order_rows, erp_orders
from tally.sources.tables import read_erp, read_lines, read_table


def _ledger(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_lines(spark, data_dir, table)


def channel_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods, freight and order rows per batch and sales channel of the ERP order table."""
    return channel_totals(erp_orders(read_erp(spark, data_dir)))


def duplicate_erp_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP order keys held by several order rows of a batch (they fan the joins out)."""
    return duplicate_order_keys(erp_orders(read_erp(spark, data_dir)))


def order_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ERP order row behind a duplicated key, for manual inspection."""
    return duplicated_order_rows(erp_orders(read_erp(spark, data_dir)))


def pivot_b2w(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.pivot_b2w(_ledger(spark, data_dir, "b2w_ledger"), other=True)


def pivot_carrefour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.pivot_carrefour(_ledger(spark, data_dir, "carrefour_ledger"), other=True).select(
        "report_date", "cod_pedido", "valor_do_pedido", "valor_do_envio_do_pedido",
        "taxas_de_comissao", "other_entries", "percentual_comissao_sem_frete",
        "percentual_comissao_com_frete",
    )


def pivot_colombo(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.pivot_colombo(_ledger(spark, data_dir, "colombo_ledger"), other=True).select(
        "report_date", "numero_pedido", "numero_entrega", "data_pedido", "parcelas_total",
        "venda_marketplace", "comissao", "total", "percentual_comissao", "other_entries",
    )


def net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.net_viavarejo(_ledger(spark, data_dir, "viavarejo_ledger"), lines=True)


def dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.carrefour_dedupe_counts(_ledger(spark, data_dir, "carrefour_ledger"))


def entry_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.b2w_entry_type_totals(_ledger(spark, data_dir, "b2w_ledger"))


def distinct_entry_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.b2w_entry_types(_ledger(spark, data_dir, "b2w_ledger"))


def positive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.positive_sales(ledgers.pivot_b2w(_ledger(spark, data_dir, "b2w_ledger")))


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.cancelled_viavarejo(_ledger(spark, data_dir, "viavarejo_ledger"))


def settlement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, report_date, key) of every raw settlement line with a usable key.

    Keys are normalised as each reconciliation does; blank B2W deliveries are '-1', other blank
    keys and ids that are not integers are left out.
    """
    def keyed(table: str, source: str, key):
        df = read_table(spark, data_dir, table)
        return df.select(F.lit(source).alias("source"), "report_date", key.alias("key")).where(
            F.col("key").isNotNull()
        )

    entrega = F.col("entrega")
    parts = [
        keyed("b2w_ledger", "b2w", F.when(entrega.isNull(), F.lit("-1")).otherwise(integer_id(entrega))),
        keyed("carrefour_ledger", "carrefour", strip_order_suffix(F.col("numero_pedido"))),
        keyed("colombo_ledger", "colombo", id_to_string(F.col("numero_entrega"))),
        keyed("viavarejo_ledger", "viavarejo", id_to_string(F.col("numero_pedido"))),
        keyed("zoom_ledger", "zoom", integer_id(F.col("numero_pedido"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_settlement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement keys found on two or more raw lines of a batch, per ledger."""
    return (
        settlement_keys(spark, data_dir)
        .groupBy("source", "report_date", "key")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 1)
    )


def null_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines dropped because a grouping or join key is blank."""
    return rejects.all_sources(
        lambda t: read_table(spark, data_dir, t), rejects.null_key_rejects, rejects.REQUIRED_FIELDS
    )


def parse_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null field whose text fails the parse its reconciliation applies."""
    return rejects.all_sources(
        lambda t: read_table(spark, data_dir, t), rejects.parse_rejects, rejects.PARSED_FIELDS
    )
