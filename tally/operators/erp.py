"""The ERP order table: raw invoice lines rolled up per order code, invoice and opening date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import channel_of, money_sum, order_key_of, parse_br_date, parse_br_money
from tally.functions.money import is_unparsed
from tally.operators.validity import REJECT, keep_valid
from tally.types import MONEY

ERP_ORDER_COLUMNS = [
    "report_date", "cod_pedido_comprador", "cod_pedido_comprador_num", "marketplace",
    "nota_fiscal", "dt_abertura", "total_com_ipi", "frete", "total_filial_fup",
]

B2W_CHANNELS = ["B2W_NEW_API", "LOJAS AMERICANAS", "SHOPTIME", "SUBMARINO"]


def parsed_erp_lines(lines: DataFrame, on_error: str = REJECT, also: tuple[str, ...] = ()) -> DataFrame:
    """ERP lines that take part in the rollup, with parsed amounts and date, and the columns ``also``.

    A null buyer code becomes ''. Lines without an invoice or an opening date are dropped;
    lines whose money or date text does not parse are rejected (or fail the job).
    """
    parsers = {"total_com_ipi": parse_br_money, "frete": parse_br_money, "dt_abertura": parse_br_date}
    kept = lines.where(F.col("nota_fiscal").isNotNull() & F.col("dt_abertura").isNotNull())
    # Inlined, each text is parsed once. A filter over plain columns would parse it again.
    parsed = F.struct(*[parse(F.col(c)).alias(f"parsed_{c}") for c, parse in parsers.items()])
    kept = kept.select("*", F.inline(F.array(parsed)))
    goods, freight, opened = (F.col(f"parsed_{c}") for c in parsers)
    bad = (
        is_unparsed(F.col("total_com_ipi"), goods)
        | is_unparsed(F.col("frete"), freight)
        | is_unparsed(F.col("dt_abertura"), opened)
    )
    kept = keep_valid(kept, bad, "ERP", on_error)
    return kept.select(
        "report_date",
        F.coalesce(F.col("cod_pedido_comprador"), F.lit("")).alias("cod_pedido_comprador"),
        "nota_fiscal",
        opened.alias("dt_abertura"),
        goods.alias("total_com_ipi"),
        freight.alias("frete"),
        *also,
    )


def erp_orders(lines: DataFrame, *, by_batch: bool = True, on_error: str = REJECT) -> DataFrame:
    """One row per (batch, buyer code, invoice, opening date) with goods, freight and total.

    Repeated lines count each time. Channel and order key are derived after the aggregation,
    on the (much smaller) order table. With ``by_batch=False`` the batch is not a grouping key
    and the result has no ``report_date``.
    """
    keys = ["cod_pedido_comprador", "nota_fiscal", "dt_abertura"]
    if by_batch:
        keys = ["report_date"] + keys
    orders = parsed_erp_lines(lines, on_error).groupBy(*keys).agg(
        money_sum(F.col("total_com_ipi")).alias("total_com_ipi"),
        money_sum(F.col("frete")).alias("frete"),
    )
    code = F.col("cod_pedido_comprador")
    cols = [c for c in ERP_ORDER_COLUMNS if by_batch or c != "report_date"]
    return orders.withColumns(
        {
            "cod_pedido_comprador_num": order_key_of(code),
            "marketplace": channel_of(code),
            "total_filial_fup": (F.col("total_com_ipi") + F.col("frete")).cast(MONEY),
        }
    ).select(*cols)


def channel_totals(orders: DataFrame) -> DataFrame:
    """Goods, freight and order rows per batch and sales channel."""
    return orders.groupBy("report_date", "marketplace").agg(
        money_sum(F.col("total_com_ipi")).alias("total_com_ipi"),
        money_sum(F.col("frete")).alias("frete"),
        F.count(F.lit(1)).alias("orders"),
    )


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order keys held by two or more ERP order rows of a batch; these make joins fan out."""
    return (
        orders.groupBy("report_date", "cod_pedido_comprador_num")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def duplicated_order_rows(orders: DataFrame) -> DataFrame:
    """The ERP order rows behind every duplicated key, with the number of rows holding it.

    Counting is a partial aggregation (a hot key collapses map-side) and the join back is an
    inner join, whose skewed partitions adaptive execution splits; a window over the key would
    instead put all rows of a hot key into one task.
    """
    keys = ["report_date", "cod_pedido_comprador_num"]
    dups = duplicate_order_keys(orders).withColumnRenamed("rows", "key_rows")
    return orders.join(dups, keys, "inner").select(*ERP_ORDER_COLUMNS, "key_rows")
