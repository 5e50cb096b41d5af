"""Settlement-side preparation for each marketplace ledger.

Every function takes raw ledger lines (lineage plus text fields) and returns the table the
reconciliation joins. Entry types become fixed columns through conditional sums, which is what a
pivot computes, but with a schema that does not depend on the data and without a discovery pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import (
    id_to_string,
    integer_id,
    money_sum,
    parse_br_date,
    parse_br_money,
    parse_decimal_comma,
    parse_dot_decimal,
    parse_integer,
    rate,
    strip_order_suffix,
)
from tally.functions.money import is_unparsed
from tally.operators.validity import REJECT, keep_valid
from tally.types import MONEY

# Entry types with a column of their own, per ledger (exact text).
B2W_SALE = "Venda Marketplace"
B2W_FREIGHT = "Frete B2W Entrega"
B2W_COMMISSION = "Comissão"
CARREFOUR_GOODS = "Valor do pedido"
CARREFOUR_SHIPPING = "Valor do envio do pedido"
CARREFOUR_COMMISSION = "Taxas de comissão"
COLOMBO_SALE = "Venda Marketplace"
COLOMBO_COMMISSION = "Comissão"
VIAVAREJO_CANCELLATION = "CANCELAMENTO"
VIAVAREJO_SALE = "VENDA"

VIAVAREJO_AMOUNTS = [
    "valor_transacao", "valor_comissao_aplicado", "valor_comissao_original", "valor_repasse",
]
ZOOM_AMOUNTS = ["valor_ciclo", "valor_comissao", "valor_repasse"]


def _sum_of(entry: Column, value: Column, entry_type: str) -> Column:
    return money_sum(F.when(entry == entry_type, value))


def _sum_other(entry: Column, value: Column, entry_types: list[str]) -> Column:
    return money_sum(F.when(~entry.isin(*entry_types), value))


def _keys(by_batch: bool, *names: str) -> list[str]:
    return (["report_date"] if by_batch else []) + list(names)


# --------------------------------------------------------------------------- B2W


def b2w_lines(ledger: DataFrame, on_error: str = REJECT, also: tuple[str, ...] = ()) -> DataFrame:
    """Kept B2W lines with parsed date, delivery key and amount, and the columns ``also``.

    A blank delivery becomes '-1'; a delivery that is not an integer, a blank entry type or an
    amount or date that does not parse rejects the line. Lines without store or order date are
    dropped.
    """
    entrega = F.col("entrega")
    delivery = F.when(entrega.isNull(), F.lit("-1")).otherwise(integer_id(entrega))
    amount = parse_br_money(F.col("valor"))
    ordered = parse_br_date(F.col("data_pedido"))
    bad = (
        F.col("lancamento").isNull()
        | is_unparsed(entrega, delivery)
        | is_unparsed(F.col("valor"), amount)
        | is_unparsed(F.col("data_pedido"), ordered)
    )
    kept = lines_with_keys(ledger, "nome_fantasia", "data_pedido")
    kept = keep_valid(kept, bad, "B2W ledger", on_error)
    return kept.select(
        "report_date", "source_file", "line_no", "nome_fantasia",
        ordered.alias("data_pedido"), "ref_pedido", delivery.alias("entrega"),
        "lancamento", amount.alias("valor"), *also,
    )


def lines_with_keys(lines: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return lines.where(cond)


def pivot_b2w(
    ledger: DataFrame, *, by_batch: bool = True, on_error: str = REJECT, other: bool = False
) -> DataFrame:
    """One row per delivery group with the summed amount of each main entry type."""
    lines = b2w_lines(ledger, on_error)
    entry, value = F.col("lancamento"), F.col("valor")
    sums = [
        _sum_of(entry, value, B2W_SALE).alias("venda_marketplace"),
        _sum_of(entry, value, B2W_FREIGHT).alias("frete_b2w_entrega"),
        _sum_of(entry, value, B2W_COMMISSION).alias("comissao"),
    ]
    if other:
        sums.append(
            _sum_other(entry, value, [B2W_SALE, B2W_FREIGHT, B2W_COMMISSION]).alias("other_entries")
        )
    keys = _keys(by_batch, "nome_fantasia", "data_pedido", "ref_pedido", "entrega")
    return lines.groupBy(*keys).agg(*sums)


def b2w_entry_type_totals(ledger: DataFrame, on_error: str = REJECT) -> DataFrame:
    """Total amount and line count per batch and entry type over the kept lines."""
    return b2w_lines(ledger, on_error).groupBy("report_date", "lancamento").agg(
        money_sum(F.col("valor")).alias("total"), F.count(F.lit(1)).alias("lines")
    )


def b2w_entry_types(ledger: DataFrame) -> DataFrame:
    """Distinct entry types of each batch, sorted by code point and comma-joined."""
    types = F.array_sort(F.collect_set("lancamento"))
    return ledger.groupBy("report_date").agg(
        F.array_join(types, ", ").alias("entry_types"), F.size(types).cast("int").alias("types")
    )


def positive_sales(pivot: DataFrame) -> DataFrame:
    """Sales per order reference and delivery with freight added back, keeping positive sales."""
    regrouped = pivot.groupBy("report_date", "ref_pedido", "entrega").agg(
        money_sum(F.col("venda_marketplace")).alias("venda_marketplace"),
        money_sum(F.col("frete_b2w_entrega")).alias("frete_b2w_entrega"),
    )
    return regrouped.withColumn(
        "total", (F.col("venda_marketplace") + F.col("frete_b2w_entrega")).cast(MONEY)
    ).where(F.col("venda_marketplace") > 0)


# --------------------------------------------------------------------- Carrefour


def carrefour_lines(ledger: DataFrame, on_error: str = REJECT) -> DataFrame:
    """Carrefour lines with an order number and a parsed amount (null when blank)."""
    amount = parse_dot_decimal(F.col("quantidade_paga"))
    bad = F.col("tipo").isNull() | is_unparsed(F.col("quantidade_paga"), amount)
    kept = keep_valid(lines_with_keys(ledger, "numero_pedido"), bad, "Carrefour ledger", on_error)
    return kept.select(
        "report_date", "source_file", "line_no", "numero_pedido", "tipo", amount.alias("amount")
    )


def dedupe_carrefour(lines: DataFrame, *, by_batch: bool = True) -> DataFrame:
    """One line per (batch, raw order number, type, amount); nulls compare equal.

    This also collapses genuine equal charges of one order, which is the rule of the report.
    """
    return lines.select(*_keys(by_batch, "numero_pedido", "tipo", "amount")).distinct()


def carrefour_dedupe_counts(ledger: DataFrame) -> DataFrame:
    """How many raw lines share each deduplication identity (batch, raw order number, type,
    parsed amount). Lines whose amount does not parse are left out; a blank type is an identity
    of its own here, although the reconciliation rejects such lines afterwards."""
    amount = parse_dot_decimal(F.col("quantidade_paga"))
    lines = lines_with_keys(ledger, "numero_pedido").where(
        ~is_unparsed(F.col("quantidade_paga"), amount)
    )
    return lines.groupBy("report_date", "numero_pedido", "tipo", amount.alias("amount")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def pivot_carrefour(
    ledger: DataFrame, *, by_batch: bool = True, on_error: str = REJECT, other: bool = False
) -> DataFrame:
    """One row per order with goods, shipping, commission and both commission rates."""
    lines = dedupe_carrefour(carrefour_lines(ledger, on_error), by_batch=by_batch)
    entry = F.col("tipo")
    value = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    sums = [
        _sum_of(entry, value, CARREFOUR_GOODS).alias("valor_do_pedido"),
        _sum_of(entry, value, CARREFOUR_SHIPPING).alias("valor_do_envio_do_pedido"),
        _sum_of(entry, value, CARREFOUR_COMMISSION).alias("taxas_de_comissao"),
    ]
    if other:
        sums.append(
            _sum_other(entry, value, [CARREFOUR_GOODS, CARREFOUR_SHIPPING, CARREFOUR_COMMISSION])
            .alias("other_entries")
        )
    grouped = lines.withColumn("cod_pedido", strip_order_suffix(F.col("numero_pedido"))).groupBy(
        *_keys(by_batch, "cod_pedido")
    ).agg(*sums)
    goods, shipping = F.col("valor_do_pedido"), F.col("valor_do_envio_do_pedido")
    return grouped.withColumns(
        {
            "percentual_comissao_sem_frete": rate(F.col("taxas_de_comissao"), goods),
            "percentual_comissao_com_frete": rate(
                F.col("taxas_de_comissao"), (goods + shipping).cast(MONEY)
            ),
        }
    )


# ----------------------------------------------------------------------- Colombo


def colombo_lines(ledger: DataFrame, on_error: str = REJECT) -> DataFrame:
    """Colombo lines with a delivery number, order date and instalment count, parsed."""
    amount = parse_dot_decimal(F.col("valor"))
    count = parse_integer(F.col("parcelas_total"))
    bad = (
        F.col("tipo_lancamento").isNull()
        | is_unparsed(F.col("valor"), amount)
        | is_unparsed(F.col("parcelas_total"), count)
    )
    kept = lines_with_keys(ledger, "numero_entrega", "data_pedido", "parcelas_total")
    kept = keep_valid(kept, bad, "Colombo ledger", on_error)
    return kept.select(
        "report_date", "source_file", "line_no",
        id_to_string(F.col("numero_pedido")).alias("numero_pedido"),
        id_to_string(F.col("numero_entrega")).alias("numero_entrega"),
        "data_pedido", count.alias("parcelas_total"), "tipo_lancamento", amount.alias("valor"),
    )


def pivot_colombo(
    ledger: DataFrame, *, by_batch: bool = True, on_error: str = REJECT, other: bool = False
) -> DataFrame:
    """One row per delivery group: sale, commission, instalment total and commission rate.

    ``total`` scales the summed sale by the instalment count, so two instalments of one batch
    overstate it; that is the rule of the report.
    """
    lines = colombo_lines(ledger, on_error)
    entry, value = F.col("tipo_lancamento"), F.col("valor")
    sums = [
        _sum_of(entry, value, COLOMBO_SALE).alias("venda_marketplace"),
        _sum_of(entry, value, COLOMBO_COMMISSION).alias("comissao"),
    ]
    if other:
        sums.append(_sum_other(entry, value, [COLOMBO_SALE, COLOMBO_COMMISSION]).alias("other_entries"))
    keys = _keys(by_batch, "numero_pedido", "numero_entrega", "data_pedido", "parcelas_total")
    grouped = lines.groupBy(*keys).agg(*sums)
    sale = F.col("venda_marketplace")
    return grouped.withColumns(
        {
            "total": (sale * F.col("parcelas_total")).cast(MONEY),
            "percentual_comissao": rate(F.col("comissao"), sale),
        }
    )


# -------------------------------------------------------------------- Via Varejo


def viavarejo_lines(ledger: DataFrame, on_error: str = REJECT) -> DataFrame:
    """Via Varejo lines with normalised order number and parsed comma-decimal amounts."""
    parsed = {c: parse_decimal_comma(F.col(c)) for c in VIAVAREJO_AMOUNTS}
    bad = F.lit(False)
    for c, p in parsed.items():
        bad = bad | is_unparsed(F.col(c), p)
    kept = keep_valid(ledger, bad, "Via Varejo ledger", on_error)
    return kept.select(
        "report_date", "source_file", "line_no",
        id_to_string(F.col("numero_pedido")).alias("numero_pedido"),
        "tipo_transacao", *[p.alias(c) for c, p in parsed.items()],
    )


def net_viavarejo(
    ledger: DataFrame, *, by_batch: bool = True, on_error: str = REJECT, lines: bool = False
) -> DataFrame:
    """The four amounts netted per order over all transaction types (a null order is one group)."""
    sums = [money_sum(F.col(c)).alias(c) for c in VIAVAREJO_AMOUNTS]
    if lines:
        sums.append(F.count(F.lit(1)).alias("lines"))
    return viavarejo_lines(ledger, on_error).groupBy(*_keys(by_batch, "numero_pedido")).agg(*sums)


def cancelled_viavarejo(ledger: DataFrame) -> DataFrame:
    """Orders of a batch with a cancellation line, their net amounts and whether a sale exists."""
    kind = F.col("tipo_transacao")
    grouped = viavarejo_lines(ledger).groupBy("report_date", "numero_pedido").agg(
        F.count(F.when(kind == VIAVAREJO_CANCELLATION, 1)).alias("cancel_lines"),
        F.coalesce(F.max(kind == VIAVAREJO_SALE), F.lit(False)).alias("has_sale"),
        money_sum(F.col("valor_transacao")).alias("valor_transacao"),
        money_sum(F.col("valor_repasse")).alias("valor_repasse"),
    )
    return grouped.where(F.col("cancel_lines") > 0)


# -------------------------------------------------------------------------- Zoom


def zoom_lines(ledger: DataFrame, on_error: str = REJECT) -> DataFrame:
    """Zoom payment-cycle lines, one by one: integer order number and BR money amounts."""
    number = integer_id(F.col("numero_pedido"))
    parsed = {c: parse_br_money(F.col(c)) for c in ZOOM_AMOUNTS}
    bad = is_unparsed(F.col("numero_pedido"), number)
    for c, p in parsed.items():
        bad = bad | is_unparsed(F.col(c), p)
    kept = keep_valid(lines_with_keys(ledger, "numero_pedido"), bad, "Zoom ledger", on_error)
    return kept.select(
        "report_date", "source_file", "line_no", number.alias("numero_pedido"),
        *[p.alias(c) for c, p in parsed.items()],
    )
