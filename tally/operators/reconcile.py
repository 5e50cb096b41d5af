"""Reconciliation joins and match rules, one per marketplace.

Every reconciliation joins the ERP order table with a prepared settlement table on the batch and
the order key, keeps unmatched rows as the profile requires, and adds ``total_igual`` (the
profile's match rule, false when a side is missing) and ``status``: ``matched``, ``mismatch``,
``erp_only`` or ``settlement_only``. A key held by several rows on either side fans out into one
row per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.erp import B2W_CHANNELS, ERP_ORDER_COLUMNS
from tally.operators.joins import outer_join

HAS_ERP = "_has_erp"
HAS_SETTLEMENT = "_has_settlement"
_SETTLEMENT_BATCH = "_settlement_report_date"

B2W_COLUMNS = [
    "nome_fantasia", "data_pedido", "ref_pedido", "entrega",
    "venda_marketplace", "frete_b2w_entrega", "comissao",
]
CARREFOUR_COLUMNS = [
    "cod_pedido", "valor_do_pedido", "valor_do_envio_do_pedido", "taxas_de_comissao",
    "percentual_comissao_sem_frete", "percentual_comissao_com_frete",
]
COLOMBO_COLUMNS = [
    "numero_pedido", "numero_entrega", "data_pedido", "parcelas_total",
    "venda_marketplace", "comissao", "total", "percentual_comissao",
]
VIAVAREJO_COLUMNS = [
    "numero_pedido", "valor_transacao", "valor_comissao_aplicado", "valor_comissao_original",
    "valor_repasse",
]
ZOOM_COLUMNS = ["source_file", "line_no", "numero_pedido", "valor_ciclo", "valor_comissao", "valor_repasse"]


def status_of(total_igual: Column, has_erp: Column, has_settlement: Column) -> Column:
    return (
        F.when(total_igual, F.lit("matched"))
        .when(~has_settlement, F.lit("erp_only"))
        .when(~has_erp, F.lit("settlement_only"))
        .otherwise(F.lit("mismatch"))
    )


def join_sides(
    erp: DataFrame,
    settlement: DataFrame,
    settlement_key: str,
    how: str,
    *,
    by_batch: bool = True,
) -> DataFrame:
    """Join ERP orders and settlement rows on (batch, order key) with presence markers."""
    e = erp.withColumn(HAS_ERP, F.lit(True))
    s = settlement.withColumn(HAS_SETTLEMENT, F.lit(True))
    on = [("cod_pedido_comprador_num", settlement_key)]
    if by_batch:
        s = s.withColumnRenamed("report_date", _SETTLEMENT_BATCH)
        on = [("report_date", _SETTLEMENT_BATCH)] + on
    joined = outer_join(e, s, on, how)
    if by_batch:
        joined = joined.withColumn(
            "report_date", F.coalesce(F.col("report_date"), F.col(_SETTLEMENT_BATCH))
        ).drop(_SETTLEMENT_BATCH)
    return joined.withColumns(
        {
            HAS_ERP: F.coalesce(F.col(HAS_ERP), F.lit(False)),
            HAS_SETTLEMENT: F.coalesce(F.col(HAS_SETTLEMENT), F.lit(False)),
        }
    )


def finish(joined: DataFrame, rule: Column, settlement_columns: list[str], *, by_batch: bool = True,
           keep_presence: bool = False) -> DataFrame:
    """Add ``total_igual`` and ``status`` and put the columns in report order."""
    has_erp, has_settlement = F.col(HAS_ERP), F.col(HAS_SETTLEMENT)
    total_igual = F.coalesce(has_erp & has_settlement & rule, F.lit(False))
    erp_cols = [c for c in ERP_ORDER_COLUMNS if by_batch or c != "report_date"]
    extra = [HAS_ERP, HAS_SETTLEMENT] if keep_presence else []
    return joined.withColumn("total_igual", total_igual).select(
        *erp_cols, *settlement_columns, "total_igual",
        status_of(F.col("total_igual"), has_erp, has_settlement).alias("status"),
        *extra,
    )


Accessor = Callable[[str], Column]


@dataclass(frozen=True)
class MatchSpec:
    """How one marketplace is matched: which ERP channels take part (None: all), the
    settlement key, the join type, the rule (a function of an accessor for settlement columns)
    and the settlement columns of the report."""

    name: str
    channels: tuple[str, ...] | None
    key: str
    how: str
    rule: Callable[[Accessor], Column]
    columns: list[str]


SPECS: dict[str, MatchSpec] = {
    "b2w": MatchSpec(
        "b2w", tuple(B2W_CHANNELS), "entrega", "full_outer",
        lambda s: F.col("total_filial_fup") == s("venda_marketplace"), B2W_COLUMNS,
    ),
    "carrefour": MatchSpec(
        "carrefour", ("CARREFOUR",), "cod_pedido", "full_outer",
        lambda s: (F.col("total_com_ipi") == s("valor_do_pedido"))
        & (F.col("frete") == s("valor_do_envio_do_pedido")),
        CARREFOUR_COLUMNS,
    ),
    "colombo": MatchSpec(
        "colombo", ("COLOMBO",), "numero_entrega", "full_outer",
        lambda s: F.col("total_filial_fup") == s("total"), COLOMBO_COLUMNS,
    ),
    # ERP orders without a settlement partner are left out, and the ERP side is not filtered by
    # channel: an order of another channel with the same number still pairs.
    "viavarejo": MatchSpec(
        "viavarejo", None, "numero_pedido", "right_outer",
        lambda s: F.abs(F.col("total_filial_fup")) == F.abs(s("valor_transacao")), VIAVAREJO_COLUMNS,
    ),
    "zoom": MatchSpec(
        "zoom", ("ZOOM",), "numero_pedido", "full_outer",
        lambda s: s("valor_ciclo") == F.col("total_filial_fup"), ZOOM_COLUMNS,
    ),
}


def reconcile_one(spec: MatchSpec, erp: DataFrame, settlement: DataFrame, *, by_batch: bool = True,
                  keep_presence: bool = False) -> DataFrame:
    """One marketplace: channel filter, join on (batch, key), rule and status."""
    orders = erp if spec.channels is None else erp.where(F.col("marketplace").isin(*spec.channels))
    joined = join_sides(orders, settlement, spec.key, spec.how, by_batch=by_batch)
    return finish(joined, spec.rule(F.col), spec.columns, by_batch=by_batch, keep_presence=keep_presence)


def reconcile_b2w(erp: DataFrame, pivot: DataFrame, *, by_batch: bool = True,
                  keep_presence: bool = False) -> DataFrame:
    """ERP orders of the four B2W channels against the B2W delivery groups (full outer)."""
    return reconcile_one(SPECS["b2w"], erp, pivot, by_batch=by_batch, keep_presence=keep_presence)


def reconcile_carrefour(erp: DataFrame, pivot: DataFrame, *, keep_presence: bool = False) -> DataFrame:
    """Carrefour orders against Carrefour settlement orders: goods and freight compared apart."""
    return reconcile_one(SPECS["carrefour"], erp, pivot, keep_presence=keep_presence)


def reconcile_colombo(erp: DataFrame, pivot: DataFrame, *, keep_presence: bool = False) -> DataFrame:
    """Colombo orders against delivery groups; one instalment times the count is the total."""
    return reconcile_one(SPECS["colombo"], erp, pivot, keep_presence=keep_presence)


def reconcile_viavarejo(erp: DataFrame, net: DataFrame, *, keep_presence: bool = False) -> DataFrame:
    """Every settled Via Varejo order against ERP orders of any channel, sign ignored."""
    return reconcile_one(SPECS["viavarejo"], erp, net, keep_presence=keep_presence)


def reconcile_zoom(erp: DataFrame, lines: DataFrame, *, keep_presence: bool = False) -> DataFrame:
    """Zoom ERP orders against payment-cycle lines one by one (no aggregation)."""
    return reconcile_one(SPECS["zoom"], erp, lines, keep_presence=keep_presence)
