"""What marketplaces pay out and charge: proceeds of each order, days on which a commission rate changed, charges beside the rate of their
day, and orders charged another percentage than agreed."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import id_to_string, money_sum, parse_br_date, parse_decimal_comma, strip_order_suffix
from tally.operators import ledgers
from tally.operators.change_points import level_starts
from tally.operators.erp import erp_orders
from tally.plans.open_items import owned_orders
from tally.plans.profiles import PROFILES
from tally.plans.reconciliation import settlement
from tally.sources.tables import read_erp, read_lines
from tally.types import MONEY
from tally.workspace import stored

#: Of each marketplace: the lines that its reconciliation uses, their order key and the money booked.
BOOKED = {
    "b2w": (ledgers.b2w_lines, "entrega", "valor"),
    "carrefour": (lambda lines: ledgers.dedupe_carrefour(ledgers.carrefour_lines(lines)), "numero_pedido", "amount"),
    "colombo": (ledgers.colombo_lines, "numero_entrega", "valor"),
    "viavarejo": (ledgers.viavarejo_lines, "numero_pedido", "valor_repasse"),
    "zoom": (ledgers.zoom_lines, "numero_pedido", "valor_repasse"),
}

#: Of each marketplace: order key, commission, sale, and the order's date where the ledger has one.
CHARGES = {
    "b2w": ("entrega", "comissao", "venda_marketplace", "data_pedido"),
    "carrefour": ("cod_pedido", "taxas_de_comissao", "valor_do_pedido", None),
    "colombo": ("numero_entrega", "comissao", "venda_marketplace", "data_pedido"),
    "viavarejo": ("numero_pedido", "valor_comissao_aplicado", "valor_transacao", None),
    "zoom": ("numero_pedido", "valor_comissao", "valor_ciclo", None),
}


def commission_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and commission of every settled order that has both: marketplace, day, order_key, sale,
    commission and their ratio. The day is the order's, or that of the batch if the ledger has none."""
    parts = []
    for name, (key, commission, sale, day) in CHARGES.items():
        batch = F.to_date("report_date")
        if name == "colombo":
            ordered = F.coalesce(parse_br_date(F.col(day)), F.try_to_date(day, "yyyy-MM-dd"), batch)
        else:
            ordered = F.coalesce(F.col(day), batch) if day else batch
        parts.append(settlement(spark, data_dir, name).select(
            F.lit(name).alias("marketplace"), ordered.alias("day"), F.col(key).alias("order_key"),
            F.col(sale).cast(MONEY).alias("sale"), F.abs(F.col(commission)).cast(MONEY).alias("commission"),
        ))
    charges = reduce(DataFrame.unionByName, parts).where("sale <> 0 and commission <> 0")
    return charges.withColumn("ratio", F.abs(F.col("commission").cast("double") / F.col("sale").cast("double")))


def _periods(group: pa.Table) -> pa.Table:
    days = group.sort_by("day")
    count, total, squares = (days.column(c).to_numpy().astype(float) for c in ("orders", "total", "squares"))
    starts = level_starts(count, total, squares)
    rates = np.add.reduceat(total, starts) / np.add.reduceat(count, starts)
    day = days.column("day").combine_chunks()
    return pa.table({
        "marketplace": days.column("marketplace").combine_chunks().take(pa.array(starts)), "since": day.take(pa.array(starts)),
        "until": day.take(pa.array([*(s - 1 for s in starts[1:]), len(day) - 1])),
        "orders": np.add.reduceat(count, starts).astype(np.int64), "rate": rates,
        "rate_before": pa.array([None, *rates[:-1]], pa.float64()),
    })


def rate_periods(charges: DataFrame) -> DataFrame:
    """Periods of one commission rate: marketplace, since, until, orders, rate and rate_before.

    Days are summed up first, so a task sees one row per day. Charges above the whole sale are refunds
    or fees, not rates, and take no part.
    """
    ratio = F.col("ratio")
    daily = charges.where(ratio <= 1).groupBy("marketplace", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(ratio).alias("total"), F.sum(ratio * ratio).alias("squares")
    )
    return daily.groupBy("marketplace").applyInArrow(
        _periods, "marketplace string, since date, until date, orders long, rate double, rate_before double"
    )


def commission_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a marketplace charged one rate. ``since`` is the day of a change wherever
    ``rate_before`` is set."""
    return rate_periods(commission_charges(spark, data_dir))


def within_periods(rows: DataFrame, periods: DataFrame, by: str, day: str) -> DataFrame:
    """``rows`` with the columns of each period of the same ``by`` that holds their ``day``.

    ``periods`` has ``since`` and ``until``, both included. It is filed under every month it touches,
    so rows only meet the periods of their own month.
    """
    months = F.sequence(F.trunc("since", "month"), F.col("until"), F.expr("interval 1 month"))
    filed = periods.where("since <= until").withColumn("_month", F.explode(months))
    return rows.withColumn("_month", F.trunc(day, "month")).join(filed, [by, "_month"]).where(
        F.col(day).between(F.col("since"), F.col("until"))
    ).drop("_month")


def charges_at_valid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commission beside what the rate valid on its day would give."""
    charges = stored(commission_charges(spark, data_dir), "commission-charges")
    periods = rate_periods(charges).select("marketplace", "since", "until", F.col("rate").alias("valid_rate"))
    due = F.round(F.abs("sale") * F.col("valid_rate").cast("decimal(9,8)"), 2).cast(MONEY)
    return within_periods(charges, periods, "marketplace", "day").withColumn("due", due).select(
        "marketplace", "order_key", "day", "sale", "commission", "valid_rate", "due",
        (F.col("commission") - F.col("due")).cast(MONEY).alias("difference"),
    )


def commission_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Via Varejo orders whose commission departs from the agreed percentage.

    Cancellations and adjustments count with their signs. Orders with an amount that is missing or
    does not parse cannot be judged. Half a cent per line is rounding.
    """
    lines = read_lines(spark, data_dir, "viavarejo_ledger").where("numero_pedido is not null")
    sale, charged, percent = (
        parse_decimal_comma(F.col(c)) for c in ("valor_transacao", "valor_comissao_aplicado", "valor_comissao_original")
    )
    parsed = lines.dropDuplicates(["report_date", "source_file", "line_no"]).select(
        id_to_string(F.col("numero_pedido")).alias("numero_pedido"), sale.alias("sale"), charged.alias("charged"), percent.alias("percent")
    )
    # Amounts and percentages have two places each, so their products are whole ten-thousandths.
    agreed = F.sum((F.col("sale") * F.col("percent")).cast("decimal(28,4)")) * F.lit(Decimal("0.01"))
    orders = parsed.groupBy("numero_pedido").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(F.col("sale")).alias("sales"), money_sum(F.col("charged")).alias("charged"),
        agreed.cast("decimal(24,6)").alias("agreed"), F.count_if(F.expr("sale is null or charged is null or percent is null")).alias("unclear"),
    ).where("unclear = 0")
    difference = (F.col("charged") - F.col("agreed")).cast("decimal(24,6)")
    return orders.withColumn("difference", difference).where(F.abs("difference") > F.lit(Decimal("0.005")) * F.col("lines")).drop("unclear")


def order_net_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order was invoiced at, what its marketplace paid out for it, and what it kept.

    Every amount booked counts, whatever its type. Both sides are stacked and summed by order, so an
    order or account with very many lines is summed up before anything is shuffled.
    """
    none = F.lit(None).cast(MONEY)
    sides = [owned_orders(erp_orders(read_erp(spark, data_dir))).select(
        F.col("owner").alias("marketplace"), F.col("key").alias("order_key"), F.col("total_filial_fup").alias("invoiced"), none.alias("proceeds")
    )]
    for name, (used_lines, key, amount) in BOOKED.items():
        order_key = strip_order_suffix(F.col(key)) if name == "carrefour" else F.col(key)
        sides.append(used_lines(read_lines(spark, data_dir, PROFILES[name].ledger)).select(
            F.lit(name).alias("marketplace"), order_key.alias("order_key"), none.alias("invoiced"),
            F.coalesce(F.col(amount), F.lit(0)).cast(MONEY).alias("proceeds"),
        ))
    sums = reduce(DataFrame.unionByName, sides).groupBy("marketplace", "order_key").agg(
        F.sum("invoiced").cast(MONEY).alias("invoiced"), F.sum("proceeds").cast(MONEY).alias("proceeds")
    )
    return sums.withColumn("retained", (F.col("invoiced") - F.col("proceeds")).cast(MONEY))
