"""What is still open after reconciling: unsettled sales by age, likely partners of orphaned rows, and
payments shared out over the invoices of one order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import money_sum, parse_br_money
from tally.functions.money import is_unparsed
from tally.operators.erp import erp_orders
from tally.operators.joins import outer_join
from tally.operators.validity import keep_valid
from tally.plans.profiles import PROFILES
from tally.plans.reconciliation import b2w_history_reconcile, settlement
from tally.sources.tables import ERP_FIELDS, LINEAGE, read_erp, read_lines, read_table
from tally.types import MONEY
from tally.workspace import stored

# -------------------------------------------------------------------- unsettled sales


def owned_orders(orders: DataFrame) -> DataFrame:
    """ERP orders of the five marketplaces' own channels, with ``owner`` and the ``key`` that the
    marketplace settles them by."""
    parts = []
    for name, p in PROFILES.items():
        key = F.col("cod_pedido_comprador_num")
        if name == "carrefour":
            key = F.substring_index(key, "-", 1)
        channels = p.erp_channels or (name.upper(),)
        parts.append(orders.where(F.col("marketplace").isin(*channels)).select(F.lit(name).alias("owner"), key.alias("key"), "*"))
    return reduce(DataFrame.unionByName, parts)


def open_orders_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced sales of each batch that were still unsettled after every later batch.

    An order leaves the open ones with the first batch that holds a settlement of its key, so one
    join with the first settlement of each key is enough; the rest are running sums over batches.
    """
    owned = owned_orders(erp_orders(read_erp(spark, data_dir)))
    settled, batches = [], []
    for name, p in PROFILES.items():
        marketplace = F.lit(name).alias("marketplace")
        settled.append(settlement(spark, data_dir, name).select(
            marketplace, F.col(p.settlement_key).alias("key"), "report_date"
        ))
        for lines in (read_erp(spark, data_dir), read_lines(spark, data_dir, p.ledger)):
            batches.append(lines.select(marketplace, F.col("report_date").alias("as_of_report_date")))

    by_key = owned.groupBy(F.col("owner").alias("marketplace"), F.col("report_date").alias("erp_report_date"), "key").agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("total_filial_fup")).alias("invoiced")
    )
    first = reduce(DataFrame.unionByName, settled).groupBy("marketplace", "key").agg(
        F.min("report_date").alias("settled_in")
    )
    # One row per (marketplace, batch, batch that settled it): bounded by the number of batches.
    closed = stored(by_key.join(first, ["marketplace", "key"], "left").groupBy(
        "marketplace", "erp_report_date", F.greatest("settled_in", "erp_report_date").alias("as_of_report_date"),
        F.col("settled_in").isNotNull().alias("is_settled"),
    ).agg(F.sum("orders").alias("n"), money_sum(F.col("invoiced")).alias("amount")), "settled-sales")
    totals = closed.groupBy("marketplace", "erp_report_date").agg(
        F.sum("n").alias("orders"), money_sum(F.col("amount")).alias("invoiced")
    )
    dates = reduce(DataFrame.unionByName, batches).distinct()
    grid = totals.join(dates, "marketplace").where(F.col("as_of_report_date") >= F.col("erp_report_date"))
    so_far = Window.partitionBy("marketplace", "erp_report_date").orderBy("as_of_report_date")
    steps = grid.join(
        closed.where("is_settled").drop("is_settled"), ["marketplace", "erp_report_date", "as_of_report_date"], "left"
    )
    return steps.select(
        "marketplace", "erp_report_date", "as_of_report_date", "orders", "invoiced",
        (F.col("orders") - F.coalesce(F.sum("n").over(so_far), F.lit(0))).alias("open_orders"),
        (F.col("invoiced") - F.coalesce(F.sum("amount").over(so_far), F.lit(0))).cast(MONEY).alias("open_total"),
    )


# ------------------------------------------------------------------ orphaned B2W rows


def _near_days(day: str) -> Column:
    return F.explode(F.array(*[F.date_add(day, n) for n in (-1, 0, 1)]))


def _partners(rows: DataFrame, amount: str, day: str, name: str) -> DataFrame:
    """Rows of an amount dated within a day of each day."""
    counted = rows.groupBy(F.col(amount).alias("amount"), day).agg(F.count(F.lit(1)).alias("n"))
    return counted.select("amount", "n", _near_days(day).alias("day")).groupBy("amount", "day").agg(
        F.sum("n").alias(name)
    )


def orphan_pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W settlements without an order and invoices without a settlement that agree in amount and,
    to a day, in date. Invoices without any buyer code take part as well."""
    history = stored(b2w_history_reconcile(spark, data_dir), "b2w-history")
    invoice = ["cod_pedido_comprador", "nota_fiscal", "dt_abertura", "total_filial_fup"]
    no_code = erp_orders(read_erp(spark, data_dir), by_batch=False).where(F.col("cod_pedido_comprador") == "")
    invoices = stored(
        history.where(F.col("status") == "erp_only").select(*invoice).unionByName(no_code.select(*invoice)),
        "open-invoices",
    )
    payments = history.where((F.col("status") == "settlement_only") & (F.col("venda_marketplace") > 0)).select(
        "nome_fantasia", "data_pedido", "ref_pedido", "entrega", F.col("venda_marketplace").alias("amount")
    )
    found = payments.join(
        _partners(invoices, "total_filial_fup", "dt_abertura", "invoices_for_settlement")
        .withColumnRenamed("day", "data_pedido"), ["amount", "data_pedido"],
    )
    wanted = invoices.withColumn("amount", F.col("total_filial_fup")).join(
        _partners(payments, "amount", "data_pedido", "settlements_for_invoice")
        .withColumnRenamed("day", "dt_abertura"), ["amount", "dt_abertura"],
    )
    pairs = found.withColumn("dt_abertura", _near_days("data_pedido")).join(wanted, ["amount", "dt_abertura"])
    return pairs.select(
        "cod_pedido_comprador", "nota_fiscal", "dt_abertura", "nome_fantasia", "data_pedido", "ref_pedido",
        "entrega", "total_filial_fup", "invoices_for_settlement", "settlements_for_invoice",
    )


# --------------------------------------------------------------- payments by invoice

BLOCKS = 1024


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("decimal(19,0)")


def _whole_share(part: Column, paid: Column, total: Column) -> Column:
    """The cents of ``part * paid / total``, rounded down, in exact arithmetic."""
    flip = F.when(total < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(1,0)")
    product, divisor = (part * paid * flip).cast("decimal(38,0)"), F.abs(total).cast("decimal(38,0)")
    rest = F.pmod(product, divisor)
    return ((product - rest) / divisor).cast("decimal(18,0)")


def allocate_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's payments shared out over its invoices in proportion to their totals.

    ``invoices`` are ERP orders without batches, ``payments`` holds ``order_key`` and ``valor``. Every
    invoice gets the whole cents by which its order's running share grows, so shares are less than a
    cent off and add up exactly. One order may hold a large part of all invoices: running sums are
    taken within 1024 blocks of an order, and blocks are then shifted by what lies before them.
    """
    identity = ["cod_pedido_comprador", "nota_fiscal", "dt_abertura"]
    block = F.pmod(F.xxhash64(*identity), F.lit(BLOCKS)).alias("block")
    rows = stored(
        invoices.select(F.col("cod_pedido_comprador_num").alias("order_key"), block, *identity, "total_filial_fup"),
        "invoices",
    )
    sums = rows.groupBy("order_key", "block").agg(money_sum(F.col("total_filial_fup")).alias("in_block"))
    order = Window.partitionBy("order_key")
    before = order.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.select(
        "order_key", "block", F.coalesce(F.sum("in_block").over(before), F.lit(0)).cast(MONEY).alias("before"),
        F.sum("in_block").over(order).cast(MONEY).alias("order_total"),
    )
    paid = payments.groupBy(F.col("order_key").alias("paid_key")).agg(money_sum(F.col("valor")).alias("order_paid"))
    orders = outer_join(stored(blocks, "order-blocks"), stored(paid, "order-payments"),
                        [("order_key", "paid_key")], "full_outer")
    within = Window.partitionBy("order_key", "block").orderBy(*identity).rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumn("up_to", F.sum("total_filial_fup").over(within).cast(MONEY))
    invoiced = running.join(orders.drop("paid_key"), ["order_key", "block"]).withColumns({
        "end": (F.col("before") + F.col("up_to")).cast(MONEY),
        "start": (F.col("before") + F.col("up_to") - F.col("total_filial_fup")).cast(MONEY),
    })
    share = [_whole_share(_cents(edge), _cents("order_paid"), _cents("order_total")) for edge in ("end", "start")]
    shared = invoiced.select(
        "order_key", *identity, "total_filial_fup", "order_total", "order_paid",
        F.when(F.col("order_paid").isNull(), "erp_only").when(F.col("order_total") == F.col("order_paid"), "matched")
        .otherwise("mismatch").alias("status"),
        F.when(F.col("order_total") != 0, (share[0] - share[1]) / 100).cast(MONEY).alias("allocated"),
    )
    unbilled = orders.where(F.col("order_key").isNull()).select(
        F.col("paid_key").alias("order_key"), "order_paid", F.lit("settlement_only").alias("status")
    )
    return shared.unionByName(unbilled, allowMissingColumns=True)


def allocate_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """MEGALOJA's payments by invoice; all its store-pickup sales share one order number."""
    erp = read_table(spark, data_dir, "megaloja_erp_lines").select(*LINEAGE, *ERP_FIELDS)
    valor = parse_br_money(F.col("valor"))
    ledger = keep_valid(read_table(spark, data_dir, "megaloja_ledger"), is_unparsed(F.col("valor"), valor), "MEGALOJA")
    payments = ledger.where(F.col("numero_pedido").isNotNull()).select(
        F.col("numero_pedido").alias("order_key"), valor.alias("valor")
    )
    return allocate_payments(erp_orders(erp, by_batch=False), payments)
