"""Why amounts do not match, and when they will: payouts that cover several invoices, mistyped order
numbers, payments paired one to one with invoices, and how long marketplaces take to settle."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import money_sum, parse_br_money
from tally.operators.assignment import cheapest_pairs, smallest_subset
from tally.operators.erp import erp_orders
from tally.plans.open_items import owned_orders
from tally.plans.profiles import PROFILES
from tally.plans.reconciliation import b2w_history_reconcile, settlement
from tally.sources.tables import ERP_FIELDS, LINEAGE, read_erp, read_lines, read_table
from tally.types import MONEY
from tally.workspace import run_dir, stored


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("long")


# ------------------------------------------------------- payouts over several invoices


def _covering(target: pa.Array, totals: pa.Array) -> pa.Array:
    found = [smallest_subset(own, t) for t, own in zip(target.to_pylist(), totals.to_pylist(), strict=True)]
    return pa.array(found, pa.list_(pa.int32()))


def covered_payouts(pairs: DataFrame) -> DataFrame:
    """The fewest invoices that add up to each payout, from pairs of payouts and invoices of an order.

    A payout that one invoice matches needs no search. The others are searched exactly, which takes
    time in proportion to the order's invoices and to the payout's cents.
    """
    payout = ["nome_fantasia", "data_pedido", "ref_pedido", "entrega", "venda_marketplace"]
    invoice = F.struct(_cents("total_filial_fup").alias("cents"), "nota_fiscal")
    rows = pairs.groupBy(*payout).agg(
        F.count(F.lit(1)).alias("invoices"), money_sum(F.col("total_filial_fup")).alias("invoiced"),
        F.min(F.when(F.col("total_filial_fup") == F.col("venda_marketplace"), F.col("nota_fiscal"))).alias("same"),
        F.collect_list(invoice).alias("own"),
    )
    none = F.array().cast("array<long>")
    search = F.arrow_udf(_covering, "array<int>")(_cents("venda_marketplace"), F.when(F.col("same").isNull(), F.col("own.cents")).otherwise(none))
    covered = F.when(F.col("same").isNotNull(), F.array("same")).otherwise(F.transform("places", lambda i: F.get("own.nota_fiscal", i)))
    return rows.withColumn("places", search).withColumn("covered_invoices", covered).select(
        *payout, "invoices", "invoiced", F.when(F.col("covered_invoices").isNotNull(), F.size("covered_invoices")).alias("covered"),
        "covered_invoices",
    )


def payouts_over_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W sales and the fewest of their order's invoices that they pay exactly, if any do."""
    history = b2w_history_reconcile(spark, data_dir)
    return covered_payouts(history.where(F.col("status").isin("matched", "mismatch")))


# ------------------------------------------------------------- mistyped order numbers


def _without_each(key: str) -> Column:
    """Every (position, rest) of ``key`` with one character taken out."""
    places = F.sequence(F.lit(1), F.length(key))
    rest = lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))
    return F.when(F.length(key) > 0, F.transform(places, lambda i: F.struct(i.alias("at"), rest(i).alias("rest")))).otherwise(
        F.array().cast("array<struct<at: int, rest: string>>")
    )


def keys_one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (left_key, right_key) of different ``key`` values, one inserted, deleted or replaced
    character apart.

    Two keys differ by a replaced character where the same rest remains without the character at the
    same position, and by an inserted one where one key is the other's rest. So both sides are joined
    by their rests, and no two keys are compared that share none.
    """
    def filed(keys: DataFrame, name: str, longer: int, shorter: int) -> DataFrame:
        rests = _without_each("key")
        whole = F.array(F.struct(F.lit(shorter).alias("at"), F.col("key").alias("rest")))
        cut = F.transform(rests, lambda r: F.struct(F.lit(longer).alias("at"), r["rest"].alias("rest")))
        return keys.select(F.col("key").alias(name), F.inline(F.array_distinct(F.concat(rests, whole, cut))))

    # Places -1 and -2 file rests of the left key beside whole right keys, and the other way round.
    pairs = filed(left, "left_key", -1, -2).join(filed(right, "right_key", -2, -1), ["at", "rest"])
    return pairs.where("left_key <> right_key").select("left_key", "right_key").distinct()


def damaged_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched B2W settlements and invoices whose order numbers are one character apart."""
    history = stored(b2w_history_reconcile(spark, data_dir), "b2w-history")
    erp = history.where("status = 'erp_only'").groupBy(F.col("cod_pedido_comprador_num").alias("key")).agg(
        money_sum(F.col("total_filial_fup")).alias("erp_total")
    )
    settled = history.where("status = 'settlement_only' and entrega <> '-1'").groupBy(F.col("entrega").alias("key")).agg(
        money_sum(F.col("venda_marketplace")).alias("settlement_total")
    )
    pairs = keys_one_edit_apart(erp.select("key"), settled.select("key"))
    return pairs.join(erp.withColumnRenamed("key", "left_key"), "left_key").join(
        settled.withColumnRenamed("key", "right_key"), "right_key"
    ).select(
        F.col("left_key").alias("erp_key"), F.col("right_key").alias("settlement_key"), "erp_total", "settlement_total",
        (F.col("erp_total") == F.col("settlement_total")).alias("same_total"),
    )


# ----------------------------------------------------------- payments one to one

BLOCKS = 1024


def _numbered(rows: DataFrame, by: list[Column]) -> DataFrame:
    """``rows`` with ``nth``, their number among those of the same order and cents, from 0.

    Rows are numbered within blocks, whose numbers then start where the block before ended; so rows of
    one order and amount never meet in one task, however many they are.
    """
    group = ["order_key", "cents"]
    dealt = stored(rows.withColumn("block", F.pmod(F.xxhash64(*by), F.lit(BLOCKS))), "numbered-rows")
    before = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy(*group, "block").agg(F.count(F.lit(1)).alias("n")).select(
        *group, "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    own = F.row_number().over(Window.partitionBy(*group, "block").orderBy(*by))
    return dealt.withColumn("own", own).join(blocks, [*group, "block"]).withColumn("nth", F.col("before") + F.col("own") - 1).drop(
        "block", "own", "before"
    )


def _cheapest(group: pa.Table) -> pa.Table:
    """Pairs of one order's amounts that are left on both sides."""
    amount, invoices, payments = (group.column(c).to_pylist() for c in ("cents", "invoices", "payments"))
    sides = [[(a, n) for a, n in zip(amount, side) if n] for side in (invoices, payments)]
    swap = sum(n for _, n in sides[0]) > sum(n for _, n in sides[1])
    pairs = cheapest_pairs(*(reversed(sides) if swap else sides))
    cents, paid = (1, 0) if swap else (0, 1)
    return pa.table({
        "order_key": [group.column("order_key")[0].as_py()] * len(pairs), "cents": [p[cents] for p in pairs],
        "paid_cents": [p[paid] for p in pairs], "pairs": [p[2] for p in pairs],
    })


def paired_amounts(amounts: DataFrame) -> DataFrame:
    """How many invoices of an amount are paid by how many payments of another: order_key, cents,
    paid_cents, pairs.

    ``amounts`` holds the number of ``invoices`` and ``payments`` of each order and amount. Pairing equal
    amounts first never makes the rest dearer. What remains of an order are amounts found on one side
    only, so its task sees distinct amounts, not invoices.
    """
    equal = F.least("invoices", "payments")
    same = amounts.where(equal > 0).select("order_key", "cents", F.col("cents").alias("paid_cents"), equal.alias("pairs"))
    left = amounts.select("order_key", "cents", (F.col("invoices") - equal).alias("invoices"), (F.col("payments") - equal).alias("payments"))
    both = left.groupBy("order_key").agg(F.sum("invoices").alias("i"), F.sum("payments").alias("p")).where("i > 0 and p > 0")
    rest = left.where("invoices + payments > 0").join(both.select("order_key"), "order_key", "left_semi")
    return same.unionByName(
        rest.groupBy("order_key").applyInArrow(_cheapest, "order_key string, cents long, paid_cents long, pairs long")
    )


def one_to_one(invoices: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every invoice with its payment, and the payments without an invoice.

    Within an order as many pairs form as the smaller side allows, at the least total difference and
    with the most equal amounts. ``invoices`` are ERP orders without batches; ``payments`` holds
    ``order_key`` and ``valor``, one row each.
    """
    identity = ["cod_pedido_comprador", "nota_fiscal", "dt_abertura"]
    bills = _numbered(invoices.select(
        F.col("cod_pedido_comprador_num").alias("order_key"), *identity, "total_filial_fup", _cents("total_filial_fup").alias("cents")
    ), [F.col(c) for c in identity])
    # Equal payments are alike, so their order does not matter; a number tells them apart.
    paid = _numbered(stored(payments.select(
        "order_key", "valor", _cents("valor").alias("cents"), F.monotonically_increasing_id().alias("line")
    ), "payments"), [F.col("line")])

    count = lambda rows, name, other: rows.groupBy("order_key", "cents").agg(
        F.count(F.lit(1)).alias(name), F.lit(0).cast("long").alias(other)
    )
    amounts = stored(count(bills, "invoices", "payments").unionByName(count(paid, "payments", "invoices")).groupBy("order_key", "cents").agg(
        F.sum("invoices").alias("invoices"), F.sum("payments").alias("payments")
    ), "order-amounts")
    pairs = stored(paired_amounts(amounts), "paired-amounts")

    def used(side: str, partner: str) -> DataFrame:
        """One row for every paired number of an order and amount."""
        upto = Window.partitionBy("order_key", side).orderBy(partner)
        last = pairs.withColumn("last", F.sum("pairs").over(upto))
        return last.select("order_key", F.col(side).alias("cents"), F.col(partner).alias("partner"), F.explode(
            F.sequence(F.col("last") - F.col("pairs"), F.col("last") - 1)
        ).alias("nth"))

    about = amounts.groupBy("order_key").agg(F.sum("invoices").alias("order_invoices"), F.sum("payments").alias("order_payments"))
    sums = pairs.groupBy("order_key").agg(
        F.sum(F.when(F.col("cents") == F.col("paid_cents"), F.col("pairs")).otherwise(0)).alias("equal_pairs"),
        F.sum(F.abs(F.col("cents") - F.col("paid_cents")).cast("decimal(20,0)") * F.col("pairs")).alias("difference"),
    )
    orders = stored(about.join(sums, "order_key", "left"), "order-pairs")
    money = lambda cents: (F.col(cents) / F.lit(100).cast("decimal(3,0)")).cast(MONEY)
    found = bills.join(used("cents", "paid_cents"), ["order_key", "cents", "nth"], "left").withColumn(
        "paid", (F.col("partner").cast("decimal(18,0)") / 100).cast(MONEY)
    ).join(orders, "order_key").select(
        "order_key", *identity, "total_filial_fup", "paid", "order_invoices", "order_payments",
        F.coalesce("equal_pairs", F.lit(0)).alias("equal_pairs"), F.coalesce(money("difference"), F.lit(0)).cast(MONEY).alias("order_difference"),
    )
    unpaired = paid.join(used("paid_cents", "cents"), ["order_key", "cents", "nth"], "left_anti").select("order_key", "valor")
    return found, unpaired


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """MEGALOJA's invoices, each with at most one payment. Payments without an invoice are written to
    a table of their own in the shared folder."""
    erp = read_table(spark, data_dir, "megaloja_erp_lines").select(*LINEAGE, *ERP_FIELDS)
    payments = read_table(spark, data_dir, "megaloja_ledger").select(
        F.col("numero_pedido").alias("order_key"), parse_br_money(F.col("valor")).alias("valor")
    ).where("order_key is not null and valor is not null")
    found, unpaired = one_to_one(erp_orders(erp, by_batch=False), payments)
    unpaired.write.parquet(run_dir(spark, "payments-without-invoice"))
    return found


# --------------------------------------------------------------- settlement delays


def settlement_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders still open after each number of days, per marketplace.

    A Kaplan-Meier estimate: orders still open count as long as they were watched, which is until
    the latest batch, so recent sales do not make a marketplace look slow or fast.
    """
    starts = owned_orders(erp_orders(read_erp(spark, data_dir))).groupBy(F.col("owner").alias("marketplace"), "key").agg(
        F.min("dt_abertura").alias("start")
    )
    every = F.explode(F.array(*[F.lit(name) for name in PROFILES])).alias("marketplace")
    settled, watched = [], [read_erp(spark, data_dir).agg(F.max("report_date").alias("until")).select(every, "until")]
    for name, p in PROFILES.items():
        marketplace = F.lit(name).alias("marketplace")
        settled.append(settlement(spark, data_dir, name).select(marketplace, F.col(p.settlement_key).alias("key"), "report_date"))
        watched.append(read_lines(spark, data_dir, p.ledger).agg(F.max("report_date").alias("until")).select(marketplace, "until"))
    first = reduce(DataFrame.unionByName, settled).groupBy("marketplace", "key").agg(F.min("report_date").alias("settled_on"))
    until = reduce(DataFrame.unionByName, watched).groupBy("marketplace").agg(F.max("until").alias("until"))
    end = F.to_date(F.coalesce("settled_on", "until"))
    times = starts.join(first, ["marketplace", "key"], "left").join(until, "marketplace").groupBy(
        "marketplace", F.greatest(F.lit(0), F.date_diff(end, "start")).alias("days")
    ).agg(F.count("settled_on").alias("settled"), F.count(F.lit(1)).alias("orders"))
    # One row per marketplace and day from here on.
    days = Window.partitionBy("marketplace").orderBy("days")
    later = Window.partitionBy("marketplace").orderBy(F.desc("days"))
    return times.withColumn("at_risk", F.sum("orders").over(later)).where("settled > 0").select(
        "marketplace", "days", "at_risk", "settled",
        F.product(1 - F.col("settled") / F.col("at_risk")).over(days).alias("share_open"),
    )
