"""Reconciliation queries over a folder of line tables, all batches at once.

The batch (``report_date``) is part of every grouping and join key, so one Spark job reconciles
every batch in parallel: the data is partitioned by (batch, key), never processed batch by batch
on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import ledgers
from tally.operators.erp import erp_orders
from tally.operators.reconcile import HAS_ERP, HAS_SETTLEMENT, reconcile_carrefour
from tally.plans.profiles import PROFILES, Profile, profile
from tally.sources.tables import read_erp, read_lines
from tally.types import MONEY
from tally.workspace import stored


def prepare_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ERP order table of every batch."""
    return erp_orders(read_erp(spark, data_dir))


def settlement(spark: SparkSession, data_dir: str, marketplace: str) -> DataFrame:
    """The prepared settlement table of one marketplace, every batch."""
    p = profile(marketplace)
    return p.prepare(read_lines(spark, data_dir, p.ledger))


def channel_orders(p: Profile, orders: DataFrame) -> DataFrame:
    """The ERP orders that take part in a marketplace's reconciliation."""
    return orders if p.erp_channels is None else orders.where(F.col("marketplace").isin(*p.erp_channels))


def reconcile_lines(
    marketplace: str, erp_lines: DataFrame, ledger_lines: DataFrame, *, keep_presence: bool = False
) -> DataFrame:
    """Raw ERP lines and raw ledger lines of one marketplace, reconciled per batch."""
    p = profile(marketplace)
    return p.reconcile(
        stored(channel_orders(p, erp_orders(erp_lines)), "orders"),
        stored(p.prepare(ledger_lines), p.ledger),
        keep_presence=keep_presence,
    )


def reconciled(
    spark: SparkSession, data_dir: str, marketplace: str, *, keep_presence: bool = False
) -> DataFrame:
    """One marketplace reconciled over every batch."""
    p = profile(marketplace)
    return reconcile_lines(
        p.name, read_erp(spark, data_dir), read_lines(spark, data_dir, p.ledger),
        keep_presence=keep_presence,
    )


def reconcile_b2w(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciled(spark, data_dir, "b2w")


def reconcile_carrefour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciled(spark, data_dir, "carrefour")


def reconcile_colombo(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciled(spark, data_dir, "colombo")


def reconcile_viavarejo(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciled(spark, data_dir, "viavarejo")


def reconcile_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciled(spark, data_dir, "zoom")


def reconcile_carrefour_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrefour with the suffix option: ERP keys lose their package suffix (``123-A`` -> ``123``)
    so they meet the settlement keys, which always lose it."""
    p = profile("carrefour")
    erp_lines = read_erp(spark, data_dir)
    ledger_lines = read_lines(spark, data_dir, p.ledger)
    orders = erp_orders(erp_lines).withColumn(
        "cod_pedido_comprador_num", F.substring_index(F.col("cod_pedido_comprador_num"), "-", 1)
    )
    return reconcile_carrefour(
        stored(channel_orders(p, orders), "orders"), stored(p.prepare(ledger_lines), p.ledger)
    )


def b2w_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W over the whole history: batches are neither grouping nor join keys, so settlements
    that arrive in a later batch than their order still meet it."""
    from tally.operators.reconcile import reconcile_b2w as join_b2w

    p = profile("b2w")
    erp_lines = read_erp(spark, data_dir)
    ledger_lines = read_lines(spark, data_dir, p.ledger)
    orders = stored(channel_orders(p, erp_orders(erp_lines, by_batch=False)), "orders")
    pivot = stored(ledgers.pivot_b2w(ledger_lines, by_batch=False), p.ledger)
    return join_b2w(orders, pivot, by_batch=False)


def reconcile_all(erp_lines: DataFrame, ledger_lines: dict[str, DataFrame],
                  *, keep_presence: bool = False) -> dict[str, DataFrame]:
    """Several marketplaces reconciled over one ERP order table, which is rolled up once."""
    orders = stored(erp_orders(erp_lines), "orders")
    return {
        name: profile(name).reconcile(
            orders, stored(profile(name).prepare(lines), name), keep_presence=keep_presence
        )
        for name, lines in ledger_lines.items()
    }


def all_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reconciliations in one table with the columns the audits share.

    ``marketplace`` is the profile name, ``channel`` the ERP sales channel, ``order_key`` the ERP
    key, ``settlement_key`` the profile's settlement key, ``erp_amount`` and
    ``settlement_amount`` the two compared totals, ``has_erp`` / ``has_settlement`` the origin.
    The ERP lines are read and rolled up once; the five joins read the stored order table.
    """
    erp_lines = read_erp(spark, data_dir)
    ledger_lines = {name: read_lines(spark, data_dir, p.ledger) for name, p in PROFILES.items()}
    parts = []
    for name, rows in reconcile_all(erp_lines, ledger_lines, keep_presence=True).items():
        p = PROFILES[name]
        parts.append(
            rows.select(
                F.lit(name).alias("marketplace"),
                "report_date",
                "cod_pedido_comprador",
                F.col("cod_pedido_comprador_num").alias("order_key"),
                F.col("marketplace").alias("channel"),
                "nota_fiscal",
                "dt_abertura",
                "total_com_ipi",
                F.col("total_filial_fup").alias("erp_amount"),
                p.settlement_amount(F.col).cast(MONEY).alias("settlement_amount"),
                F.col(p.settlement_key).alias("settlement_key"),
                "total_igual",
                "status",
                F.col(HAS_ERP).alias("has_erp"),
                F.col(HAS_SETTLEMENT).alias("has_settlement"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def status_counts(erp_lines: DataFrame, ledger_lines: dict[str, DataFrame]) -> DataFrame:
    """Reconcile raw ERP lines against each given marketplace ledger and count rows per status.

    ``ledger_lines`` maps profile names to raw ledger lines in the line-table layout.
    """
    parts = [
        rows.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("profile"), "status", "rows")
        for name, rows in reconcile_all(erp_lines, ledger_lines).items()
    ]
    return reduce(DataFrame.unionByName, parts)
