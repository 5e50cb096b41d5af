"""Audit queries over the reconciled results of all five marketplaces.

They are the checks a reconciliation analyst runs after a batch: how many rows agree, which
sides are missing, where amounts differ and by how much, and how each channel fares.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import month_name, order_key_of, rate, year_or_zero
from tally.operators import ledgers
from tally.operators.erp import erp_orders, parsed_erp_lines
from tally.operators.ranking import global_rank
from tally.plans.profiles import PROFILES
from tally.plans.reconciliation import all_reconciled, channel_orders, reconciled, settlement
from tally.sources.tables import read_erp, read_lines
from tally.types import MONEY
from tally.workspace import run_dir, stored


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def matched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose totals agree, per marketplace and batch."""
    return all_reconciled(spark, data_dir).groupBy("marketplace", "report_date").agg(
        _count_if(F.col("total_igual")).alias("matched")
    )


def month_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreeing and total rows per marketplace, batch and opening month (ERRO for no date)."""
    day = F.col("dt_abertura")
    return all_reconciled(spark, data_dir).groupBy(
        "marketplace", "report_date", year_or_zero(day).alias("year"), month_name(day).alias("month_name")
    ).agg(_count_if(F.col("total_igual")).alias("matched"), F.count(F.lit(1)).alias("total"))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, agreement and side presence per marketplace and batch."""
    erp, mp = F.col("has_erp"), F.col("has_settlement")
    return all_reconciled(spark, data_dir).groupBy("marketplace", "report_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("total_igual")).alias("equal"),
        _count_if(~F.col("total_igual")).alias("different"),
        _count_if(~erp).alias("erp_missing"),
        _count_if(erp).alias("erp_present"),
        _count_if(~mp).alias("settlement_missing"),
        _count_if(mp).alias("settlement_present"),
        _count_if(erp & mp).alias("both_present"),
    )


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows present on both sides whose compared amounts disagree, with the difference."""
    rows = all_reconciled(spark, data_dir).where(F.col("status") == "mismatch")
    return rows.select(
        "marketplace", "report_date", "cod_pedido_comprador", "nota_fiscal", "dt_abertura",
        "order_key", "erp_amount", "settlement_amount",
        (F.col("erp_amount") - F.col("settlement_amount")).cast(MONEY).alias("difference"),
    )


def doubled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W mismatches where the ERP total is exactly twice the sale (lines exported twice)."""
    rows = reconciled(spark, data_dir, "b2w")
    doubled = (F.col("venda_marketplace") * 2).cast(MONEY)
    return rows.where(
        (F.col("status") == "mismatch") & (F.col("total_filial_fup") == doubled)
    ).select(
        "report_date", "cod_pedido_comprador", "nota_fiscal", "dt_abertura", "entrega",
        "total_filial_fup", "venda_marketplace", doubled.alias("venda_dobrada"),
    )


B2W_IDENTITY = [
    "report_date", "cod_pedido_comprador", "nota_fiscal", "dt_abertura",
    "nome_fantasia", "data_pedido", "ref_pedido", "entrega",
]


def triage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W rows in review order: disagreeing first, then by the missing side, ranked."""
    rows = reconciled(spark, data_dir, "b2w", keep_presence=True).select(
        "report_date", "cod_pedido_comprador", "cod_pedido_comprador_num", "nota_fiscal",
        "dt_abertura", "nome_fantasia", "data_pedido", "ref_pedido", "entrega", "total_igual",
        (~F.col("_has_erp")).alias("faltando_em_erp"),
        (~F.col("_has_settlement")).alias("faltando_em_marketplace"),
    )
    order = [F.col(c).asc_nulls_first() for c in [
        "total_igual", "faltando_em_erp", "faltando_em_marketplace", "report_date",
        "cod_pedido_comprador_num", "entrega", "cod_pedido_comprador", "nota_fiscal",
        "dt_abertura", "nome_fantasia", "data_pedido", "ref_pedido",
    ]]
    return global_rank(rows, order, "position")


def _channel_summary(rows: DataFrame) -> DataFrame:
    channel = F.coalesce(
        F.when(F.col("has_erp"), F.col("channel")), F.upper(F.col("marketplace"))
    )
    return rows.groupBy("marketplace", channel.alias("channel")).agg(
        F.coalesce(F.sum("erp_amount"), F.lit(0)).cast(MONEY).alias("erp_total"),
        F.coalesce(F.sum("settlement_amount"), F.lit(0)).cast(MONEY).alias("settlement_total"),
        _count_if(F.col("total_igual")).alias("equal"),
        _count_if(~F.col("total_igual")).alias("different"),
        _count_if(~F.col("has_erp")).alias("missing_erp"),
        _count_if(~F.col("has_settlement")).alias("missing_settlement"),
    )


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and verdict counts per marketplace and ERP sales channel, all batches."""
    return _channel_summary(all_reconciled(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str, date_from: str = "2020-05-01",
                   date_to: str = "2020-05-15") -> DataFrame:
    """The channel summary for orders opened between two dates, both included."""
    start, end = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    rows = all_reconciled(spark, data_dir).where(F.col("dt_abertura").between(start, end))
    return _channel_summary(rows)


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side each B2W reconciled row comes from."""
    rows = reconciled(spark, data_dir, "b2w", keep_presence=True)
    return rows.select(
        *B2W_IDENTITY, F.col("_has_erp").alias("has_erp"), F.col("_has_settlement").alias("has_settlement")
    )


def filter_both_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrefour and Colombo rows found on both sides."""
    parts = []
    for name in ("carrefour", "colombo"):
        rows = reconciled(spark, data_dir, name, keep_presence=True)
        parts.append(
            rows.where(F.col("_has_erp") & F.col("_has_settlement")).select(
                F.lit(name).alias("marketplace"), "report_date", "cod_pedido_comprador",
                "nota_fiscal", "dt_abertura",
                F.col(PROFILES[name].settlement_key).alias("settlement_key"), "total_igual",
            )
        )
    return parts[0].unionByName(parts[1])


def match_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Via Varejo with the alternative rule: |ERP goods| = |payout|."""
    rows = reconciled(spark, data_dir, "viavarejo", keep_presence=True)
    alt = F.coalesce(
        F.col("_has_erp") & (F.abs(F.col("total_com_ipi")) == F.abs(F.col("valor_repasse"))),
        F.lit(False),
    )
    return rows.select(
        "report_date", "cod_pedido_comprador", "nota_fiscal", "dt_abertura", "numero_pedido",
        "total_igual", alt.alias("total_igual_repasse"),
    )


def b2w_freight_deducted_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W with the alternative rule: ERP goods = sale minus its freight entries."""
    rows = reconciled(spark, data_dir, "b2w", keep_presence=True)
    net = (F.col("venda_marketplace") + F.col("frete_b2w_entrega")).cast(MONEY)
    alt = F.coalesce(
        F.col("_has_erp") & F.col("_has_settlement") & (F.col("total_com_ipi") == net), F.lit(False)
    )
    return rows.select(*B2W_IDENTITY, "total_igual", net.alias("venda_sem_frete"), alt.alias("igual_sem_frete"))


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Carrefour keys per batch on each side, before and after the join. A batch in which
    no line has a key gets a row of zeros."""
    p = PROFILES["carrefour"]
    orders = stored(channel_orders(p, erp_orders(read_erp(spark, data_dir))), "orders")
    raw = read_lines(spark, data_dir, "carrefour_ledger")
    pivot = stored(p.prepare(raw), p.ledger)
    joined = stored(p.reconcile(orders, pivot), "reconciled")

    def keys(df: DataFrame, metric: str, key: str, cond: Column = F.lit(True)) -> DataFrame:
        return df.where(cond).select("report_date", F.lit(metric).alias("metric"), F.col(key).alias("key"))

    paired = F.col("status").isin("matched", "mismatch")
    metrics = [
        keys(orders, "erp_keys", "cod_pedido_comprador_num"),
        keys(raw, "raw_settlement_keys", "numero_pedido"),
        keys(pivot, "settlement_keys", "cod_pedido"),
        keys(joined, "joined_erp_keys", "cod_pedido_comprador_num"),
        keys(joined, "joined_settlement_keys", "cod_pedido"),
        keys(joined, "paired_keys", "cod_pedido", paired),
    ]
    names = ["erp_keys", "raw_settlement_keys", "settlement_keys", "joined_erp_keys",
             "joined_settlement_keys", "paired_keys"]
    distinct = reduce(DataFrame.unionByName, metrics).distinct()
    return distinct.groupBy("report_date").agg(
        *[_count_if((F.col("metric") == m) & F.col("key").isNotNull()).alias(m) for m in names]
    )


def late_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements arriving in a later batch than their ERP order, and how many days late."""
    orders = stored(erp_orders(read_erp(spark, data_dir)).select(
        "marketplace", F.col("cod_pedido_comprador_num").alias("key"), F.col("report_date").alias("erp_report_date")
    ).distinct(), "order-keys")
    parts = []
    for name, p in PROFILES.items():
        erp_keys = channel_orders(p, orders).select("key", "erp_report_date").distinct()
        mp_keys = stored(settlement(spark, data_dir, name).select(
            F.col(p.settlement_key).alias("key"), F.col("report_date").alias("settlement_report_date")
        ).where(F.col("key").isNotNull() & (F.col("key") != "-1")).distinct(), "settlement-keys")
        same = erp_keys.select("key", F.col("erp_report_date").alias("settlement_report_date"))
        waiting = mp_keys.join(same, ["key", "settlement_report_date"], "left_anti")
        earlier = waiting.join(erp_keys, "key").where(
            F.to_date("erp_report_date") < F.to_date("settlement_report_date")
        )
        parts.append(
            earlier.groupBy("key", "settlement_report_date").agg(F.max("erp_report_date").alias("erp_report_date"))
            .select(
                F.lit(name).alias("marketplace"), "key", "settlement_report_date", "erp_report_date",
                F.datediff(F.to_date("settlement_report_date"), F.to_date("erp_report_date"))
                .cast("int").alias("days_late"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def monthly_commission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective commission rate per marketplace and settlement month."""
    measures = {
        "b2w": ("comissao", "venda_marketplace"),
        "carrefour": ("taxas_de_comissao", "valor_do_pedido"),
        "colombo": ("comissao", "venda_marketplace"),
        "viavarejo": ("valor_comissao_aplicado", "valor_transacao"),
        "zoom": ("valor_comissao", "valor_ciclo"),
    }
    parts = []
    for name, (commission, sales) in measures.items():
        parts.append(
            settlement(spark, data_dir, name).select(
                F.lit(name).alias("marketplace"), F.substring("report_date", 1, 7).alias("month"),
                F.col(commission).alias("commission"), F.col(sales).alias("sales"),
            )
        )
    sums = reduce(DataFrame.unionByName, parts).groupBy("marketplace", "month").agg(
        F.coalesce(F.sum("commission"), F.lit(0)).cast(MONEY).alias("commission"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY).alias("sales"),
    )
    return sums.withColumn("rate", rate(F.col("commission"), F.col("sales")))


def approx_distinct_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order keys per source and batch. ERP keys are estimated
    straight from the lines: each task ships a fixed-size sketch, no keys."""
    from tally.plans.ledger_views import settlement_keys

    erp = parsed_erp_lines(read_erp(spark, data_dir)).select(
        F.lit("erp").alias("source"), "report_date", order_key_of(F.col("cod_pedido_comprador")).alias("key")
    )
    keys = erp.unionByName(settlement_keys(spark, data_dir))
    return keys.groupBy("source", "report_date").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys_estimate")
    )


def commission_rate_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-order commission rates."""
    rates = settlement(spark, data_dir, "carrefour").select(
        F.lit("carrefour").alias("marketplace"), "report_date",
        F.col("percentual_comissao_sem_frete").alias("rate"),
    ).unionByName(
        settlement(spark, data_dir, "colombo").select(
            F.lit("colombo").alias("marketplace"), "report_date", F.col("percentual_comissao").alias("rate")
        )
    ).where(F.col("rate").isNotNull())
    q = F.percentile_approx(F.col("rate").cast("double"), [0.5, 0.9], accuracy)
    return rates.groupBy("marketplace", F.substring("report_date", 1, 4).alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("marketplace", "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def triage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked B2W review list, exported as tab-separated text and read back from the export."""
    from tally.sinks.report_csv import read_text_csv

    ranked = triage_rows(spark, data_dir)
    path = run_dir(spark, "triage_order")
    options = {"sep": "\t", "header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    ranked.orderBy("position").write.options(**options).csv(path)
    return read_text_csv(spark, path, ranked.schema, options)


def reconcile_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and compared amounts per marketplace, batch and status over all five profiles."""
    return all_reconciled(spark, data_dir).groupBy("marketplace", "report_date", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("erp_amount"), F.lit(0)).cast(MONEY).alias("erp_total"),
        F.coalesce(F.sum("settlement_amount"), F.lit(0)).cast(MONEY).alias("settlement_total"),
    )


def reconciliation_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reconciliation status per marketplace and order key after applying every batch."""
    from tally.operators.status_table import StatusTable, batch_statuses

    table = StatusTable(spark, run_dir(spark, "reconciliation_status"))
    table.apply(batch_statuses(all_reconciled(spark, data_dir)))
    return table.current()


def fanout_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W orders and settlements grouped into clusters linked by order keys or shared invoices."""
    from tally.operators.clusters import fanout_clusters as clusters
    from tally.operators.erp import B2W_CHANNELS

    orders = erp_orders(read_erp(spark, data_dir)).where(F.col("marketplace").isin(*B2W_CHANNELS))
    pivot = ledgers.pivot_b2w(read_lines(spark, data_dir, "b2w_ledger"))
    return clusters(orders, pivot)


def mismatch_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch risk of the ERP orders of the newest batches, learned from the older ones."""
    from tally.operators.risk import fit_and_score, order_features, with_verdicts

    channels = {name: p.erp_channels or (name.upper(),) for name, p in PROFILES.items()}
    orders = order_features(read_erp(spark, data_dir), channels)
    return fit_and_score(stored(with_verdicts(orders, all_reconciled(spark, data_dir)), "order-risk"))
