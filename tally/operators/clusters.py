"""Clusters of ERP orders and settlements linked by order keys or shared invoices.

Per batch, ERP order rows and settlement rows are nodes. Two ERP rows sharing an invoice are
linked, and any two nodes with the same order key are linked. Seen as a graph whose vertices are
key values and invoice values, each ERP row is an edge (key, invoice) and each settlement row
hangs off its key, so the clusters are the connected components of that graph.

Components are found by min-label propagation with DataFrame joins: every vertex starts with its
own label and repeatedly takes the smallest label among its edges and then its label's label
(a shortcut), until nothing changes. Key
vertices are prefixed ``k:`` and invoice vertices ``n:``; as ``k`` sorts before ``n`` the final
label of every component is its smallest key. Each round's labels are checkpointed to the shared
folder, which keeps the plan small however many rounds the longest chain needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import money_sum


def component_labels(edges: DataFrame, within: list[str]) -> DataFrame:
    """Smallest vertex connected to each vertex of ``edges`` (a, b, and the columns ``within``).

    Vertices are connected only where the columns ``within`` agree.
    """
    vertices = edges.select(*within, F.col("a").alias("v")).union(
        edges.select(*within, F.col("b").alias("v"))
    ).distinct()
    labels = vertices.withColumn("label", F.col("v")).checkpoint()
    while True:
        la = labels.select(*within, F.col("v").alias("a"), F.col("label").alias("la"))
        lb = labels.select(*within, F.col("v").alias("b"), F.col("label").alias("lb"))
        edge_min = (
            edges.join(la, [*within, "a"]).join(lb, [*within, "b"])
            .select(*within, "a", "b", F.least("la", "lb").alias("m"))
        )
        offers = edge_min.select(*within, F.col("a").alias("v"), "m").union(
            edge_min.select(*within, F.col("b").alias("v"), "m")
        ).groupBy(*within, "v").agg(F.min("m").alias("m"))
        hooked = labels.join(offers, [*within, "v"], "left").select(
            *within, "v", F.least("label", F.coalesce("m", "label")).alias("label"),
            F.col("label").alias("old"),
        )
        # Shortcut: every vertex also takes its label's label, which halves distances each
        # round, so the rounds grow with the logarithm of the longest chain, not its length.
        parent = hooked.select(*within, F.col("v").alias("label"), F.col("label").alias("grand"))
        new = hooked.join(parent, [*within, "label"], "left").select(
            *within, "v", F.least("label", F.coalesce("grand", "label")).alias("label"), "old",
        ).withColumn("changed", F.col("label") < F.col("old")).drop("old").checkpoint()
        if new.where(F.col("changed")).isEmpty():
            return new.drop("changed")
        labels = new.drop("changed")


def fanout_clusters(orders: DataFrame, pivot: DataFrame) -> DataFrame:
    """One row per cluster: its smallest key, row counts, totals and whether they agree."""
    key_v = F.concat(F.lit("k:"), F.col("cod_pedido_comprador_num"))
    edges = orders.select(
        "report_date", key_v.alias("a"), F.concat(F.lit("n:"), F.col("nota_fiscal")).alias("b")
    ).distinct()
    labels = component_labels(edges, ["report_date"]).where(F.col("v").startswith("k:"))

    erp_nodes = orders.select(
        "report_date", key_v.alias("v"), F.col("total_filial_fup").alias("erp_amount"),
        F.lit(None).cast("decimal(18,2)").alias("settlement_amount"), F.lit(1).alias("is_erp"),
    )
    mp_nodes = pivot.select(
        "report_date", F.concat(F.lit("k:"), F.col("entrega")).alias("v"),
        F.lit(None).cast("decimal(18,2)").alias("erp_amount"),
        F.col("venda_marketplace").alias("settlement_amount"), F.lit(0).alias("is_erp"),
    )
    nodes = erp_nodes.unionByName(mp_nodes).join(labels, ["report_date", "v"], "left")
    cluster = F.substring(F.coalesce(F.col("label"), F.col("v")), 3, 1 << 30)
    grouped = nodes.groupBy("report_date", cluster.alias("cluster_key")).agg(
        F.sum("is_erp").cast("long").alias("erp_rows"),
        F.sum(1 - F.col("is_erp")).cast("long").alias("settlement_rows"),
        money_sum(F.col("erp_amount")).alias("erp_total"),
        money_sum(F.col("settlement_amount")).alias("settlement_total"),
    )
    agree = (F.col("erp_rows") > 0) & (F.col("settlement_rows") > 0) & (
        F.col("erp_total") == F.col("settlement_total")
    )
    return grouped.withColumn("total_igual", agree)
