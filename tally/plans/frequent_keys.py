"""Which order keys hold so many lines that a join on them becomes slow, for any range of batches.

Each batch is summed up once in a mergeable sketch of its frequent keys. A range of batches is then
answered by merging their sketches, without reading a line again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import id_to_string, order_key_of, strip_order_suffix
from tally.sources.tables import read_table
from tally.workspace import stored

#: Counters of a sketch, a power of two, of which Spark lets three quarters be filled.
COUNTERS = 16384
#: A count is too high by at most this share of all lines.
ERROR = 3.5 / COUNTERS
#: Keys with this share of all lines are reported: what each of a thousand tasks would get.
SHARE = 0.001

#: By what the lines of each table are joined.
ORDER_KEYS = {
    "erp_lines": ("cod_pedido_comprador", order_key_of),
    "b2w_ledger": ("entrega", id_to_string),
    "carrefour_ledger": ("numero_pedido", strip_order_suffix),
    "colombo_ledger": ("numero_entrega", id_to_string),
    "viavarejo_ledger": ("numero_pedido", id_to_string),
    "zoom_ledger": ("numero_pedido", id_to_string),
    "megaloja_erp_lines": ("cod_pedido_comprador", order_key_of),
    "megaloja_ledger": ("numero_pedido", id_to_string),
}


def key_sketches(lines: DataFrame, key: Column) -> DataFrame:
    """One row per batch: report_date, the number of its lines that have a key, and a sketch of their keys."""
    keyed = lines.select("report_date", key.alias("order_key")).where("order_key is not null")
    return keyed.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("lines"), F.expr(f"approx_top_k_accumulate(order_key, {COUNTERS * 3 // 4})").alias("keys")
    )


def frequent_keys(sketches: DataFrame, *ranges: str) -> DataFrame:
    """Keys that hold ``SHARE`` of the lines or more, by the columns ``ranges`` of ``sketches``.

    Returns the columns of ``ranges``, order_key, lines_at_least, lines_at_most and all_lines. The
    true count lies between the first two, which are ``ERROR`` of all lines apart. No key with that
    share is missed, and a key with less than ``SHARE - ERROR`` never appears.
    """
    most = int(1 / (SHARE - ERROR)) + 1
    merged = sketches.groupBy(*ranges).agg(F.sum("lines").alias("all_lines"), F.expr("approx_top_k_combine(keys)").alias("keys"))
    found = merged.select(*ranges, "all_lines", F.inline(F.expr(f"approx_top_k_estimate(keys, {most})")))
    too_high = F.floor(F.col("all_lines") * ERROR)
    return found.where(F.col("count") >= F.col("all_lines") * SHARE).select(
        *ranges, F.col("item").alias("order_key"), F.greatest(F.lit(1), F.col("count") - too_high).alias("lines_at_least"),
        F.col("count").alias("lines_at_most"), "all_lines",
    )


def frequent_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent order keys of each line table, per quarter of batches (``2020-Q1``)."""
    sketches = stored(reduce(DataFrame.unionByName, [
        key_sketches(read_table(spark, data_dir, table), key(F.col(column))).withColumn("table", F.lit(table))
        for table, (column, key) in ORDER_KEYS.items()
    ]), "key-sketches")
    day = F.to_date("report_date")
    quarter = F.concat(F.year(day), F.lit("-Q"), F.quarter(day))
    return frequent_keys(sketches.withColumn("quarter", quarter), "table", "quarter")
