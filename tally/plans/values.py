"""Field-level views: how each parser and key rule treats every distinct raw text in the tables.

These are the checks a data team runs before trusting a new export: which texts parse, what
they become, and which would be rejected. Each is a projection plus ``distinct`` (one shuffle
of distinct values, combined map-side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import (
    channel_of,
    code_prefix,
    id_to_string,
    integer_id,
    month_name,
    order_key_of,
    parse_br_date,
    parse_br_money,
    parse_decimal_comma,
    parse_dot_decimal,
    strip_order_suffix,
    year_or_zero,
)
from tally.operators.erp import erp_orders
from tally.sources.tables import read_erp, read_table


def _distinct_texts(spark: SparkSession, data_dir: str, fields: dict[str, list[str]],
                    keep_null: bool = False) -> DataFrame:
    parts = []
    for table, cols in fields.items():
        df = read_table(spark, data_dir, table)
        for c in cols:
            parts.append(df.select(F.col(c).alias("raw")))
    values = reduce(DataFrame.unionByName, parts)
    if not keep_null:
        values = values.where(F.col("raw").isNotNull())
    return values.distinct()


def _parsed(values: DataFrame, parser) -> DataFrame:
    amount = parser(F.col("raw"))
    return values.select("raw", amount.alias("amount"), amount.isNotNull().alias("parse_ok"))


def parse_br_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct BR money text of the ERP, B2W and Zoom tables, parsed."""
    fields = {
        "erp_lines": ["total_com_ipi", "frete"],
        "b2w_ledger": ["valor"],
        "zoom_ledger": ["valor_ciclo", "valor_comissao", "valor_repasse"],
    }
    return _parsed(_distinct_texts(spark, data_dir, fields), parse_br_money)


def parse_decimal_comma_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct Via Varejo comma-decimal text, parsed."""
    fields = {"viavarejo_ledger": [
        "valor_transacao", "valor_comissao_aplicado", "valor_comissao_original", "valor_repasse",
    ]}
    return _parsed(_distinct_texts(spark, data_dir, fields), parse_decimal_comma)


def cast_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct Carrefour and Colombo dot-decimal text, parsed."""
    fields = {"carrefour_ledger": ["quantidade_paga"], "colombo_ledger": ["valor"]}
    return _parsed(_distinct_texts(spark, data_dir, fields), parse_dot_decimal)


def parse_br_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ERP opening date and B2W order date text, parsed."""
    fields = {"erp_lines": ["dt_abertura"], "b2w_ledger": ["data_pedido"]}
    day = parse_br_date(F.col("raw"))
    return _distinct_texts(spark, data_dir, fields).select(
        "raw", day.alias("parsed"), day.isNotNull().alias("parse_ok")
    )


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_erp(spark, data_dir).select(
        F.coalesce(F.col("cod_pedido_comprador"), F.lit("")).alias("code")
    ).distinct()


def extract_channel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales channel of every distinct ERP buyer code (a blank code is '')."""
    return _codes(spark, data_dir).select("code", channel_of(F.col("code")).alias("marketplace"))


def extract_order_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join key of every distinct ERP buyer code."""
    return _codes(spark, data_dir).select("code", order_key_of(F.col("code")).alias("order_key"))


def distinct_code_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw channel prefixes of the ERP buyer codes, untrimmed and with case kept, and their lines."""
    code = F.coalesce(F.col("cod_pedido_comprador"), F.lit(""))
    return read_erp(spark, data_dir).groupBy(code_prefix(code).alias("prefix")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def strip_order_suffix_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrefour order numbers with their package suffix cut."""
    values = _distinct_texts(spark, data_dir, {"carrefour_ledger": ["numero_pedido"]})
    return values.select("raw", strip_order_suffix(F.col("raw")).alias("cod_pedido"))


def id_to_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colombo and Via Varejo identifiers, normalised."""
    fields = {
        "colombo_ledger": ["numero_pedido", "numero_entrega"],
        "viavarejo_ledger": ["numero_pedido"],
    }
    values = _distinct_texts(spark, data_dir, fields)
    return values.select("raw", id_to_string(F.col("raw")).alias("id"))


def integer_id_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """B2W delivery numbers (blank included) and Zoom order numbers as canonical integers."""
    b2w = read_table(spark, data_dir, "b2w_ledger").select(
        F.lit("b2w").alias("source"), F.col("entrega").alias("raw")
    )
    zoom = read_table(spark, data_dir, "zoom_ledger").select(
        F.lit("zoom").alias("source"), F.col("numero_pedido").alias("raw")
    ).where(F.col("raw").isNotNull())
    raw = F.col("raw")
    ident = F.when(raw.isNull(), F.lit("-1")).otherwise(integer_id(raw))
    return b2w.unionByName(zoom).distinct().select(
        "source", "raw", ident.alias("id"), ident.isNotNull().alias("parse_ok")
    )


def month_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output year and month name of every ERP opening date, plus the missing date."""
    days = erp_orders(read_erp(spark, data_dir)).select("dt_abertura").distinct()
    missing = spark.range(1).select(F.lit(None).cast("date").alias("dt_abertura"))
    day: Column = F.col("dt_abertura")
    return days.unionByName(missing).distinct().select(
        "dt_abertura", year_or_zero(day).alias("year"), month_name(day).alias("month_name")
    )
