"""Quarantine reports: which raw lines the reconciliations drop or reject, and why.

Both reports are single map-only passes over each table (no shuffle). A line gives a row for each of its
fields, of which the failing ones stay, so a line with two bad fields gives two rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import (
    integer_id,
    parse_br_date,
    parse_br_money,
    parse_decimal_comma,
    parse_dot_decimal,
    parse_integer,
)
from tally.functions.money import is_unparsed

# Per source: its table and the (field, parser) pairs its reconciliation applies.
PARSED_FIELDS: dict[str, tuple[str, list[tuple[str, Callable[[Column], Column]]]]] = {
    "erp": ("erp_lines", [
        ("total_com_ipi", parse_br_money), ("frete", parse_br_money), ("dt_abertura", parse_br_date),
    ]),
    "b2w": ("b2w_ledger", [
        ("valor", parse_br_money), ("data_pedido", parse_br_date), ("entrega", integer_id),
    ]),
    "carrefour": ("carrefour_ledger", [("quantidade_paga", parse_dot_decimal)]),
    "colombo": ("colombo_ledger", [("valor", parse_dot_decimal), ("parcelas_total", parse_integer)]),
    "viavarejo": ("viavarejo_ledger", [
        ("valor_transacao", parse_decimal_comma), ("valor_comissao_aplicado", parse_decimal_comma),
        ("valor_comissao_original", parse_decimal_comma), ("valor_repasse", parse_decimal_comma),
    ]),
    "zoom": ("zoom_ledger", [
        ("numero_pedido", integer_id), ("valor_ciclo", parse_br_money),
        ("valor_comissao", parse_br_money), ("valor_repasse", parse_br_money),
    ]),
}

# Per source: the grouping or join keys whose absence drops a line, in the order they are checked.
REQUIRED_FIELDS: dict[str, tuple[str, list[str]]] = {
    "erp": ("erp_lines", ["nota_fiscal", "dt_abertura"]),
    "b2w": ("b2w_ledger", ["nome_fantasia", "data_pedido"]),
    "carrefour": ("carrefour_ledger", ["numero_pedido"]),
    "colombo": ("colombo_ledger", ["numero_entrega", "data_pedido", "parcelas_total"]),
    "zoom": ("zoom_ledger", ["numero_pedido"]),
}

LINEAGE = ["report_date", "source_file", "line_no"]


def parse_rejects(lines: DataFrame, source: str) -> DataFrame:
    """One row per (line, field) whose non-null text fails the field's parser."""
    _, fields = PARSED_FIELDS[source]
    checked = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
            is_unparsed(F.col(c), parser(F.col(c))).alias("unparsed"),
        )
        for c, parser in fields
    ])
    return lines.select(*LINEAGE, F.inline(checked)).where("unparsed").select(
        F.lit(source).alias("source"), *LINEAGE, "column_name", "raw_value"
    )


def null_key_rejects(lines: DataFrame, source: str) -> DataFrame:
    """Lines dropped for a missing key, with the first missing column as the reason."""
    _, required = REQUIRED_FIELDS[source]
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return lines.select(F.lit(source).alias("source"), *LINEAGE, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def all_sources(read: Callable[[str], DataFrame], report: Callable[[DataFrame, str], DataFrame],
                spec: dict) -> DataFrame:
    """Apply a per-source report to every source of ``spec`` and stack the results."""
    return reduce(DataFrame.unionByName, [report(read(table), source) for source, (table, _) in spec.items()])
