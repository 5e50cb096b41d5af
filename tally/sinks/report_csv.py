"""Semicolon CSV export for spreadsheet users, with Brazilian number and date text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text is written as it is: the CSV writer and reader trim surrounding spaces unless told not to.
CSV_OPTIONS = {
    "sep": ";", "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


#: Stands for empty text while an export is read.
EMPTY = "\x01"


def br_money_text(amount) -> F.Column:
    """1234.5 -> '1.234,50' (dot thousands, comma decimals, always two decimals)."""
    return F.translate(F.format_number(amount, 2), ",.", ".,")


def as_report_text(rows: DataFrame) -> DataFrame:
    """Every column as spreadsheet text: decimals as BR money, dates dd/mm/yyyy, booleans
    'True'/'False', nulls kept null (written as empty fields)."""
    cols = []
    for f in rows.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = br_money_text(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "dd/MM/yyyy")
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return rows.select(*cols)


def read_text_csv(
    spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str], *about: F.Column
) -> DataFrame:
    """Read an export back so that empty text, written as ``""``, differs from null.

    ``about`` adds columns such as the name of the file.
    """
    read = spark.read.options(**options).options(multiLine="true", emptyValue=EMPTY).schema(schema).csv(path)
    read = read.select("*", *about)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return read.withColumns({c: F.when(F.col(c) != EMPTY, F.col(c)).when(F.col(c) == EMPTY, F.lit("")) for c in text})


def write_report(rows: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    as_report_text(rows).write.options(**CSV_OPTIONS).option(
        "maxRecordsPerFile", max_records_per_file
    ).csv(path)


def read_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_text_csv(spark, path, schema, CSV_OPTIONS)
