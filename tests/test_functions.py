"""Column parsers and key rules on hand-picked and generated texts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally import functions as T


def _apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_br_money(spark):
    got = _apply(spark, T.parse_br_money, ["1.234,56", "-0,50", "12.50", "R$ 1,00", None, "1,005", " 1,00", "abc"])
    assert got == [D("1234.56"), D("-0.50"), D("1250.00"), None, None, D("1.01"), None, None]


def test_decimal_comma_and_dot(spark):
    assert _apply(spark, T.parse_decimal_comma, ["1234,56", "16.5", "16", "1.234,56"]) == [
        D("1234.56"), D("16.50"), D("16.00"), None]
    assert _apply(spark, T.parse_dot_decimal, ["300.00", "300", " -48.0 ", "1,5"]) == [
        D("300.00"), D("300.00"), D("-48.00"), None]


def test_dates(spark):
    got = _apply(spark, T.parse_br_date, ["1/5/2020", "31/02/2020", "2020-05-01", "05/03/2020", "5/3/20"])
    assert got == [dt.date(2020, 5, 1), None, None, dt.date(2020, 3, 5), None]


def test_month_name_and_year(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 1),), (None,), (dt.date(2021, 12, 31),)], "d date")
    got = [tuple(r) for r in df.select(T.month_name(F.col("d")), T.year_or_zero(F.col("d"))).collect()]
    assert got == [("MARÇO", 2020), ("ERRO", 0), ("DEZEMBRO", 2021)]


def test_codes(spark):
    codes = ["CARREFOUR-12-A", "Carrefour-12-A", "CARREFOUR", "9", "SUBMARINO-12 ", " SUBMARINO -9",
             "Shoptime-1002", "LOJA FISICA", "", "\tZOOM -5"]
    keys = _apply(spark, T.order_key_of, codes)
    assert keys == ["12-A", "A", "", "9", "12 ", "9", "1002", "LOJA FISICA", "", "5"]
    channels = _apply(spark, T.channel_of, codes)
    assert channels == ["CARREFOUR", "CARREFOUR", "CARREFOUR", "9", "SUBMARINO", "SUBMARINO",
                        "SHOPTIME", "LOJA FISICA", "", "ZOOM"]


def test_identifiers(spark):
    assert _apply(spark, T.id_to_string, ["00123", "123.0", "000", "12.5", "A1", "1.00"]) == [
        "123", "123", "0", "12.5", "A1", "1"]
    assert _apply(spark, T.integer_id, ["00123", "123.0", "12.5", "12x", "0"]) == ["123", "123", None, None, "0"]
    assert _apply(spark, T.strip_order_suffix, ["123-A", "123-B", "123"]) == ["123", "123", "123"]


def test_rate_is_half_even_and_null_on_zero(spark):
    df = spark.createDataFrame([(D("1.00"), D("32.00")), (D("-48.00"), D("330.00")), (D("5.00"), D("0.00"))],
                               "a decimal(18,2), b decimal(18,2)")
    got = [r[0] for r in df.select(T.rate(F.col("a"), F.col("b"))).collect()]
    assert got == [D("0.0312"), D("0.1455"), None]


def _br_text(cents: int) -> str:
    sign = "-" if cents < 0 else ""
    units, frac = divmod(abs(cents), 100)
    grouped = f"{units:,}".replace(",", ".")
    return f"{sign}{grouped},{frac:02d}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**14, max_value=10**14), min_size=1, max_size=30))
def test_br_money_round_trip(spark, values):
    from tally.sinks.report_csv import br_money_text

    texts = [_br_text(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    out = df.select(T.parse_br_money(F.col("x")).alias("a")).select("a", br_money_text(F.col("a")).alias("t"))
    rows = out.collect()
    assert [r.a for r in rows] == [D(v).scaleb(-2) for v in values]
    assert [r.t for r in rows] == texts


def test_a_trailing_line_break_is_no_number(spark):
    from pyspark.sql import functions as F

    from tally.functions import integer_id, parse_br_money

    got = spark.createDataFrame([("12,00\n", "123\n")], "money string, id string").select(
        parse_br_money(F.col("money")), integer_id(F.col("id"))
    ).first()
    assert tuple(got) == (None, None)
