"""Exact parsing of the amount formats found in the exports.

Every parser returns ``decimal(18,2)``; text that does not follow its format gives null, so
callers can tell a blank field (null in, null out) from a bad one (text in, null out) with
:func:`tally.functions.money.is_unparsed`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import strip_space
from tally.types import MONEY, RATIO

# An optional minus, digits, and optionally a dot followed by digits.
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"^-?[0-9]+\z"


def _plain_to_money(text: Column) -> Column:
    # The decimal cast rounds extra decimals half-up to cents; try_cast turns overflow into null.
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY))


def parse_br_money(text: Column) -> Column:
    """``-1.234,56`` -> -1234.56. Every dot is a thousands dot, so ``12.50`` reads as 1250.00."""
    return _plain_to_money(F.translate(text, ",.", "."))


def parse_decimal_comma(text: Column) -> Column:
    """``1234,56`` -> 1234.56; a dot decimal such as ``16.5`` also parses, ``1.234,56`` does not."""
    return _plain_to_money(F.translate(text, ",", "."))


def parse_dot_decimal(text: Column) -> Column:
    """Plain dot decimals such as ``-48.00`` or ``300``; surrounding white space is ignored."""
    return _plain_to_money(strip_space(text))


def parse_integer(text: Column) -> Column:
    """Digits with an optional minus, as an int."""
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))


def is_unparsed(text: Column, parsed: Column) -> Column:
    """True when a non-null text failed to parse."""
    return text.isNotNull() & parsed.isNull()


def money_sum(amount: Column) -> Column:
    """Sum of amounts where nulls add nothing and an empty or all-null group gives 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def rate(numerator: Column, denominator: Column) -> Column:
    """|numerator / denominator| rounded half-even to 4 places; null on a zero denominator."""
    quotient = F.try_divide(numerator.cast(MONEY), denominator.cast(MONEY))
    return F.bround(F.abs(quotient), 4).cast(RATIO)
