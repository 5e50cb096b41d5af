"""Channel and order-key derivation for ERP codes and settlement identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import strip_space

# Digits, optionally followed by '.' and zeros: an integer that a spreadsheet wrote as a float.
_INTEGER_TEXT = r"^[0-9]+(\.0+)?\z"


def code_prefix(code: Column) -> Column:
    """Raw text before the first '-' of an ERP buyer code (the whole code if it has none)."""
    return F.substring_index(code, "-", 1)


def channel_of(code: Column) -> Column:
    """Sales channel of an ERP buyer code: its prefix, stripped and upper-cased."""
    return F.upper(strip_space(code_prefix(code)))


def order_key_of(code: Column) -> Column:
    """Join key of an ERP buyer code.

    Text after the last '-', except for codes containing ``CARREFOUR`` (case-sensitive), whose
    key is everything after the first '-' (so ``CARREFOUR-12-A`` keeps its package suffix), or
    '' when there is no dash. Never trimmed.
    """
    dash = F.instr(code, "-")
    after_first = F.when(dash > 0, F.substr(code, dash + F.lit(1))).otherwise(F.lit(""))
    return F.when(code.contains("CARREFOUR"), after_first).otherwise(F.substring_index(code, "-", -1))


def strip_order_suffix(number: Column) -> Column:
    """Carrefour ``123-A`` -> ``123``: text before the first '-'."""
    return F.substring_index(number, "-", 1)


def _canonical_integer(text: Column) -> Column:
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.regexp_replace(digits, r"^0+(?=[0-9])", "")


def id_to_string(text: Column) -> Column:
    """Integer-like identifiers lose leading zeros and a trailing ``.0``; other text is kept."""
    return F.when(text.rlike(_INTEGER_TEXT), _canonical_integer(text)).otherwise(text)


def integer_id(text: Column) -> Column:
    """Canonical integer text of an identifier, or null when it is not an integer."""
    return F.when(text.rlike(_INTEGER_TEXT), _canonical_integer(text))
