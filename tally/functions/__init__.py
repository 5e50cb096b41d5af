"""Column builders: pure ``Column -> Column`` functions, evaluated inside whole-stage codegen."""

from tally.functions.text import strip_space
from tally.functions.money import (
    parse_br_money,
    parse_decimal_comma,
    parse_dot_decimal,
    parse_integer,
    money_sum,
    rate,
)
from tally.functions.dates import parse_br_date, month_name, year_or_zero
from tally.functions.keys import (
    channel_of,
    order_key_of,
    code_prefix,
    strip_order_suffix,
    id_to_string,
    integer_id,
)

__all__ = [
    "strip_space",
    "parse_br_money",
    "parse_decimal_comma",
    "parse_dot_decimal",
    "parse_integer",
    "money_sum",
    "rate",
    "parse_br_date",
    "month_name",
    "year_or_zero",
    "channel_of",
    "order_key_of",
    "code_prefix",
    "strip_order_suffix",
    "id_to_string",
    "integer_id",
]
