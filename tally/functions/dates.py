"""Day/month/year dates and the Portuguese month buckets used for output files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Output month names, January to December, as the report files are named.
MONTH_NAMES = [
    "JANEIRO", "FEVEREIRO", "MARÇO", "ABRIL", "MAIO", "JUNHO",
    "JULHO", "AGOSTO", "SETEMBRO", "OUTUBRO", "NOVEMBRO", "DEZEMBRO",
]
MISSING_MONTH = "ERRO"


def parse_br_date(text: Column) -> Column:
    """``31/12/2020`` or ``1/5/2020`` -> date; impossible dates and other layouts give null."""
    # The pattern guard pins the year to four digits; the strict parser rejects 31/02.
    return F.when(text.rlike(_DAY_MONTH_YEAR), F.try_to_date(text, "d/M/yyyy"))


def month_name(day: Column) -> Column:
    """Month bucket name of a date; ``ERRO`` when the date is missing."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    # The null test comes first: element_at on a literal array with a null index does not
    # reliably give null.
    return F.when(day.isNull(), F.lit(MISSING_MONTH)).otherwise(F.element_at(names, F.month(day)))


def year_or_zero(day: Column) -> Column:
    """Year of a date; 0 when the date is missing."""
    return F.coalesce(F.year(day), F.lit(0)).cast("int")
