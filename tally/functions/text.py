"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware: ``trim`` only removes ASCII spaces and leaves tabs and no-break spaces.
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (tabs and Unicode spaces included)."""
    return F.regexp_replace(text, _SURROUNDING_SPACE, "")
