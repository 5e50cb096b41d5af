"""Keeping or failing on lines whose text does not parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT = "reject"
FAIL = "fail"


def keep_valid(lines: DataFrame, bad: Column, what: str, on_error: str = REJECT) -> DataFrame:
    """Drop lines where ``bad`` holds, or fail the job on the first one.

    In ``fail`` mode the check runs inside the same scan (``raise_error`` in the filter), so it
    costs no extra pass; the message names the file and line.
    """
    bad = F.coalesce(bad, F.lit(False))
    if on_error == REJECT:
        return lines.where(~bad)
    if on_error != FAIL:
        raise ValueError(f"on_error must be '{REJECT}' or '{FAIL}', not {on_error!r}")
    message = F.concat(
        F.lit(f"unparseable {what} line: "),
        F.col("report_date"), F.lit("/"), F.col("source_file"), F.lit(":"),
        F.col("line_no").cast("string"),
    )
    return lines.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
