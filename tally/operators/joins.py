"""Outer equi-joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed partition of inner and left anti joins between several tasks, but
not one of a full outer join. The reconciliations join on order keys where sentinel values ('' for a
blank buyer code, ``LOJA FISICA`` for store sales, '-1' for a blank delivery) can hold a big share of
one side. :func:`outer_join` therefore builds an outer join from parts that Spark can split: the inner
join, and for each side to be kept whole the rows whose key the other side lacks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPY = "_key_copy"
_COPIES = 16


def _present_keys(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """The keys of ``df``, each at most 16 times.

    Repeats collapse before the shuffle, so a frequent key costs nothing in the anti join. Grouping
    on a second column as well leaves the result without the join's partitioning: the join then
    shuffles it itself, which is what lets Spark split the other side.
    """
    copy = F.pmod(F.xxhash64(*df.columns), F.lit(_COPIES))
    found = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], copy.alias(_COPY))
    return found.distinct().drop(_COPY)


def _without_partner(df: DataFrame, keys: list[str], other: DataFrame, other_keys: list[str]) -> DataFrame:
    names = [f"_other_{i}" for i in range(len(keys))]
    present = _present_keys(other, other_keys, names)
    return df.join(present, reduce(and_, [F.col(k) == F.col(n) for k, n in zip(keys, names)]), "left_anti")


def outer_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], how: str) -> DataFrame:
    """``left`` joined with ``right`` on pairs of equal columns.

    ``how`` is ``full_outer``, ``left_outer``, ``right_outer`` or ``inner``. Column names of the two
    sides must not overlap. A null key matches nothing. Each side is read once for every part, so
    pass stored tables (:func:`tally.workspace.stored`) where a side is costly to compute.
    """
    left_keys, right_keys = [k for k, _ in on], [k for _, k in on]
    joined = left.join(right, reduce(and_, [F.col(a) == F.col(b) for a, b in on]), "inner")
    if how in ("full_outer", "left_outer"):
        lonely = _without_partner(left, left_keys, right, right_keys)
        joined = joined.unionByName(lonely, allowMissingColumns=True)
    if how in ("full_outer", "right_outer"):
        lonely = _without_partner(right, right_keys, left, left_keys)
        joined = joined.unionByName(lonely, allowMissingColumns=True)
    return joined
