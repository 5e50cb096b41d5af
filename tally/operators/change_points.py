"""Days on which the level of a daily series changes."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks carry this module's code, so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How much better two levels must fit than one, in variances times the logarithm of the number of values.
PENALTY = 4.0


def level_starts(count: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """Places at which a new level begins, the first one included.

    A day holds ``count`` values with their sum and sum of squares. Of all ways to cut the days into
    levels, this is the one with the least squared error plus a penalty for each level, found by going
    through the days once and looking back at every possible start of the last level. The penalty
    follows from the spread within days, so noise alone makes no new level.
    """
    spread = (squares - total**2 / count).sum() / max(1, count.sum() - len(count))
    penalty = PENALTY * max(spread, 1e-9) * np.log(count.sum() + 1)
    n, s = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(total)])
    best, start = np.zeros(len(count) + 1), np.zeros(len(count) + 1, dtype=int)
    for end in range(1, len(count) + 1):
        # The squares of the days are the same for every cut, so only what the means explain counts.
        cost = best[:end] - (s[end] - s[:end]) ** 2 / (n[end] - n[:end]) + penalty
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    found, end = [], len(count)
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]
