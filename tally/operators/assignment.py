"""Which amounts explain which: invoices behind one payout, and payments paired with invoices.

Both are exact searches over whole cents. They run in tasks, on the distinct amounts of one order.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# Tasks carry this module's code, so the workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _moved(sums: int, by: int) -> int:
    return sums << by if by >= 0 else sums >> -by


def smallest_subset(totals: list[int], target: int) -> list[int] | None:
    """Places of the fewest ``totals``, at least one, that add up to ``target``; None if none do.

    Reachable sums are the bits of an integer, so adding a total to all of them is one shift. A first
    pass only asks whether the target can be reached. Negative totals come first: once they are done,
    sums only grow, and those beyond the target are cut off.
    """
    if target in totals:
        return [totals.index(target)]
    order = sorted((i for i in range(len(totals)) if totals[i]), key=lambda i: totals[i])
    zero = -sum(t for t in totals if t < 0)
    wanted = target + zero
    if wanted < 0 or target > sum(t for t in totals if t > 0):
        return None
    within = (1 << (wanted + 1)) - 1

    def plus(sums: int, total: int) -> int:
        return _moved(sums, total) & within if total > 0 else _moved(sums, total)

    found = 0
    for i in order:
        found |= plus(found | 1 << zero, totals[i])
    if not found >> wanted & 1:
        return None
    most = 2
    while True:
        # sums[k]: what exactly k of the totals so far add up to; ``before`` keeps it for every total.
        sums, before = [1 << zero] + [0] * most, []
        for i in order:
            before.append(sums)
            sums = [sums[0]] + [sums[k] | plus(sums[k - 1], totals[i]) for k in range(1, most + 1)]
        count = next((k for k in range(1, most + 1) if sums[k] >> wanted & 1), None)
        if count:
            break
        most = min(2 * most, len(order))
    chosen = []
    for i, sums in zip(reversed(order), reversed(before)):
        if count and not sums[count] >> wanted & 1:
            chosen.append(i)
            wanted, count = wanted - totals[i], count - 1
    return chosen


class _Slopes:
    """Points at which the slope of a convex function changes, with the size of each change.

    ``sign`` -1 serves the largest point first, 1 the smallest one. ``shift`` moves all points.
    """

    def __init__(self, sign: int):
        self.sign, self.shift, self.heap = sign, 0, [(0, float("inf"))]

    def first(self) -> int:
        return self.sign * self.heap[0][0] + self.shift

    def push(self, point: int, change: float) -> None:
        heapq.heappush(self.heap, (self.sign * (point - self.shift), change))

    def pop(self, change: float) -> Iterator[tuple[int, float]]:
        """Take off changes of the given size together, from the first point on."""
        while change > 0:
            point, size = heapq.heappop(self.heap)
            taken = min(size, change)
            if size > taken:
                heapq.heappush(self.heap, (point, size - taken))
            change -= taken
            yield self.sign * point + self.shift, taken


def cheapest_pairs(fewer: list[tuple[int, int]], more: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Pair every amount of ``fewer`` with one of ``more`` at the least total difference.

    Both hold (amount, count) and no amount of the other; the result holds (amount, partner, count).

    Going up through the amounts, a surplus of unpaired ones is carried along and costs its size times
    the distance. The least cost for each surplus is a convex function, of which only the slopes are
    kept. At an amount of ``more``, the best number to use is the one that brings the surplus closest
    to the function's minimum, so going back down from a surplus of zero tells which ones are used.
    """
    events = sorted([(a, n, False) for a, n in fewer] + [(a, n, True) for a, n in more])
    left, right, best, last = _Slopes(-1), _Slopes(1), [], events[0][0]
    for amount, count, optional in events:
        far = amount - last
        if far:
            left.push(0, far)
            for point, change in list(left.pop(far)):
                right.push(point, change)
            right.push(0, far)
            for point, change in list(right.pop(far)):
                left.push(point, change)
            last = amount
        best.append(left.first())
        if optional:
            left.shift -= count
        else:
            left.shift += count
            right.shift += count
    surplus, used = 0, []
    for (amount, count, optional), low in zip(reversed(events), reversed(best)):
        if optional:
            taken = min(max(low - surplus, 0), count)
            used.append([amount, taken])
            surplus += taken
        else:
            surplus -= count
    partners = [u for u in reversed(used) if u[1]]
    pairs, at = [], 0
    for amount, count in sorted(fewer):
        while count:
            taken = min(count, partners[at][1])
            pairs.append((amount, partners[at][0], taken))
            count -= taken
            partners[at][1] -= taken
            at += not partners[at][1]
    return pairs
