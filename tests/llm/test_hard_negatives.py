"""Hard negatives against scoring every pair, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tally.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def every_pair(rows, anchor_every):
    held = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            held[i, label] = [math.floor(256 * float(np.float32(x))) for x in vector]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for (anchor, label), vector in held.items():
        if anchor % anchor_every:
            continue
        scores = sorted((-score(vector, v), i, l) for (i, l), v in held.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found += [(anchor, i, rank, j, -positive, -s) for rank, (s, j, _) in enumerate(near, start=1)]
    return sorted(found)


def found(spark, rows, anchor_every=10):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, mining.hard_negatives(table, anchor_every=anchor_every).collect()))


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(12)
    centres = draw.normal(size=(6, 8))
    made = [(i, (centres[i % 6] + 0.3 * draw.normal(size=8)).tolist(), int(draw.integers(0, 4))) for i in range(700)]
    made += [(1000 + i, made[i][1], i % 3) for i in range(60)]  # ties
    odd = [(2000, None, 1), (2010, [1.0, None] * 4, 1), (2020, [math.inf] * 8, 1), (2030, [math.nan] * 8, 2), (2040, [1.0] * 8, None),
           (None, [1.0] * 8, 1), (2050, [0.0] * 8, 1), (2060, [1.0, 2.0], 1), (2070, [], 2)]
    return made + odd + made[:5]


def test_negatives_equal_those_of_every_pair(spark, rows):
    assert found(spark, rows) == every_pair(rows, 10)


def test_small_windows_and_anchor_blocks_change_nothing(spark, rows, monkeypatch):
    for name, value in (("BLOCK", 30), ("PART", 7), ("WINDOW_ROWS", 16)):
        monkeypatch.setattr(mining, name, value)
    assert found(spark, rows) == every_pair(rows, 10)


def test_bounds_hold_every_score_and_leave_windows_out():
    draw = np.random.default_rng(3)
    rows = np.floor(256 * (np.repeat(draw.normal(size=(5, 6)), 40, axis=0) + 0.1 * draw.normal(size=(200, 6))))
    chosen = rows[::40] / np.linalg.norm(rows[::40], axis=1, keepdims=True)
    angles, norms, left_out = mining._angles(rows, chosen), np.linalg.norm(rows, axis=1), 0
    for at in range(0, 200, 20):
        now = slice(at, at + 20)
        score = rows @ rows[now].T
        for low, high in ((score.min(axis=1),) * 2, (score.max(axis=1),) * 2):
            wanted = mining.Wanted(np.arange(200), np.zeros(200), rows, angles, np.arange(200), low, high, True)
            assert mining.may_meet(wanted, norms[now], angles[now]).all()
        far = mining.Wanted(np.arange(200), np.zeros(200), rows, angles, np.arange(200), 0.9 * norms**2, 2 * norms**2, True)
        left_out += (~mining.may_meet(far, norms[now], angles[now])).sum()
    assert left_out > 500


def test_random_labels_without_positives(spark):
    draw = random.Random(1)
    rows = [(i * 10, [draw.gauss(0, 1) for _ in range(3)], i) for i in range(9)]
    assert found(spark, rows) == [] and found(spark, []) == []
