"""Changed lines of a second delivery against comparing all lines. All lines are made up."""

from __future__ import annotations

import random
from collections import Counter

from tally.plans import deliveries

SCHEMA = "report_date string, source_file string, line_no int, a string, b string, note string"


def test_changed_lines_equal_comparing_all(spark):
    draw = random.Random(5)
    before = [(f"2020-01-{d}", f"{f}.csv", n, draw.choice(["x", None]), draw.choice(["x", None, ""]), "old")
              for d in (16, 17, 18) for f in "pqr" for n in range(2, 2600, 3)]
    before += draw.sample(before, 40)
    after = [row[:5] + ("new",) for row in before]
    for n in draw.sample([n for n, row in enumerate(after) if row[0] != "2020-01-17"], 12):
        after[n] = after[n][:3] + (after[n][4], after[n][3], "new")
    after = after[4:] + [after[900]] * 2 + [("2020-02-01", "s.csv", 2, None, None, "new")]
    draw.shuffle(after)
    old, new = spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)
    one, two = Counter(row[:5] for row in before), Counter(row[:5] for row in after)
    want = {row + (one[row], two[row]) for row in one.keys() | two.keys() if one[row] != two[row]}
    found = [tuple(r) for r in deliveries.changed_lines(old, new, ["a", "b"]).collect()]
    assert len(found) == len(want) and set(found) == want

    trees = [deliveries.digest_tree(lines, ["a", "b"]) for lines in (old, new)]
    blocks = [tuple(r) for r in deliveries.changed_blocks(*trees).collect()]
    assert sorted(blocks) == sorted({(row[0], row[1], row[2] // deliveries.BLOCK) for row in want})


def test_equal_and_empty_deliveries(spark):
    lines = spark.createDataFrame([("2020-01-16", "p.csv", 2, None, "x", "")], SCHEMA)
    none = lines.limit(0)
    assert deliveries.changed_lines(lines, lines, ["a", "b"]).isEmpty()
    assert deliveries.changed_lines(none, none, ["a", "b"]).isEmpty()
    assert [tuple(r)[3:] for r in deliveries.changed_lines(none, lines, ["a", "b"]).collect()] == [(None, "x", 0, 1)]
