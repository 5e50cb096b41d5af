"""Grading with few ratings. All texts and ratings are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tally.llm.quality import fitted

COMMON = [f"w{n}" for n in range(600)]
TELLING = [[f"t{n}" for n in range(12)], [f"j{n}" for n in range(12)], []]


def rated(draw, n):
    """Texts of 80 words; a bad one holds six of its grade's telling words."""
    grades = [0, 1] * (n // 8) + [2] * (n - 2 * (n // 8))
    texts = [" ".join(draw.choices(COMMON, k=80) + (draw.sample(TELLING[g], 6) if g < 2 else [])) for g in grades]
    return pa.array(texts), np.array(grades)


@pytest.mark.parametrize("ratings", [200, 400, 1500])
def test_few_ratings_reject_most_bad_texts(ratings):
    draw = random.Random(6)
    model = fitted(*rated(draw, ratings))
    texts, grades = rated(draw, 800)
    selected = model.tails(texts)[:, -1] >= 0.5
    assert selected[grades < 2].mean() < 0.2 and selected[grades == 2].mean() > 0.95


def test_warns_if_ratings_cannot_teach():
    with pytest.warns(UserWarning, match="too few ratings"):
        fitted(*rated(random.Random(7), 60))
    with pytest.warns(UserWarning, match="too few ratings"):
        model = fitted(pa.array([], pa.string()), np.array([], dtype=np.int64))
    assert (model.tails(pa.array(["any text", None]))[:, -1] >= 0.5).all()
