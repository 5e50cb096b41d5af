"""Collocations against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tally.llm import phrases


def best_phrases(rows, least, best):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in f.items():
        if len(words) > 1 and a >= least:
            cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang, *words] = (a, l, r, n[lang], score)
    parts = {
        (lang, *words[i:j]): 0 for lang, *words in found for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)
    }
    for (lang, *words), (a, *_) in found.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    parts[lang, *words[i:j]] = max(parts[lang, *words[i:j]], a)
    rows = []
    for lang in n:
        own = [(-v[4], -v[0], " ".join(key[1:]).encode(), v) for key, v in found.items() if key[0] == lang and parts.get(key, 0) < v[0]]
        rows += [(lang, i, p.decode(), *v) for i, (_, _, p, v) in enumerate(sorted(own)[:best], start=1)]
    return sorted(rows)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int")
    return sorted(map(tuple, phrases.collocations(docs.repartition(3), **options).collect()))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(13)
    vocabulary = ["".join(draw.choices("abcßé-", k=draw.randint(1, 4))) for _ in range(25)]
    fixed = ["New York City hall", "as well as", "é ß é ß é ß", "to be or not to be"]
    def text():
        parts = draw.choices(vocabulary + fixed, k=draw.choice([1, 4, 60]))
        return "".join(p + draw.choice([" ", " ", "  \t", ", ", "\n", ". "]) for p in parts)
    made = [(draw.choice(["en", "de", None, "und"]), text()) for _ in range(400)]
    return made + made[:40] + [("en", None), ("fr", ""), ("en", " .,; "), ("en", "x " * 30_000), ("de", "y" * 200_000)]


def test_collocations_equal_a_plain_count(spark, rows):
    for least, best in ((10, 30), (40, 2000)):
        assert found(spark, rows, least=least, best=best) == best_phrases(rows, least, best)


def test_a_full_filter_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    assert found(spark, rows, least=20) == best_phrases(rows, 20, 2000)


def test_no_texts_give_no_phrases(spark):
    assert found(spark, []) == []
