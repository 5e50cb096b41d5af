"""Find e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns find the usual forms. A character tagger, trained on spans that the patterns label in
a sample of the texts and on less usual ways to write them, adds what the patterns miss, such as a
phone number without its country code. All four kinds hold a digit or an ``@``, so the tagger reads
the windows with one. Windows overlap by half; where they do, their scores are averaged, and the
tags of a whole stretch of windows are decided together.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.tagger import WINDOW, Tagger
from tally.llm.texts import bounded_sample, documents, id_and_text

KINDS = ("email", "ip", "card", "phone")
#: Most texts, and most of their windows, that the tagger learns from, and how often it sees them.
SAMPLE, SAMPLE_WINDOWS = 1000, 2400
ROUNDS = 5
HALF = WINDOW // 2

LOCAL = "".join(map(chr, range(48, 58))) + "".join(map(chr, range(65, 91))) + "".join(map(chr, range(97, 123))) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile("[0-9@]")
#: What a tagged span must look like at least, by kind.
FORMS = (r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]+", r"[0-9]+(?:\.[0-9]+){3}", r"[0-9 ./-]+", r"[0-9 ()./+-]+")

#: Character classes: 0 beyond the text, 1 other letters, then digits, letters and signs.
SIGNS = "@.-+() _%/:=\n,\"'[]<>#"
CLASS = np.ones(128, dtype=np.int64)
CLASS[48:58] = 2
CLASS[65:91] = 3
CLASS[97:123] = 4
for _place, _sign in enumerate(SIGNS):
    CLASS[ord(_sign)] = 5 + _place


@dataclass(frozen=True, order=True)
class Span:
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether the numbers in a span can be what it is taken for."""
    match KINDS[kind]:
        case "ip":
            return all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in re.findall("[0-9]+", text))
        case "card":
            return 14 <= len(digits(text)) <= 19 and passes_luhn(digits(text))
        case "phone":
            return 10 <= len(digits(text)) <= 15
    return True


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual forms, in order."""
    found, behind = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            before = text[max(behind, text.rfind("@", behind, m.start()) + 1) : m.start()]
            if local := len(before) - len(before.rstrip(LOCAL)):
                found.append(Span(m.start() - local, 0, m.end()))
                behind = m.end()
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found)


def codes_of(text: str) -> np.ndarray:
    point = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(point < 128, CLASS[np.minimum(point, 127)], 1)


def windows_of(codes: np.ndarray) -> np.ndarray:
    """Numbers of the windows with a digit or ``@``; window k starts at character HALF * k."""
    held = np.unique(np.flatnonzero((codes == 2) | (codes == 5)) // HALF)
    return np.unique(np.concatenate([held - 1, held]))


def window_codes(codes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(codes) + 2 * WINDOW, dtype=np.int64)
    padded[HALF : HALF + len(codes)] = codes
    return padded[HALF * (windows[:, None] + 1) + np.arange(WINDOW)]


def rewritten(text: str, spans: list[Span], random: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with some of its personal data in less usual forms."""
    parts, moved, done = [], [], 0
    for s in spans:
        if s.start < done:
            continue
        parts.append(text[done : s.start])
        own = text[s.start : s.end]
        if random.random() < 0.5:
            match KINDS[s.kind]:
                case "email":
                    own = own.replace("@", " @ ")
                case "phone":
                    own = "00" + own[1:] if random.random() < 0.5 else own.replace(" ", ".")[1:]
                case "card":
                    own = re.sub("(?<=[0-9]{4})(?=[0-9])", random.choice([".", "  ", "/"]), digits(own)[:16]) if random.random() < 0.3 else own
        start = sum(map(len, parts))
        parts.append(own)
        moved.append(Span(start, s.kind, start + len(own)))
        done = s.end
    return "".join([*parts, text[done:]]), moved


def trained(texts: list[str], seed: int = 0) -> Tagger:
    """A tagger that has learned from the pattern spans of ``texts``, also rewritten."""
    random = np.random.default_rng(seed)
    codes, tags = [np.zeros((0, WINDOW), np.int64)], [np.zeros((0, WINDOW), np.int64)]
    for original in texts:
        spans = pattern_spans(original)
        for text, own in ((original, spans), rewritten(original, spans, random)):
            code, tag = codes_of(text), np.zeros(len(text), dtype=np.int64)
            for s in own:
                tag[s.start : s.end] = 2 + 2 * s.kind
                tag[s.start] = 1 + 2 * s.kind
            windows = windows_of(code)
            windows = random.permutation(windows)[:20]
            codes.append(window_codes(code, windows))
            tags.append(window_codes(tag, windows))
    codes, tags = np.concatenate(codes), np.concatenate(tags)
    chosen = random.permutation(len(codes))[:SAMPLE_WINDOWS]
    model = Tagger.blank(5 + len(SIGNS), 1 + 2 * len(KINDS), seed=seed)
    model.fit(codes[chosen], tags[chosen], ROUNDS)
    return model


def tagged_spans(model: Tagger, codes: list[np.ndarray]) -> list[list[Span]]:
    """What the tagger finds in each text."""
    found: list[list[Span]] = [[] for _ in codes]
    windows = [windows_of(c) for c in codes]
    if not sum(map(len, windows)):
        return found
    read = np.concatenate([window_codes(c, w) for c, w in zip(codes, windows, strict=True)])
    # Halves of windows are numbered so that those of different texts never touch.
    gap = np.cumsum([0] + [len(c) // HALF + 4 for c in codes])
    number = np.concatenate([w + g + 1 for w, g in zip(windows, gap, strict=False)])
    halves = np.unique(np.concatenate([number, number + 1]))
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    total, weights = np.zeros((len(halves), HALF, len(model.offset)), np.float32), np.zeros((len(halves), HALF, 1), np.float32)
    for k in range(0, len(read), 2048):
        score = model.scores(read[k : k + 2048].T).transpose(1, 0, 2) * weight[:, None]
        for side in (0, 1):
            at, part = np.searchsorted(halves, number[k : k + 2048] + side), slice(side * HALF, (side + 1) * HALF)
            total[at] += score[:, part]
            weights[at] += weight[part, None]
    first = np.flatnonzero(np.diff(halves, prepend=-2) > 1)
    size = np.diff(np.append(first, len(halves)))
    tags = model.best_tags((total / weights).reshape(-1, len(model.offset)), first * HALF, size * HALF)

    kind = np.where(tags > 0, (tags - 1) // 2, -1)
    border = np.append(np.zeros(0, bool), (tags % 2 == 1) | (np.diff(kind, prepend=-1) != 0))
    border[first * HALF] = True
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], len(tags))
    for s, e in zip(starts[kind[starts] >= 0], ends[kind[starts] >= 0], strict=True):
        half = halves[s // HALF]
        row = int(np.searchsorted(gap, half, side="right")) - 1
        start = int((half - gap[row] - 1) * HALF + s % HALF)
        found[row].append(Span(max(start, 0), int(kind[s]), min(start + int(e - s), len(codes[row]))))
    return found


def added_spans(text: str, known: list[Span], found: list[Span]) -> list[Span]:
    """Tagged spans that hold valid numbers and do not touch known ones, trimmed to their ends."""
    taken, added = [(s.start, s.end) for s in known], []
    for s in found:
        own = text[s.start : s.end]
        start = s.start + len(own) - len(own.lstrip(" .,-"))
        own = own.strip(" .,-")
        s = Span(start, s.kind, start + len(own))
        whole = not (text[s.start - 1 : s.start].isalnum() or text[s.end : s.end + 1].isalnum())
        form = re.fullmatch(FORMS[s.kind], own)
        if whole and form and is_valid(s.kind, own) and all(s.end <= a or b <= s.start for a, b in taken):
            added.append(s)
    return added


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and ``base_sha256`` are those of the fixed patterns; ``spans`` lists these and the
    tagger's, as kind:start:end in characters, by start. The tagger learns from at most ``SAMPLE``
    texts, chosen by a hash; it reads every text whole. Null and empty texts have no spans, and
    repeated rows get equal ones.
    """
    docs = id_and_text(docs, id_col, text_col)
    marked = docs.where(F.col("text").rlike("@|[0-9]{2}") & (F.length("text") < 20_000))
    sample = bounded_sample(marked, SAMPLE).select("text").toArrow()
    model = trained(sorted(sample.column("text").to_pylist()))

    @F.arrow_udf("struct<n_email: long, n_ip: long, n_card: long, n_phone: long, base_sha256: string, spans: string>")
    def find(column: pa.Array) -> pa.Array:
        rows = []
        for k in range(0, len(column), 256):
            texts = [t or "" for t in column.slice(k, 256).to_pylist()]
            some = [i for i, t in enumerate(texts) if MARKED.search(t)]
            tagged = dict(zip(some, tagged_spans(model, [codes_of(texts[i]) for i in some]), strict=True))
            for i, text in enumerate(texts):
                base = pattern_spans(text) if i in tagged else []
                spans = sorted([*base, *added_spans(text, base, tagged.get(i, []))])
                row = {f"n_{kind}": sum(s.kind == n for s in base) for n, kind in enumerate(KINDS)}
                row["base_sha256"] = hashlib.sha256(",".join(map(str, base)).encode()).hexdigest()
                rows.append(row | {"spans": ",".join(map(str, spans))})
        kinds = [(f"n_{kind}", pa.int64()) for kind in KINDS]
        return pa.array(rows, pa.struct([*kinds, ("base_sha256", pa.string()), ("spans", pa.string())]))

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data(documents(spark, data_dir))
