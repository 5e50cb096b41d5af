"""Encode texts into the pieces of a SentencePiece model, and decode them.

The model is compiled into a weighted transducer with three parts: the normaliser, which puts a
space in front of the text and writes spaces as ``▁``; the pieces; and byte fallback, which spells
every other character in byte pieces. Composed with an input, it gives a lattice of all ways to cut
the input into pieces, and the encoding is the path with the smallest sum of weights.

In a merge (BPE) model, the encoding is the only cut in which merging would leave every two
neighbours as they are. So an arc weighs nothing behind such a neighbour and infinitely much behind
any other, and at most one arc into each place of the lattice lies on a path of finite weight.

Words do not influence one another, as no piece has a space behind another character. All distinct
words of a few megabytes of text pass through the lattice together, place by place, in numpy.
"""

from __future__ import annotations

import os
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import HASH_BASE, documents, id_and_text, powers, slices, text_buffer

SPACE = "▁"
SLICE_BYTES = 3 << 20
#: Longest word, in bytes, that takes part in the common search; others are searched one by one.
SHORT = 48
#: Words that take part at once, few enough for their tables to stay in a processor's cache.
BLOCK_WORDS = 16384
#: Bits of the tables that find pieces by their hash, and remember pairs.
PIECE_BITS, PAIR_BITS = 20, 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PieceTransducer:
    """The compiled form of one merge model with byte fallback."""

    def __init__(self, pieces: list[str | None], scores: list[float], byte_ids: list[int]):
        """``pieces``: what each id stands for, with ``▁``; None for bytes and control pieces."""
        self.ids = {p: i for i, p in enumerate(pieces) if p}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.pieces, self.byte_ids = pieces, np.array(byte_ids, dtype=np.int32)
        self.ends: dict[str, tuple | None] = {}
        self.longest = max(map(len, self.ids))

        spelled = [(p or "").replace(SPACE, " ").encode() for p in pieces]
        self.sizes = sorted({len(x) for x in spelled if x}, reverse=True)
        self.hashes = np.zeros(len(pieces), dtype=np.uint64)
        longest = max(SHORT, *self.sizes) + 1
        self.up, self.down = powers(HASH_BASE, longest), powers(pow(HASH_BASE, -1, 1 << 64), longest)
        for i in self.ids.values():
            own = np.frombuffer(spelled[i], np.uint8).astype(np.uint64) + np.uint64(1)
            self.hashes[i] = (own * self.up[: len(own)]).sum(dtype=np.uint64)
        # Pieces that share a slot of one table go to the next.
        self.tables, left = [], np.array(list(self.ids.values()))
        while len(left):
            table = np.full(1 << PIECE_BITS, -1, dtype=np.int32)
            slot = self._slot(self.hashes[left], len(self.tables))
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]
        self.taken = self.tables[0] >= 0
        whole = set(spelled)
        self.known_byte = np.array([bytes([b]) in whole for b in range(256)])
        for byte, i in enumerate(byte_ids):
            spelled[i] = bytes([byte])
        self.blob = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.size = np.array([len(x) for x in spelled])
        self.place = np.cumsum(self.size) - self.size
        self.pair_key = np.full(1 << PAIR_BITS, -1, dtype=np.int64)
        self.pair_apart = np.zeros(1 << PAIR_BITS, dtype=bool)

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        pieces = [None if special[i] else model.id_to_piece(i) for i in ids]
        scores = [model.get_score(i) for i in ids]
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        # Merge models number their merges, so all scores are whole.
        if any(s != int(s) for s in scores) or any(SPACE in p.lstrip(SPACE) for p in pieces if p):
            raise ValueError(f"{model_file} is not a merge model of single words")
        return cls(pieces, scores, byte_ids)

    @staticmethod
    def _slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes * (_SPREAD + np.uint64(2 * table))) >> np.uint64(64 - PIECE_BITS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are those of pieces, and the pieces' ids."""
        some = np.flatnonzero(self.taken[self._slot(hashes, 0)])
        wanted = hashes[some]
        found = np.full(len(some), -1, dtype=np.int32)
        for k, table in enumerate(self.tables):
            guess = table[self._slot(wanted, k)]
            found = np.where((guess >= 0) & (self.hashes[guess] == wanted), guess, found)
        hit = found >= 0
        return some[hit], found[hit]

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands at the left and right end of ``piece`` while its characters are merged.

        Each part comes with the score of the merge that takes it up; the last one, the piece
        itself, with -inf. None if merging does not make the piece.
        """
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -inf) for a, b in pairwise(parts)]
            best = max(scores)
            if best == -inf:
                return None
            at = scores.index(best)
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (piece, -inf)], [*right, (piece, -inf)]

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Merges take place from the highest score down, and the leftmost first. So the parts at the
        border merge across it if that scores higher than what takes up either of them.
        """
        for p in (before, piece):
            if p not in self.ends:
                self.ends[p] = self.edges(p)
        if self.ends[piece] is None:
            return False
        if not before:
            return True
        right, left = self.ends[before][1], self.ends[piece][0]
        i = j = 0
        while True:
            (a, a_score), (b, b_score) = right[i], left[j]
            across = self.scores.get(a + b, -inf)
            if across > a_score and across >= b_score:
                return False
            if a_score == b_score == -inf:
                return True
            if a_score >= b_score:
                i += 1
            else:
                j += 1

    def all_apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``stay_apart`` for many ids; whatever is no piece, such as a byte, stays apart from all."""
        key = (before.astype(np.int64) << 24) | piece
        slot = (key.astype(np.uint64) * _SPREAD) >> np.uint64(64 - PAIR_BITS)
        apart = self.pair_apart[slot]
        new = np.flatnonzero(self.pair_key[slot] != key)
        if len(new):
            _, first, which = np.unique(key[new], return_index=True, return_inverse=True)
            pairs = zip(before[new][first], piece[new][first], strict=True)
            found = np.array([self.stay_apart(self.pieces[a] or "" if a >= 0 else "", self.pieces[b]) for a, b in pairs])
            self.pair_key[slot[new]], self.pair_apart[slot[new]] = key[new], found[which]
            apart[new] = found[which]
        return apart

    def long_path(self, word: str) -> list[int]:
        """The path of weight zero through the lattice of one word, searched place by place."""
        last: list[str | None] = [""] + [None] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece, before = word[start:end], last[start]
                if before is not None and (piece in self.ids or end - start == 1) and self.stay_apart(before, piece):
                    last[end] = piece
                    break
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        ids: list[int] = []
        for piece in reversed(path):
            ids += [self.ids[piece]] if piece in self.ids else self.byte_ids[list(piece.encode())].tolist()
        return ids

    def spelled(self, data: np.ndarray) -> np.ndarray:
        """Which bytes belong to characters that no piece stands for."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(lead, len(data)))
        unknown = ~self.known_byte[data[lead]]
        wide = np.flatnonzero(width > 1)
        total = np.zeros(len(wide), dtype=np.uint64)
        for k in range(int(width.max(initial=0))):
            some = width[wide] > k
            total[some] += (data[lead[wide[some]] + k].astype(np.uint64) + np.uint64(1)) * self.up[k]
        unknown[wide] = True
        unknown[wide[self.find(total)[0]]] = False
        return np.repeat(unknown, width)

    def paths(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids on the paths of all words, one after another, and how many each word has."""
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        short = int(np.searchsorted(-size, -SHORT))
        text = [data[a : a + n].tobytes().decode() for a, n in zip(start[:short], size[:short], strict=True)]
        long = [self.long_path(t.replace(SPACE, MARK).replace(" ", SPACE)) for t in text]
        ids, counts = [np.array([i for x in long for i in x], dtype=np.int32)], [np.array([len(x) for x in long], dtype=np.int64)]
        spelled = self.spelled(data)
        for k in range(short, len(start), BLOCK_WORDS):
            block = slice(k, k + BLOCK_WORDS)
            found = self.short_paths(data, spelled, start[block], size[block])
            ids.append(found[0])
            counts.append(found[1])
        back, count, ids = np.argsort(order), np.concatenate(counts), np.concatenate(ids)
        return ids[spread((np.cumsum(count) - count)[back], count[back])], count[back]

    def short_paths(self, data: np.ndarray, spelled: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``paths`` of words in falling order of size, each a column of the tables below."""
        most, words = int(size[0]), len(start)
        place = np.minimum(start + np.arange(most)[:, None], len(data) - 1)
        byte, alone = data[place], spelled[place]
        sums = np.zeros((most + 1, words), dtype=np.uint64)
        np.cumsum((byte + np.uint64(1)) * self.up[:most, None], axis=0, out=sums[1:])
        last = np.full((most + 1, words), -2, dtype=np.int32)  # the piece that ends at each place
        last[0] = -1
        for end in range(1, most + 1):
            now = np.arange(np.searchsorted(-size, -end, side="right"))
            own = alone[end - 1, now]
            last[end, now[own]] = self.byte_ids[byte[end - 1, now[own]]]
            now = now[~own]
            for n in self.sizes:
                if n > end or not len(now):
                    continue
                fits, piece = self.find((sums[end, now] - sums[end - n, now]) * self.down[end - n])
                before = last[end - n, now[fits]]
                apart = np.flatnonzero(before > -2)
                apart = apart[self.all_apart(before[apart], piece[apart])]
                if len(apart):
                    last[end, now[fits[apart]]] = piece[apart]
                    now = np.delete(now, fits[apart])

        count = np.zeros(words, dtype=np.int64)
        steps, at, now = [], size.copy(), np.arange(words)
        while len(now):
            piece = last[at[now], now]
            steps.append((now, piece))
            count[now] += 1
            at[now] -= self.size[piece]
            now = now[at[now] > 0]
        behind = np.cumsum(count)
        ids = np.zeros(count.sum(), dtype=np.int32)
        for k, (now, piece) in enumerate(steps):
            ids[behind[now] - 1 - k] = piece
        return ids, count

    def encode(self, column: pa.Array) -> pa.Array:
        """The ids of each text."""
        offsets, data = text_buffer(column)
        found, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for i, j in slices(offsets, SLICE_BYTES):
            size = np.diff(offsets[i : j + 1])
            own = np.cumsum(size + (size > 0)) - size - (size > 0)
            text = np.full(size.sum() + (size > 0).sum(), ord(" "), dtype=np.uint8)
            border = np.zeros(len(text), dtype=bool)
            border[own[size > 0]] = True
            text[~border] = data[offsets[i] : offsets[j]]
            space = text == ord(" ")
            start = np.flatnonzero(space & (border | ~np.roll(space, 1)))
            end = np.append(start[1:], len(text))
            if not len(start):
                counts.append(np.zeros(j - i, np.int64))
                continue
            sums = np.zeros(len(text) + 1, dtype=np.uint64)
            np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(HASH_BASE, len(text)), out=sums[1:])
            word = (sums[end] - sums[start]) * powers(pow(HASH_BASE, -1, 1 << 64), len(text))[start]
            _, first, which = np.unique(word, return_index=True, return_inverse=True)
            ids, count = self.paths(text, start[first], (end - start)[first])
            begin = np.cumsum(count) - count
            found.append(ids[spread(begin[which], count[which])])
            total = np.concatenate([[0], np.cumsum(count[which])])
            counts.append(np.diff(total[np.searchsorted(start, np.append(own, len(text)))]))
        places = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(found)))

    def decode(self, column: pa.Array) -> pa.Array:
        """The texts that lists of ids stand for."""
        texts = []
        for k in range(0, len(column), 256):
            part = column.slice(k, 256)
            ids = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            count = np.array([0 if n is None else n for n in pc.list_value_length(part).to_pylist()])
            data = self.blob[spread(self.place[ids], self.size[ids])].tobytes()
            ends = np.concatenate([[0], np.cumsum(self.size[ids])])[np.concatenate([[0], np.cumsum(count)])]
            texts += [data[a + 1 : b].decode() for a, b in pairwise(ends.tolist())]
        return pa.array(texts, pa.string())


#: Stands for a ``▁`` of the text itself, which is spelled in bytes so that it does not come back as
#: a space.
MARK = ""


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def encoded(docs: DataFrame, transducer: PieceTransducer, text_col: str = "text", into: str = "pieces") -> DataFrame:
    """``docs`` with the ids of each text's pieces; a null or empty text has none."""
    encode = F.arrow_udf(lambda text: transducer.encode(text), "array<int>")
    return docs.withColumn(into, encode(F.col(f"`{text_col}`")))


def decoded(docs: DataFrame, transducer: PieceTransducer, pieces_col: str = "pieces", into: str = "text") -> DataFrame:
    """``docs`` with the text that the pieces stand for; null pieces give an empty text."""
    decode = F.arrow_udf(lambda pieces: transducer.decode(pieces), "string")
    return docs.withColumn(into, decode(F.col(f"`{pieces_col}`")))


def encoded_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, pieces, n_pieces, and whether decoding gives the text back."""
    transducer = PieceTransducer.load(model_file)
    rows = encoded(id_and_text(docs, id_col, text_col), transducer)
    return decoded(rows, transducer, into="decoded").select(
        "doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_documents(documents(spark, data_dir), default_model())
