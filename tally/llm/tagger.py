"""A character tagger: bidirectional LSTM with a conditional random field on top, in numpy.

Texts come in windows of ``WINDOW`` characters, each character as the number of its class. The two
LSTMs read a window from both ends and score every tag for every character; the random field adds
scores for tags that follow one another.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

WINDOW = 64


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def lstm(codes: np.ndarray, table: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, list]:
    """Outputs for codes (time, batch), and what the gradient needs."""
    size = len(inner)
    h = c = np.zeros((codes.shape[1], size), dtype=np.float32)
    out, trace = np.empty((*codes.shape, size), dtype=np.float32), []
    for t, now in enumerate(codes):
        gates = table[now] + h @ inner
        keep = sigmoid(gates[:, : 3 * size])
        new = np.tanh(gates[:, 3 * size :])
        before, c = c, keep[:, size : 2 * size] * c + keep[:, :size] * new
        bent = np.tanh(c)
        trace.append((h, before, keep, new, bent))
        h = out[t] = keep[:, 2 * size :] * bent
    return out, trace


def lstm_gradient(codes: np.ndarray, inner: np.ndarray, trace: list, wanted: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the inner weights, from those of the outputs."""
    size = len(inner)
    by_table, by_inner = np.zeros_like(table), np.zeros_like(inner)
    dh = dc = np.zeros_like(wanted[0])
    for t in range(len(codes) - 1, -1, -1):
        h, before, keep, new, bent = trace[t]
        enter, stay, leave = keep[:, :size], keep[:, size : 2 * size], keep[:, 2 * size :]
        dh = dh + wanted[t]
        dc = dc + dh * leave * (1 - bent**2)
        gates = np.hstack([
            dc * new * enter * (1 - enter), dc * before * stay * (1 - stay),
            dh * bent * leave * (1 - leave), dc * enter * (1 - new**2),
        ])
        np.add.at(by_table, codes[t], gates)
        by_inner += h.T @ gates
        dh, dc = gates @ inner.T, dc * stay
    return by_table, by_inner


@dataclass
class Tagger:
    ahead: np.ndarray  # inputs of the LSTM that reads forwards, by character class
    ahead_inner: np.ndarray
    back: np.ndarray  # the same for the one that reads backwards
    back_inner: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    follow: np.ndarray  # score of one tag behind another

    @classmethod
    def blank(cls, classes: int, tags: int, size: int = 16, seed: int = 0) -> Tagger:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
        model = cls(
            draw(classes, 4 * size), draw(size, 4 * size), draw(classes, 4 * size), draw(size, 4 * size),
            draw(2 * size, tags), np.zeros(tags, np.float32), np.zeros((tags, tags), np.float32),
        )
        model.ahead[:, size : 2 * size] += 1
        model.back[:, size : 2 * size] += 1
        return model

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of each tag for codes (time, batch)."""
        ahead, _ = lstm(codes, self.ahead, self.ahead_inner)
        back, _ = lstm(codes[::-1], self.back, self.back_inner)
        return np.concatenate([ahead, back[::-1]], axis=2) @ self.output + self.offset

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the negative log-likelihood of ``tags``, in the order of the fields."""
        ahead, ahead_trace = lstm(codes, self.ahead, self.ahead_inner)
        back, back_trace = lstm(codes[::-1], self.back, self.back_inner)
        read = np.concatenate([ahead, back[::-1]], axis=2)
        score = read @ self.output + self.offset
        alpha, beta = score.copy(), np.zeros_like(score)
        for t in range(1, len(codes)):
            alpha[t] += log_sum(alpha[t - 1][:, :, None] + self.follow, 1)
        for t in range(len(codes) - 2, -1, -1):
            beta[t] = log_sum((score[t + 1] + beta[t + 1])[:, None, :] + self.follow, 2)
        total = log_sum(alpha[-1], 1)
        by_score = np.exp(alpha + beta - total[:, None])
        pairs = alpha[:-1, :, :, None] + self.follow + (score[1:] + beta[1:])[:, :, None, :]
        by_follow = np.exp(pairs - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(by_follow, (tags[:-1], tags[1:]), 1)
        time, batch = np.indices(tags.shape)
        by_score[time, batch, tags] -= 1
        by_read = by_score @ self.output.T
        size = len(self.ahead_inner)
        flat = by_score.reshape(-1, by_score.shape[2])
        return [
            *lstm_gradient(codes, self.ahead_inner, ahead_trace, by_read[:, :, :size], self.ahead),
            *lstm_gradient(codes[::-1], self.back_inner, back_trace, by_read[::-1, :, size:], self.back),
            read.reshape(len(flat), -1).T @ flat, flat.sum(axis=0), by_follow,
        ]

    def fit(self, codes: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Learn from windows (window, time), in random order, with Adam steps."""
        random, step = np.random.default_rng(seed), 0
        values = [getattr(self, f.name) for f in fields(self)]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for _ in range(rounds):
            order = random.permutation(len(codes))
            for k in range(0, len(order), batch):
                own, step = order[k : k + batch], step + 1
                for v, g, m, s in zip(values, self.gradient(codes[own].T, tags[own].T), mean, square, strict=True):
                    g = np.clip(g / len(own), -1, 1)
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def best_tags(self, score: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The best tag sequence of each run of ``score`` (place, tag)."""
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        tags = np.zeros(len(score), dtype=np.int64)
        value, came = score[start], [np.zeros((len(start), score.shape[1]), dtype=np.int8)]
        kept = [value]
        for t in range(1, int(size.max(initial=0))):
            n = int(np.searchsorted(-size, -t, side="left"))
            ways = value[:n, :, None] + self.follow
            came.append(ways.argmax(axis=1).astype(np.int8))
            value = ways.max(axis=1) + score[start[:n] + t]
            kept.append(value)
        now = np.zeros(len(start), dtype=np.int64)
        for t in range(len(kept) - 1 if len(start) else -1, -1, -1):
            n = len(kept[t])
            ends = size[:n] == t + 1
            now[:n] = np.where(ends, kept[t].argmax(axis=1), now[:n])
            tags[start[:n] + t] = now[:n]
            now[:n] = came[t][np.arange(n), now[:n]]
        return tags
