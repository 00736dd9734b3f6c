"""Toxicity from character n-grams scaled by naive Bayes log-count ratios, with a linear layer.

Words are lower-cased, framed by spaces and cut into n-grams of 3 to 5 bytes, which are hashed
into a fixed number of buckets. A text's features are the n-grams of its distinct words, counted once
for each time they occur in those words. Each feature is scaled by the log ratio of the smoothed
shares of toxic and other texts that have it before a logistic layer is fitted. Only ratios that are positive and several standard errors above
zero count: a few abusive words make a text toxic, however much harmless text surrounds them.
The model is linear, so a word has one fixed contribution: tasks compute it once per distinct
word and add it up over texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructType

from quarry.llm.frames import add_columns, labelled_sample

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
REMEMBERED = 400_000
EVIDENCE = 3.5


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of every word, and the position of that word in ``words``."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text = np.frombuffer(b" " + b" \0 ".join(words) + b" \0\0\0\0\0", np.uint8)
    ends = text == 0
    owner = np.cumsum(ends) - ends
    buckets, owners = [], []
    code = text.astype(np.uint64)
    for n in range(2, max(SIZES) + 1):
        code = code[:-1] * np.uint64(0x100000001B3) + text[n - 1:]
        if n in SIZES:
            inside = (owner[:len(code)] == owner[n - 1:]) & ~ends[n - 1:] & (owner[:len(code)] < len(words))
            mixed = (code[inside] ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(46)).astype(np.int64))
            owners.append(owner[:len(code)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def distinct_words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode("utf-8", "replace").split())


def text_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text's distinct words, and how often each occurs in them."""
    return np.unique(word_grams(list(distinct_words(text)))[0], return_counts=True)


class ToxicityModel:
    """Weight of each n-gram bucket and the intercept of the log odds."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def word_values(self, words: list[bytes]) -> np.ndarray:
        buckets, owners = word_grams(words)
        return np.bincount(owners, weights=self.weights[buckets], minlength=len(words))

    def scorer(self) -> Callable[[list[str | None]], list[list[float]]]:
        """A scoring function that remembers word contributions between calls, up to a fixed number."""
        known: dict[bytes, float] = {}

        def score(texts: list[str | None]) -> list[list[float]]:
            if len(known) > REMEMBERED:
                known.clear()
            sets = [distinct_words(t) for t in texts]
            fresh = list(set().union(*sets) - known.keys())
            known.update(zip(fresh, self.word_values(fresh).tolist()))
            odds = np.array([sum(map(known.__getitem__, s)) for s in sets]) + self.intercept
            return [(1 / (1 + np.exp(-np.clip(odds, -30, 30)))).tolist()]

        return score


def train_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         label: str = "toxic", per_class: int = 2500, steps: int = 120) -> ToxicityModel:
    """Fit on about ``per_class`` texts of each class (1 toxic, 0 not) in ``labels``.

    Rows without a label are left out, repeated texts count once, and a NULL text is an empty
    one. With only one class the model answers that class with certainty 0.99; without labels
    it answers 0.5.
    """

    def grams(texts: list[str | None]) -> list[list[bytes]]:
        return [[np.concatenate(text_grams(t)).astype(np.int32).tobytes() for t in texts]]

    sample = labelled_sample(docs, labels, key, text, label, per_class)
    found = add_columns(sample, text, StructType().add("grams", BinaryType()), lambda: grams, [label]).collect()
    found = sorted({(r[0], bytes(r[1])) for r in found})
    y = np.array([r[0] for r in found], float)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 4.6 * (2 * y[0] - 1) if len(y) else 0.0)
    lengths = np.array([len(r[1]) // 8 for r in found])
    index = np.frombuffer(b"".join(r[1][:len(r[1]) // 2] for r in found), np.int32)
    times = np.frombuffer(b"".join(r[1][len(r[1]) // 2:] for r in found), np.int32)
    owner = np.repeat(np.arange(len(y)), lengths)
    toxic = np.bincount(index, weights=y[owner], minlength=BUCKETS) + 1
    other = np.bincount(index, weights=1 - y[owner], minlength=BUCKETS) + 1
    ratio = np.log(toxic / (y.sum() + 2)) - np.log(other / ((1 - y).sum() + 2))
    ratio[ratio < EVIDENCE * np.sqrt(1 / toxic + 1 / other)] = 0
    used = ratio[index] > 0
    return ToxicityModel(*_fit_logistic(index[used], times[used], owner[used], ratio, y, steps))


def _fit_logistic(index: np.ndarray, times: np.ndarray, owner: np.ndarray, ratio: np.ndarray, y: np.ndarray, steps: int,
                  penalty: float = 2e-5, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Adam on the penalised log loss over features of size ``ratio * times``; returns the folded weights."""
    weights, intercept = np.zeros(len(ratio)), 0.0
    m, v, mb, vb = np.zeros(len(ratio)), np.zeros(len(ratio)), 0.0, 0.0
    for step in range(1, steps + 1):
        odds = np.bincount(owner, weights=(weights * ratio)[index] * times, minlength=len(y)) + intercept
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) / len(y)
        g = np.bincount(index, weights=error[owner] * times, minlength=len(ratio)) * ratio + penalty * weights
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        mb, vb = 0.9 * mb + 0.1 * error.sum(), 0.99 * vb + 0.01 * error.sum() ** 2
        unbias = np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        weights -= rate * unbias * m / (np.sqrt(v) + 1e-8)
        intercept -= rate * unbias * mb / (np.sqrt(vb) + 1e-8)
    return weights * ratio, intercept


TOXICITY_FIELDS = StructType().add("score", DoubleType())
