"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The vocabulary is the JSON file of a word-based BPE tokenizer: texts are normalised (NFC, lower
case), cut into words, written as bytes and merged pair by pair. Texts of a batch share one set
of distinct words. All new words are laid out in one symbol array with an index from each
mergeable pair to all its positions; ranks are then applied in ascending order, each merge
updating the lists of the pairs it creates. Words already encoded by the task are remembered.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructType

REMEMBERED = 250_000
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairTable:
    """Merge rules: rank and result of each mergeable pair of token ids, looked up in bulk."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self.result = (np.array(c, np.int64) for c in zip(*merges))
        self.left, self.right = left, right
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_RANK)


def merge_words(symbols: np.ndarray, word: np.ndarray, table: PairTable) -> np.ndarray:
    """Apply all merges to words laid out one after another; returns a mask of the symbols left.

    ``symbols`` (token ids) is changed in place; ``word`` numbers the word of each symbol. Pairs
    of one rank never overlap after the leftmost-first choice, so each rank is one bulk update.
    """
    size = len(symbols)
    following, previous = np.arange(1, size + 1), np.arange(-1, size - 1)
    alive = np.ones(size + 1, bool)
    alive[size] = False
    inside = word[:-1] == word[1:]
    following[:-1][~inside] = size
    following[-1:] = size
    previous[1:][~inside] = -1
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def index(at: np.ndarray) -> None:
        ranks = table.ranks(symbols[at], symbols[following[at]])
        found = ranks < NO_RANK
        at, ranks = at[found], ranks[found]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *cuts.tolist()] if len(ranks) else []
        for start, end in zip(starts, [*starts[1:], len(ranks)]):
            rank = int(ranks[start])
            if rank not in places:
                heapq.heappush(active, rank)
            places[rank].append(at[start:end])

    index(np.flatnonzero(inside))
    while active:
        rank = heapq.heappop(active)
        lists = places.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        a, b = table.left[rank], table.right[rank]
        after = following[at]
        valid = alive[at] & (after < size) & (symbols[at] == a)
        valid[valid] = symbols[after[valid]] == b
        at = np.sort(at[valid])
        if a == b:
            at = _leftmost(at, following)
        if not len(at):
            continue
        gone = following[at]
        symbols[at] = table.result[rank]
        alive[gone] = False
        after = following[gone]
        following[at] = after
        linked = after < size
        previous[after[linked]] = at[linked]
        before = previous[at]
        index(np.unique(np.concatenate([at[linked], before[before >= 0]])))
    return alive[:size]


def _leftmost(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of one symbol (as in 'aaa'), keep every second one from the left."""
    kept, taken = [], -1
    for i in at.tolist():
        if i != taken:
            kept.append(i)
            taken = int(following[i])
    return np.array(kept, np.int64)


class WordBpe:
    """Tokenizer read from a vocabulary file: encodes and decodes lists of texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, self.suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.table = PairTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.letters = np.array([vocab[c] for c in byte_letters()])
        self.finals = np.array([vocab[c + self.suffix] for c in byte_letters()])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def split(self, text: str) -> list[str]:
        """Normalised words of a text; special tokens written in the text stay whole."""
        if any(s in text for s in self.special):
            return list(chain.from_iterable([p] if p in self.special else self.split(p) for p in self.cut.split(text) if p))
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each distinct word."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.letters[data]
        symbols[ends - 1] = self.finals[data[ends - 1]]
        word = np.repeat(np.arange(len(raw)), sizes)
        left = merge_words(symbols, word, self.table)
        ids = symbols[left].tolist()
        cuts = np.cumsum(np.bincount(word[left], minlength=len(raw))).tolist()
        return [[self.special[w]] if w in self.special else ids[i:j] for w, i, j in zip(words, [0, *cuts], cuts)]

    def encoder(self) -> Callable[[list[str | None]], list[list[int]]]:
        """A function from texts to their token ids that remembers words; NULL texts have none."""
        known: dict[str, list[int]] = {}

        def encode(texts: list[str | None]) -> list[list[int]]:
            if len(known) > REMEMBERED:
                known.clear()
            split = [self.split(t or "") for t in texts]
            fresh = list(set().union(*split) - known.keys())
            known.update(zip(fresh, self.encode_words(fresh) if fresh else ()))
            return [list(chain.from_iterable(map(known.__getitem__, s))) for s in split]

        return encode

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by single spaces, as for a vocabulary without decoding rules."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def digester(self) -> Callable[[list[str | None]], tuple[list, ...]]:
        """Number of tokens and digests of the ids and of the decoded text, per text.

        The written forms of a word's ids and tokens are made once per distinct word.
        """
        number: dict[str, int] = defaultdict(lambda: len(number))
        counts, written, decoded = [], [], []

        def digest(texts: list[str | None]) -> tuple[list, ...]:
            if len(counts) > REMEMBERED:
                for known in (number, counts, written, decoded):
                    known.clear()
            rows = [np.fromiter(map(number.__getitem__, self.split(t or "")), np.int32) for t in texts]
            fresh = list(number)[len(counts):]
            for ids in self.encode_words(fresh) if fresh else ():
                counts.append(len(ids))
                written.append(" ".join(map(str, ids)))
                decoded.append(self.decode(ids))
            out = [], [], []
            for row in rows:
                at = row.tolist()
                out[0].append(sum(map(counts.__getitem__, at)))
                out[1].append(sha256(" ".join(map(written.__getitem__, at)).encode()).hexdigest())
                out[2].append(sha256(" ".join(map(decoded.__getitem__, at)).encode("utf-8")).hexdigest())
            return out

        return digest


DIGEST_FIELDS = (StructType().add("n_tokens", LongType()).add("ids_sha256", StringType())
                 .add("decoded_sha256", StringType()))


@lru_cache(maxsize=2)
def _loaded(path: str) -> WordBpe:
    return WordBpe(path)


def share_tokenizer(spark: SparkSession, path: str) -> Callable[[], WordBpe]:
    """Send the vocabulary file to every executor; the result loads it, once per Python process."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: _loaded(SparkFiles.get(name))
