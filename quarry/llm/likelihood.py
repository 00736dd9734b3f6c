"""How likely each text is, under a hashed maximum-entropy model learned from the other texts.

A word's probability is that of its class times that within the class. Both are softmaxes whose
scores add up weight rows of three hashed features: the last word, the word before it (a skip over
the last one), and both together. The most frequent words have classes of their own; all others
share one class, in which they follow their counts over the whole corpus.

Texts are read once and packed into blocks: token positions in a block's own word list. Only the
word lists, one entry per word and block, are shuffled to count words, so a frequent word is never
one long group. In each training round every task improves its copy of the weights by gradient
steps over its blocks; the copies are averaged row by row, weighted by how often each row was used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored, text_slices
from quarry.llm.words import WordHashes, mix

BLOCK_TOKENS = 1 << 20
CLASSES, MEMBERS = 64, 32
REST = CLASSES - 1
CLASS_ROWS, MEMBER_ROWS = 1 << 13, 1 << 14
STEP, RATE, ROUNDS, PIECES = 4096, 0.15, 2, 16
LARGEST = 20.0
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word has white space
SMOOTHING = 0.1


def _to_planes(numbers: np.ndarray) -> bytes:
    """Integers as four rows of bytes: the high ones are mostly zero and compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4")[:, 0]


def pack_documents(docs: DataFrame, key: str, text: str, training: str) -> DataFrame:
    """Blocks of about ``BLOCK_TOKENS`` tokens of whole documents.

    Tokens are the words between white space, A-Z in lower case, and one end per document.
    """
    flat = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    kind = flat.schema["id"].dataType.simpleString()
    names = ["block", "ids", "training", "lengths", "tokens", "words", "seen"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        ids, training, texts, size = [], [], [], 0

        def block():
            lengths = np.array([len(t) for t in texts])
            codes, words = pd.factorize(np.concatenate(texts))
            learned = np.repeat(np.array(training), lengths)
            seen = np.bincount(codes[learned], minlength=len(words)).astype(np.int32)
            arrays = [pa.array([number]), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)), pa.array([training])]
            packed = (lengths.astype(np.int32).tobytes(), _to_planes(codes), words.tobytes(), seen.tobytes())
            return pa.RecordBatch.from_arrays(arrays + [pa.array([p]) for p in packed], names)

        for batch in batches:
            for piece, given in text_slices(batch, 1):
                for row, one in enumerate(given):
                    texts.append(np.append(hashes.of(one), END))
                    size += len(texts[-1])
                    ids.append(piece.column(0).slice(row, 1))
                    training.append(piece.column(2)[row].as_py())
                    if size >= BLOCK_TOKENS:
                        yield block()
                        ids, training, texts, size, number = [], [], [], 0, number + 1
        if texts:
            yield block()

    return stored(flat.mapInArrow(run, f"block long, ids array<{kind}>, training array<boolean>, lengths binary, tokens binary, words binary, seen binary"))


def count_words(blocks: DataFrame) -> DataFrame:
    """How often each word of each block occurs in all training texts.

    One row per block and ``slot`` of its word list; ``first`` marks one row per distinct word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, seen = (np.frombuffer(batch.column(i)[row].as_py(), t) for i, t in ((1, np.int64), (2, np.int32)))
                block = pa.repeat(batch.column(0)[row], len(words))
                whole = pa.RecordBatch.from_arrays([block, pa.array(np.arange(len(words), dtype=np.int32)), pa.array(words), pa.array(seen)],
                                                   ["block", "slot", "word", "seen"])
                yield from (whole.slice(start, 20_000) for start in range(0, len(words), 20_000))

    entries = blocks.select("block", "words", "seen").mapInArrow(run, "block long, slot int, word long, seen int")
    same = Window.partitionBy("word")
    return stored(entries.select("block", "slot", "word", F.sum("seen").over(same).alias("count"),
                                 (F.col("block") == F.min("block").over(same)).alias("first")))


class Softmax:
    """Softmax whose scores are the outputs' own log shares plus one weight row per hashed feature.

    Weights stay within ``LARGEST``, so that no exponential overflows.
    """

    def __init__(self, weights: np.ndarray):
        self.weights, self.used = weights.copy(), np.zeros(len(weights), np.float32)
        self.pace = np.ones(len(weights), np.float32)
        self.ones = np.ones(weights.shape[1], np.float32)

    def _scores(self, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = self.weights.take(rows[0], axis=0)
        for feature in rows[1:]:
            scores += self.weights.take(feature, axis=0)
        scores += bias
        return scores

    def log_probability(self, bias: np.ndarray, rows: np.ndarray, target: np.ndarray) -> np.ndarray:
        scores = self._scores(bias, rows)
        own = scores[np.arange(len(target)), target]
        return own - np.log(np.exp(scores, out=scores) @ self.ones)

    def learn(self, bias: np.ndarray, rows: np.ndarray, target: np.ndarray) -> None:
        """One gradient step; rows that had much gradient so far move less."""
        if not len(target):
            return
        error = self._scores(bias, rows)
        np.exp(error, out=error)
        error /= (error @ self.ones)[:, None]
        error[np.arange(len(target)), target] -= 1
        for feature in rows:
            row, sizes, gradient = _sums_by_row(feature, error)
            self.pace[row] += np.square(gradient) @ self.ones
            moved = self.weights.take(row, axis=0) - (RATE / np.sqrt(self.pace[row]))[:, None] * gradient
            self.weights[row] = np.clip(moved, -LARGEST, LARGEST, out=moved)
            self.used[row] += sizes


def _sums_by_row(feature: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows, how often each occurs, and the sum of its errors."""
    order = np.argsort(feature, kind="stable")
    ordered = feature[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[starts, len(order)])
    sums, several = error.take(order[starts], axis=0), sizes > 1
    if several.any():
        # as complex numbers, two neighbouring columns take one addition
        pairs = error.take(order[np.repeat(several, sizes)], axis=0).view(np.complex64)
        first = np.cumsum(sizes[several]) - sizes[several]
        sums[several] = np.add.reduceat(pairs, first, axis=0).view(np.float32)
    return ordered[starts], sizes, sums


def _log_shares(mass: np.ndarray) -> np.ndarray:
    """Logarithm of each share of the last axis; nothing counts as next to nothing."""
    mass = np.maximum(mass, 1e-30)
    return np.log(mass / mass.sum(axis=-1, keepdims=True)).astype(np.float32)


class LanguageModel:
    """Word classes with their counts, and the weights of both softmaxes.

    ``top`` has the hash and count of the most frequent words, most frequent first; ``tokens`` and
    ``distinct`` count all training tokens.
    """

    def __init__(self, top: list[tuple[int, int]], tokens: int, distinct: int):
        hashes, counts = (np.array(c, t) for c, t in zip(zip(*top) if top else ((), ()), (np.int64, np.float64)))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        grid = np.zeros(REST * MEMBERS)
        grid[:len(counts)] = counts
        self.tokens, self.distinct = tokens, distinct
        self.rest = tokens - counts.sum() + SMOOTHING * (distinct - len(counts) + 1)
        mass = np.append(grid.reshape(REST, MEMBERS).sum(axis=1), self.rest)
        self.class_bias, self.member_bias = _log_shares(mass), _log_shares(grid.reshape(REST, MEMBERS))
        self.weights = [np.zeros((CLASS_ROWS, CLASSES), np.float32), np.zeros((MEMBER_ROWS, MEMBERS), np.float32)]

    def batches(self, tokens: np.ndarray, words: np.ndarray) -> Iterator[tuple]:
        """Features and targets of ``STEP`` tokens at a time: those of the class, then of the member.

        Histories begin anew after each end, so a text's features depend on nothing else.
        """
        own = words.view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
        rank = np.where(self.hashes[at] == own, self.order[at], REST * MEMBERS) if len(self.hashes) else np.full(len(own), REST * MEMBERS)
        group_of, member_of = np.divmod(rank, MEMBERS)
        codes = [(mix(np.append(words, END) * np.uint64(2 * k + 3)) >> np.uint64(32)).astype(np.uint32) for k in range(4)]
        last = np.r_[len(words), tokens[:-1]]
        before = np.r_[len(words), last[:-1]]
        ended = np.append(words == END, True)[last]
        before[ended] = last[ended]
        for start in range(0, len(tokens), STEP):
            here, one, two = (t[start:start + STEP] for t in (tokens, last, before))
            hashed = np.stack([codes[0][one], codes[1][two], codes[2][one] ^ codes[3][two]])
            group = group_of[here]
            inner = np.flatnonzero(group < REST)
            target = group[inner]
            rows = (hashed.take(inner, axis=1) + target.astype(np.uint32) * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA77) >> np.uint32(12)
            yield ((hashed % np.uint32(CLASS_ROWS)).astype(np.uint16), group, inner,
                   (rows % np.uint32(MEMBER_ROWS)).astype(np.uint16), self.member_bias[target], member_of[here[inner]])

    def log_probabilities(self, tokens: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's probability, given the counts of the block's words."""
        classes, members = map(Softmax, self.weights)
        own = np.log((counts + SMOOTHING) / self.rest)[tokens]
        for step, (rows, group, inner, inner_rows, bias, member) in enumerate(self.batches(tokens, words)):
            part = own[step * STEP:step * STEP + STEP]
            part[inner] = members.log_probability(bias, inner_rows, member)
            part += classes.log_probability(self.class_bias, rows, group)
        return own


def _improve(blocks: DataFrame, model: LanguageModel) -> None:
    """One round: gradient steps in every task, then the average of all tasks' weights."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layers = list(map(Softmax, model.weights))
        for batch in batches:
            for training, lengths, tokens, words in zip(*(batch.column(i) for i in range(4))):
                lengths, words = np.frombuffer(lengths.as_py(), np.int32), np.frombuffer(words.as_py(), np.uint64)
                learned = _from_planes(tokens.as_py())[np.repeat(np.array(training.as_py()), lengths)]
                for rows, group, inner, inner_rows, bias, member in model.batches(learned, words):
                    layers[0].learn(model.class_bias, rows, group)
                    layers[1].learn(bias, inner_rows, member)
        parts = [np.hstack([layer.weights * layer.used[:, None], layer.used[:, None]]) for layer in layers]
        yield from _pieces({(k, p): rows for k, part in enumerate(parts) for p, rows in enumerate(np.split(part, PIECES))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for layer, piece, values in zip(*(c.to_pylist() for c in batch.columns)):
                sums[layer, piece] = sums.get((layer, piece), 0) + np.frombuffer(values, np.float32)
        yield from _pieces(sums)

    schema = "layer int, piece int, values binary"
    copies = blocks.select("training", "lengths", "tokens", "words").mapInArrow(learn, schema)
    for layer, piece, values in copies.repartition("layer", "piece").mapInArrow(add, schema).collect():
        rows = np.array_split(model.weights[layer], PIECES)[piece]
        total = np.frombuffer(values, np.float32).reshape(len(rows), -1)
        used = total[:, -1] > 0
        rows[used] = total[used, :-1] / total[used, -1:]


def _pieces(values: dict) -> Iterator[pa.RecordBatch]:
    for (layer, piece), part in values.items():
        yield pa.RecordBatch.from_arrays([pa.array([layer], pa.int32()), pa.array([piece], pa.int32()), pa.array([part.tobytes()])],
                                         ["layer", "piece", "values"])


def train_language_model(blocks: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit on every training text of ``blocks``: each is used in one of the rounds."""
    words = counts.where("first AND count > 0")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    top = words.orderBy(F.desc("count"), "word").limit(REST * MEMBERS).select("word", "count").collect()
    model = LanguageModel([tuple(r) for r in top], tokens, distinct)
    for part in range(ROUNDS):
        _improve(blocks.where(F.pmod(F.xxhash64("block"), F.lit(ROUNDS)) == part), model)
    return model


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probability (base 10) of every whole text, learned from the rows where ``training`` is true.

    ``score`` is the model's, ``base_score`` that of smoothed word counts alone. ``n_tokens`` includes the
    end, ``n_known`` counts tokens that occur in training texts, ``train_tokens`` all of those. A NULL or
    empty text has only its end. Repeated rows are scored each time, and count each time in training;
    a NULL ``training`` is false. Without training texts every token has probability 1.
    """
    blocks = pack_documents(docs, key, text, training)
    counts = count_words(blocks)
    model = train_language_model(blocks, counts)
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    names = ["id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(block: pa.Table, entries: pa.Table) -> pa.Table:
        lengths, words = (np.frombuffer(block.column(c)[0].as_py(), t) for c, t in (("lengths", np.int32), ("words", np.uint64)))
        tokens = _from_planes(block.column("tokens")[0].as_py())
        count = np.empty(len(words))
        count[entries.column("slot").to_numpy()] = entries.column("count").to_numpy()
        starts = np.cumsum(lengths) - lengths
        base = np.log10((count + SMOOTHING) / (model.tokens + SMOOTHING * (model.distinct + 1)))
        own = model.log_probabilities(tokens, words, count) / np.log(10)
        known = np.add.reduceat((count > 0)[tokens].astype(np.int64), starts)
        values = [lengths.astype(np.int64), known, np.full(len(lengths), model.tokens), np.add.reduceat(base[tokens], starts), np.add.reduceat(own, starts)]
        return pa.Table.from_arrays([block.column("ids").combine_chunks().flatten(), block.column("training").combine_chunks().flatten(), *map(pa.array, values)], names)

    grouped = blocks.drop("seen").groupBy("block").cogroup(counts.select("block", "slot", "count").groupBy("block"))
    scored = grouped.applyInArrow(score, f"id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnsRenamed({"id": key, "training": training})
