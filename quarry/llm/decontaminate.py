"""Benchmark passages in training texts, found with spaced seeds.

A seed combines the words at fixed positions and ignores those between them, so a passage with
substituted words still shares seeds with its source. Seeds of the benchmark items are looked up
at every position of every text. Each hit fixes how item and text lie against each other; along
that alignment a stretch of words is then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from quarry.llm.frames import add_columns, rows_with, rows_without, stored
from quarry.llm.words import WordHashes, combine

MASKS = [(0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7)]
#: Any five words with one substitution share one of these; an item shorter than a stretch has such five.
SHORT_MASKS = [(0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4)]
LEAST_WORDS = 5
STRETCH = 12
SIMILARITY = 0.8
FILTER_BITS = 22
BLOCK_BYTES = 16_000_000


class SeedIndex:
    """Seeds of a block of benchmark items, with a bit table that dismisses most positions."""

    def __init__(self, items: list[tuple[object, str]], stretch: int = STRETCH, similarity: float = SIMILARITY):
        hashes = WordHashes()
        self.ids, self.words = [i for i, _ in items], [hashes.of(t) for _, t in items]
        self.stretch, self.similarity = stretch, similarity
        self.tables = []
        short = [w if LEAST_WORDS <= len(w) < stretch else w[:0] for w in self.words]
        for mask, words in [(m, self.words) for m in MASKS] + [(m, short) for m in SHORT_MASKS if any(map(len, short))]:
            codes = [combine(w, mask) for w in words]
            sizes = [len(c) for c in codes]
            code = np.concatenate([*codes, np.empty(0, np.uint64)])
            item, place = np.repeat(np.arange(len(codes)), sizes), np.concatenate([np.arange(n) for n in (*sizes, 0)])
            order = np.argsort(code)
            present = np.zeros(1 << FILTER_BITS, bool)
            present[code >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((mask, present, code[order], item[order], place[order]))

    def alignments(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Item and offset (text position of the item's first word) of every seed hit."""
        found = set()
        for mask, present, codes, item, place in self.tables:
            code = combine(words, mask)
            at = np.flatnonzero(present[code >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(codes, code[at], side) for side in ("left", "right"))
            for position, i, j in zip(at[last > first], first[last > first], last[last > first]):
                found.update(zip(item[i:j].tolist(), (position - place[i:j]).tolist()))
        return found

    def overlaps(self, words: np.ndarray) -> list[tuple]:
        """Best stretch per item: (position of the item, text position, words alike in the stretch's share)."""
        best: dict[int, tuple[float, int, int]] = {}
        for item, offset in self.alignments(words):
            source = self.words[item]
            start, end = max(0, offset), min(len(words), offset + len(source))
            alike = np.concatenate([[0], np.cumsum(words[start:end] == source[start - offset:end - offset])])
            length = min(self.stretch, len(source))
            if end - start < length:
                continue
            share = (alike[length:] - alike[:-length]) / length
            if share.max() >= self.similarity:
                best[item] = max(best.get(item, (0.0, 0, 0)), (float(share.max()), int(alike[-1]), -(start + int(share.argmax()))))
        return [(self.ids[i], -at, alike, share) for i, (share, alike, at) in sorted(best.items())]


def find_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """Documents with ``overlaps``: the benchmark items found in each, and where.

    An item counts as found where at least 80 % of 12 successive aligned words are equal (of all
    its words, if it has fewer). Items of fewer than five words, and NULL or empty texts, match
    nothing. Items go to the tasks in blocks of bounded size. What a block finds is written out before
    the next one is read, so a larger benchmark takes more passes over the documents, not more memory.
    """
    kind = items.schema[item].dataType
    overlap = (StructType().add("item_id", kind).add("word", IntegerType()).add("alike", IntegerType())
               .add("similarity", DoubleType()))
    source = items.select(F.col(item).alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    fields, names = StructType().add("overlaps", ArrayType(overlap)), docs.columns if carry is None else carry

    def search(texts: DataFrame, block: int, carried: list[str] | None) -> DataFrame:
        index = SeedIndex([(r[0], r[1]) for r in source.where(part == block).collect()])
        return add_columns(texts, text, fields, overlap_finder(index), carried)

    if blocks == 1:
        return search(docs, 0, carry)
    names = [n for n in names if n.lower() != "overlaps"]
    flat = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text, used = f"c{docs.columns.index(text)}", [f"c{docs.columns.index(n)}" for n in names]
    flat = flat.withColumn("place", F.sha2(text, 256))
    found = [stored(search(flat, b, ["place"]).where(F.size("overlaps") > 0).dropDuplicates(["place"])) for b in range(blocks)]
    hits = reduce(DataFrame.union, found).groupBy("place").agg(F.array_sort(F.flatten(F.collect_list("overlaps"))).alias("overlaps"))
    hits = stored(hits)
    clean = rows_without(flat, "place", hits.select("place")).select(*used, F.array().cast(ArrayType(overlap)).alias("overlaps"))
    leaks = rows_with(flat, "place", hits.select("place")).join(hits, "place").select(*used, "overlaps")
    return clean.union(leaks).toDF(*names, "overlaps")


def overlap_finder(index: SeedIndex) -> Callable[[], Callable]:
    """Task function for ``add_columns``: overlaps of each text with the items of one block."""

    def start() -> Callable:
        hashes = WordHashes()
        return lambda texts: [[[dict(zip(("item_id", "word", "alike", "similarity"), o)) for o in index.overlaps(hashes.of(t))]
                               for t in texts]]

    return start
