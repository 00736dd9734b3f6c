"""Near-duplicate groups from bottom-k sketches.

A document is the set of its word shingles. One hash function orders all shingles; a document's
sketch keeps its ``SKETCH`` smallest codes. Documents with equal sets form one node. The lists
of nodes that share a retained code are the source of all comparisons:

* A pair is dismissed when the sketch of the union of both sets shows them far apart; every other
  pair is confirmed on the full sets. Pairs that are already connected are not compared.
* A list can be long because many unlike documents share a passage, or because they are copies of
  one text. Short lists cannot stand in for it: a copy's codes there may all come from a passage
  that its group does not have.
* For documents in long lists all shingles are indexed. Two similar ones either share a shingle that is
  rare among them, and meet in its short list, or have only common shingles in common. In the
  second case at least one of the two consists almost wholly of common shingles. These core
  documents lie close together in a group of copies.
* Each list is first compared with its most central node, which connects most true groups. What
  stays outside the largest component of a list is then compared with the rest of the list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from quarry.llm.frames import add_columns, one_of_each, row_place, rows_with, rows_without, stored
from quarry.llm.links import components, contracted
from quarry.llm.words import WordHashes, shingles

SKETCH = 32
INDEXED = 12
LONG_LIST = 64
MARGIN = 0.35

SKETCH_FIELDS = (StructType().add("size", LongType()).add("node", BinaryType()).add("sketch", ArrayType(LongType())))
SET_FIELDS = StructType().add("node", BinaryType()).add("codes", ArrayType(LongType()))


def _node(codes: np.ndarray) -> bytes | None:
    return blake2b(codes.tobytes(), digest_size=16).digest() if len(codes) else None


def sketcher(words: int) -> Callable[[], Callable]:
    """Task function for ``add_columns``: set size, digest of the set, and its smallest codes."""

    def start() -> Callable:
        hashes = WordHashes()

        def sketch(texts: list[str | None]) -> list[list]:
            sets = [shingles(hashes.of(t), words) for t in texts]
            return [[len(s) for s in sets], [_node(s) for s in sets], [(s[:SKETCH] >> np.uint64(1)).view(np.int64) for s in sets]]

        return sketch

    return start


def full_sets(words: int) -> Callable[[], Callable]:
    """Task function for ``add_columns``: digest of the set and all its codes."""

    def start() -> Callable:
        hashes = WordHashes()

        def codes(texts: list[str | None]) -> list[list]:
            sets = [shingles(hashes.of(t), words) for t in texts]
            return [[_node(s) for s in sets], [s.view(np.int64) for s in sets]]

        return codes

    return start


def estimated_overlap(a: str, b: str) -> Column:
    """Share of the ``SKETCH`` smallest codes of the union of two sets that both sketches hold."""
    union = f"slice(array_sort(array_union({a}, {b})), 1, {SKETCH})"
    return F.expr(f"size(array_intersect(array_intersect({a}, {b}), {union})) / size({union})")


def _confirm(threshold: int) -> Callable:
    """Keep the pairs with 100 * |intersection| >= threshold * |union| on their full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = a.values.to_numpy(), b.values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                right.append(100 * common >= threshold * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(right, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The candidate pairs (a, b) whose full sets are similar enough."""
    left = nodes.select(F.col("node").alias("a"), F.col("size").alias("m"), F.col("sketch").alias("s"))
    right = nodes.select(F.col("node").alias("b"), F.col("size").alias("n"), F.col("sketch").alias("t"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    near = pairs.join(left, "a").join(right, "b")
    near = near.where(F.least("m", "n") * 100 >= F.greatest("m", "n") * threshold)
    near = stored(near.where(estimated_overlap("s", "t") >= threshold / 100 - MARGIN).select("a", "b"))
    first = near.join(sets.select(F.col("node").alias("a"), F.col("codes").alias("x")), "a")
    both = first.join(sets.select(F.col("node").alias("b"), F.col("codes").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(_confirm(threshold), "a binary, b binary")


def _lists(nodes: DataFrame) -> DataFrame:
    """(code, node, length): inverted lists of the first codes of each sketch, without hopeless entries.

    A node needs a quarter of its indexed codes in common with others to have a near duplicate.
    """
    entries = nodes.select("node", F.explode(F.slice("sketch", 1, INDEXED)).alias("code"))
    lengths = stored(entries.groupBy("code").agg(F.count(F.lit(1)).alias("length")).where("length > 1"))
    shared = stored(entries.join(lengths, "code"))
    use = shared.groupBy("node").agg(F.count(F.lit(1)).alias("common"))
    use = use.join(nodes.select("node", F.least("size", F.lit(INDEXED)).alias("indexed")), "node").where("4 * common >= indexed")
    return stored(shared.join(use, "node").select("code", "node", "length"))


def _divide_long_lists(lists: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Replace long lists by short lists of rare shingles and by lists of core nodes.

    With c of a node's n shingles common, a partner that shares only common ones has at most
    c * (100 + threshold) / threshold - n shingles. Core nodes allow a partner of their own size;
    any other node needs a smaller core node, and stays in a list only if there is one. Returns all
    lists (code, node); core lists also give the size, the largest possible partner, and the share
    of common shingles as ``weight``.
    """
    long_lists = lists.where(F.col("length") > LONG_LIST).select("code", "node")
    entries = sets.join(long_lists.select("node").distinct(), "node", "left_semi").select("node", F.explode("codes").alias("code"))
    lengths = stored(entries.groupBy("code").agg(F.count(F.lit(1)).alias("length")).where("length > 1"))
    shared = stored(entries.join(lengths, "code"))
    rare = shared.where(F.col("length") <= LONG_LIST).select("code", "node")
    common = shared.groupBy("node").agg(F.count_if(F.col("length") > LONG_LIST).alias("common"))
    common = common.join(sets.select("node", F.size("codes").alias("size")).distinct(), "node")
    partner = F.floor(F.col("common") * (100 + threshold) / threshold) - F.col("size")
    placed = stored(long_lists.join(common.withColumn("partner", partner), "node"))
    least = stored(placed.where("partner >= size").groupBy("code").agg(F.min("size").alias("least")))
    core = placed.join(least, "code").where("partner >= least")
    core = core.select("code", "node", "size", "partner", (F.col("common") / F.col("size")).alias("weight"))
    short = lists.where(F.col("length") <= LONG_LIST).select("code", "node").union(rare)
    return stored(core.unionByName(short, allowMissingColumns=True))


def _connect(lists: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """(node, root) of all nodes with a link, comparing within lists only across components."""
    lists = _divide_long_lists(lists, sets, threshold)
    centres = stored(lists.groupBy("code").agg(F.max_by("node", F.struct("weight", "node")).alias("a")))
    pairs = lists.join(centres, "code").where("a <> node").select("a", F.col("node").alias("b"))
    edges = contracted(_confirmed(pairs, nodes, sets, threshold))
    at_once = LONG_LIST
    while True:
        placed = stored(lists.drop("weight").join(edges.withColumnsRenamed({"a": "node", "b": "root"}), "node", "left")
                        .withColumn("root", F.coalesce("root", "node")))
        parts = placed.groupBy("code", "root").agg(F.count(F.lit(1)).alias("n"))
        parts = parts.groupBy("code").agg(F.max_by("root", "n").alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
        open_lists = stored(placed.join(stored(parts.where("outside > 0")), "code"))
        if open_lists.isEmpty():
            return components(edges)
        outside = open_lists.where("root <> main")
        entry = F.struct("node", "root", "size", "partner")
        chosen = outside.where(F.col("outside") <= at_once).select("code", entry.alias("p"))
        some = (outside.where(F.col("outside") > at_once).groupBy("code", F.pmod(F.xxhash64("node"), F.lit(at_once)))
                .agg(F.min(entry).alias("p")).select("code", "p"))
        chosen = stored(chosen.union(some).select("code", F.col("p.node").alias("a"), F.col("p.root").alias("own"), F.col("p.size").alias("m"), F.col("p.partner").alias("most")))
        pairs = open_lists.join(chosen, "code").where("root <> own AND (size IS NULL OR (size <= most AND m <= partner))")
        pairs = pairs.select("a", F.col("node").alias("b"))
        edges = contracted(_confirmed(pairs, nodes, sets, threshold).union(edges))
        lists = open_lists.where(F.col("outside") > at_once).select("code", "node", "size", "partner")
        at_once *= 16


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                          threshold: int = 85) -> DataFrame:
    """For every document: size of its shingle set and the smallest id reachable over links.

    Returns ``id``, ``place`` (a digest of id and text that finds the row again), ``size``,
    ``component`` and ``first``, the place of the one row that stands for the group. Two documents are linked if the Jaccard similarity of their sets of ``words``
    successive words is at least ``threshold`` percent. A text with fewer words is one shingle; one
    without words, or NULL, has an empty set and is linked with nothing. NULL ids are never the
    smallest unless a group has no other.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), row_place(key, text).alias("place"))
    found = stored(add_columns(rows, "text", SKETCH_FIELDS, sketcher(words), ["id", "place"]))
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")
    nodes = stored(found.where("node IS NOT NULL").groupBy("node").agg(
        F.min(row).alias("row"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    lists = _lists(nodes)
    wanted = nodes.join(lists.select("node").distinct(), "node", "left_semi").select("row.place")
    sets = stored(add_columns(rows_with(rows, "place", wanted), "text", SET_FIELDS, full_sets(words), []))
    roots = _connect(lists, nodes, sets, threshold)
    members = stored(nodes.select("node", "row").join(roots, "node", "left").select("node", "row", F.coalesce("root", "node").alias("root")))
    smallest = stored(members.groupBy("root").agg(F.min("row").alias("row")))
    named = stored(members.drop("row").join(smallest, "root").select("node", F.col("row.id").alias("component"), F.col("row.place").alias("first")))
    alone = F.col("node").isNull()
    return found.join(named, "node", "left").select(
        "id", "place", "size", F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component"),
        F.when(alone, F.col("place")).otherwise(F.col("first")).alias("first"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                         threshold: int = 80) -> DataFrame:
    """The documents with one row per near-duplicate group: the one with the smallest id.

    Ids may repeat or be NULL. All columns stay. Rows that repeat both id and text are one document.
    """
    names = docs.columns
    flat = docs.toDF(*[f"c{i}" for i in range(len(names))])
    id_column, text_column = f"c{names.index(key)}", f"c{names.index(text)}"
    groups = stored(group_near_duplicates(flat, id_column, text_column, words, threshold))
    extra = stored(groups.where("place <> first").select("place"))
    kept = rows_without(flat.withColumn("place", row_place(id_column, text_column)), "place", extra)
    repeated = groups.where("size > 0").groupBy("place").count().where("count > 1").select("place")
    kept = one_of_each(kept, "place", stored(repeated))
    return kept.drop("place").toDF(*names)
