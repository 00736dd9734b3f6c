"""Merkle manifest of a dataset, with a membership proof for every row.

Leaves form one tree per group (for instance a language), and the roots of these trees form one
more tree, whose root stands for the whole dataset. A node is the hash of up to ``FANOUT`` nodes
below it. Only every third level is written, as blocks of up to 512 neighbouring nodes. A proof
needs the levels between as well: they are hashed again from the block below, give their
siblings to all rows of the block at once, and are forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import stored
from quarry.session import reliable_checkpoint

FANOUT = 8
LEVELS_APART = 3
BLOCK = FANOUT ** LEVELS_APART


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree and the tree's number of ``nodes``.

    Leaves are sorted over range partitions, so a tree may fill many of them. Their offsets come
    from one row per tree and partition.
    """
    order = ["tree", "key", "digest"]
    ordered = reliable_checkpoint(leaves.repartitionByRange(*order).sortWithinPartitions(*order))
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    spans = ordered.groupBy(F.col("tree").alias("t"), F.col("part").alias("p")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("t")
    spans = spans.select("t", "p", F.sum("n").over(tree).alias("nodes"),
                         (F.sum("n").over(tree.orderBy("p")) - F.col("n") - F.col("first")).alias("shift"))
    joined = ordered.join(spans, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
    return joined.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "t", "p", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Write a level: one row per block of ``BLOCK`` neighbours, in order."""
    entry = F.struct("place", "digest", *[c for c in nodes.columns if c not in ("tree", "nodes", "place", "digest")])
    block = F.expr(f"place div {BLOCK}").alias("block")
    return stored(nodes.groupBy("tree", "nodes", block).agg(F.array_sort(F.collect_list(entry)).alias("entries")))


def _levels(digests: list[str], nodes: int) -> list[list[str]]:
    """The block's nodes and those above them, up to the next written level or the root."""
    levels = [digests]
    while len(levels) <= LEVELS_APART and nodes > 1:
        below, nodes = levels[-1], -(-nodes // FANOUT)
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_digests(batch: pa.RecordBatch) -> Iterator[list[str]]:
    entries = batch.column("entries")
    for row in range(batch.num_rows):
        yield entries[row].values.field("digest").to_pylist()


def _climb(blocks: DataFrame) -> DataFrame:
    """The node above each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels(digests, nodes)[-1][0] for digests, nodes in zip(_block_digests(batch), batch.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tops, pa.string())], ["tree", "nodes", "place", "digest"])

    kind = blocks.schema["tree"].dataType.simpleString()
    above = blocks.mapInArrow(run, f"tree {kind}, nodes long, place long, digest string")
    return above.withColumn("nodes", F.expr(f"(nodes + {BLOCK - 1}) div {BLOCK}"))


def _build(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The written levels of all trees, lowest first, and the root of each tree."""
    nodes = _numbered(leaves)
    levels = [_blocks(nodes)]
    most = levels[0].agg(F.max("nodes")).first()[0] or 1
    while most > BLOCK:
        levels.append(_blocks(_climb(levels[-1])))
        most = -(-most // BLOCK)
    return levels, stored(_climb(levels[-1]))


def _siblings(level: list[str]) -> list[tuple[str, str]]:
    """What stands left and right of each node in its run."""
    runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
    return [("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))]


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of the nodes of ``blocks`` from those of the nodes over them.

    ``above`` has ``tree``, ``place``, ``left`` and ``right``; its other columns are handed down.
    """
    entry = blocks.schema["entries"].dataType.elementType
    handed = [c for c in above.columns if c not in ("tree", "place", "left", "right")]
    over = above.withColumnsRenamed({"tree": "t", "place": "p"})
    joined = blocks.join(over, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("p")))
    names = ["tree", *entry.names, "left", "right", *handed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, digests in enumerate(_block_digests(batch)):
                one = batch.slice(row, 1)
                levels = _levels(digests, one.column("nodes")[0].as_py())
                steps = [_siblings(level) for level in levels[:-1]]
                upper = list(zip(one.column("left")[0].as_py(), one.column("right")[0].as_py()))
                proofs = [[step[i // FANOUT ** k] for k, step in enumerate(steps)] + upper for i in range(len(digests))]
                entries = one.column("entries")[0].values
                constant = [pa.repeat(one.column(c)[0], len(digests)) for c in ["tree", *handed]]
                sides = [pa.array([[step[side] for step in proof] for proof in proofs], pa.list_(pa.string())) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays([constant[0], *(entries.field(f) for f in entry.names), *sides, *constant[1:]], names)

    kinds = {f.name: f.dataType.simpleString() for f in [*blocks.schema, *entry, *above.schema]}
    schema = ", ".join(f"`{n}` {kinds[n]}" for n in names)
    return joined.select("tree", "nodes", "entries", "left", "right", *handed).mapInArrow(run, schema)


def membership_proofs(rows: DataFrame, group: str, key: str, digest: str, claims: list[str] | None = None) -> DataFrame:
    """One proof per row that its ``digest`` belongs to the dataset.

    Leaves of each ``group`` are ordered by ``key``, then by digest; groups are ordered by value, NULL
    first. Repeated rows are leaves of their own. An empty table has no proofs. The result has ``key``,
    ``leaf``, ``claims`` (further columns of ``rows`` under their names), ``subroot`` of the group, ``root``,
    and the siblings level by level: ``left`` and ``right`` of the path to the root, as joined digests.
    """
    claims = claims or []
    given = [F.col(c).alias(f"claim{i}") for i, c in enumerate(claims)]
    levels, subroots = _build(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), *given))
    top_levels, root = _build(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest"))
    nothing = F.array().cast("array<string>")
    above = root.select("tree", "place", nothing.alias("left"), nothing.alias("right"), F.col("digest").alias("root"))
    for blocks in reversed(top_levels):
        above = _descend(blocks, above).drop(*(["key", "digest"] if blocks is not top_levels[0] else []))
    above = above.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right", F.col("digest").alias("subroot"), "root")
    for blocks in reversed(levels):
        above = _descend(blocks, above).drop(*(["digest"] if blocks is not levels[0] else []))
    return above.select(F.col("key").alias(key), F.col("digest").alias("leaf"), *[F.col(f"claim{i}").alias(c) for i, c in enumerate(claims)],
                        "subroot", "root", "left", "right")


def proof_digest(left: str = "left", right: str = "right") -> Column:
    """SHA-256 over all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.zip_with(left, right, lambda a, b: F.concat(a, b)), ""), 256)


def folded_root(leaf: str, left: str = "left", right: str = "right") -> Column:
    """The root that a leaf and the siblings of a proof lead to."""
    steps = F.arrays_zip(F.col(left).alias("left"), F.col(right).alias("right"))
    return F.aggregate(steps, F.col(leaf), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
