"""Exact duplicate removal: sorted digest runs merged over a tree of partition exchanges.

Every row becomes a 32-byte digest with its text length, its id and a count. Each partition
sorts its rows into a run and collapses equal digests. Then the partitions exchange runs in
rounds: in each round every row moves to the partition whose number differs in two bits at most,
so that these bits match the row's digest. The up to four runs that arrive are merged and collapsed again, so a text that fills a third of the table shrinks to
one entry per partition before the first exchange. After the last round each digest has one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import one_of_each, row_place, rows_without, stored


RUN = "digest binary, length long, best long, ties long, copies long"
ABSENT = -(1 << 63)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per digest and length out of a sorted run: largest id, its repeats, all copies."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = [np.frombuffer(b"".join(batch.column(0).to_pylist()), "V32")]
        table += [batch.column(i).to_numpy() for i in range(1, 5)]
        if held is not None:
            table = [np.concatenate([h, t]) for h, t in zip(held, table)]
        digest, length, best, ties, copies = table
        raw = digest.view(np.uint64).reshape(-1, 4)
        new = np.flatnonzero(np.r_[True, (raw[1:] != raw[:-1]).any(axis=1) | (length[1:] != length[:-1])])
        top = np.maximum.reduceat(best, new)
        group = np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(best)]))
        merged = [digest[new], length[new], top, np.add.reduceat(np.where(best == top[group], ties, 0), new),
                  np.add.reduceat(copies, new)]
        held = [m[-1:] for m in merged]
        yield _run([m[:-1] for m in merged])
    if held is not None:
        yield _run(held)


def _run(columns: list[np.ndarray]) -> pa.RecordBatch:
    digests = pa.array([d.tobytes() for d in columns[0]], pa.binary())
    return pa.RecordBatch.from_arrays([digests, *map(pa.array, columns[1:])], ["digest", "length", "best", "ties", "copies"])


def merge_runs(entries: DataFrame) -> DataFrame:
    """Merge (digest, length, best) rows into one entry per digest with ``ties`` and ``copies``."""
    width = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, ((width - 1).bit_length() + 1) // 2)
    runs = entries.select("digest", "length", "best", F.lit(1).cast("long").alias("ties"), F.lit(1).cast("long").alias("copies"))
    runs = runs.sortWithinPartitions("digest", "length").mapInArrow(_collapse, RUN)
    home = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    for level in range(rounds):
        here, bits = F.spark_partition_id().cast("long"), 3 << (2 * level)
        there = F.pmod(here - here.bitwiseAND(bits) + home.bitwiseAND(bits), F.lit(4 ** rounds)).cast("int")
        runs = (runs.select("*", there.alias("there")).repartitionById(4 ** rounds, F.col("there")).drop("there")
                .sortWithinPartitions("digest", "length").mapInArrow(_collapse, RUN))
    return runs


def text_digest(text: str) -> Column:
    """SHA-256 of a text in UTF-8, in hexadecimal; NULL counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts that occur more than once: digest, length, largest id, its repeats and number of copies.

    Texts are equal when identical; ids are integers, and a NULL id counts as the smallest.
    """
    entries = docs.select(F.unhex(text_digest(text)).alias("digest"),
                          F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("length"),
                          F.coalesce(F.col(key).cast("long"), F.lit(ABSENT)).alias("best"))
    return stored(merge_runs(entries).where("copies > 1"))


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, the group's size, whether it stays.

    Of equal texts the row with the largest id stays. Rows that repeat both id and text are one
    document, so each of them is marked as kept.
    """
    groups = duplicate_groups(docs, key, text).select(F.lower(F.hex("digest")).alias("text_sha256"), "best", "copies")
    rows = docs.select(F.col(key).alias("id"), text_digest(text).alias("text_sha256"))
    joined = rows.join(groups, "text_sha256", "left")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.nullif(F.col("best"), F.lit(ABSENT)))
    return joined.select(F.col("id").alias(key), keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row per distinct text: the one with the largest id.

    All columns stay. Of rows that repeat both id and text, one is kept.
    """
    names = docs.columns
    flat = docs.toDF(*[f"c{i}" for i in range(len(names))])
    id_column, text_column = f"c{names.index(key)}", f"c{names.index(text)}"
    flat = flat.withColumn("place", row_place(id_column, text_column))
    groups = duplicate_groups(flat, id_column, text_column)
    rows = flat.select("place", F.coalesce(F.col(id_column).cast("long"), F.lit(ABSENT)).alias("id"), F.unhex(text_digest(text_column)).alias("digest"))
    found = stored(rows.join(groups, "digest").select("place", (F.col("id") == F.col("best")).alias("stays"), "ties"))
    kept = rows_without(flat, "place", found.where("NOT stays").select("place"))
    kept = one_of_each(kept, "place", found.where("stays AND ties > 1").select("place").distinct())
    return kept.drop("place").toDF(*names)
