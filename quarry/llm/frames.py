"""Helpers the corpus operators share: text batches in tasks, hash folds and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from quarry.session import stored as stored

SLICE_ROWS = 500


FILTER_BITS = 24


def row_place(key: str, text: str) -> Column:
    """Digest of a row's key and text, by which it is found again; repeated rows share it."""
    return F.md5(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit("\n"), F.coalesce(F.col(text), F.lit(""))))


def _marked(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add ``maybe``: false where ``column`` is surely not among ``keys``.

    The keys set bits in a table of fixed size, which is joined by broadcast. Wide rows that it
    dismisses need no shuffle.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))
    word, mask = F.shiftright(bit, 6), F.expr("shiftleft(1L, cast(bit & 63 AS int))")
    table = keys.select(bit.alias("bit")).select(F.shiftright("bit", 6).alias("word"), mask.alias("mask"))
    table = table.groupBy("word").agg(F.bit_or("mask").alias("mask"))
    marked = df.withColumn("bit", bit).withColumn("word", word).join(F.broadcast(table), "word", "left")
    maybe = F.coalesce(F.expr("(mask & shiftleft(1L, cast(bit & 63 AS int))) <> 0"), F.lit(False))
    return marked.withColumn("maybe", maybe).drop("bit", "word", "mask")


def rows_with(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among ``keys`` (one column of that name)."""
    return _marked(df, column, keys).where("maybe").drop("maybe").join(keys, column, "left_semi").select(df.columns)


def rows_without(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not among ``keys`` (one column of that name)."""
    marked = _marked(df, column, keys)
    unsure = marked.where("maybe").join(keys, column, "left_anti")
    return marked.where("NOT maybe").select(df.columns).union(unsure.select(df.columns))


def one_of_each(df: DataFrame, column: str, repeated: DataFrame) -> DataFrame:
    """Drop all but one of the rows that share a value of ``column``, given the repeated values."""
    if repeated.isEmpty():
        return df
    return rows_without(df, column, repeated).union(rows_with(df, column, repeated).dropDuplicates([column]))


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: crc32 of the key as text, modulo ``folds`` (a NULL key counts as '')."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def text_slices(batch: pa.RecordBatch, column: int, rows: int = SLICE_ROWS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut a batch into short slices, each with its texts as Python strings (or None)."""
    for start in range(0, batch.num_rows, rows):
        piece = batch.slice(start, rows)
        yield piece, piece.column(column).to_pylist()


def add_columns(df: DataFrame, text: str, fields: StructType, start: Callable[[], Callable],
                carry: list[str] | None = None) -> DataFrame:
    """Compute new columns from whole texts in Arrow batches, next to the columns in ``carry``.

    ``start()`` runs once per task and returns a function from a list of texts to one list of
    values per field. Columns travel under positional names, so input columns may have any
    names; an input column named like a new one is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    names = df.columns
    carry = [i for i, n in enumerate(names) if n.lower() not in new] if carry is None else [names.index(c) for c in carry]
    used = list(dict.fromkeys([*carry, names.index(text)]))
    flat = df.toDF(*[f"c{i}" for i in range(len(names))]).select(*[f"c{i}" for i in used])
    kept = [used.index(i) for i in carry]
    at = used.index(names.index(text))
    schema = StructType([StructField(f"c{i}", flat.schema[f"c{i}"].dataType) for i in carry]
                        + [StructField(f"n{i}", f.dataType) for i, f in enumerate(fields)])
    labels, kinds = schema.names, [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for piece, texts in text_slices(batch, at):
                columns = [piece.column(i) for i in kept] + [pa.array(v, k) for v, k in zip(compute(texts), kinds)]
                yield pa.RecordBatch.from_arrays(columns, labels)

    out = flat.mapInArrow(run, schema)
    return out.toDF(*[names[i] for i in carry], *[f.name for f in fields])


def balanced_sample(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` labelled rows of each class, chosen by a hash of ``key``.

    Every row of a class has the same chance whatever its position; the same keys are drawn on
    every run. Twice the expected number is a hard bound, so callers may collect the result.
    """
    labelled = rows.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not sizes:
        return labelled.limit(0)
    share = F.lit(0.0)
    for value, count in sizes.items():
        share = F.when(F.col(label) == value, F.lit(per_class / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(draw < share).limit(2 * per_class * len(sizes))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> DataFrame:
    """Texts and labels of about ``per_class`` labelled documents of each class.

    The labels are sampled first. The drawn keys have the fixed bound of ``balanced_sample``, so
    they are sent to all tasks, and the texts stay where they are read.
    """
    drawn = balanced_sample(labels.select(key, label), key, label, per_class)
    return docs.select(key, text).join(F.broadcast(drawn), key).select(text, label)
