"""Fields of JSON texts whose structure is not known beforehand."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def fields_of(text: str | None) -> set[tuple[str, str]]:
    """Path and type of every field of one JSON object, without entering lists; of anything else, none."""
    try:
        whole = json.loads(text or "", parse_int=float, parse_constant=_reject)
    except (ValueError, RecursionError):
        return set()
    found, objects = set(), [("", whole)] if isinstance(whole, dict) else []
    while objects:
        above, fields = objects.pop()
        for key, value in fields.items():
            found.add((above + key, TYPES[type(value)]))
            if isinstance(value, dict):
                objects.append((f"{above}{key}.", value))
    return found


def json_fields(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """How many rows have a field, for each ``path`` and ``json_type`` that occur together in ``col``.

    A row counts if it holds exactly one valid JSON object. Paths join keys with dots, from the outside
    in; a path that a row has twice counts once. Nesting too deep for the parser counts as invalid.
    Each task sends one count per path and type, so even a field of every row is a short group.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(field for text in batch.column(0).to_pylist() for field in fields_of(text))
            paths = [path.encode("utf-8", "replace").decode() for path, _ in found]
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([kind for _, kind in found], pa.string()),
                                              pa.array(found.values(), pa.int64())], ["path", "json_type", "n"])

    partial = df.select(F.col(col).cast("string").alias("text")).mapInArrow(count, "path string, json_type string, n long")
    return partial.groupBy("path", "json_type").agg(F.sum("n").alias(name))
