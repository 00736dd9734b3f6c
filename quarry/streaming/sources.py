"""Streaming sources: files arriving in a folder, a socket feed, and another stream's output.

File sources take a declared schema (inference is not allowed on streams) and a pacing
``files_per_trigger``; files are taken oldest first, so the order of arrival is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _reader(spark: SparkSession, schema, files_per_trigger: int | None, glob: str | None):
    r = spark.readStream
    if schema is not None:
        r = r.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(files_per_trigger))
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r


def stream_text(spark: SparkSession, path: str, files_per_trigger: int | None = 1, line_end: str | None = None) -> DataFrame:
    """Lines of text files as they arrive (``value`` column, and one per ``column=value`` folder).

    Lines end at line feeds and carriage returns alike, or only at ``line_end`` if given.
    """
    reader = _reader(spark, None, files_per_trigger, None)
    return (reader.option("lineSep", line_end) if line_end else reader).text(path)


def stream_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
               files_per_trigger: int | None = 1) -> DataFrame:
    """CSV files with a header row and the given delimiter; quotes inside quoted fields are doubled.

    A field without any character is NULL, a quoted one (``""``) the empty text.
    """
    return _reader(spark, schema, files_per_trigger, None).options(header=True, sep=sep, escape='"', nullValue="\0").csv(path)


def stream_json(spark: SparkSession, path: str, schema: T.StructType | str,
                files_per_trigger: int | None = 1, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """JSON-lines files matching ``path`` (a folder or glob) with a declared schema; with
    ``recursive``, files in subfolders too."""
    reader = _reader(spark, schema, files_per_trigger, glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.json(path)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType | str,
                   files_per_trigger: int | None = 1, recursive: bool = False) -> DataFrame:
    """Parquet files of a folder (for instance another stream's landing folder); with
    ``recursive``, files in subfolders too."""
    reader = _reader(spark, schema, files_per_trigger, "*.parquet")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP feed. The source cannot replay, so it is for demonstrations only."""
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
