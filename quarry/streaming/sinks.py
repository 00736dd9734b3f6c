"""Streaming sinks.

``sink_batches`` is the replay-safe sink the jobs here use: every micro-batch is written to
its own ``batch_id=N`` folder with overwrite, so a batch replayed after a failure replaces
its earlier attempt instead of adding to it, and the checkpoint tells Spark which batches
are done. ``final_state`` then reads the latest published state back as a table:

* complete mode: the rows of the last batch (each batch republishes the whole result);
* update mode: for each key, its row from the last batch that changed it;
* append mode: every row ever emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _trigger_kwargs(trigger: str | None) -> dict:
    if trigger is None or trigger == "available-now":
        return {"availableNow": True}
    return {"processingTime": trigger}


def sink_parquet(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "5 seconds",
                 name: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a Parquet folder with a checkpoint (exactly-once file sink)."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint).trigger(**_trigger_kwargs(trigger))
    if name:
        w = w.queryName(name)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def sink_live(df: DataFrame, mode: str, checkpoint: str, fmt: str = "console",
              trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Publish running results in ``mode`` (update or complete) to a live sink."""
    w = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint) \
        .trigger(**_trigger_kwargs(trigger))
    if name:
        w = w.queryName(name)
    return w.start()


def sink_batches(df: DataFrame, out_dir: str, checkpoint: str, mode: str,
                 trigger: str | None = None, name: str | None = None, transform=None) -> StreamingQuery:
    """Write each micro-batch's output (optionally ``transform``-ed) to ``out_dir/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(write).trigger(**_trigger_kwargs(trigger))
    if name:
        w = w.queryName(name)
    return w.start()


def sink_running(df: DataFrame, out_dir: str, checkpoint: str, advance: Callable[[DataFrame | None, DataFrame], DataFrame],
                 mode: str = "append", trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Keep a whole table up to date: each micro-batch writes ``advance(previous, batch)`` to ``out_dir/batch_id=N``.

    ``previous`` is the table of the batch before, or None at the start. A replayed batch reads that
    same table again and replaces only its own folder, so it arrives at the same result. Read the
    latest table with ``final_state(..., "complete")``.
    """
    folder = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = batch.sparkSession.read.parquet(f"{folder}/batch_id={batch_id - 1}") if batch_id else None
        advance(previous, batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**_trigger_kwargs(trigger))
    if name:
        w = w.queryName(name)
    return w.start()


def final_state(spark: SparkSession, out_dir: str, mode: str, keys: Sequence[str] = ()) -> DataFrame:
    """The result a ``sink_batches`` query has published so far, as one table."""
    published = spark.read.parquet(out_dir)
    cols = [c for c in published.columns if c != "batch_id"]
    if mode == "complete":
        last = published.agg(F.max("batch_id")).scalar()
        return published.where(F.col("batch_id") == last).select(*cols)
    if mode == "update":
        # the latest emission per key; max_by aggregates partially before the shuffle
        latest = published.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("__row"))
        return latest.select(*[F.col(f"__row.{c}").alias(c) for c in cols])
    return published.select(*cols)


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to drain its source, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
