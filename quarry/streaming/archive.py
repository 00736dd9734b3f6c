"""The feed archive: each relayed message once, kept up to date while deliveries arrive.

A message may be delivered again, also with another payload. Its row comes from the earliest good
delivery (of several at that moment, the payload that is first in code-point order), whatever the order
of arrival. Deliveries that hold no message go to a folder of their own, payload included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.sentiment import checked_messages, message_text
from quarry.streaming.sinks import final_state, sink_batches, sink_parquet

_UTC_SECOND = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Earliest good delivery of each message and the number of good ones; run in update mode."""
    return message_text(messages).groupBy("msg_id").agg(
        F.min(F.struct("received_at", "payload")).alias("first"), F.count(F.lit(1)).alias("deliveries"))


def archive_rows(deliveries: DataFrame) -> DataFrame:
    """Typed columns of ``first_deliveries``; a field that is missing or of another type gives NULL."""
    parsed = deliveries.withColumn("json", F.try_parse_json("first.payload"))

    def text(path: str) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get("json", path, "variant")) == "STRING"
        return F.when(is_text, F.try_variant_get("json", path, "string"))

    created = text("$.created_at")
    return parsed.select("msg_id", "first.received_at", F.when(created.rlike(_UTC_SECOND), created.try_cast("timestamp")).alias("created_at"),
                         text("$.lang").alias("lang"), text("$.user.handle").alias("handle"), text("$.text").alias("text"), "deliveries")


def archive_feed(messages: DataFrame, archive: str, rejected: str, checkpoint: str,
                 trigger: str | None = "5 seconds") -> list[StreamingQuery]:
    """Start both streams: changed messages to ``archive``, deliveries without a message to ``rejected``.

    After a restart with the same ``checkpoint`` folder each continues where it ended; a batch that is
    repeated replaces what it had written.
    """
    bad = checked_messages(messages).where(~F.col("valid")).select("msg_id", "received_at", "payload")
    return [sink_batches(first_deliveries(messages), archive, f"{checkpoint}/archive", "update", trigger, transform=archive_rows),
            sink_parquet(bad, rejected, f"{checkpoint}/rejected", trigger)]


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive as of the last finished batch, one row per message."""
    return final_state(spark, archive, "update", ["msg_id"])
