"""Tables kept up to date while files arrive: top words per language and the latest quotes.

Both results depend on what the files hold, not on the order in which they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import tokens_by_space


def word_counts_by_language(lines: DataFrame) -> DataFrame:
    """Running count of each single-space token per ``lang`` over text lines (``value``).

    Run in update mode, a trigger emits only the words it changed, with their full counts.
    """
    words = lines.select("lang", F.explode(tokens_by_space(F.col("value"))).alias("word"))
    return words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(previous: DataFrame | None, changed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each language after one more batch of changed counts.

    Counts never fall, so a word outside the ranking can only enter it when it changes: the
    previous ranking and the changed words are all that is compared, and the result is exact.
    Ties are in code-point order. Pass it as the ``advance`` of ``sink_running``.
    """
    known = changed if previous is None else changed.unionByName(previous.drop("rank"))
    latest = known.groupBy("lang", "word").agg(F.max("count").alias("count"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return latest.select("lang", F.row_number().over(order).alias("rank"), "word", "count").where(F.col("rank") <= k)


def latest_quotes(bars: DataFrame) -> DataFrame:
    """Last trading date, its closing price and the total volume per ticker (``name``).

    A late file with older bars adds its volume and leaves the newer price alone. Run in update mode.
    """
    last = F.max(F.struct("date", "close"))
    return bars.groupBy("name").agg(last["date"].alias("last_date"), last["close"].alias("last_close"), F.sum("volume").alias("total_volume"))
