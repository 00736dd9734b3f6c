"""Feed-message text: JSON extraction, accent folding, word-by-word translation and
lexicon-based polarity.

Translation and scoring join the tokens of each message with the lexicon, whatever its size:
Spark broadcasts a small lexicon and shuffles a large one. A stream applies them to each of its
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import fold_accents_expr, letter_runs

# Polarity thresholds of the labels, and the label values (Portuguese, as the feed's consumers expect).
POSITIVE_ABOVE = 0.1
NEGATIVE_BELOW = -0.1
LABEL_POSITIVE, LABEL_NEGATIVE, LABEL_NEUTRAL = "positivo", "negativo", "neutro"
# A scored word right after a negator counts this many times its polarity.
NEGATION_FACTOR = -0.5


def checked_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``valid``, whether the payload is one JSON object with a string ``text``, and that text decoded.

    Everything else is not valid and never fails the job: malformed JSON, texts that are numbers,
    booleans, lists or objects, and payloads with anything after the object. The parser ignores
    what follows a value, so the payload is parsed as the first element of a list whose last
    element is the payload's hash; the hash is only found there if the object ended where the
    payload did. The parse is a generator output (``inline``), so it runs once per row.
    """
    end = F.xxhash64(payload)
    listed = F.concat(F.lit("["), F.col(payload), F.lit(","), end.cast("string"), F.lit("]"))
    out = messages.select(*[F.col(c) for c in messages.columns if c != "text"],
                          F.inline(F.array(F.struct(F.try_parse_json(listed).alias("_json"), end.alias("_end")))))
    whole = F.try_variant_get("_json", "$[1]", "bigint") == F.col("_end")
    kind = F.schema_of_variant(F.try_variant_get("_json", "$[0].text", "variant"))
    return (out.withColumn("valid", F.coalesce(whole & (kind == "STRING"), F.lit(False)))
            .withColumn("text", F.try_variant_get("_json", "$[0].text", "string")).drop("_json", "_end"))


def message_text(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """The valid rows of ``checked_messages``, with their text."""
    return checked_messages(messages, payload).where("valid").drop("valid")


def fold_accents(df: DataFrame, col: str = "text", out: str = "folded") -> DataFrame:
    return df.withColumn(out, fold_accents_expr(F.col(col)))


def label_expr(polarity: Column) -> Column:
    return (F.when(polarity > F.lit(POSITIVE_ABOVE), F.lit(LABEL_POSITIVE))
            .when(polarity < F.lit(NEGATIVE_BELOW), F.lit(LABEL_NEGATIVE))
            .otherwise(F.lit(LABEL_NEUTRAL)))


def translate_terms(texts: DataFrame, lexicon: DataFrame, key: str = "msg_id") -> DataFrame:
    """``(key, english)`` per input row: lower-cased letter runs, each Portuguese term replaced by
    its gloss, joined by spaces.

    One row per token (a text without letters keeps one NULL token) meets the glossary in a hash
    join, and each message is put together again from its own tokens. The row id is taken once, in
    a single branch, so repeated deliveries stay apart.
    """
    rows = texts.select(key, "text").withColumn("__row", F.monotonically_increasing_id())
    toks = rows.select("__row", key, F.posexplode_outer(letter_runs(F.col("text"))).alias("pos", "tok"))
    gloss = (lexicon.where((F.col("lang") == "pt") & F.col("gloss").isNotNull())
             .select(F.col("term").alias("tok"), "gloss").dropDuplicates(["tok"]))
    mapped = toks.join(gloss, "tok", "left").select("__row", key, "pos", F.coalesce("gloss", "tok").alias("word"))
    words = F.array_sort(F.collect_list(F.struct("pos", "word")))
    return mapped.groupBy("__row").agg(F.first(key).alias(key), F.array_join(
        F.transform(words, lambda w: w["word"]), " ").alias("english")).select(key, "english")


def score_messages(english: DataFrame, lexicon: DataFrame, key: str = "msg_id") -> DataFrame:
    """``(key, polarity, label)`` per input row of ``(key, english)``.

    The polarity is the mean over the scored words, rounded to 6 decimals, and 0 when none is
    scored; a word right after a negator counts -0.5 times. Tokens meet the lexicon in one hash
    join, and whether the word before was a negator is then looked up inside the message.
    """
    rows = english.select(key, "english").withColumn("__row", F.monotonically_increasing_id())
    toks = rows.select("__row", key, F.posexplode_outer(F.split("english", " ", -1)).alias("pos", "tok"))
    terms = (lexicon.where(F.col("lang") == "en").select(F.col("term").alias("tok"), "polarity", "negates")
             .dropDuplicates(["tok"]))
    before = Window.partitionBy("__row").orderBy("pos")
    factor = F.when(F.lag("negates").over(before), F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
    scored = toks.join(terms, "tok", "left").select("__row", key, (F.col("polarity") * factor).alias("value"))
    means = scored.groupBy("__row").agg(F.first(key).alias(key), F.avg("value").alias("mean"))
    out = means.select(key, F.round(F.coalesce("mean", F.lit(0.0)), 6).alias("polarity"))
    return out.withColumn("label", label_expr(F.col("polarity")))
