"""Text corpus jobs over ``documents``: word counts, line lengths, text output and the
vocabulary two languages share.

Texts are processed whole. Tokens are produced by ``split``/``explode`` inside the JVM, and
every count is a hash aggregation with map-side combining, so a very frequent word (or the
empty token) is reduced to one partial count per task before the shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_lines, tokens_by_whitespace
from quarry.operators import text as text_ops
from quarry.operators.relational import count_by, pack_struct
from quarry.session import scratch_path, stored
from quarry.sources.files import scan_text, write_text
from quarry.sources.tables import read_table


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token split at single spaces and line feeds (empty tokens kept)."""
    return text_ops.word_count(load_documents(spark, data_dir), "text", also_line_feed=True)


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(replace(text, chr(10), ' '), ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""


def prefixed_word_counts(spark: SparkSession, data_dir: str, prefix: str = "a") -> DataFrame:
    """Occurrences of whitespace-separated words starting with ``prefix`` (case-sensitive)."""
    words = text_ops.tokens_with_prefix(load_documents(spark, data_dir), "text", prefix)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Unicode White_Space written for RE2, whose \s is ASCII only
_WS = r"[\s\x{0B}\x{85}\p{Z}]+"

PREFIXED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '{_WS}')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' AND starts_with(word, 'a')
GROUP BY word
"""


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line of each text: doc_id, line_no (1-based), line."""
    return docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("pos", "line")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with its length in Unicode code points."""
    return text_ops.line_lengths(document_lines(load_documents(spark, data_dir)), "line")


LINE_LENGTHS_SQL = """
SELECT doc_id, CAST(i AS INTEGER) AS line_no, parts[i] AS line, CAST(length(parts[i]) AS INTEGER) AS chars
FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
"""


def write_text_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every line of the corpus to a folder of UTF-8 text files and read it back.

    Lines are separated by line feeds only, on write and on read, so a carriage return inside
    a line survives the round trip. ``out_dir`` defaults to a fresh folder below the session's
    checkpoint root.
    """
    target = out_dir or scratch_path(spark, "text-lines")
    lines = document_lines(load_documents(spark, data_dir)).select(F.col("line").alias("value"))
    write_text(lines, target)
    return scan_text(spark, target, line_end="\n")


WRITE_TEXT_LINES_SQL = """
SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL
"""


def common_words_by_language(spark: SparkSession, data_dir: str, lang_a: str = "en",
                             lang_b: str = "fr") -> DataFrame:
    """Words used in both languages, with their counts in each and in total.

    One scan and one aggregation: counts per word are taken for both languages at once and
    the words present on both sides are kept.
    """
    docs = load_documents(spark, data_dir).where(F.col("lang").isin(lang_a, lang_b))
    words = docs.select("lang", F.explode(tokens_by_whitespace(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count_if(F.col("lang") == F.lit(lang_a)).alias("count_a"),
        F.count_if(F.col("lang") == F.lit(lang_b)).alias("count_b"))
    return (counts.where((F.col("count_a") > 0) & (F.col("count_b") > 0))
            .withColumn("count_all", F.col("count_a") + F.col("count_b")))


COMMON_WORDS_BY_LANGUAGE_SQL = f"""
WITH w AS (SELECT lang, unnest(regexp_split_to_array(text, '{_WS}')) AS word
           FROM documents WHERE text IS NOT NULL AND lang IN ('en', 'fr'))
SELECT word, count(*) FILTER (WHERE lang = 'en') AS count_a, count(*) FILTER (WHERE lang = 'fr') AS count_b,
       count(*) AS count_all
FROM w WHERE word <> '' GROUP BY word
HAVING count(*) FILTER (WHERE lang = 'en') > 0 AND count(*) FILTER (WHERE lang = 'fr') > 0
"""


def neighbour_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """How often each two words follow one another on a line of the text files under ``path``.

    Lines end at line feeds, words at runs of Unicode white space. ``pair`` keeps the order of the
    text. Counts are combined within each task before pairs are shuffled.
    """
    words = scan_text(spark, path, line_end="\n").select(tokens_by_whitespace(F.col("value")).alias("words"))
    pairs = words.where(F.size("words") > 1).select(F.inline(F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words") - 1).alias("second"))))
    return pack_struct(count_by(pairs, ["first", "second"]), ["first", "second"], "pair").select("pair", "count")


NEIGHBOUR_WORD_COUNTS_SQL = f"""
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
words AS (SELECT list_filter(regexp_split_to_array(line, '{_WS}'), lambda w: w <> '') AS w FROM lines),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM words WHERE len(w) > 1)
SELECT {{'first': p[1], 'second': p[2]}} AS pair, count(*) AS count FROM pairs GROUP BY ALL
"""


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of each space-separated ``text`` with their counts, a few hundred texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = [Counter(text.split(" ")) for text in part["text"].to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(c) for c in found])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(row)), part["group"].take(pa.array(row)), pa.array([w for c in found for w in c], pa.string()),
                 pa.array([n for c in found for n in c.values()], pa.int64())], ["doc_id", "group", "word", "count"])


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each text apart from the others in its language.

    A word's score is its count in the text times the logarithm of how rare texts with it are in the
    language (texts without a language are a group of their own). Words are runs of letters in the
    lower-cased text. Words that all texts of the group have score 0 and are left out; ties are in
    code-point order.

    Words are counted within each text, and the counts are stored once. Most words of a text are among
    the few that many texts have: of these, at most 1000 times as many as an average text has different
    words, each task gets the whole list. Only counts of the other words are shuffled.
    """
    docs = load_documents(spark, data_dir).where(F.col("text").isNotNull()).select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("group"),
        F.lower("text").alias("text")).where(F.col("text").rlike(r"\p{L}"))
    sizes = docs.groupBy("group").agg(F.count(F.lit(1)).alias("texts"))
    words = F.trim(F.regexp_replace("text", r"\P{L}+", " "))
    whole = docs.groupBy("doc_id", "group").agg(F.concat_ws(" ", F.collect_list(words)).alias("text"))
    counts = stored(whole.mapInArrow(_count_words, "doc_id bigint, group string, word string, count bigint"))
    spread = stored(counts.groupBy("group", "word").agg(F.count(F.lit(1)).alias("having")).join(sizes, "group").select(
        "group", "word", "having", F.ln(F.col("texts") / F.col("having")).alias("rarity")))
    often = F.col("having") * 1000 >= sizes.agg(F.sum("texts")).scalar()
    common, rare = F.broadcast(spread.where(often).drop("having")), spread.where(~often).drop("having")
    key = ["group", "word"]
    rated = counts.join(common, key).unionByName(counts.join(common, key, "left_anti").join(rare, key))
    scored = rated.select("doc_id", "word", "count", F.round(F.col("count") * F.col("rarity"), 6).alias("score")).where(F.col("score") > 0)
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return scored.select("doc_id", F.row_number().over(best).alias("rank"), "word", "count", "score").where(F.col("rank") <= k)


DOCUMENT_KEYWORDS_SQL = r"""
WITH words AS (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM documents),
counts AS (SELECT doc_id, lang, word, count(*) AS count FROM words GROUP BY ALL),
sizes AS (SELECT lang, count(DISTINCT doc_id) AS texts FROM words GROUP BY lang),
spread AS (SELECT lang, word, count(*) AS having_it FROM counts GROUP BY ALL),
scored AS (SELECT doc_id, c.word, count, round(count * ln(texts / having_it), 6) AS score
           FROM counts c JOIN spread s ON s.word = c.word AND s.lang IS NOT DISTINCT FROM c.lang
           JOIN sizes z ON z.lang IS NOT DISTINCT FROM c.lang)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
