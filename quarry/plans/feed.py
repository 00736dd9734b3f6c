"""Social-feed messages as a batch: text extraction, keyword capture, accent folding,
translation and sentiment.

``feed_messages`` rows carry a raw JSON ``payload``; invalid payloads are skipped, repeated
deliveries stay. The ``lexicon`` table supplies the Portuguese glossary, the English
polarity scores and the negators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sentiment as S
from quarry.operators.json import json_fields
from quarry.sources.tables import read_table

# Words the capture job tracks unless told otherwise (delivery and support complaints).
DEFAULT_KEYWORDS = ("entrega", "atendimento")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """msg_id, received_at and decoded text of every valid message."""
    return S.message_text(load_messages(spark, data_dir)).select("msg_id", "received_at", "text")


def feed_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the JSON payloads, nested ones included, with their types and number of messages."""
    return json_fields(load_messages(spark, data_dir), "payload", "messages")


FEED_PAYLOAD_FIELDS_SQL = """
WITH valid AS (SELECT row_number() OVER () AS id, CAST(payload AS JSON) AS payload FROM feed_messages
               WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
fields AS (
  SELECT id, key AS path, json_extract(payload, '$."' || key || '"') AS value
  FROM (SELECT id, payload, unnest(json_keys(payload)) AS key FROM valid)),
nested AS (
  SELECT id, path || '.' || key AS path, json_extract(value, '$."' || key || '"') AS value
  FROM (SELECT id, path, value, unnest(json_keys(value)) AS key FROM fields WHERE json_type(value) = 'OBJECT'))
SELECT path, CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT id) AS messages
FROM (SELECT * FROM fields UNION ALL SELECT * FROM nested) GROUP BY ALL
"""


# The JSON checks of the reader, restated: valid JSON, an object, with a string "text".
MESSAGE_TEXT_VIEW_SQL = """
SELECT msg_id, received_at, json_extract_string(payload, '$.text') AS text
FROM feed_messages
WHERE payload IS NOT NULL AND json_valid(payload)
  AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.text') = 'VARCHAR'
"""

MESSAGE_TEXT_SQL = MESSAGE_TEXT_VIEW_SQL


def track_messages(spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                   cap: int = 30) -> DataFrame:
    """The ``cap`` lowest-id messages mentioning any keyword (case-insensitive), one row each,
    with the text of its earliest delivery."""
    texts = S.message_text(load_messages(spark, data_dir))
    low = F.lower(F.col("text"))
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | low.contains(F.lit(kw.lower()))
    firsts = texts.where(hit).groupBy("msg_id").agg(F.min_by("text", F.struct("received_at", "text")).alias("text"))
    return firsts.orderBy("msg_id").limit(cap)


TRACK_MESSAGES_SQL = f"""
WITH t AS ({MESSAGE_TEXT_VIEW_SQL})
SELECT msg_id, arg_min(text, (received_at, text)) AS text FROM t
WHERE contains(lower(text), 'entrega') OR contains(lower(text), 'atendimento')
GROUP BY msg_id ORDER BY msg_id LIMIT 30
"""


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid message's text with accented Latin letters folded to base letters."""
    return S.fold_accents(message_text(spark, data_dir)).select("msg_id", "folded")


FOLD_ACCENTS_SQL = f"""
WITH t AS ({MESSAGE_TEXT_VIEW_SQL})
SELECT msg_id, replace(strip_accents(text), 'ß', 'ss') AS folded FROM t
"""


def translate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid message translated word by word into English."""
    return S.translate_terms(message_text(spark, data_dir), load_lexicon(spark, data_dir))


_GLOSSARY_SQL = "(SELECT map(list(term ORDER BY term), list(gloss ORDER BY term)) AS g FROM lexicon WHERE lang = 'pt')"

TRANSLATE_TERMS_VIEW_SQL = f"""
SELECT msg_id, array_to_string(list_transform(regexp_extract_all(lower(text), '\\p{{L}}+'),
         lambda x: CASE WHEN map_contains(g, x) THEN map_extract_value(g, x) ELSE x END), ' ') AS english
FROM ({MESSAGE_TEXT_VIEW_SQL}) AS t, {_GLOSSARY_SQL} AS gl
"""

TRANSLATE_TERMS_SQL = TRANSLATE_TERMS_VIEW_SQL


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity in [-1, 1] and its label for each valid message."""
    lexicon = load_lexicon(spark, data_dir)
    return S.score_messages(S.translate_terms(message_text(spark, data_dir), lexicon), lexicon)


_LEXICON_EN_SQL = ("(SELECT map(list(term ORDER BY term) FILTER (WHERE polarity IS NOT NULL), "
                   "list(polarity ORDER BY term) FILTER (WHERE polarity IS NOT NULL)) AS pm, "
                   "list(term) FILTER (WHERE negates) AS neg FROM lexicon WHERE lang = 'en')")

MESSAGE_SENTIMENT_SQL = f"""
WITH e AS ({TRANSLATE_TERMS_VIEW_SQL}),
v AS (SELECT msg_id, string_split(english, ' ') AS toks, pm, neg FROM e, {_LEXICON_EN_SQL} AS lx),
s AS (SELECT msg_id, list_filter(list_transform(toks, lambda x, i:
          CASE WHEN map_contains(pm, x) THEN map_extract_value(pm, x)
               * (CASE WHEN i > 1 AND list_contains(neg, toks[i - 1]) THEN -0.5 ELSE 1.0 END) END),
        lambda y: y IS NOT NULL) AS vals FROM v),
p AS (SELECT msg_id, round(CASE WHEN len(vals) = 0 THEN 0.0 ELSE list_sum(vals) / len(vals) END, 6) AS polarity FROM s)
SELECT msg_id, polarity,
       CASE WHEN polarity > 0.1 THEN 'positivo' WHEN polarity < -0.1 THEN 'negativo' ELSE 'neutro' END AS label
FROM p
"""
