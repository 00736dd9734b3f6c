"""URL filtering: host and path rules first, character language models for the rest.

URLs that a rule decides teach two smoothed variable-order Markov models, one of accepted and
one of rejected URLs. Every other URL is judged by the difference of its log-likelihoods under
the two, divided by its length, against a calibrated threshold.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from quarry.llm.frames import add_columns, fold

ORDER = 5
BUCKETS = 1 << 18
PRIOR = 2.0
BINS = 2000


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; NULL if none does."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_grams(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams that end at each character, of their contexts, and the character's URL.

    The first two are (ORDER, characters); row n - 1 holds the n-grams and their first n - 1 bytes.
    """
    raw = [(u or "").encode("utf-8", "replace") for u in urls]
    sizes = np.array([len(r) for r in raw], np.int64)
    text = np.frombuffer(b"".join(b"\0" * ORDER + r for r in raw), np.uint8).astype(np.uint64)
    at = np.arange(len(text)) - np.repeat(np.arange(len(raw)) * ORDER + np.cumsum(sizes) - sizes, sizes + ORDER) >= ORDER
    at = np.flatnonzero(at)
    grams, contexts = [], []
    code = np.zeros(len(at), np.uint64)
    for n in range(ORDER):
        contexts.append(_bucket(code, 2 * n + 1))
        grams.append(_bucket(code * np.uint64(257) + text[at], 2 * n))
        code = code + (text[at - n - 1] + np.uint64(1)) * np.uint64(pow(257, n + 1, 1 << 64))
    return np.array(grams), np.array(contexts), np.repeat(np.arange(len(raw)), sizes)


def _bucket(code: np.ndarray, salt: int) -> np.ndarray:
    mixed = (code + np.uint64(salt + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype(np.int64)


class UrlModel:
    """Hashed n-gram counts of accepted and rejected URLs, and the threshold between them."""

    def __init__(self, counts: np.ndarray, threshold: float = 0.0):
        self.counts, self.threshold = counts, threshold

    def score(self, urls: list[str | None]) -> list[float]:
        """Log-likelihood as accepted minus as rejected, per character; 0 for an empty URL."""
        grams, contexts, owner = url_grams(urls)
        logs = []
        for counts in self.counts:
            p = np.full(len(owner), 1 / 256)
            for gram, context in zip(grams, contexts):
                p = (np.minimum(counts[gram], counts[context]) + PRIOR * p) / (counts[context] + PRIOR)
            logs.append(np.log(p))
        total = np.bincount(owner, weights=logs[0] - logs[1], minlength=len(urls))
        return (total / np.maximum(1, np.bincount(owner, minlength=len(urls)))).tolist()


def train_url_model(labelled: DataFrame, url: str = "url", accepted: str = "accepted") -> UrlModel:
    """Count n-grams over all labelled URLs and calibrate the threshold on a fifth kept aside.

    ``accepted`` is true or false. Counts are summed in Spark into a fixed number of buckets, so
    what reaches the driver has a fixed bound however many URLs there are. The threshold is the
    one with the best mean of the two classes' accuracies; with one class only it is 0.
    """
    known = labelled.select(F.col(url).alias("url"), F.col(accepted).cast("int").alias("accepted")).where("accepted IS NOT NULL")
    aside = fold("url", 5) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            grams, contexts, owner = url_grams(batch.column(0).to_pylist())
            side = np.array(batch.column(1).to_pylist(), int)[owner]
            for part in (*grams, *contexts):
                total += np.bincount(side * BUCKETS + part, minlength=2 * BUCKETS).reshape(2, -1)
        side, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(side), pa.array(bucket), pa.array(total[side, bucket])], ["side", "bucket", "n"])

    rows = (known.where(~aside).mapInArrow(count, "side long, bucket long, n long")
            .groupBy("side", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[1 - rows["side"].to_numpy(int), rows["bucket"].to_numpy(int)] = rows["n"]
    model = UrlModel(counts)
    scored = add_columns(known.where(aside), "url", URL_FIELDS, url_scorer(model), ["accepted"])
    binned = F.greatest(F.lit(0), F.least(F.lit(BINS - 1), F.floor((F.col("score") + 5) * BINS / 10)))
    table = np.zeros((2, BINS))
    for r in scored.groupBy("accepted", binned.alias("bin")).count().collect():
        table[r[0], int(r[1])] = r[2]
    if table.sum(axis=1).min() > 0:
        share = table / table.sum(axis=1, keepdims=True)
        right = np.cumsum(np.insert(share[0], 0, 0)) + 1 - np.cumsum(np.insert(share[1], 0, 0))
        best = np.flatnonzero(right >= right.max() - 1e-12)
        model.threshold = float(best.mean() * 10 / BINS - 5)
    return model


URL_FIELDS = StructType().add("score", DoubleType())


def url_scorer(model: UrlModel) -> Callable[[], Callable]:
    """Task function for ``add_columns``: the score of each URL."""
    return lambda: lambda urls: [model.score(urls)]


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Host, path, deciding rule, score and verdict (allow or block) of every URL.

    A URL without ``://`` has no host and fits no rule; the models judge it by its characters,
    and a NULL URL as an empty one. Repeated rows are judged each.
    """
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"))
    host, path = url_parts(F.col("url"))
    known = rows.select("*", host.alias("host"), path.alias("path"))
    known = known.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("by"))
    model = train_url_model(known.select("url", (F.col("by.verdict") == "allow").alias("accepted")))
    scored = add_columns(known, "url", URL_FIELDS, url_scorer(model), ["page_id", "host", "path", "by"])
    method = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return scored.select(F.col("page_id").alias(key), "host", "path", F.col("by.rule").alias("rule"),
                         F.coalesce("by.verdict", method).alias("verdict"), "score")
