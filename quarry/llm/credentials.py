"""Credentials in free text: fixed patterns, and a character network over every other candidate.

Three patterns find assignments (``token = ...``), access keys and long hexadecimal strings.
Any other long run of key-like characters is a candidate; a byte convolutional network reads it
with its surroundings and reports it when its calibrated probability reaches a threshold that
keeps a required share of the known secrets. It learns from the findings of the patterns and from
random keys of many shapes placed into real texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from math import ceil
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from quarry.llm.convnet import ByteConvNet
from quarry.llm.frames import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
KINDS = ["assign", "access", "hex", "model"]
BEFORE, INSIDE, AFTER = 40, 56, 16

Span = tuple[int, str, int]


def pattern_findings(text: str) -> list[Span]:
    """Non-overlapping matches of each pattern as (start, kind, end), by start, then kind."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=_position)


def _position(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[1])


def other_candidates(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Runs of key-like characters that touch none of the spans in ``found``."""
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    return [(s, e) for s, e in runs if all(e <= a or s >= b for a, _, b in found)] if found else runs


def surroundings(text: str, start: int, end: int, with_context: bool = True) -> bytes:
    """Fixed-length window: the bytes before a candidate, its two ends, and the bytes after it."""
    before = text[max(0, start - BEFORE):start] if with_context else ""
    inside = text[start:end] if end - start <= INSIDE else text[start:start + INSIDE // 2] + text[end - INSIDE // 2:end]
    after = text[end:end + AFTER] if with_context else ""
    return b"".join(part.encode("utf-8", "replace")[cut].ljust(size, b"\0") for part, cut, size in (
        (before, slice(-BEFORE, None), BEFORE), (inside, slice(INSIDE), INSIDE), (after, slice(AFTER), AFTER)))


class SecretModel:
    """Network, slope of its log odds, and the probability from which a candidate is reported."""

    def __init__(self, net: ByteConvNet | None, slope: float = 1.0, threshold: float = 1.0):
        self.net, self.slope, self.threshold = net, slope, threshold

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        if self.net is None or not windows:
            return np.zeros(len(windows))
        logs = self.net.log_probabilities(np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1))
        return 1 / (1 + np.exp(-np.clip(self.slope * (logs[:, 1] - logs[:, 0]), -30, 30)))

    def find(self, texts: list[str | None]) -> list[list[Span]]:
        """All spans of each text: pattern findings, and candidates that the network reports."""
        spans, owners, windows = [], [], []
        for i, text in enumerate(t or "" for t in texts):
            spans.append(pattern_findings(text))
            for start, end in other_candidates(text, spans[i]):
                owners.append((i, start, end))
                windows.append(surroundings(text, start, end))
        for (i, start, end), p in zip(owners, self.probabilities(windows)):
            if p > self.threshold:
                spans[i].append((start, "model", end))
        return [sorted(s, key=_position) for s in spans]


# Forms of the keys to learn from: characters, shortest and longest part, number of parts, what joins them.
SHAPES = {
    "mixed": (ascii_letters + digits, 20, 48, 1, ""),
    "upper": (ascii_uppercase + digits, 20, 40, 1, ""),
    "lower": (ascii_lowercase + digits, 24, 48, 1, ""),
    "base64": (ascii_letters + digits + "+/", 24, 88, 1, ""),
    "url-safe": (ascii_letters + digits + "_-", 24, 64, 1, ""),
    "signed": (ascii_letters + digits + "_-", 20, 60, 3, "."),
    "grouped": (ascii_uppercase + digits, 5, 8, 5, "-"),
}
LEADS = ["", "", "key ", "Bearer ", "export KEY=", "id: ", "(", "'", "\n"]


def made_up_key(rng: Random, shape: str) -> str:
    """A random string of one of the ``SHAPES``, half the time behind a short vendor-like prefix."""
    alphabet, low, high, parts, joint = SHAPES[shape]
    key = joint.join("".join(rng.choices(alphabet, k=rng.randint(low, high))) for _ in range(parts))
    prefix = "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 4))) + rng.choice("_-")
    return (prefix if rng.random() < 0.5 else "") + key + ("=" * rng.randint(0, 2) if shape == "base64" else "")


def harmless_name(rng: Random, words: list[str]) -> str:
    """A path, file name or identifier put together from consecutive words of a text."""
    at, joint = rng.randrange(len(words)), rng.choice(["/", "_", "-", ".", ""])
    name = joint.join(w.title() if joint == "" else w for w in words[at:at + rng.randint(2, 6)])
    return name + rng.choice(["", "", f"{joint}{rng.randint(1, 2030)}", f"/{rng.randint(1, 99999)}.html"])


def placed(rng: Random, text: str, piece: str) -> list[bytes]:
    """Windows of the candidate that ``piece`` becomes between two words of ``text``; empty if it becomes none."""
    cut = text.find(" ", rng.randint(0, len(text))) + 1
    before = text[max(0, cut - BEFORE):cut] + rng.choice(LEADS)
    whole = f"{before}{piece} {text[cut:cut + AFTER]}"
    middle = len(before) + len(piece) // 2
    return [surroundings(whole, s, e, context) for s, e in other_candidates(whole, pattern_findings(whole))
            if s <= middle < e for context in (True, False)]


def labelled_findings(docs: DataFrame, text: str = "text", shapes: Sequence[str] = tuple(SHAPES)) -> DataFrame:
    """Windows to learn from, out of every text.

    Secrets (label 1) are pattern findings and two random keys per text, placed between its words. Others
    (label 0) are the other candidates of the text, and two names made of its words. Each window comes twice, once without its surroundings, so that the network also learns the shape of the string itself. The same texts give the same windows on every run; a NULL text is an empty one.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, labels = [], []
            for t in (t or "" for t in batch.column(0).to_pylist()):
                found = pattern_findings(t)
                secret = [surroundings(t, s, e, c) for s, _, e in found for c in (True, False)]
                other = [surroundings(t, s, e, c) for s, e in other_candidates(t, found) for c in (True, False)]
                rng, words = Random(t), re.findall(r"[A-Za-z]+", t[:10_000])
                for _ in range(2):
                    secret += placed(rng, t, made_up_key(rng, rng.choice(shapes)))
                    other += placed(rng, t, harmless_name(rng, words)) if words else []
                windows += secret + other
                labels += [1] * len(secret) + [0] * len(other)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.int32())], ["w", "y"])

    return docs.select(text).mapInArrow(label, "w binary, y int").toDF("window", "label")


# Windows that the network starts from, and that a task then learns from at a time; steps of the log odds that are counted.
FIRST, SHARE, STEPS = 8_000, 20_000, 1_000


def _matrix(windows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), BEFORE + INSIDE + AFTER)


def _learn_in_tasks(net: ByteConvNet, rows: DataFrame, shares: int) -> None:
    """Continue ``net`` on every share of ``rows`` at once, then take the average of all copies' weights."""

    def learn(part: pa.Table) -> pa.Table:
        own = ByteConvNet(2, net.length).with_weights(net.weights())
        own.fit(_matrix(part["window"].to_pylist()), part["label"].to_numpy(), epochs=1)
        weights = own.weights()
        return pa.table({"place": np.arange(len(weights), dtype=np.int32), "weight": weights.astype(float) * len(part), "size": np.full(len(weights), len(part))})

    dealt = rows.select("window", "label", F.pmod(F.xxhash64("window", F.lit("share")), F.lit(shares)).alias("share"))
    copies = dealt.groupBy("share").applyInArrow(learn, "place int, weight double, size long")
    mean = copies.groupBy("place").agg((F.sum("weight") / F.sum("size")).alias("weight"))
    net.with_weights(np.array([r.weight for r in sorted(mean.collect())], np.float32))


def _count_log_odds(net: ByteConvNet, rows: DataFrame) -> np.ndarray:
    """Rows of label, log odds rounded down to a step, and how many windows have both; ordered."""

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                logs = net.log_probabilities(_matrix(batch.column(0).to_pylist())).astype(float)
                steps = np.floor((logs[:, 1] - logs[:, 0]) * STEPS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(steps)], ["label", "step"])

    counted = rows.select("window", "label").mapInArrow(odds, "label int, step int").groupBy("label", "step").count()
    return np.array(sorted(map(tuple, counted.collect())), float).reshape(-1, 3)


def train_secret_model(findings: DataFrame, recall: float = 0.99) -> SecretModel:
    """Fit on all labelled windows (columns ``window``, ``label``).

    The network starts from the first windows in the order of a hash; tasks then improve copies of it on
    all the others, and their average is the model. A quarter of the distinct windows is kept aside: the
    slope of the log odds has the least log loss there, and the threshold is the highest that still finds
    the share ``recall`` of its secrets. Log odds are counted in steps of a thousandth, so the driver gets
    a table of fixed size. Without both labels the model reports nothing.
    """
    place = F.pmod(F.xxhash64("window"), F.lit(1 << 40))
    rows = stored(findings.distinct().select("window", F.col("label").cast("int").alias("label"), place.alias("place")))
    aside, learned = rows.where("place % 4 = 0"), rows.where("place % 4 > 0")
    sizes = {(r.aside, r.label): r["count"] for r in rows.groupBy((F.col("place") % 4 == 0).alias("aside"), "label").count().collect()}
    if any((part, label) not in sizes for part in (True, False) for label in (0, 1)):
        return SecretModel(None)
    total = sizes[False, 0] + sizes[False, 1]
    # half of the first windows are of either label, as far as there are enough
    start = [min(1.0, FIRST / 2 / sizes[False, label]) * (1 << 40) for label in (0, 1)]
    early = F.col("place") < F.when(F.col("label") == 1, F.lit(start[1])).otherwise(F.lit(start[0]))
    first = sorted((r.place, bytes(r.window), r.label) for r in learned.where(early).collect())
    labels = np.array([label for *_, label in first], int)
    model = SecretModel(ByteConvNet(2, BEFORE + INSIDE + AFTER).fit(
        _matrix([w for _, w, _ in first]), labels, epochs=max(4, min(40, 20_000 // len(first)))))
    if len(first) < total:
        _learn_in_tasks(model.net, learned.where(~early), ceil((total - len(first)) / SHARE))
    label, step, count = _count_log_odds(model.net, aside).T
    margin = (step + 0.5) / STEPS * (2 * label - 1)
    model.slope = min(np.geomspace(0.1, 10, 40), key=lambda s: (count * np.logaddexp(0, -s * margin)).sum())
    secrets, reached = step[label == 1], np.cumsum(count[label == 1])
    lowest = secrets[np.searchsorted(reached, int((1 - recall) * reached[-1]), side="right")] / STEPS
    model.threshold = 1 / (1 + np.exp(-np.clip(model.slope * lowest, -30, 30))) - 1e-9
    return model


FINDING_FIELDS = (StructType().add("n_assign", LongType()).add("n_access", LongType()).add("n_hex", LongType())
                  .add("n_model", LongType()).add("base_sha256", StringType()).add("spans", StringType()))


def finding_digests(model: SecretModel) -> Callable[[], Callable]:
    """Task function for ``add_columns``: counts by kind, digest of the pattern findings, all spans."""

    def written(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)

    def digest(texts: list[str | None]) -> list[list]:
        found = model.find(texts)
        counts = [[sum(s[1] == kind for s in spans) for spans in found] for kind in KINDS]
        base = [sha256(written([s for s in spans if s[1] != "model"]).encode()).hexdigest() for spans in found]
        return [*counts, base, [written(spans) for spans in found]]

    return lambda: digest
