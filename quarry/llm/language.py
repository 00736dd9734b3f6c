"""Language identification with a byte convolutional network over fixed-length windows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

from quarry.llm.convnet import ByteConvNet
from quarry.llm.frames import balanced_sample

WINDOW = 256
UNKNOWN = "und"


def has_letters(text: str | None) -> bool:
    """Whether any character is a letter; signs for numbers such as ½ are none."""
    return any(map(str.isalpha, text or ""))


def windows(text: str, length: int = WINDOW) -> np.ndarray:
    """The whole text as rows of ``length`` UTF-8 bytes, the last one padded with zeros."""
    raw = text.encode("utf-8", "replace")
    rows = -(-len(raw) // length) or 1
    return np.frombuffer(raw.ljust(rows * length, b"\0"), np.uint8).reshape(rows, length)


class LanguageModel:
    """Network and the language of each of its classes."""

    def __init__(self, net: ByteConvNet | None, languages: list[str]):
        self.net, self.languages = net, languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most probable language and its probability; windows vote with their mean log-probability."""
        known = [i for i, t in enumerate(texts) if self.languages and has_letters(t)]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known:
            parts = [windows(texts[i]) for i in known]
            starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
            votes = np.add.reduceat(self.net.log_probabilities(np.concatenate(parts)), starts, axis=0)
            votes /= np.array([len(p) for p in parts])[:, None]
            odds = np.exp(votes - votes.max(axis=1, keepdims=True))
            best, share = odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
            for i, b, s in zip(known, best, share):
                names[i], scores[i] = self.languages[b], float(s)
        return names, scores


def train_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                         per_language: int = 1000, windows_per_text: int = 3) -> LanguageModel:
    """Fit the network on about ``per_language`` texts of each language in ``labelled``.

    At most ``windows_per_text`` windows, spread evenly over a text, are taken from it. Rows
    without text, letters or language are left out; without any usable row the model answers
    ``und`` for every text.
    """
    sample = balanced_sample(labelled.select(key, text, language), key, language, per_language)

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            found, names = [], []
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if has_letters(t):
                    rows = windows(t)
                    for i in np.unique(np.linspace(0, len(rows) - 1, windows_per_text).astype(int)):
                        found.append(rows[i].tobytes())
                        names.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(names, pa.string())], ["bytes", "name"])

    rows = sorted(map(tuple, sample.select(text, language).mapInArrow(cut, "bytes binary, name string").collect()))
    languages = sorted({name for _, name in rows})
    if not rows:
        return LanguageModel(None, [])
    x = np.frombuffer(b"".join(bytes(w) for w, _ in rows), np.uint8).reshape(len(rows), WINDOW)
    y = np.array([languages.index(name) for _, name in rows])
    epochs = max(4, min(40, 20_000 // len(rows)))
    return LanguageModel(ByteConvNet(len(languages), WINDOW).fit(x, y, epochs=epochs), languages)


LANGUAGE_FIELDS = StructType().add("lang_pred", StringType()).add("score", DoubleType())


def language_scorer(model: LanguageModel) -> Callable[[], Callable]:
    """Task function for ``add_columns``: predicted language and score of each text."""
    return lambda: model.predict
