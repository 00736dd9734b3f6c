"""Document quality from text statistics, judged by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Each class has a mean and a
covariance shrunk towards the pooled diagonal; a text's score is the posterior probability of
the good class, from the difference of Mahalanobis log-densities. The inverse Cholesky factors
are computed once, with the model.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from quarry.llm.frames import add_columns, labelled_sample

UPPER, DIGIT, SPACE, STOP, SYMBOL = range(1, 6)
KINDS = np.zeros(256, np.int64)
KINDS[ord("A"):ord("Z") + 1] = UPPER
KINDS[ord("0"):ord("9") + 1] = DIGIT
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[[ord(c) for c in ".,;:!?'\"()-"]] = STOP
KINDS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = SYMBOL
STATISTICS = 12


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; NULL counts as the empty text.

    Log length in words and log mean word length; square-rooted shares of capitals, digits,
    punctuation, symbols and exclamation marks among the characters that are not white space;
    shares of distinct words, of words that repeat their predecessor, of distinct lines, of
    words without any letter or digit, and of words ending in punctuation.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(STATISTICS)
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = np.bincount(KINDS, weights=bytes_of, minlength=6)
    solid = bytes_of.sum() - kinds[SPACE]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = len(words)
    shares = np.array([kinds[UPPER], kinds[DIGIT], kinds[STOP], kinds[SYMBOL], bytes_of[ord("!")]]) / solid
    distinct = set(words)
    bare = sum(1 for w in words if len(w) < 3 and not w.isalnum() and w[0] < 128)
    repeats = sum(map(eq, words, words[1:]))
    return np.array([np.log(n), np.log(solid / n), *np.sqrt(shares), np.log(len(distinct)) / np.log(n + 1.0),
                     np.sqrt(repeats / n), len(set(lines)) / len(lines), np.sqrt(bare / n),
                     np.sqrt(sum(w[-1] in b".,;:!?" for w in distinct) / len(distinct))])


class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors and log priors over standardised statistics."""

    def __init__(self, x: np.ndarray, y: np.ndarray, priors: tuple[float, float], shrinkage: float = 0.1):
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = (x - self.centre) / self.scale
        pooled = sum(np.cov(z[y == c].T, bias=True) * (y == c).mean() for c in (0, 1))
        target = np.diag(np.diag(pooled)) + 0.05 * np.eye(z.shape[1])
        self.parts = []
        for c in (0, 1):
            own = z[y == c]
            covariance = (1 - shrinkage) * np.cov(own.T, bias=True) + shrinkage * target
            factor = np.linalg.cholesky(covariance)
            offset = np.log(priors[c]) - np.log(np.diag(factor)).sum()
            self.parts.append((own.mean(axis=0), np.linalg.inv(factor).T, offset))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.centre) / self.scale
        bad, good = (k - 0.5 * (((z - mean) @ factor) ** 2).sum(axis=1) for mean, factor, k in self.parts)
        return good - bad


class QualityModel:
    """Discriminant with a calibrated slope; without two classes to learn from, a constant."""

    def __init__(self, discriminant: QuadraticDiscriminant | None, slope: float, constant: float):
        self.discriminant, self.slope, self.constant = discriminant, slope, constant

    def score(self, texts: list[str | None]) -> list[float]:
        """Probability of the good class for each text."""
        if self.discriminant is None:
            return [self.constant] * len(texts)
        odds = self.discriminant.log_odds(np.array([text_statistics(t) for t in texts]))
        return (1 / (1 + np.exp(-np.clip(self.slope * odds, -30, 30)))).tolist()


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                        per_class: int = 4000) -> QualityModel:
    """Fit on the statistics of about ``per_class`` texts of each class (1 good, 0 bad) in ``labels``.

    Rows without a label are left out; a NULL text is an empty one. The slope of the log odds is
    the one with the least log loss on the sample, so that scores read as probabilities. With
    only one class, every text gets that class's probability; with none, 0.5.
    """
    sizes = {r[0]: r[1] for r in labels.groupBy(label).count().collect() if r[0] is not None}
    total = sum(sizes.get(c, 0) for c in (0, 1))
    sample = labelled_sample(docs, labels, key, text, label, per_class)
    fields = StructType().add("statistics", ArrayType(DoubleType()))
    found = add_columns(sample, text, fields, lambda: lambda texts: [[text_statistics(t).tolist() for t in texts]],
                        [label]).collect()
    x, y = np.array([r[1] for r in found]).reshape(-1, STATISTICS), np.array([r[0] for r in found])
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        return QualityModel(None, 1.0, sizes.get(1, 0) / total if total else 0.5)
    priors = (sizes[0] / total, sizes[1] / total)
    discriminant = QuadraticDiscriminant(x, y, priors)
    odds, weight = discriminant.log_odds(x), np.where(y == 1, priors[1] / (y == 1).sum(), priors[0] / (y == 0).sum())
    loss = {s: (weight * np.logaddexp(0, np.clip(-s * odds * (2 * y - 1), -500, 500))).sum() for s in np.geomspace(0.02, 1, 40)}
    return QualityModel(discriminant, min(loss, key=loss.get), 0.5)


QUALITY_FIELDS = StructType().add("score", DoubleType())


def quality_scorer(model: QualityModel) -> Callable[[], Callable]:
    """Task function for ``add_columns``: the quality score of each text."""
    return lambda: lambda texts: [model.score(texts)]
