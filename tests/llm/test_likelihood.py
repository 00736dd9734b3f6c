"""Language-model scores against plain word counts and on held-out texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from math import isclose, log10

from quarry.llm.likelihood import score_texts

SCHEMA = "doc_id long, text string, training boolean, score string, block long"


def words(text):
    return [*(text or "").encode().lower().split(), None]


def chain(rng, length):
    """Words of which each mostly decides the next."""
    at, out = rng.randrange(60), []
    for _ in range(length):
        out.append(f"w{at}")
        at = (7 * at + 3) % 60 if rng.random() < 0.9 else rng.randrange(60)
    return " ".join(out)


def test_base_scores_match_plain_counts_and_context_helps_held_out_texts(spark):
    rng = random.Random(1)
    texts = [chain(rng, rng.randint(5, 120)) for _ in range(1200)]
    odd = [None, "", " \n\t", "New words only", "W1  w2\x0bw3", "a b É é", "w1 " * 150_000, texts[0], texts[0]]
    rows = [(i, t, i % 5 != 0, "x", 1) for i, t in enumerate(texts)] + [(5000 + i, t, i % 2 == 0, "x", 1) for i, t in enumerate(odd)]
    rows += [(None, "w1 w2", None, "x", 1), (1, texts[1], True, "x", 1)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA), "training").collect()
    counts = Counter(w for _, t, training, *_ in rows if training for w in words(t))
    total = sum(counts.values())

    def expected(i, text, training):
        own = words(text)
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        return (i or 0, bool(training), len(own), sum(counts[w] > 0 for w in own), total, base)

    for row, plain in zip(sorted(found, key=lambda r: (r.doc_id or 0, r.n_tokens)), sorted(expected(*r[:3]) for r in rows)):
        assert (row.doc_id or 0, *row[1:5]) == plain[:5] and isclose(row.base_score, plain[5], rel_tol=1e-9)
    held_out = [r for r in found if not r.training and (r.doc_id or 9999) < 5000]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    same = [r.score for r in found if r.doc_id in (0, 5007, 5008)]
    assert len(same) == 3 and max(same) - min(same) < 1e-3


def test_without_training_texts_or_rows(spark):
    rows = [(1, "some words", False, "x", 1), (2, None, None, "x", 1)]
    assert {(r.doc_id, r.n_known, r.score, r.base_score) for r in score_texts(spark.createDataFrame(rows, SCHEMA), "training").collect()} \
        == {(1, 0, 0.0, 0.0), (2, 0, 0.0, 0.0)}
    assert score_texts(spark.createDataFrame([], SCHEMA), "training").count() == 0
