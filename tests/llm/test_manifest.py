"""Membership proofs against a Merkle tree built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from quarry.llm.manifest import folded_root, membership_proofs, proof_digest, row_digest

SCHEMA = "id long, lang string, text string, place string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        run = place // 8 * 8
        yield "".join(level[run:place]), "".join(level[place + 1:run + 8])
        place //= 8


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "de": 1300, "en": 65, "ü": 8}
    rows = [(i, lang, f"text {i}" if i % 5 else None, "x") for lang, n in sizes.items() for i in range(n)]
    rows += [(2, "en", "text 2", "x"), (2, "en", "other", "x"), (None, "en", "t" * 300_000, "x")]
    groups = defaultdict(list)
    for i, lang, text, _ in rows:
        parts = [f"{len(str(v).encode())}:{v}" if v is not None else "-" for v in (i, text)]
        groups[lang].append((i is not None, i or 0, digest(*parts)))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in names}
    top = tree([trees[lang][-1][0] for lang in names])
    expected = []
    for at, lang in enumerate(names):
        for place, leaf in enumerate(trees[lang][0]):
            proof = [*siblings(trees[lang], place), *siblings(top, at)]
            expected.append((leaf, trees[lang][-1][0], top[-1][0], digest(*(a + b for a, b in proof))))

    frame = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    proofs = membership_proofs(frame.withColumn("forged", F.sha2("leaf", 256)), "lang", "id", "leaf", ["forged", "place"]).cache()
    assert sorted(map(tuple, proofs.select("leaf", "subroot", "root", proof_digest()).collect())) == sorted(expected)
    assert proofs.where(folded_root("leaf") != F.col("root")).isEmpty()
    assert proofs.where(folded_root("forged") == F.col("root")).isEmpty()
    assert proofs.where("place = 'x'").count() == len(rows)


def test_a_table_without_rows_has_no_proofs(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", row_digest(F.col("id")))
    assert membership_proofs(empty, "lang", "id", "leaf").count() == 0
