"""Model queries: laws that hold whatever the fitted parameters are."""

import pytest
import math
import os

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import embeddings, flowers, patients, ratings, shoppers
from tests.conftest import data_root, duck


def _majority_share(spark, data_dir):
    rows = flowers._labelled(spark, data_dir, 0.7).where(F.col("split") == "test") \
        .groupBy("label_index").count().collect()
    return max(r["count"] for r in rows) / sum(r["count"] for r in rows)


def test_flower_classifiers_beat_majority(spark, sf_mid):
    tree = flowers.flower_tree_classifier(spark, sf_mid).collect()[0]
    forest = flowers.flower_forest_classifier(spark, sf_mid).collect()[0]
    majority = _majority_share(spark, sf_mid)
    for r in (tree, forest):
        assert 0.0 <= r.accuracy <= 1.0
        assert r.accuracy >= majority - 0.01
    assert (tree.train_rows, tree.test_rows) == (forest.train_rows, forest.test_rows)


def test_flower_svm_beats_majority(spark, sf_mid):
    """The plane goes through the origin, so this needs two classes that differ in direction from it,
    as the two most frequent ones of this table do."""
    r = flowers.flower_svm_two_class(spark, sf_mid).collect()[0]
    test = flowers._labelled(spark, sf_mid, 0.7).where("split = 'test' AND label_index IN (0, 1)")
    sizes = [row["count"] for row in test.groupBy("label_index").count().collect()]
    assert r.train_rows > 0 and r.test_rows == sum(sizes)
    assert 0.0 <= r.test_error < min(sizes) / sum(sizes)


def test_min_max_scaling_laws(spark, sf_mid):
    df = flowers.flower_min_max_scaling(spark, sf_mid)
    for c in flowers.FEATURES:
        lo, hi = df.agg(F.min(c), F.max(c)).collect()[0]
        assert lo == 0.0 and hi == 1.0


def test_segments_are_a_fixed_point(spark, sf_mid):
    seg = shoppers._segmented(spark, sf_mid, 5, 1)
    pts = np.array([(r.spending_score, r.annual_income_k, r.segment) for r in seg.collect()], dtype=float)
    labels = pts[:, 2].astype(int)
    centres = np.array([pts[labels == k, :2].mean(axis=0) for k in range(5)])
    assert set(labels) == set(range(5))
    dist = ((pts[:, None, :2] - centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(pts)), labels]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    prof = {r.segment: r for r in shoppers.shopper_segment_profile(spark, sf_mid).collect()}
    for k in range(5):
        assert prof[k].rows == int((labels == k).sum())
        assert math.isclose(prof[k].mean_score, centres[k, 0], rel_tol=1e-9)


def test_embedding_components_are_orthonormal(spark, sf_mid):
    emb = spark.read.parquet(f"{sf_mid}/embeddings.parquet").where("embedding IS NOT NULL")
    from quarry.models.features import principal_components
    out, comps = principal_components(emb, "embedding", 2)
    c = np.array(comps)
    assert np.allclose(c @ c.T, np.eye(2), atol=1e-9)
    for row in c:
        assert row[np.argmax(np.abs(row))] > 0
    rows = embeddings.embedding_components(spark, sf_mid).collect()
    v1 = np.var([r.pc1 for r in rows], ddof=1)
    v2 = np.var([r.pc2 for r in rows], ddof=1)
    assert v1 >= v2
    x = np.array([r.embedding for r in emb.orderBy("vec_id").collect()], dtype=float)
    by_id = {r.vec_id: r for r in rows}
    first = emb.orderBy("vec_id").first()
    assert math.isclose(by_id[first.vec_id].pc1, float(x[0] @ c[0]), rel_tol=1e-6, abs_tol=1e-9)


def test_recommender_beats_the_mean_rating(spark):
    """With enough ratings per film, the squared error is below the variance of the test ratings."""
    data_dir = os.path.join(data_root(), "sf0.1")
    fit = ratings.recommender_mse(spark, data_dir).collect()[0]
    variance = ratings.predict_test_ratings(spark, data_dir).agg(F.var_pop("rating")).first()[0]
    assert 0 < fit.mse < variance


def test_recommender_laws(spark, sf_small):
    mse = ratings.recommender_mse(spark, sf_small, iterations=10).collect()[0]
    assert mse.scored_rows <= mse.test_rows and mse.mse >= 0
    total = duck(sf_small).execute("SELECT count(*) FROM ratings").fetchone()[0]
    assert mse.train_rows + mse.test_rows == total
    preds = ratings.predict_test_ratings(spark, sf_small, iterations=10)
    factors = {(r.side, r.id): np.array(r.factors) for r in ratings.latent_factors(spark, sf_small, iterations=10).collect()}
    for r in preds.limit(50).collect():
        dot = float(factors[("user", r.user_id)] @ factors[("item", r.item_id)])
        assert math.isclose(r.prediction, dot, rel_tol=1e-4, abs_tol=1e-4)
    top = ratings.top_items_per_user(spark, sf_small, iterations=10).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.user_id, []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))
        assert len({r.item_id for r in recs}) == len(recs)


def test_top_k_equals_all_pairs_and_skips_blocks(spark):
    from quarry.models import recommend
    rng = np.random.default_rng(2)
    users = rng.normal(1, 0.4, (60, 4))
    items = rng.normal(1, 0.4, (400, 4)) * rng.pareto(1.5, (400, 1))
    items[7] = items[8]
    users[3] *= -1
    ids = [2 ** 40 + 3 * i for i in range(400)]
    asked = spark.createDataFrame([(i, u.tolist()) for i, u in enumerate(users)], "id long, features array<double>")
    offered = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, items)], "id long, features array<double>")
    found = {(r.u, r["rank"]): (r.i, r.score) for r in recommend.top_k_by_dot_product(asked, offered, 5, "u", "i", block_rows=20).collect()}
    assert len(found) == 300
    for u, scores in enumerate(users @ items.T):
        order = sorted(range(400), key=lambda j: (-round(scores[j], 9), ids[j]))[:5]
        assert [found[u, k + 1][0] for k in range(5)] == [ids[j] for j in order]
        assert np.allclose([found[u, k + 1][1] for k in range(5)], scores[order])
    later = recommend.first_matches(asked, recommend.by_length(offered, 20), 5).agg(F.sum("more")).first()[0]
    assert later < 0.2 * 60 * 19


def test_top_k_over_several_spans_of_blocks(spark, monkeypatch):
    """Vectors of nearly one length, so that no block can be left out."""
    from quarry.models import recommend
    monkeypatch.setattr(recommend, "BLOCK_ROWS", 7)
    monkeypatch.setattr(recommend, "SPAN", 3)
    monkeypatch.setattr(recommend, "PIECES", 2)
    rng = np.random.default_rng(4)
    users, items = (v / np.linalg.norm(v, axis=1)[:, None] for v in (rng.normal(size=(50, 4)), rng.normal(size=(90, 4))))
    items[60] = items[5]
    asked, offered = (spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(side)], "id long, features array<double>") for side in (users, items))
    found = {(r.u, r["rank"]): r.i for r in recommend.top_k_by_dot_product(asked, offered, 5, "u", "i", block_rows=10).collect()}
    assert found == {(u, k + 1): i for u, scores in enumerate(users @ items.T)
                     for k, i in enumerate(sorted(range(90), key=lambda j: (-round(scores[j], 12), j))[:5])}


def test_film_report_with_large_ids(spark, tmp_path):
    from quarry.sources.files import scan_ratings
    rng = np.random.default_rng(5)
    lines = [(2 ** 45 + u, 10 ** 15 + i, float(1 + (u + i) % 5), 0) for u in range(40) for i in range(30) if rng.random() < 0.6]
    lines += lines[:50]
    frame = spark.createDataFrame(lines, "user_id long, item_id long, rating double, rated_at long")
    frame.write.option("sep", "\t").csv(str(tmp_path / "lines"))
    assert scan_ratings(spark, str(tmp_path / "lines")).count() == len(lines)
    report = ratings.film_recommendation_report(spark, str(tmp_path / "lines"), str(tmp_path / "out"), iterations=10).first()
    split = ratings.split_ratings(frame)
    train = split.where("split = 'train'")
    assert (report.ratings, report.train_rows) == (len(lines), train.count())
    assert report.test_rows == len(lines) - report.train_rows and 0 < report.scored_rows <= report.test_rows
    assert (report.users, report.items) == train.agg(F.count_distinct("user_id"), F.count_distinct("item_id")).first()
    assert (report.user_picks, report.item_picks) == (5 * report.users, 5 * report.items)
    factors = {name: dict(spark.read.parquet(str(tmp_path / "out" / name)).collect()) for name in ("user_factors", "item_factors")}
    errors = [(r.rating - np.dot(factors["user_factors"][r.user_id], factors["item_factors"][r.item_id])) ** 2
              for r in split.where("split = 'test'").collect() if r.user_id in factors["user_factors"] and r.item_id in factors["item_factors"]]
    assert len(errors) == report.scored_rows and math.isclose(report.mse, np.mean(errors), rel_tol=1e-6)


def test_top_users_per_item_laws(spark, sf_small):
    top = ratings.top_users_per_item(spark, sf_small, iterations=10).collect()
    factors = {(r.side, r.id): np.array(r.factors) for r in ratings.latent_factors(spark, sf_small, iterations=10).collect()}
    users = [i for s, i in factors if s == "user"]
    by_item = {}
    for r in top:
        by_item.setdefault(r.item_id, []).append(r)
    assert set(by_item) == {i for s, i in factors if s == "item"}
    for item, recs in list(by_item.items())[:40]:
        recs.sort(key=lambda r: r.rank)
        assert len(recs) == min(5, len(users)) and len({r.user_id for r in recs}) == len(recs)
        all_scores = sorted((float(factors[("user", u)] @ factors[("item", item)]) for u in users), reverse=True)
        for r, want in zip(recs, all_scores):
            assert math.isclose(r.score, want, rel_tol=1e-6, abs_tol=1e-6)


def _plain_silhouette(points, segments):
    def mean_to(i, others):
        return sum(sum((a - b) ** 2 for a, b in zip(points[i], points[j])) for j in others) / len(others)

    total = 0.0
    for i, own in enumerate(segments):
        groups = {s: [j for j, t in enumerate(segments) if t == s and j != i] for s in set(segments)}
        if groups[own]:
            a, b = mean_to(i, groups[own]), min(mean_to(i, g) for s, g in groups.items() if s != own)
            total += (b - a) / max(a, b)
    return total / len(points)


def test_segment_choice_matches_all_pairs(spark, tmp_path):
    import random

    from quarry.plans.shoppers import shopper_segment_choice
    rng = random.Random(4)
    points = [(rng.choice([10, 50, 90]) + rng.randint(-6, 6), rng.choice([20, 80]) + rng.randint(-6, 6)) for _ in range(150)]
    points += points[:20] + [(50, 400)]
    rows = [(i, *p) for i, p in enumerate(points)] + [(900, None, 5), (901, 5, None)]
    spark.createDataFrame(rows, "customer_id long, spending_score int, annual_income_k int").write.parquet(str(tmp_path / "shoppers.parquet"))
    report = shopper_segment_choice(spark, str(tmp_path), str(tmp_path / "best")).collect()
    assert [r.k for r in report] == list(range(2, 11)) and {r.rows for r in report} == {len(points)}
    best = [r for r in report if r.best]
    assert len(best) == 1 and best[0].silhouette == max(r.silhouette for r in report)
    segment = dict(spark.read.parquet(str(tmp_path / "best")).collect())
    segments = [segment[i] for i in range(len(points))]
    assert len(segment) == len(points) and len(set(segments)) == best[0].k
    assert abs(best[0].silhouette - _plain_silhouette(points, segments)) < 1e-9
    groups = [[p for p, s in zip(points, segments) if s == t] for t in set(segments)]
    centres = [tuple(sum(x) / len(g) for x in zip(*g)) for g in groups]
    distances = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres] for g in groups for p in g]
    own = [i for i, g in enumerate(groups) for _ in g]
    assert all(d[i] <= min(d) + 1e-9 for d, i in zip(distances, own))
    assert abs(best[0].cost - sum(d[i] for d, i in zip(distances, own))) < 1e-6


def test_fewer_points_than_segments(spark):
    from quarry.models.cluster import compare_segmentations, kmeans_segments
    few = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (5.0, 5.0), (9.0, None)], "x double, y double")
    assert [(r.k, r.rows, r.cost, r.silhouette, r.best) for r in compare_segmentations(few, ["x", "y"], range(2, 5))[0].collect()] \
        == [(2, 3, 0.0, 2 / 3, True)]
    assert kmeans_segments(few, ["x", "y"], k=5).select("segment").distinct().count() == 2
    assert compare_segmentations(few.limit(0), ["x", "y"], [2])[0].count() == kmeans_segments(few.limit(0), ["x", "y"]).count() == 0


def test_flower_report_counts_each_test_line_once_per_model(spark, tmp_path):
    from collections import Counter

    from quarry.plans import flowers
    kinds = {0: ' a, "x" ', 1: "", 2: "b"}
    rows = [(i, 1.0 + i % 3 + i % 7 / 20, 2.0, float(i % 3), 0.5, kinds[i % 3]) for i in range(600)]
    rows += [(1000, None, 1.0, 1.0, 1.0, "b"), (1001, 1.0, 1.0, 1.0, 1.0, None)]
    frame = spark.createDataFrame(rows, flowers.MEASUREMENT_SCHEMA)
    frame.write.options(escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "in"))
    report = flowers.flower_classifier_report(spark, str(tmp_path / "in"), str(tmp_path / "statistics")).collect()
    sides = frame.where("sep_len IS NOT NULL AND label IS NOT NULL").select("label", flowers.hash_split(F.col("flower_id"), 0.7).alias("split"))
    test = Counter(r.label for r in sides.where("split = 'test'").collect())
    for model in ("tree", "forest"):
        found = [r for r in report if r.model == model]
        assert {r.label: r["rows"] for r in found if r.label == r.predicted} == dict(test) and len(found) == len(test)
    assert sorted(map(tuple, spark.table("flower_measurements").collect()), key=repr) == sorted(rows, key=repr)
    assert spark.read.parquet(str(tmp_path / "statistics")).where("column_name = 'sep_len'").first().n == 601


def test_stroke_risks_find_cases_and_add_up(spark, sf_mid, tmp_path):
    from pyspark.ml import PipelineModel

    saved = str(tmp_path / "model")
    scored = patients.stroke_risk_scores(spark, sf_mid, model_dir=saved).toPandas()
    assert len(scored) == scored.id.nunique() == spark.read.parquet(f"{sf_mid}/patients.parquet").select("id").distinct().count()
    cases, ranks = scored.stroke == 1, scored.risk.rank()
    found = (ranks[cases].sum() - cases.sum() * (cases.sum() + 1) / 2) / (cases.sum() * (~cases).sum())
    assert found > 0.75 and scored.risk.between(0, 1).all()
    assert abs(scored.risk.mean() - cases.mean()) < 0.2 * cases.mean()
    assert PipelineModel.load(saved).stages


@pytest.mark.parametrize("strokes", [[0, 0, 0, 0], [1, 1, 1, 1], [0]])
def test_stroke_risks_of_few_patients(spark, tmp_path, strokes):
    columns = spark.read.parquet(f"{data_root()}/sf0.001/patients.parquet").schema
    rows = [tuple(i if c.name == "id" else s if c.name == "stroke" else None for c in columns) for i, s in enumerate(strokes)]
    spark.createDataFrame(rows + rows[:1], columns).write.parquet(str(tmp_path / "patients.parquet"))
    scored = patients.stroke_risk_scores(spark, str(tmp_path)).collect()
    assert sorted(r.id for r in scored) == list(range(len(strokes))) and all(0 <= r.risk <= 1 for r in scored)
