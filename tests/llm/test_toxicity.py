import numpy as np

from quarry.llm.toxicity import BUCKETS, ToxicityModel, text_grams


def test_scores_use_the_features_of_the_fit():
    weights = np.random.default_rng(1).normal(0, 0.01, BUCKETS)
    texts = ["banana bandana banana", "ANAnas ananas", "", None, "é" * 50 + " a b c", "one two " * 400]
    scores = ToxicityModel(weights, 0.25).scorer()(texts)[0]
    for text, score in zip(texts, scores):
        buckets, times = text_grams(text)
        assert np.isclose(np.log(score / (1 - score)), weights[buckets] @ times + 0.25), text
