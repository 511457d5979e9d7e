import random

import numpy as np
from pyspark.sql import functions as F

from museflow.llm import quality_classifier


def made_up_text(rng, good):
    """Invented prose; poor texts shout, repeat themselves or are strewn with symbols."""
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 200))]
    if not good:
        words = rng.choice([[w.upper() + "!!" for w in words], words[:3] * 30, [w + rng.choice(["|", "$$", "##"]) for w in words]])
    return " ".join(words) + "."


def test_learns_to_tell_poor_texts_it_has_not_seen(spark, odd_docs):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measure = lambda df: df.select("doc_id", quality_classifier.text_statistics("text").alias("statistics"))
    labels = docs.where("doc_id < 600").select("doc_id", "quality")
    odd_labels = spark.createDataFrame([(None, 1), (5, None), (6, 7), (99_999, 1)], "doc_id long, quality int")
    model = quality_classifier.fit_classifier(measure(docs), labels.union(odd_labels))
    scored = docs.where("doc_id >= 600").select("quality", model.score(quality_classifier.text_statistics("text")).alias("score"))
    found = np.array(scored.collect())
    assert ((found[:, 1] > 0.5) == found[:, 0]).mean() > 0.97
    assert ((found[:, 1] - found[:, 0]) ** 2).mean() < 0.03
    odd = measure(odd_docs).select(model.score(F.col("statistics")).alias("score")).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)


def test_without_labels_scores_say_nothing(spark, odd_docs, no_docs):
    measured = odd_docs.select("doc_id", quality_classifier.text_statistics("text").alias("statistics"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.fit_classifier(measured, labels)
    assert {r[0] for r in measured.select(model.score(F.col("statistics"))).collect()} == {0.5}
    agreed = quality_classifier.fit_classifier(measured, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int"))
    assert {r[0] for r in measured.select(agreed.score(F.col("statistics"))).collect()} == {1.0}
    assert no_docs.select(model.score(quality_classifier.text_statistics("text"))).count() == 0


def test_isotonic_curve_equals_best_of_all_level_stretches():
    x, y, weight = np.arange(6.0), np.array([0.2, 0.0, 0.5, 0.4, 0.9, 0.8]), np.array([1.0, 3, 1, 1, 2, 2])
    centres, heights = quality_classifier.isotonic(x, y, weight)
    assert np.allclose(centres, [0.75, 2.5, 4.5]) and np.allclose(heights, [0.05, 0.45, 0.85])


def test_features_approximate_the_gaussian_kernel(monkeypatch):
    points = np.random.default_rng(2).standard_normal((20, 5))
    features = quality_classifier.fourier_features(points, width=2.0, count=20_000)[:, :-1]
    exact = np.exp(-((points[:, None] - points) ** 2).sum(2) / 8)
    assert np.abs(features @ features.T - exact).max() < 0.05


def test_statistics_of_very_long_text():
    text = np.frombuffer(b"word and another word.\n" * 200_000, np.uint8)
    assert np.isfinite(quality_classifier.statistics_of(text)).all()
