import numpy as np
import pytest
from pyspark.sql import functions as F

from museflow.llm import hard_negatives, whitening
from museflow.llm.bidiagonal import right_directions
from museflow.llm.topk_search import scaled_components

# Rows that take no part: null, empty, with a null, NaN or infinite component.
ODD_VECTORS = [None, [], [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]


def whole_vectors(spark, rows, scale):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, windows string")
    return df.select("vec_id", "label", "windows", scaled_components(F.col("embedding"), scale).alias("v"))


def expected_negatives(rows, is_anchor, positives=5, negatives=3):
    """All pairs, in Python integers."""
    found = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, other, y in rows if i != a)
        for p_score, p, _ in [s for s in scored if s[2]][:positives]:
            close = [(i, -s) for s, i, same in scored if not same and -50 * p_score <= -100 * s <= -95 * p_score]
            found += [(a, p, rank, i, -p_score, s) for rank, (i, s) in enumerate(close[:negatives], 1)]
    return sorted(found)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 10)
    monkeypatch.setattr(hard_negatives, "LEAST_STEP", 8)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 4))
    vectors = {i: (centres[i % 6] + 0.2 * rng.standard_normal(4)).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 400)}  # a third of all anchors and candidates are equal: ties
    rows = [(i, i % 5, v, "x") for i, v in vectors.items()]
    odd = [(1000 + 5 * i, 1, v, "x") for i, v in enumerate(ODD_VECTORS)]
    odd += [(2000, None, [1.0] * 4, "x"), (None, 1, [1.0] * 4, "x"), (2005, 1, [1.0] * 3, "x"), rows[10], rows[10]]
    df = whole_vectors(spark, rows + odd, 256)
    found = hard_negatives.mine_negatives(df, F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    whole = [(i, label, [int(256 * x // 1) for x in v]) for i, label, v, _ in rows]
    expected = expected_negatives(whole, lambda i: i % 5 == 0)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_bounds_along_the_tree_save_products():
    rng = np.random.default_rng(1)
    centres = 1000 * rng.standard_normal((8, 16))
    points = lambda n: np.round(centres[np.arange(n) % 8] + 5 * rng.standard_normal((n, 16)))
    anchors, candidates = points(64), points(4000)
    targets = hard_negatives.Targets(64, np.arange(64), np.full(64, -2 ** 62), np.full(64, 2 ** 62), 3)
    products = hard_negatives.search_block(
        anchors, (np.arange(64), np.zeros(64)), candidates, (np.arange(100, 4100), np.ones(4000)), targets, same_label=False)
    assert products < 0.6 * 64 * 4000
    scores = anchors @ candidates.T
    best = np.sort(scores, axis=1)[:, -3:]
    assert sorted(targets.found[:, 1].tolist()) == sorted(best.astype(int).ravel().tolist())


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 1, 1, 0]), np.zeros((3, 3)), np.array([[2.0]]),
    np.diag(10.0 ** -np.arange(10)) @ np.triu(np.random.default_rng(0).standard_normal((10, 10))),
    np.diag([5.0] * 4 + [2, 2 + 1e-9, 2, 1e-3]) @ np.linalg.qr(np.random.default_rng(1).standard_normal((8, 8)))[0],
], ids=["repeated", "zero", "single", "graded", "clustered"])
def test_singular_directions(matrix):
    values, directions = right_directions(matrix, len(matrix))
    exact = np.linalg.svd(matrix, compute_uv=False)[:len(values)] ** 2
    assert np.allclose(values, exact, rtol=1e-11, atol=0)
    assert np.linalg.matrix_rank(matrix) == len(values)
    assert np.abs(directions.T @ directions - np.eye(len(values))).max(initial=0) < 1e-9
    assert np.abs(matrix.T @ (matrix @ directions) - directions * values).max(initial=0) <= 1e-12 * exact.max(initial=1)


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((500, 4)) @ rng.standard_normal((4, 4))
    rows = [(i, 0, v.tolist(), "x") for i, v in enumerate(mixed)] + [(i, 0, mixed[1].tolist(), "x") for i in (1, 1, 600)]
    odd = [(700 + i, 0, v, "x") for i, v in enumerate(ODD_VECTORS)] + [(800, 0, [1.0] * 3, "x"), (801, 0, [1e30] * 4, "x")]
    moved = whole_vectors(spark, rows + odd, 64).withColumn("v", F.transform("v", lambda x: x + 1_000_000))
    usable = whitening.usable_rows(moved.repartition(5))
    fitted = whitening.fit_whitening(usable, components=3)
    x = np.array([[int(64 * c // 1) + 1_000_000 for c in v] for _, _, v, _ in rows])
    n, centred = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    found = {r["vec_id"]: r for r in whitening.whiten(usable, fitted).collect()}
    assert fitted.n == n and fitted.identity_error < 1e-9 and len(found) == 501
    assert np.allclose(fitted.explained, values[:0:-1] / values.sum(), rtol=1e-9)
    whitened = np.array([found[i]["whitened"] for i, *_ in rows])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-7)
    sums = [int(s) for s in x.sum(0)]
    assert all(found[i]["deviation"] == sum((n * int(c) - s) ** 2 for c, s in zip(row, sums)) for (i, *_), row in zip(rows, x))


def test_whitening_without_rows_or_variance(spark):
    rows = whole_vectors(spark, [(1, 0, [1.0, 2.0], "x"), (2, 0, [1.0, 2.0], "x")], 64)
    same = whitening.usable_rows(rows)
    fitted = whitening.fit_whitening(same)
    assert fitted.explained == () and [r["whitened"] for r in whitening.whiten(same, fitted).collect()] == [[], []]
    none = whitening.usable_rows(rows.limit(0))
    assert whitening.whiten(none, whitening.fit_whitening(none)).count() == 0


def test_deviations_beyond_64_bits_are_null():
    fitted = whitening.Whitening(2 ** 31, np.array([0]), np.eye(1), ())
    assert fitted.deviations(np.array([[1], [2 ** 10]])) == [2 ** 62, None]
