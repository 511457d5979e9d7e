import random

from pyspark.sql import functions as F

from museflow.llm import topk_search


def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATES_PER_BLOCK", 40)
    monkeypatch.setattr(topk_search, "QUERIES_PER_BLOCK", 4)
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 1) * rng.choice([0.1, 1, 30]) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)}  # many equal vectors: ties
    rows = [(i, v) for i, v in vectors.items()] + [(7, vectors[7]), (900, None), (910, [1.0, None] * 3), (920, [float("nan")] * 6), (None, [1.0] * 6), (930, []), (940, [1e10] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", topk_search.scaled_components(F.col("embedding")).alias("v"))
    found = topk_search.top_k(df, F.col("vec_id") % 10 == 0, k=5).collect()
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors.items()}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_short_vectors_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATES_PER_BLOCK", 40)
    searched = []
    search_wave = topk_search.search_wave

    def counted(queries, rows, layout, k):
        asked = queries.join(layout, "dim").where("least is null or norm * longest * (1 + 1e-9) >= least")
        searched.append((asked.count(), queries.count() * layout.count()))
        return search_wave(queries, rows, layout, k)

    monkeypatch.setattr(topk_search, "search_wave", counted)
    rng = random.Random(3)
    vectors = {i: [int(rng.gauss(0, 100) * 4 ** (i % 5)) for _ in range(4)] for i in range(400)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<long>")
    found = topk_search.top_k(df, F.col("vec_id") % 20 == 0, k=3).collect()
    expected = []
    for q in range(0, 400, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:3]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert searched[0][0] == searched[0][1]  # the first wave has no thresholds yet
    assert sum(asked for asked, _ in searched[1:]) < 0.5 * sum(most for _, most in searched[1:])


def test_waves_hold_every_block_once():
    # (dim, bucket, rows, queries, longest)
    sizes = [(4, 9, 10, 0, 5.0), (4, 7, 900_000, 3, 4.0), (4, 2, 1, 0, 1.0), (8, 7, 5, 0, 4.0)]
    waves = topk_search.plan_waves(sizes)
    blocks = sorted((dim, bucket, b) for wave in waves for dim, bucket, _, first, end, *_ in wave for b in range(first, end))
    assert blocks == [(4, 2, 0)] + [(4, 7, b) for b in range(220)] + [(4, 9, 0)]  # dimension 8 has no queries
    assert [sum(end - first for _, _, _, first, end, *_ in wave) for wave in waves] == [1, 7, 56, 158]
