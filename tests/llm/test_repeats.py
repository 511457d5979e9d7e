"""Near-duplicates, repeated passages and repeated bytes against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from museflow.llm import near_duplicates, repeated_bytes, repeated_passages
from museflow.llm.components import connected_components
from museflow.llm.count_min import MaybeRepeated, repeated_cells

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ras", "tem", "vid", "zon", "x")]


@pytest.fixture(scope="module")
def copies(spark):
    """Random texts with exact copies, lightly edited copies and one passage that many of them hold."""
    rng = random.Random(11)
    write = lambda n: [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n)]
    passage, rows = write(30), []
    for i in range(60):
        text = write(rng.randint(1, 90))
        if i % 3 == 0:
            text = text[:20] + passage + text[20:]
        rows.append(text)
        for _ in range(rng.choice([0, 0, 1, 4])):
            edited = list(text)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            rows.append(edited)
    rows.append((write(1) * 300))
    texts = [" ".join(r) if k % 7 else "\n".join(r).upper() for k, r in enumerate(rows)]
    ids = rng.sample(range(1000), len(texts))
    return spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)}


def test_components_equal_all_pairs(copies):
    sets = {r["doc_id"]: shingle_set(r["text"]) for r in copies.collect()}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.near_duplicates(copies).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_large_groups_are_compared_in_blocks(copies, monkeypatch):
    whole = near_duplicates.near_duplicates(copies).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 2)
    assert sorted(near_duplicates.near_duplicates(copies).collect()) == sorted(whole)


def test_copies_to_compare_grow_with_the_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 50)
    dealt = []

    def compare(rows):
        """Links all ids of a unit, but 7 and 8 only with each other."""
        dealt.append(rows.count())
        unit = ["key", "i", "j", F.col("id").isin(7, 8)]
        return rows.select("id", F.min("id").over(Window.partitionBy(*unit)).alias("least"))

    members = spark.range(3000).select(F.lit(1).cast("long").alias("key"), "id", F.lit(3000).cast("long").alias("size"))
    found = {r["id"]: r["component"] for r in near_duplicates.join_similar(members, compare).collect()}
    assert found == {i: 7 if i in (7, 8) else 0 for i in range(3000)}
    assert sum(dealt) < 3 * 3000  # all pairs of blocks would take 59 copies of each


def covered(rows, size):
    """Places of each sequence that a window with an earlier start covers; rows are (order of a start, items)."""
    first = {}
    for order, items in rows:
        for k in range(len(items) - size + 1):
            window = tuple(items[k:k + size])
            first[window] = min(first.get(window, order(k)), order(k))
    for order, items in rows:
        gone = [False] * len(items)
        for k in range(len(items) - size + 1):
            if first[tuple(items[k:k + size])] < order(k):
                gone[k:k + size] = [True] * size
        yield gone


def test_passages_equal_brute_force(copies):
    docs = copies.collect()
    rows = [(lambda k, i=r["doc_id"]: i, r["text"].split()) for r in docs]
    expected = {r["doc_id"]: " ".join(w for w, g in zip(items, gone) if not g)
                for r, (_, items), gone in zip(docs, rows, covered(rows, 13))}
    found = repeated_passages.remove_repeated_passages(copies).collect()
    assert {r["doc"]["doc_id"]: r["kept_text"] for r in found} == expected
    assert sum(r["n_removed"] for r in found) > 100


def test_bytes_equal_brute_force(copies, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "INDEX_BATCH", 500)  # many levels that merge
    docs = copies.collect()
    rows = [(lambda k, i=r["doc_id"]: (i, k), r["text"].encode()) for r in docs]
    expected = {}
    for r, (_, data), gone in zip(docs, rows, covered(rows, 100)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[r["doc_id"]] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = repeated_bytes.remove_repeated_bytes(copies).collect()
    assert {r["doc"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in found} == expected
    assert any(e[1] for e in expected.values())


def test_odd_and_empty_tables(odd_docs, no_docs):
    for job in (near_duplicates.near_duplicates, repeated_passages.remove_repeated_passages, repeated_bytes.remove_repeated_bytes):
        assert job(odd_docs).count() == odd_docs.count()
        assert job(no_docs).count() == 0
    one = near_duplicates.one_of_each_group(odd_docs)
    assert one.columns == odd_docs.columns
    assert one.where("text = 'same words here'").count() == 1


@pytest.mark.parametrize("n_docs", [100, 1600])
def test_single_keys_are_told_apart_at_every_size(spark, n_docs):
    """500 keys per document; each tenth document shares its keys with the next one."""
    keys = lambda i: np.random.default_rng(i - (i % 10 == 1)).integers(0, 2 ** 64, 500, dtype=np.uint64)
    keys_of = lambda table: np.concatenate([keys(i) for i in table.column("id").to_pylist()])
    batched = spark.range(n_docs).select((F.col("id") % 7).alias("batch"), "id")
    told = repeated_cells(batched, keys_of, 3).where("batch = 0").toArrow()
    found = {i: MaybeRepeated(told, 3)(keys(i)).mean() for i in range(0, n_docs, 7)}
    assert all(share == 1 for i, share in found.items() if i % 10 < 2)
    assert np.mean([share for i, share in found.items() if i % 10 >= 2]) < 0.0005


def test_few_links_take_few_tasks(spark):
    """Each task of each pass leaves files, so a short link table must not be dealt over all partitions."""
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        chains = spark.range(40).where("id % 10 != 9").selectExpr("id AS a", "id + 1 AS b")
        found = connected_components(chains)
        assert {r.id: r.component for r in found.collect()} == {i: i // 10 * 10 for i in range(40)}
        assert found.rdd.getNumPartitions() < 24
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
