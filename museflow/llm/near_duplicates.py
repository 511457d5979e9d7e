"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every text becomes a set of five-word shingles and a MinHash signature.
   Texts with equal sets form one class, and only classes go on.
2. Bands of the signature bring candidates together. Their signatures are
   compared batch by batch; a candidate is dropped as soon as the posterior
   probability that it reaches the threshold falls below the chosen miss
   probability. What is left forms groups of likely near-duplicates.
3. Within the groups, links are confirmed on the full shingle sets.
4. Connected components of the confirmed links give the result.

Both comparisons grow each group from a member to all that are similar to it
and never compare two members that are already joined, so thousands of copies
don't cost all their pairs. A large group is dealt out in blocks that all hold
the same few members, the hubs, which join the blocks. Only members that this
leaves apart from the group's largest part meet all others, in pairs of blocks.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from museflow.llm.components import connected_components
from museflow.llm.word_hashes import utf8_arrays, window_hashes, word_hashes
from museflow.session import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
# 32 bands of 4 values: two texts at the threshold share no band with a probability of 5 in a million.
BANDS, BAND_VALUES = 32, 4
HASHES = BANDS * BAND_VALUES
BATCH_HASHES = 16
MISS_PROBABILITY = 1e-5
BLOCK_MEMBERS = 512
HUBS = 4
TASK_BYTES = 32 << 20
FILTER_SLOTS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
LINKS = "a long, b long"


@lru_cache(maxsize=1)
def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2 ** 63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, rng.integers(0, 2 ** 64, (HASHES, 1), dtype=np.uint64)


def shingles(data: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a UTF-8 text; A-Z count as a-z.

    A text of fewer words than a shingle has its whole word sequence as the
    only one; a text without words has none.
    """
    words = word_hashes(_LOWER[data])
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function (32 bits each)."""
    factors, offsets = _hash_functions()
    least = np.full(HASHES, 2 ** 32 - 1, np.uint64)
    for at in range(0, len(shingle_set), 4096):
        values = (shingle_set[None, at:at + 4096] * factors + offsets) >> np.uint64(32)
        np.minimum(least, values.min(axis=1), out=least)
    return least.astype(np.uint32)


@lru_cache(maxsize=4)
def least_matches(threshold: float, miss: float) -> tuple[tuple[int, int], ...]:
    """(hashes seen, fewest matches to go on) after each batch.

    With a uniform prior, the similarity after m matches of n is at least t
    with the probability that a binomial of n + 1 trials at t gives m or less.
    """
    bounds = []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        bounds.append((n, m))
    return tuple(bounds)


def likely_similar(signatures: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Those of ``others`` that may reach the threshold, judged batch by batch."""
    matches, seen = np.zeros(len(others), np.int64), 0
    for n, least in least_matches(THRESHOLD_PERCENT / 100, MISS_PROBABILITY):
        matches += (signatures[others, seen:n] == signatures[one, seen:n]).sum(axis=1)
        stay = matches >= least
        others, matches, seen = others[stay], matches[stay], n
        if not len(others):
            break
    return others


def grow_groups(members: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join everything reachable: each member is compared only with those not reached yet."""
    left = np.arange(members)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = similar(one, left)
            yield from ((one, other) for other in near.tolist())
            waiting.extend(near.tolist())
            left = np.setdiff1d(left, near, assume_unique=True)


def sets_similar(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact test on full sets: 100 * intersection >= 75 * union."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(codes.max() + 1, np.int64)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        # Sizes too far apart can't reach the threshold.
        others = others[100 * np.minimum(sizes[others], sizes[one]) >= THRESHOLD_PERCENT * np.maximum(sizes[others], sizes[one])]
        own = codes[ends[one] - sizes[one]:ends[one]]
        marked[own] = 1
        shared = np.array([marked[codes[ends[o] - sizes[o]:ends[o]]].sum() for o in others.tolist()], np.int64)
        marked[own] = 0
        return others[100 * shared >= THRESHOLD_PERCENT * (sizes[others] + sizes[one] - shared)]

    return similar


def _runs(table: pa.Table, *keys: str) -> Iterator[pa.Table]:
    """The rows of each combination of keys within a sorted-together task group."""
    table = table.sort_by([(k, "ascending") for k in keys])
    columns = [table.column(k).to_numpy() for k in keys]
    if table.num_rows:
        new = np.logical_or.reduce([np.diff(c, prepend=c[0]) != 0 for c in columns])
        new[0] = True
        starts = np.flatnonzero(new)
        for a, b in zip(starts, np.append(starts[1:], table.num_rows)):
            yield table.slice(a, b - a)


def _links(pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare_signatures(table: pa.Table) -> pa.Table:
    pairs = []
    for unit in _runs(table, "key", "i", "j"):
        ids = unit.column("id").to_numpy()
        signatures = np.frombuffer(b"".join(unit.column("signature").to_pylist()), np.uint32).reshape(len(ids), HASHES)
        pairs += [(ids[x], ids[y]) for x, y in grow_groups(len(ids), lambda o, rest: likely_similar(signatures, o, rest))]
    return _links(pairs)


def _compare_sets(table: pa.Table) -> pa.Table:
    pairs = []
    for unit in _runs(table, "key", "i", "j"):
        ids = unit.column("id").to_numpy()
        sets = [shingles(data) for data in utf8_arrays(unit.column("text"))]
        pairs += [(ids[x], ids[y]) for x, y in grow_groups(len(ids), sets_similar(sets))]
    return _links(pairs)


def around_hubs(members: DataFrame) -> DataFrame:
    """Deal groups (key, id, size) out in blocks i = j; each block of a large group also gets the group's hubs."""
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
    own = members.select("key", "id", F.pmod(F.xxhash64("id"), blocks).alias("i"))
    hubs = (F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(HUBS))
    copies = (
        members.where(F.col("size") > BLOCK_MEMBERS).groupBy("key", "size").agg(F.array_distinct(F.array(*hubs)).alias("hubs"))
        .select("key", F.explode("hubs").alias("id"), blocks.alias("blocks"))
        .select("key", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i"))
    )
    return own.union(copies).withColumn("j", F.col("i"))


def left_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Large groups that ``components`` (id, component) doesn't join into one, with all their members.

    Adds apart (whether a member is outside the group's largest part) and
    n_apart (how many are).
    """
    large = members.where(F.col("size") > BLOCK_MEMBERS).join(components, "id", "left").select(
        "key", "id", "size", F.coalesce("component", "id").alias("part"))
    parts = large.groupBy("key", "size", "part").agg(F.count("*").alias("n"))
    split = parts.groupBy("key", "size").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.max("n").alias("n"))
    split = split.where("n < size").select("key", "largest", (F.col("size") - F.col("n")).alias("n_apart"))
    return large.join(split, "key").select("key", "id", "size", (F.col("part") != F.col("largest")).alias("apart"), "n_apart")


def in_block_pairs(members: DataFrame) -> DataFrame:
    """Deal the result of ``left_apart`` out so that each member apart meets all others of its group.

    The members apart fill the first blocks. Every pair of blocks i < j with at
    least one of them is compared, and a block meets itself within its pairs.
    """
    first = F.ceil(F.col("n_apart") / BLOCK_MEMBERS)
    blocks = first + F.ceil((F.col("size") - F.col("n_apart")) / BLOCK_MEMBERS)
    own = F.when(F.col("apart"), F.pmod(F.xxhash64("id"), first)).otherwise(first + F.pmod(F.xxhash64("id"), blocks - first))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("apart"), blocks).otherwise(first) - 1)
    return (
        members.select("key", "id", own.alias("own"), F.explode(others).alias("other")).where("own != other")
        .select("key", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )


def join_similar(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components (id, component) of the similar pairs within groups (key, id, size).

    ``compare`` gets rows (key, id, i, j) and returns links that join all
    similar members with the same key, i and j.
    """
    found = connected_components(compare(around_hubs(members)))
    apart = materialize(left_apart(members, found))
    if apart.isEmpty():
        return found
    return connected_components(found.toDF("a", "b").union(compare(in_block_pairs(apart))))


def in_task_groups(dealt: DataFrame, row_bytes: float) -> DataFrame:
    """Add unit, the task group that compares a block or pair of blocks; their number grows with the bytes to compare."""
    tasks = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(tasks, ceil(dealt.count() * row_bytes / TASK_BYTES))
    return dealt.withColumn("unit", F.pmod(F.xxhash64("key", "i", "j"), F.lit(groups)))


def maybe_wanted(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``column`` may occur in ``wanted``, so that a join after this moves few others.

    Every task gets the hash slots of the wanted values: at most FILTER_SLOTS
    numbers, whatever the size of ``wanted``.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS))
    slots = wanted.select(slot.alias("_slot")).distinct()
    return rows.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")


def describe_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, n_shingles, set_key (digest of the set) and signature.

    ``text_key``, a hash of the text as it is, tells rows with the same doc_id apart.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_arrays(batch.column("text"))
            sets = [shingles(data) for data in texts]
            signatures = [signature(s) for s in sets]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "n_bytes": pa.array([len(data) for data in texts], pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "signature": pa.array([s.tobytes() for s in signatures], pa.binary()),
            })

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, "doc_id long, text_key long, n_bytes long, n_shingles long, set_key binary, signature binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) into near-duplicates of at least 75 % shared five-word shingles.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included), kept (doc_id =
    component_id) and text_key (xxhash64 of the text). Null, empty and blank texts link with nothing. Rows are
    told apart by text: repeated rows fall into one component, and two texts
    with the same smallest doc_id count as linked. A row without doc_id takes
    part but is kept only if nothing else is in its component.
    """
    described = materialize(describe_texts(docs))
    classes = materialize(
        described.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.any_value("signature").alias("signature"))
    )
    width = 4 * BAND_VALUES  # bytes of a band within the signature
    bands = (F.xxhash64(F.lit(i), F.substring("signature", width * i + 1, width)) for i in range(BANDS))
    banded = classes.select("id", F.explode(F.array(*bands)).alias("key"))
    shared = materialize(banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    candidates = materialize(maybe_wanted(banded, "key", shared).join(shared, "key"))
    signatures = maybe_wanted(classes.select("id", "signature"), "id", candidates)

    def compare_signatures(dealt: DataFrame) -> DataFrame:
        return in_task_groups(dealt, 4 * HASHES).join(signatures, "id").groupBy("unit").applyInArrow(_compare_signatures, LINKS)

    groups = join_similar(candidates, compare_signatures)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = groups.join(sizes, "component").select(F.col("component").alias("key"), "id", "size")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null and text is not null")
    texts = maybe_wanted(texts, "id", groups)
    text_bytes = described.agg(F.avg("n_bytes")).first()[0] or 0

    def compare_texts(dealt: DataFrame) -> DataFrame:
        return in_task_groups(dealt, text_bytes).join(texts, "id").groupBy("unit").applyInArrow(_compare_sets, LINKS)

    components = join_similar(members, compare_texts)
    labels = (
        classes.select("set_key", "id").join(components, "id", "left")
        .select("set_key", F.coalesce("component", "id").alias("component_id"))
    )
    return (
        described.select("doc_id", "n_shingles", "set_key", "text_key").join(labels, "set_key", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
                "text_key")
        .select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_key")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that represent their near-duplicate component, with all columns.

    Of rows that share a doc_id or repeat each other, one stays.
    """
    kept = (
        near_duplicates(docs.select("doc_id", "text")).where("kept")
        .groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_key")).alias("_unnamed"))
        .agg(F.min("text_key").alias("_text_key")).withColumnRenamed("doc_id", "_doc_id")
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_key"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    chosen = rows.join(kept, F.col("_id").eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_text_key")), "left_semi")
    copy = Window.partitionBy("_id", "_key").orderBy("_id")
    return chosen.withColumn("_copy", F.row_number().over(copy)).where("_copy = 1").select("doc.*")
