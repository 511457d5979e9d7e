"""Exact top-k search by inner product over norm buckets.

Vectors are grouped by length. For each query and bucket the score that a
vector must reach is turned into a local cosine threshold: score divided by
the query's length and the bucket's greatest length. Above 1 the query skips
the whole bucket. A high threshold leaves a narrow range for the query's
largest coordinates, so candidates are pruned by coordinate; a low one only
allows pruning by length. Products are computed for what is left, in whole
numbers.

The search goes from the longest vectors to the shortest in waves, each several
times larger than all before it, and each query carries its k-th best score
from wave to wave. Queries meet rows in blocks of bounded size, so no task
holds all queries or a whole bucket, however many vectors have the same length.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from museflow.session import materialize

CANDIDATES_PER_BLOCK = 4_096
QUERIES_PER_BLOCK = 1_024
# Norm buckets per doubling of the length.
BUCKETS_PER_OCTAVE = 4
# From this local cosine on, coordinates prune better than length alone.
COORDINATE_COSINE = 0.3
FOCUS_COORDINATES = 3
# All waves up to one hold this many times the blocks of those before it.
WAVE_GROWTH = 8

MATCHES = "query_id long, vec_id long, score long"
LAYOUT = "dim int, bucket int, blocks long, first_block long, end_block long, query_blocks long, longest double"


def scaled_components(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component as array<long>; null for vectors that can't take part.

    These are null vectors, empty ones, those with a null, NaN or infinite component, and those that
    are 2**31 or longer once scaled: the product of any two others fits into 64 bits.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    usable &= F.aggregate(values, F.lit(0.0), lambda total, x: total + (F.abs(x) * scale + 1) * (F.abs(x) * scale + 1)) < 2.0 ** 62
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Stacked vectors, as doubles where every product is exact in them, else as Python integers."""
    whole = np.array(vectors.tolist(), dtype=np.int64)
    greatest = float(np.abs(whole.astype(np.float64)).max(initial=0))
    return whole.astype(np.float64) if greatest ** 2 * whole.shape[1] < 2 ** 52 else whole.astype(object)


def survivors(q: np.ndarray, least: float, lengths: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    """Candidates (sorted by falling length) whose product with ``q`` may reach ``least``.

    ``coordinates`` holds the candidates' unit vectors, one row per coordinate.
    """
    length = float(np.sqrt(q @ q))
    everyone = np.arange(len(lengths))
    if least <= 0 or length == 0 or lengths[0] == 0:
        return everyone
    cosine = least / (length * lengths[0]) - 1e-9  # what even the longest vector of the bucket needs
    if cosine > 1:
        return everyone[:0]
    keep = everyone[:np.searchsorted(-lengths, -least / length * (1 - 1e-9), side="right")]
    if cosine < COORDINATE_COSINE:
        return keep
    unit = q / length
    for c in np.argsort(-np.abs(unit))[:FOCUS_COORDINATES]:
        # A unit vector within this angle of the query has its coordinate in a range around the query's.
        spread = np.sqrt((1 - cosine ** 2) * max(0.0, 1 - unit[c] ** 2)) + 1e-9
        low = -1.1 if -unit[c] >= cosine else unit[c] * cosine - spread
        high = 1.1 if unit[c] >= cosine else unit[c] * cosine + spread
        share = coordinates[c, keep]
        keep = keep[(share >= low) & (share <= high)]
    return keep


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one bucket's block for each query: highest scores, then smallest ids.

    Candidates below a query's ``least``, if it has one, are left out.
    """
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    if len(queries) and len(candidates):
        ids, vectors = candidates["vec_id"].to_numpy(), _matrix(candidates["v"])
        as_double = vectors.astype(np.float64)
        lengths = np.sqrt((as_double ** 2).sum(1))
        order = np.lexsort((ids, -lengths))  # longest first: they raise the threshold soonest
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        coordinates = np.ascontiguousarray((as_double[order] / np.maximum(lengths, 1e-300)[:, None]).T)
        probe = slice(0, max(4 * k, len(ids) // 8))
        carried = queries["least"].astype("float64").fillna(-np.inf)
        for query_id, known, q in zip(queries["vec_id"], carried, _matrix(queries["v"])):
            seen = np.sort((vectors[probe] @ q)[ids[probe] != query_id])
            least = max(known, float(seen[-k]) if len(seen) >= k else -np.inf)  # the k-th best score is this or more
            keep = survivors(q.astype(np.float64), least, lengths, coordinates)
            keep = keep[ids[keep] != query_id]
            scores = (vectors[keep] @ q).astype(np.int64)
            keep, scores = keep[scores >= least], scores[scores >= least]
            best = np.lexsort((ids[keep], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[keep][best], "score": scores[best]}))
    return pd.concat(found, ignore_index=True)


def plan_waves(sizes: list[tuple[int, int, int, int, float]]) -> list[list[tuple]]:
    """Deal the blocks of all buckets out to waves, longest vectors first within each dimension.

    Takes (dim, bucket, rows, queries, longest); each wave lists (dim, bucket, blocks, first block, end block,
    query blocks, longest).
    """
    queries, done, waves = defaultdict(int), defaultdict(int), defaultdict(list)
    for dim, _, _, n, _ in sizes:
        queries[dim] += n
    for dim, bucket, rows, _, longest in sorted(sizes, key=lambda s: (s[0], -s[1])):
        blocks, block = -(-rows // CANDIDATES_PER_BLOCK), 0
        while block < blocks and queries[dim]:
            wave, wave_end = 0, 1
            while wave_end <= done[dim]:
                wave, wave_end = wave + 1, wave_end * WAVE_GROWTH
            end = min(blocks, block + wave_end - done[dim])
            waves[wave].append((dim, bucket, blocks, block, end, -(-queries[dim] // QUERIES_PER_BLOCK), longest))
            done[dim] += end - block
            block = end
    return [waves[w] for w in sorted(waves)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k rows with the highest inner product for every row that ``is_query`` selects.

    Takes vec_id and v (array<long>, see ``scaled_components``); a row is never
    its own result. Ties go to the smaller vec_id. Null ids or vectors take no
    part, vectors only meet others of the same dimension, and a repeated row
    counts once. Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = materialize(
        vectors.where("vec_id is not null and v is not null")
        .select("vec_id", "v", F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .dropDuplicates(["vec_id", "v"])
        .withColumn("dim", F.size("v")).withColumn("norm", norm)
        .withColumn("bucket", F.floor(F.log2(F.greatest("norm", F.lit(1.0))) * BUCKETS_PER_OCTAVE).cast("int"))
    )
    # One row per dimension and bucket, a few hundred for any number of vectors.
    sizes = rows.groupBy("dim", "bucket").agg(F.count("*"), F.count_if("is_query"), F.max("norm")).collect()
    best = spark.createDataFrame([], f"{MATCHES}, rank int")
    for wave in plan_waves([tuple(r) for r in sizes]):
        layout = F.broadcast(spark.createDataFrame(wave, LAYOUT))
        least = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        queries = rows.where("is_query").drop("bucket").join(least, "vec_id", "left")
        found = search_wave(queries, rows, layout, k)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = materialize(
            best.drop("rank").union(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return best.select("query_id", "rank", "vec_id", "score")


def search_wave(queries: DataFrame, rows: DataFrame, layout: DataFrame, k: int) -> DataFrame:
    """Matches of the queries in one wave's blocks, at most k per query and block.

    A query goes only to buckets whose longest vector could reach its ``least`` score.
    """
    numbers = lambda first, end: F.explode(F.sequence(first, end - 1))
    shard = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    keys = ["dim", "bucket", "block", "query_block"]
    candidates = (
        rows.join(layout, ["dim", "bucket"]).withColumn("block", shard("blocks"))
        .where("block >= first_block and block < end_block")
        .select("dim", "bucket", "block", numbers(F.lit(0).cast("long"), F.col("query_blocks")).alias("query_block"), "vec_id", "v")
    )
    asking = (
        queries.join(layout, "dim").where("least is null or norm * longest * (1 + 1e-9) >= least")
        .select("dim", "bucket", numbers(F.col("first_block"), F.col("end_block")).alias("block"),
                shard("query_blocks").alias("query_block"), "vec_id", "v", "least")
        .toDF(*keys, "vec_id", "v", "least")  # columns of its own beside candidates
    )

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return search_block(q, c, k)

    return asking.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, MATCHES)
