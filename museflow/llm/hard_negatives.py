"""Hard negatives for contrastive training, found with bounds along a spanning tree of anchors.

A hard negative of an anchor and a positive is a row of another label whose
score comes close to the positive's, but not too close. The anchors of a block
are joined by a minimum spanning tree. If a candidate's score at the parent is
known, or known to lie in a range, the score at the child differs by at most
the length of the edge times the candidate's norm. Only candidates whose range
overlaps the window of scores that the child still looks for are scored.

Anchors meet all rows in blocks of bounded size. Anchors are dealt to blocks by
label and direction, so that edges are short, with an even share for each block
however many anchors are equal.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from museflow.llm.chunks import list_matrix
from museflow.session import materialize

ANCHORS_PER_BLOCK = 1_024
CANDIDATES_PER_BLOCK = 16_384
# Candidates are scored in steps that double from the first to the last size: early ones narrow the windows.
LEAST_STEP, MOST_STEP = 64, 4_096
LABEL_GROUPS, DIRECTION_BITS = 16, 8

FOUND = "anchor_id long, target long, vec_id long, score long"


@dataclass(frozen=True)
class Level:
    """Anchors at one depth of the tree, with their parents and the distances to them."""

    anchors: np.ndarray
    parents: np.ndarray
    distances: np.ndarray


def spanning_tree(vectors: np.ndarray) -> list[Level]:
    """A minimum spanning tree of the rows of ``vectors`` by distance, level by level from row 0."""
    n = len(vectors)
    nearest, parent, depth = np.full(n, np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
    outside, last = np.ones(n, bool), 0
    outside[0] = False
    for _ in range(n - 1):
        gaps = vectors - vectors[last]
        distance = np.einsum("ij,ij->i", gaps, gaps)
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], last
        last = int(np.where(outside, nearest, np.inf).argmin())
        outside[last] = False
        depth[last] = depth[parent[last]] + 1
    nearest[0] = 0
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    return [Level(a, parent[a], np.sqrt(nearest[a])) for a in levels]


class Targets:
    """Score windows of a block's anchors, and the ``k`` best candidates found for each.

    Candidates arrive by rising position, so a later one with an equal score never replaces an earlier one.
    """

    def __init__(self, n_anchors: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.n_anchors, self.anchor, self.high, self.k = n_anchors, anchor, high, k
        self.least = low.copy()  # the lowest score still of use
        self.found = np.empty((0, 3), np.int64)  # target, score, candidate

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each anchor still looks for."""
        low, high = np.full(self.n_anchors, np.inf), np.full(self.n_anchors, -np.inf)
        np.minimum.at(low, self.anchor, self.least.astype(np.float64))
        np.maximum.at(high, self.anchor, self.high.astype(np.float64))
        return low, high

    def offer(self, rows: np.ndarray, candidates: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Take the scores (anchors ``rows`` by ``candidates``) that are ``allowed`` and fall into a window."""
        place = np.full(self.n_anchors, -1)
        place[rows] = np.arange(len(rows))
        mine = np.flatnonzero(place[self.anchor] >= 0)
        at = place[self.anchor[mine]]
        fits = allowed[at] & (scores[at] >= self.least[mine, None]) & (scores[at] <= self.high[mine, None])
        t, c = np.nonzero(fits)
        self.found = np.concatenate([self.found, np.column_stack([mine[t], scores[at[t], c], candidates[c]]).astype(np.int64)])

    def settle(self) -> None:
        """Keep the best of each window and raise its lowest useful score."""
        order = np.lexsort((self.found[:, 2], -self.found[:, 1], self.found[:, 0]))
        found = self.found[order]
        starts = np.searchsorted(found[:, 0], found[:, 0], side="left")
        rank = np.arange(len(found)) - starts
        self.found = found[rank < self.k]
        last = found[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 1] + 1


def search_block(anchors: np.ndarray, anchor_rows: tuple[np.ndarray, np.ndarray], candidates: np.ndarray,
                 candidate_rows: tuple[np.ndarray, np.ndarray], targets: Targets, same_label: bool) -> int:
    """Fill ``targets`` from the candidates (sorted by id); returns how many products were computed.

    ``anchor_rows`` and ``candidate_rows`` are (ids, labels). Only candidates of the anchor's label are
    allowed if ``same_label``, else only those of other labels; an anchor is never its own candidate.
    """
    tree, products = spanning_tree(anchors.astype(np.float64)), 0
    norms, longest = (np.sqrt((rows.astype(np.float64) ** 2).sum(1)) for rows in (candidates, anchors))
    rounding = 1e-12 * norms.max() * longest.max() + 1e-6  # bounds may be too wide, never too narrow
    start, step = 0, LEAST_STEP
    while start < len(candidates):
        part = slice(start, start + step)
        start, step = start + step, min(2 * step, MOST_STEP)
        vectors, ids, labels = candidates[part], candidate_rows[0][part], candidate_rows[1][part]
        low, high = targets.ranges()
        least, most = np.empty((len(anchors), len(vectors))), np.empty((len(anchors), len(vectors)))
        for level in tree:
            a = level.anchors
            allowed = ((anchor_rows[1][a, None] == labels) == same_label) & (anchor_rows[0][a, None] != ids)
            if level is tree[0]:
                scored = np.arange(len(vectors))
            else:
                reach = level.distances[:, None] * norms[part] * (1 + 1e-9) + rounding
                least[a], most[a] = least[level.parents] - reach, most[level.parents] + reach
                overlaps = allowed & (most[a] >= low[a, None]) & (least[a] <= high[a, None])
                scored = np.flatnonzero(overlaps.any(0))
            if len(scored):
                scores = anchors[a] @ vectors[scored].T
                products += scores.size
                least[np.ix_(a, scored)] = most[np.ix_(a, scored)] = scores
                targets.offer(a, np.arange(part.start, part.start + len(vectors))[scored], scores, allowed[:, scored])
        targets.settle()
    return products


def _exact(whole: np.ndarray) -> np.ndarray:
    """Doubles where every product is exact in them (and fast), else 64-bit integers."""
    greatest = float(np.abs(whole.astype(np.float64)).max(initial=0))
    return whole.astype(np.float64) if greatest ** 2 * max(1, whole.shape[1]) < 2 ** 52 else whole


def _search(anchors: pa.Table, candidates: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best ``k`` candidates of a block for each window of each anchor."""
    columns = dict.fromkeys(("anchor_id", "target", "vec_id", "score"), np.empty(0, np.int64))
    if anchors.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("vec_id")
        windows = anchors.column("windows").combine_chunks()
        bounds = list_matrix(windows.flatten()) if len(windows.flatten()) else np.empty((0, 3), np.int64)
        owner = np.repeat(np.arange(anchors.num_rows), windows.value_lengths().to_numpy(zero_copy_only=False))
        targets = Targets(anchors.num_rows, owner, bounds[:, 1], bounds[:, 2], k)
        rows = [(t.column("vec_id").to_numpy(), t.column("label").to_numpy()) for t in (anchors, candidates)]
        search_block(_exact(list_matrix(anchors.column("v"))), rows[0], _exact(list_matrix(candidates.column("v"))), rows[1],
                     targets, same_label)
        target, score, position = targets.found.T
        columns = {"anchor_id": rows[0][0][owner[target]], "target": bounds[target, 0], "vec_id": rows[1][0][position],
                   "score": score}
    return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def percent_of(score: Column, percent: int) -> Column:
    """floor(score * percent / 100), as decimals on the way so that it can't leave 64 bits."""
    return F.floor(score.cast("decimal(20,0)") * F.lit(percent) / F.lit(100)).cast("long")


class Blocks:
    """The rows of a table and its anchors, dealt out so that every anchor block meets every block of rows."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        direction = sum((F.when(F.get("v", F.lit(i)) > 0, 1 << i).otherwise(0) for i in range(DIRECTION_BITS)), F.lit(0))
        self.code = F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)) * (1 << DIRECTION_BITS) + direction
        # At most LABEL_GROUPS * 2**DIRECTION_BITS rows for each length of vector.
        counts = rows.groupBy(F.size("v").alias("dim"), self.code.alias("code")).agg(
            F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).orderBy("dim", "code").collect()
        n_rows, n_anchors, before = Counter(), Counter(), []
        for c in counts:
            before.append((c["dim"], c["code"], n_anchors[c["dim"]], c["anchors"]))
            n_rows[c["dim"]] += c["rows"]
            n_anchors[c["dim"]] += c["anchors"]
        spark = rows.sparkSession
        self.places = F.broadcast(spark.createDataFrame(before, "dim int, code long, before long, anchors long"))
        self.sizes = F.broadcast(spark.createDataFrame(
            [(d, -(-n_rows[d] // CANDIDATES_PER_BLOCK), -(-n_anchors[d] // ANCHORS_PER_BLOCK)) for d in n_rows if n_anchors[d]],
            "dim int, blocks long, anchor_blocks long"))

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows for each window (target, low, high) of ``anchors``: anchor_id, target, vec_id, score, rank."""
        each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
        keys = ["dim", "anchor_block", "block"]
        dealt = (
            anchors.withColumn("dim", F.size("v")).withColumn("code", self.code).join(self.places, ["dim", "code"])
            .join(self.sizes, "dim")
            .select("dim", F.floor((F.col("before") + share * F.col("anchors")) / ANCHORS_PER_BLOCK).alias("anchor_block"),
                    each("blocks").alias("block"), "vec_id", "label", "v", "windows")
            .toDF(*keys, "vec_id", "label", "v", "windows")  # columns of its own beside those of the rows
        )
        rows = self.rows.withColumn("dim", F.size("v")).join(self.sizes, "dim").select(
            "dim", each("anchor_blocks").alias("anchor_block"), F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"),
            "vec_id", "label", "v")

        def search(a: pa.Table, c: pa.Table) -> pa.Table:
            return _search(a, c, k, same_label)

        found = dealt.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, FOUND)
        best = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Rows of other labels that score just below the positives of each anchor.

    Takes vec_id, label and v (array<long>, see ``scaled_components``). Scores
    are inner products with the anchor; higher ones come first, ties go to the
    smaller vec_id. An anchor's positives are its first ``positives`` other
    rows of the same label. For each, the first ``negatives`` rows of other
    labels are returned whose score is ``least_percent`` to ``most_percent`` of
    the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. A positive without such rows gives none.

    Rows with a null id, label or vector take no part, vectors only meet
    others of the same length, and a repeated row counts once.
    """
    rows = materialize(
        vectors.where("vec_id is not null and label is not null and v is not null")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "v",
                F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .dropDuplicates(["vec_id", "label", "v"])
    )
    blocks = Blocks(rows)
    anchors = rows.where("is_anchor").drop("is_anchor")
    window = lambda target, low, high: F.array(target, low, high)
    everything = F.array(window(F.lit(0).cast("long"), F.lit(-2 ** 62).cast("long"), F.lit(2 ** 62).cast("long")))
    best = materialize(blocks.search(anchors.withColumn("windows", everything), positives, same_label=True)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    low, high = -percent_of(-F.col("positive_score"), least_percent), percent_of(F.col("positive_score"), most_percent)
    wanted = best.where(low <= high).groupBy("anchor_id").agg(
        F.collect_list(window(F.col("positive_id"), low, high)).alias("windows"))  # one window per positive
    found = blocks.search(anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"]).drop("anchor_id"),
                          negatives, same_label=False)
    return found.withColumnRenamed("target", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
