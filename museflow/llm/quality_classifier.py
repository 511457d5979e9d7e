"""A quality score for documents, learned from labels.

Random Fourier features of text statistics stand in for a Gaussian kernel, so a
linear model separates what no straight line through the statistics could. The
normal equations of ridge regression are sums over documents: every partition
adds up its own, by fold, and one small system per fold gives a model that has
not seen the fold. The scores of these models, set against the labels, give the
isotonic curve that turns raw scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from museflow.llm.chunks import list_matrix
from museflow.llm.word_hashes import slice_hashes, running_hash, utf8_arrays, window_hashes, word_bounds
from museflow.session import materialize

FEATURES = 256
# Width of the Gaussian kernel, over statistics scaled to unit variance, and the ridge penalty per document.
KERNEL_WIDTH = 8.0
PENALTY = 1e-4
FOLDS = 4
# Labelled documents whose sums one task adds up, so that the sums stay small beside the documents.
DOCUMENTS_PER_SUM = 50_000
# Raw scores are counted in this many bins per unit before the isotonic fit.
BINS = 500

# Kinds of characters whose shares are statistics, by UTF-8 byte.
CHARACTERS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!", b"?",
    b"|", b"#*$%&~^<>=+@_\\/", b"()[]{}\"'`-", b"\n", bytes(range(128, 256)),
)
_KIND = np.zeros((256, len(CHARACTERS)))
for _k, _bytes in enumerate(CHARACTERS):
    _KIND[list(_bytes), _k] = 1
N_STATISTICS = len(CHARACTERS) + 9


def statistics_of(data: np.ndarray) -> np.ndarray:
    """Statistics of one whole text, given as UTF-8 bytes; all are 0 for a text without words."""
    starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return np.zeros(N_STATISTICS)
    sums = running_hash(data)
    words, lengths = slice_hashes(sums, starts, ends), ends - starts
    breaks = np.flatnonzero(data == 10)
    lines = slice_hashes(sums, np.append(0, breaks + 1), np.append(breaks, len(data)))
    distinct = len(np.unique(words))
    windows = window_hashes(words, 3)
    repeated = 1 - len(np.unique(windows)) / len(windows) if len(windows) else 0.0
    last = _KIND[data[ends - 1]]  # what words end with
    return np.concatenate([np.sqrt(np.bincount(data, minlength=256) @ _KIND / len(data)), [
        np.log1p(n), np.log(lengths.mean()), np.log1p(lengths.std()), np.log(distinct) / np.log(n + 1), repeated,
        1 - len(np.unique(lines)) / len(lines), np.log(n / len(lines)), last[:, 8].mean(), last[:, 0].mean(),
    ]])


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Statistics of each text; null and empty texts have zeros."""
    for batch in texts:
        yield pd.Series([statistics_of(data) for data in utf8_arrays(pa.array(batch, pa.string()))], dtype=object)


def fourier_features(scaled: np.ndarray, width: float = KERNEL_WIDTH, count: int = FEATURES) -> np.ndarray:
    """Features whose inner products approximate exp(-|x - y|**2 / (2 width**2)), and a constant one."""
    rng = np.random.default_rng(13)
    directions, phases = rng.standard_normal((scaled.shape[1], count)) / width, rng.uniform(0, 2 * np.pi, count)
    return np.hstack([np.cos(scaled @ directions + phases) * np.sqrt(2 / count), np.ones((len(scaled), 1))])


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve closest to the points (sorted by x): centres and heights of its level stretches."""
    stretches: list[list[float]] = []
    for a, b, w in zip(x.tolist(), y.tolist(), weight.tolist()):
        stretches.append([a * w, b * w, w])
        while len(stretches) > 1 and stretches[-2][1] * stretches[-1][2] >= stretches[-1][1] * stretches[-2][2]:
            last = stretches.pop()
            stretches[-1] = [p + q for p, q in zip(stretches[-1], last)]
    total = np.array(stretches)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier: scaling of the statistics, ridge weights, and the points of the isotonic curve."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.centre) / self.spread)

    def score(self, statistics: Column) -> Column:
        """Probability, from 0 to 1, that a text with these ``text_statistics`` is good."""

        @F.pandas_udf(DoubleType())
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                raw = self.features(np.stack(batch.to_list())) @ self.weights if len(batch) else np.empty(0)
                yield pd.Series(np.interp(raw, self.raw, self.probability))

        return probability(statistics)


def _scaling(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean and standard deviation of each statistic, and the number of rows."""
    rows = (labelled.select(F.posexplode("statistics")).groupBy("pos")
            .agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread"), F.count("*").alias("n")).orderBy("pos").collect())
    if not rows:
        return np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 0
    spread = np.array([r["spread"] for r in rows])
    return np.array([r["mean"] for r in rows]), np.where(spread > 1e-9, spread, 1.0), rows[0]["n"]


def normal_equations(labelled: DataFrame, features) -> np.ndarray:
    """Per fold, the sums of x x' and, in the last column, of x y over the labelled rows.

    ``features`` turns a matrix of statistics into x; y is the quality.
    """
    size = FEATURES + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            if len(batch):
                x, fold = features(list_matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
                known = np.column_stack([x, batch.column("quality").to_numpy()])
                for k in range(FOLDS):
                    sums[k] += x[fold == k].T @ known[fold == k]
        for k in range(FOLDS):
            yield pa.record_batch({"fold": pa.array(np.full(size, k), pa.int64()), "row": pa.array(np.arange(size), pa.int64()),
                                   "sums": pa.array(list(sums[k]), pa.list_(pa.float64()))})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, fold = np.zeros((size, size + 1)), None
        for batch in batches:
            fold = batch.column("fold")[0].as_py()
            np.add.at(total, batch.column("row").to_numpy(), list_matrix(batch.column("sums")))
        yield pa.record_batch({"fold": pa.array(np.full(size, fold), pa.int64()), "row": pa.array(np.arange(size), pa.int64()),
                               "sums": pa.array(list(total), pa.list_(pa.float64()))})

    schema = "fold long, row long, sums array<double>"
    equations = np.zeros((FOLDS, size, size + 1))
    for r in labelled.mapInArrow(sum_products, schema).groupBy("fold").applyInArrow(add_up, schema).toLocalIterator():
        equations[r["fold"], r["row"]] = r["sums"]
    return equations


def _ridge(equations: np.ndarray) -> np.ndarray:
    """Weights that solve summed normal equations; the last diagonal entry is the number of rows."""
    a, b = equations[:, :-1], equations[:, -1]
    return np.linalg.solve(a + (PENALTY * a[-1, -1] + 1e-9) * np.eye(len(a)), b)


def fit_classifier(measured: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad) of ``measured`` documents (doc_id, statistics).

    All labelled documents count; labels without an id, a quality of 0 or 1 or
    a document are ignored. Without any usable label every score is 0.5, and
    where all labels agree every score is that label.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
    labelled = materialize(measured.select("doc_id", "statistics").join(usable, "doc_id").select(
        "statistics", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")))
    centre, spread, n = _scaling(labelled)
    if not n:
        return Classifier(centre, spread, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    untrained = Classifier(centre, spread, np.zeros(0), np.zeros(0), np.zeros(0))
    equations = normal_equations(labelled.coalesce(-(-n // DOCUMENTS_PER_SUM)), untrained.features)
    total = equations.sum(0)
    unseen = np.column_stack([_ridge(total - own) for own in equations])  # per fold, weights learned from the others

    @F.pandas_udf(DoubleType())
    def raw_score(statistics: pd.Series, fold: pd.Series) -> pd.Series:
        scores = untrained.features(np.stack(statistics.to_list())) @ unseen
        return pd.Series(scores[np.arange(len(fold)), fold.to_numpy()])

    binned = labelled.select(
        F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw_score("statistics", "fold"))) * BINS).alias("bin"), "quality")
    counts = binned.groupBy("bin").agg(F.avg("quality").alias("y"), F.count("*").alias("n")).orderBy("bin").toPandas()
    curve = isotonic(counts["bin"].to_numpy() / BINS, counts["y"].to_numpy(), counts["n"].to_numpy(dtype=float))
    return Classifier(centre, spread, _ridge(total), *curve)
