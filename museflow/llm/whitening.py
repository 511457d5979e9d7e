"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance matrix is never formed, so nothing is squared away: each
partition reduces its centred rows to a small triangular matrix by blockwise
QR, the triangles of all partitions are reduced the same way, and the last one
has the singular values and directions of the whole table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from museflow.llm.bidiagonal import right_directions
from museflow.llm.chunks import list_matrix

# Triangles of partitions meet in this many groups first, then in one.
MERGE_GROUPS = 256
# Vectors with a component beyond this can't be centred exactly in 64 bits.
MOST_COMPONENT = 2 ** 31


def _triangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the triangular factor of all rows, taken block by block."""
    r = None
    for batch in batches:
        if len(batch):
            rows = list_matrix(batch.column("row"))
            r = np.linalg.qr(rows if r is None else np.vstack([r, rows]), mode="r")
    if r is not None:
        yield pa.record_batch({"row": pa.array(list(r), pa.list_(pa.float64()))})


def triangular_factor(rows: DataFrame, dimensions: int) -> np.ndarray:
    """R of the QR factorisation of a table of rows (``row`` array<double>), whatever its length."""
    parts = rows.select("row").mapInArrow(_triangle, "row array<double>").withColumn(
        "part", F.spark_partition_id() % MERGE_GROUPS)
    merged = (
        parts.groupBy("part").applyInArrow(_triangle, "row array<double>")
        .groupBy().applyInArrow(_triangle, "row array<double>")
    )
    r = np.zeros((dimensions, dimensions))
    for k, row in enumerate(merged.toLocalIterator()):  # as many rows as dimensions
        r[k] = row["row"]
    return r


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: count and sums of the fitted rows, and one direction per component.

    ``explained`` is each component's share of the total variance and
    ``identity_error`` the largest entry by which the covariance of the
    whitened rows differs from the identity matrix, measured on those rows.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: tuple[float, ...]
    identity_error: float = 0.0

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """x - sums / n, rounded once."""
        return (self.n * whole - self.sums) / self.n

    def deviations(self, whole: np.ndarray) -> list[int | None]:
        """Sum of (n x - sums)**2 of each row, exactly; null beyond 64 bits."""
        moved = self.n * whole - self.sums
        if (moved.astype(np.float64) ** 2).sum(1).max(initial=0) < 2 ** 62:
            return (moved ** 2).sum(1).tolist()
        exact = [sum(int(x) ** 2 for x in row) for row in moved]
        return [d if d < 2 ** 63 else None for d in exact]


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, v array<long>) that whitening can use.

    Left out are null and empty vectors, vectors with a component of 2**31 or
    more, and vectors that are not as long as most others (of equally
    common lengths, the greatest counts).
    """
    rows = vectors.where(F.col("v").isNotNull() & (F.size("v") > 0)
                         & F.forall("v", lambda x: (x > -MOST_COMPONENT) & (x < MOST_COMPONENT)))
    common = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("v") == (common["d"] if common else 0)).select("vec_id", "v")


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening:
    """Fit up to ``components`` directions of the greatest variance to ``usable_rows``.

    Components without variance are left out; an empty table has none.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in batches:
            if len(batch):
                total, n = total + list_matrix(batch.column("v")).sum(0), n + len(batch)
        if n:
            yield pa.record_batch({"n": pa.array([n]), "total": pa.array([total.tolist()], pa.list_(pa.int64()))})

    partial = rows.select("v").mapInArrow(add_up, "n long, total array<long>")
    sums = (partial.select("n", F.posexplode("total")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("s"))
            .orderBy("pos").collect())  # one row per dimension
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), ())
    centre = Whitening(sums[0]["n"], np.array([r["s"] for r in sums], np.int64), np.eye(len(sums)), ())

    def projected(by: Whitening) -> DataFrame:
        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = by.centred(list_matrix(batch.column("v"))) @ by.directions
                yield pa.record_batch({"row": pa.array(list(values), pa.list_(pa.float64()))})

        return rows.select("v").mapInArrow(project, "row array<double>")

    r = triangular_factor(projected(centre), len(sums))
    values, directions = right_directions(r, components)
    if not len(values):
        return Whitening(centre.n, centre.sums, np.zeros((len(sums), 0)), ())
    directions = directions / np.sqrt(values / centre.n)
    fitted = Whitening(centre.n, centre.sums, directions, tuple((values / (r ** 2).sum()).tolist()))
    spread = triangular_factor(projected(fitted), len(values))
    error = float(np.abs(spread.T @ spread / centre.n - np.eye(len(values))).max())
    return Whitening(fitted.n, fitted.sums, fitted.directions, fitted.explained, error)


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, deviation (see ``Whitening.deviations``) and the whitened components of each of the ``usable_rows``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = list_matrix(batch.column("v"))
            if len(batch) and fitted.n:
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id"), "deviation": pa.array(fitted.deviations(whole), pa.int64()),
                    "whitened": pa.array(list(fitted.centred(whole) @ fitted.directions), pa.list_(pa.float64())),
                })

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "v").mapInArrow(
        apply, "vec_id long, deviation long, whitened array<double>")
