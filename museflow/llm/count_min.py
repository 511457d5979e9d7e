"""A count-min sketch of 64-bit keys, counted per batch of documents and merged slice by slice.

The sketch never underestimates: a key that it counts once occurs once. It has
2**32 cells per slice and as many slices as the input needs, so the share of
single keys that look repeated stays next to nothing however much text there
is. Only cells that were hit are stored, and no task or executor holds more
than one slice: batches learn from the slices which of their own cells were
hit again.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from museflow.llm.word_hashes import mix

CELL_BITS = 32


def _cells(keys: np.ndarray, n_slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Slice and cell of each key."""
    spread = mix(keys)  # keys may be the least of many hashes, and so far from even
    return (spread & np.uint64((1 << 32) - 1)) % np.uint64(n_slices), (spread >> np.uint64(32)) & np.uint64((1 << CELL_BITS) - 1)


def repeated_cells(batched: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], n_slices: int) -> DataFrame:
    """For each ``batch`` of documents, the cells of its keys that all batches together hit at least twice.

    ``keys_of`` gives the keys of a batch. Returns batch, slice and cells (unsigned 32-bit, packed).
    """

    def count(key: tuple, table: pa.Table) -> pa.Table:
        """The batch's part of each slice: cells hit once, then those hit more often."""
        slices, cells = _cells(keys_of(table), n_slices)
        places, counts = np.unique((slices << np.uint64(32)) | cells, return_counts=True)
        slices = (places >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        groups = [slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(places)))]
        packed = places.astype(np.uint32)
        return pa.table({
            "slice": pa.array(slices[starts], pa.int64()), "batch": pa.array(np.full(len(starts), key[0].as_py(), np.int64)),
            "once": pa.array([packed[g][counts[g] == 1].tobytes() for g in groups], pa.binary()),
            "more": pa.array([packed[g][counts[g] > 1].tobytes() for g in groups], pa.binary()),
        })

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        """Add the batches' parts of one slice up, and tell each batch which of its cells reached two."""
        once, more = ([np.frombuffer(b, np.uint32) for b in table.column(c).to_pylist()] for c in ("once", "more"))
        cells, counts = np.unique(np.concatenate(once + more + more), return_counts=True)
        repeated = cells[counts > 1]
        told = []
        for a, b in zip(once, more):
            at = np.minimum(np.searchsorted(repeated, a), max(len(repeated) - 1, 0))
            told.append((np.concatenate([a[repeated[at] == a], b]) if len(repeated) else b).tobytes())
        return pa.table({"batch": table.column("batch"), "slice": pa.array(np.full(len(told), key[0].as_py(), np.int64)),
                         "cells": pa.array(told, pa.binary())})

    parts = batched.groupBy("batch").applyInArrow(count, "slice long, batch long, once binary, more binary")
    return parts.groupBy("slice").applyInArrow(merge, "batch long, slice long, cells binary")


class MaybeRepeated:
    """What ``repeated_cells`` told one batch (its rows; those without cells are skipped)."""

    def __init__(self, told: pa.Table, n_slices: int):
        self.n_slices = n_slices
        known = [np.frombuffer(cells, np.uint32).astype(np.uint64) | np.uint64(k << 32)
                 for k, cells in zip(told.column("slice").to_pylist(), told.column("cells").to_pylist()) if cells]
        self.places = np.sort(np.concatenate([np.empty(0, np.uint64), *known]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key's estimated count over the whole table is two or more."""
        if not len(self.places) or not len(keys):
            return np.zeros(len(keys), bool)
        slices, cells = _cells(keys, self.n_slices)
        places = (slices << np.uint64(32)) | cells
        return self.places[np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)] == places
