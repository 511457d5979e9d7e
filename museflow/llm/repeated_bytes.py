"""Removal of byte strings that already occurred earlier in the corpus.

A byte goes if a string of 100 bytes that covers it also starts earlier. The
search uses a logarithmic family of suffix indexes: documents come in batches
in corpus order, each new batch gets its own sorted suffix array, is
merge-scanned against the arrays of all earlier text, and arrays of equal size
merge, so there are only logarithmically many. Suffixes are ordered by
fingerprints of their first 100 bytes, because only equal strings matter.

The family is split over tasks by content: the least hash among the short
grams of a 100-byte string says which index holds it, so equal strings meet
wherever they stand. Neighbouring strings mostly share that gram and travel
together as one piece of text. Pieces whose gram a count-min sketch saw only
once can't repeat and stay where they are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from museflow.llm.count_min import MaybeRepeated, repeated_cells
from museflow.llm.word_hashes import running_hash, slice_hashes, sliding, utf8_arrays

STRING_BYTES = 100
GRAM_BYTES = 24
BATCH_BYTES = 4 << 20
INDEX_BYTES = 4 << 20  # text per index task, about
INDEX_BATCH = 1 << 18  # suffixes per batch of an index


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    starts = np.arange(len(sums) - size)
    return slice_hashes(sums, starts, starts + size)


def chosen_grams(data: np.ndarray, size: int = STRING_BYTES) -> np.ndarray:
    """Hash of each gram that is the least of some string of ``size`` bytes, once per place."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    grams, width = gram_hashes(running_hash(data), GRAM_BYTES), size - GRAM_BYTES + 1
    least = sliding(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return grams[sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams]


@dataclass
class Pieces:
    """Runs of strings of one document that share their least gram."""

    starts: np.ndarray  # first byte of the first string
    counts: np.ndarray  # strings, each starting one byte after the one before
    grams: np.ndarray
    prints: np.ndarray  # fingerprint of the piece's whole text


def pieces_of(data: np.ndarray, maybe_repeated: MaybeRepeated, size: int) -> Pieces:
    """The pieces of a text that may hold a repeated string."""
    if len(data) < size:
        none = np.empty(0, np.int64)
        return Pieces(none, none, none.astype(np.uint64), none.astype(np.uint64))
    sums = running_hash(data)
    least = sliding(gram_hashes(sums, GRAM_BYTES), size - GRAM_BYTES + 1, np.minimum)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(least)))
    keep = maybe_repeated(least[starts])
    starts, counts = starts[keep], counts[keep]
    return Pieces(starts, counts, least[starts], slice_hashes(sums, starts, starts + counts + size - 1))


class SuffixIndexes:
    """Sorted suffix arrays whose sizes at least double from one to the next."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, checks: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes, given in corpus order; says which ones occurred before.

        ``place`` numbers their places in the corpus; suffixes of one place aren't each other's repeats.
        """
        order = np.argsort(prints, kind="stable")
        prints, checks = prints[order], checks[order]
        new = np.ones(len(prints), bool)
        new[1:] = prints[1:] != prints[:-1]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        before = (place[order] > place[order][first]) & (checks == checks[first])
        for known, known_checks in self.levels:
            at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            before |= (known[at] == prints) & (known_checks[at] == checks)
        found = np.empty(len(before), bool)
        found[order] = before
        level = prints[new], checks[new]
        while self.levels and len(self.levels[-1][0]) <= len(level[0]):
            older = self.levels.pop()
            merged = np.concatenate([older[0], level[0]])
            by_print = np.argsort(merged, kind="stable")
            merged = merged[by_print]
            keep = np.concatenate([[True], merged[1:] != merged[:-1]])
            level = merged[keep], np.concatenate([older[1], level[1]])[by_print][keep]
        self.levels.append(level)
        return found


# A piece or a run of repeated strings: its document, a fingerprint of that row's text, first byte, strings.
RUN = np.dtype([("doc", "<i8"), ("text", "<u8"), ("start", "<i8"), ("strings", "<i8")])


class Batch:
    """The documents of one batch and their pieces, the first of equal pieces marked."""

    def __init__(self, table: pa.Table, maybe_repeated: MaybeRepeated, size: int):
        rows = table.column("doc").combine_chunks()
        self.ids = rows.field("doc_id").to_pylist()
        self.texts = utf8_arrays(rows.field("text"))
        pieces = [pieces_of(t if i is not None else t[:0], maybe_repeated, size) for i, t in zip(self.ids, self.texts)]
        self.prints = [int(slice_hashes(running_hash(t), np.array([0]), np.array([len(t)]))[0]) for t in self.texts]
        self.row = np.repeat(np.arange(len(pieces)), [len(p.starts) for p in pieces])
        join = lambda name, kind: np.concatenate([np.empty(0, kind), *(getattr(p, name) for p in pieces)])
        self.grams, prints = join("grams", np.uint64), join("prints", np.uint64)
        self.runs = np.empty(len(self.row), RUN)
        self.runs["doc"] = np.array([i or 0 for i in self.ids], np.int64)[self.row]
        self.runs["text"] = np.array(self.prints, np.uint64)[self.row]
        self.runs["start"], self.runs["strings"] = join("starts", np.int64), join("counts", np.int64)
        order = np.lexsort((self.runs["start"], self.runs["doc"], self.runs["strings"], prints))
        new = np.ones(len(order), bool)
        s = order
        new[1:] = (prints[s[1:]] != prints[s[:-1]]) | (self.runs["strings"][s[1:]] != self.runs["strings"][s[:-1]])
        first = np.empty(len(order), np.int64)
        first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        self.is_first = first == np.arange(len(order))
        one, own = self.runs[first], self.runs
        self.repeats = (one["doc"] < own["doc"]) | (one["doc"] == own["doc"]) & (one["start"] < own["start"])


def find_repeats(pieces: np.ndarray, texts: list[np.ndarray], size: int) -> np.ndarray:
    """Runs of strings within ``pieces`` (RUN, with their texts) that occur earlier in the corpus.

    Returns RUN entries with the number of the piece in place of ``text``.
    """
    order = np.lexsort((pieces["text"], pieces["start"], pieces["doc"]))
    s = pieces[order]
    same = np.concatenate([[False], (s["doc"][1:] == s["doc"][:-1]) & (s["start"][1:] == s["start"][:-1])])
    rank = np.cumsum(~same)
    indexes, found = SuffixIndexes(), [np.empty(0, RUN)]
    batch_of = np.cumsum(s["strings"]) // INDEX_BATCH
    cuts = np.flatnonzero((np.diff(batch_of, prepend=-1) > 0) & ~same)
    for a, b in zip(cuts, np.append(cuts[1:], len(s))):
        counts = s["strings"][a:b]
        data = np.concatenate([texts[i] for i in order[a:b].tolist()])
        text_starts = np.concatenate([[0], np.cumsum(counts + size - 1)[:-1]])
        piece = np.repeat(np.arange(b - a), counts)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = text_starts[piece] + offset
        prints, checks = (slice_hashes(running_hash(data, seed), starts, starts + size) for seed in (1, 2))
        before = indexes.add(prints, checks.astype(np.uint32), (rank[a:b][piece] << 32) + offset)
        begins = before & ~(np.concatenate([[False], before[:-1]]) & (offset > 0))
        at = np.flatnonzero(begins)
        if len(at):
            runs = np.empty(len(at), RUN)
            runs["doc"], runs["text"] = s["doc"][a:b][piece[at]], order[a:b][piece[at]]
            runs["start"] = s["start"][a:b][piece[at]] + offset[at]
            runs["strings"] = np.add.reduceat(before.astype(np.int64), at)
            found.append(runs)
    return np.concatenate(found)


def remove_repeated_bytes(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Drop every byte covered by a string of ``size`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further to the front
    of the same one. Strings never cross documents and are compared as they
    stand in the input. Returns one row per input row: ``doc`` (a struct of
    all its columns), n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_bytes (binary, since a cut may split a character). Null and empty
    texts have no bytes. Rows without doc_id have no order: they stay whole
    and don't affect others. Rows that share a doc_id count as the same
    document.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = total // BATCH_BYTES + 1
    n_indexes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // INDEX_BYTES)
    batched = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)).alias("batch"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
    )

    def grams(table: pa.Table) -> np.ndarray:
        texts = utf8_arrays(table.column("doc").combine_chunks().field("text"))
        return np.concatenate([np.empty(0, np.uint64), *(chosen_grams(data, size) for data in texts)])

    def send(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        """Each distinct piece of the batch, with its text, to the index that holds its gram."""
        if not table.num_rows:
            return pa.table({"index": pa.array([], pa.int64()), "batch": pa.array([], pa.int64()),
                             "pieces": pa.array([], pa.binary()), "texts": pa.array([], pa.binary())})
        batch = Batch(table, MaybeRepeated(told, n_indexes), size)
        chosen = np.flatnonzero(batch.is_first)
        index = (batch.grams[chosen] % np.uint64(n_indexes)).astype(np.int64)
        order = np.argsort(index, kind="stable")
        chosen, index = chosen[order], index[order]
        starts = np.flatnonzero(np.diff(index, prepend=-1))
        cut = lambda i: batch.texts[batch.row[i]][batch.runs["start"][i]:batch.runs["start"][i] + batch.runs["strings"][i] + size - 1]
        groups = [chosen[a:b] for a, b in zip(starts, np.append(starts[1:], len(chosen)))]
        return pa.table({
            "index": pa.array(index[starts], pa.int64()),
            "batch": pa.array(np.full(len(starts), key[0].as_py(), np.int64)),
            "pieces": pa.array([batch.runs[g].tobytes() for g in groups], pa.binary()),
            "texts": pa.array([b"".join(cut(i).tobytes() for i in g.tolist()) for g in groups], pa.binary()),
        })

    def search(table: pa.Table) -> pa.Table:
        """Repeated strings of one index, told to the batches they came from."""
        pieces, texts, batches = [], [], []
        for batch, runs, text in zip(*(table.column(c).to_pylist() for c in ("batch", "pieces", "texts"))):
            runs, text = np.frombuffer(runs, RUN), np.frombuffer(text, np.uint8)
            ends = np.cumsum(runs["strings"] + size - 1).tolist()
            texts += [text[a:b] for a, b in zip([0, *ends], ends)]
            pieces.append(runs)
            batches.append(np.full(len(runs), batch, np.int64))
        pieces, batches = np.concatenate(pieces), np.concatenate(batches)
        found = find_repeats(pieces, texts, size)
        piece = found["text"].astype(np.int64)
        found["text"] = pieces["text"][piece]
        to = batches[piece]
        order = np.argsort(to, kind="stable")
        found, to = found[order], to[order]
        starts = np.flatnonzero(np.diff(to, prepend=-1))
        return pa.table({
            "batch": pa.array(to[starts], pa.int64()),
            "runs": pa.array([found[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(to)))], pa.binary()),
        })

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        if table.num_rows:
            batch = Batch(table, MaybeRepeated(answers, n_indexes), size)
            told = [np.frombuffer(b, RUN) for b in answers.column("runs").to_pylist() if b]
            runs = np.concatenate([batch.runs[batch.repeats], *told])
            runs = runs[np.lexsort((runs["doc"], runs["text"]))]
            first = np.searchsorted(runs["text"], np.array(batch.prints, np.uint64))
            last = np.searchsorted(runs["text"], np.array(batch.prints, np.uint64), side="right")
            for doc_id, data, a, b in zip(batch.ids, batch.texts, first, last):
                own = runs[a:b][runs["doc"][a:b] == doc_id] if doc_id is not None else runs[:0]
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, own["start"], 1)
                np.add.at(edges, own["start"] + own["strings"] + size - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                n_bytes.append(len(data))
                n_removed.append(int(gone.sum()))
                n_spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(data[~gone].tobytes() if len(own) else data.tobytes())
        return pa.table({
            "doc": table.column("doc"), "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "n_spans": pa.array(n_spans, pa.int64()), "kept_bytes": pa.array(kept, pa.binary()),
        })

    told = repeated_cells(batched, grams, n_indexes)
    sent = batched.groupBy("batch").cogroup(told.groupBy("batch")).applyInArrow(send, "index long, batch long, pieces binary, texts binary")
    answered = sent.groupBy("index").applyInArrow(search, "batch long, runs binary")
    schema = StructType([batched.schema["doc"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    answers = answered.unionByName(told, allowMissingColumns=True)
    return batched.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(remove, schema.add("kept_bytes", BinaryType()))
