"""Removal of passages that already stand in an earlier document.

A count-min sketch, built per batch of documents and merged, overestimates how
many documents hold each word window. It counts one short run of words for each
window, the one with the least hash: neighbouring windows mostly share it, and
a window that repeats repeats its run too. Windows it counts once are done
with: they can't repeat, and most windows are such. Only windows estimated
repeated travel, and a second pass groups them exactly.

That pass works on batches of documents. A batch sends each distinct window
once, with its smallest document, to the window's bucket and gets back where
the window stands first. A window that a third of all documents share
therefore costs one entry per batch, not one per document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from museflow.llm.count_min import MaybeRepeated, repeated_cells
from museflow.llm.word_hashes import sliding, utf8_arrays, window_hashes, word_hashes

WINDOW_WORDS = 13
RUN_WORDS = 5  # counted in place of the windows that hold it
BATCH_BYTES = 4 << 20
SECOND_MULTIPLIER = 0xD1342543DE82EF95

ENTRY = np.dtype([("window", "<u8"), ("check", "<u4"), ("doc", "<i8")])


def _first_of_each(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the entries, and for each, the smallest document of its window."""
    order = np.lexsort((entries["doc"], entries["check"], entries["window"]))
    s = entries[order]
    new = np.ones(len(s), bool)
    new[1:] = (s["window"][1:] != s["window"][:-1]) | (s["check"][1:] != s["check"][:-1])
    return order, s["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]


def least_runs(words: np.ndarray, window_words: int) -> np.ndarray:
    """For each window of words (given as hashes), the least hash of a run within it."""
    size = min(RUN_WORDS, window_words)
    runs = window_hashes(words, size)
    return sliding(runs, window_words - size + 1, np.minimum) if len(words) >= window_words else runs[:0]


def _documents(table: pa.Table, window_words: int, maybe_repeated: MaybeRepeated):
    """Per document: its id, its bytes, and the places and entries of its windows that may repeat."""
    rows = table.column("doc").combine_chunks()
    ids = rows.field("doc_id")
    for doc_id, data in zip(ids.to_pylist(), utf8_arrays(rows.field("text"))):
        if doc_id is None:
            yield doc_id, data, np.empty(0, np.int64), np.empty(0, ENTRY)
            continue
        words = word_hashes(data)
        windows = window_hashes(words, window_words)
        places = np.flatnonzero(maybe_repeated(least_runs(words, window_words)))
        entries = np.empty(len(places), ENTRY)
        entries["window"], entries["doc"] = windows[places], doc_id
        if len(places):
            entries["check"] = window_hashes(words, window_words, SECOND_MULTIPLIER)[places].astype(np.uint32)
        yield doc_id, data, places, entries


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller doc_id.

    Windows are ``window_words`` consecutive words of one document, compared
    as they stand in the input, not in what is left of it. Returns one row
    per input row: ``doc`` (a struct of all its columns), n_words, n_removed
    and kept_text (the other words, joined by one space). Rows with a null
    doc_id have no order, so they neither lose words nor make others lose
    any; rows that share a doc_id don't affect each other. Null and empty
    texts have no words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = size // BATCH_BYTES + 1
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_batches // 4)
    batched = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)).alias("batch"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
    )

    def runs(table: pa.Table) -> np.ndarray:
        """Each document's least runs, once."""
        texts = utf8_arrays(table.column("doc").combine_chunks().field("text"))
        return np.concatenate([np.empty(0, np.uint64), *(np.unique(least_runs(word_hashes(data), window_words)) for data in texts)])

    def send(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        """Each window of the batch once, with its smallest document, to its bucket."""
        found = _documents(table, window_words, MaybeRepeated(told, n_buckets)) if table.num_rows else []
        entries = np.concatenate([np.empty(0, ENTRY), *(e for *_, e in found)])
        order, first = _first_of_each(entries)
        entries = entries[order]
        keep = np.ones(len(entries), bool)
        keep[1:] = (entries["window"][1:] != entries["window"][:-1]) | (entries["check"][1:] != entries["check"][:-1])
        entries = entries[keep]
        buckets = (entries["window"] % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        entries, buckets = entries[order], buckets[order]
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        ends = np.append(starts[1:], len(entries))
        return pa.table({
            "bucket": pa.array(buckets[starts], pa.int64()),
            "batch": pa.array(np.full(len(starts), key[0].as_py(), np.int64)),
            "entries": pa.array([entries[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        """To each batch, the first document of those of its windows that occur in another batch too."""
        blobs = [np.frombuffer(b, ENTRY) for b in table.column("entries").to_pylist()]
        entries = np.concatenate(blobs)
        order, first = _first_of_each(entries)
        at_first = np.empty(len(entries), np.int64)
        at_first[order] = first
        batches, answers, at = [], [], 0
        for batch, blob in zip(table.column("batch").to_pylist(), blobs):
            known = at_first[at:at + len(blob)]
            at += len(blob)
            earlier = known < blob["doc"]
            if earlier.any():
                told = blob[earlier].copy()
                told["doc"] = known[earlier]
                batches.append(batch)
                answers.append(told.tobytes())
        return pa.table({"batch": pa.array(batches, pa.int64()), "entries": pa.array(answers, pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(_documents(table, window_words, MaybeRepeated(answers, n_buckets))) if table.num_rows else []
        told = [np.frombuffer(b, ENTRY) for b in answers.column("entries").to_pylist() if b]
        # The batch's own windows and the answers: the smallest document of each window over the corpus.
        entries = np.concatenate([np.empty(0, ENTRY), *(e for *_, e in found), *told])
        order, first = _first_of_each(entries)
        at_first = np.empty(len(entries), np.int64)
        at_first[order] = first
        n_words, n_removed, kept, at = [], [], [], 0
        for doc_id, data, places, own in found:
            words = data.tobytes().split()
            repeated = places[at_first[at:at + len(own)] < own["doc"]]
            at += len(own)
            n_words.append(len(words))
            if len(repeated):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, repeated, 1)
                np.add.at(edges, repeated + window_words, -1)
                words = [w for w, covers in zip(words, np.cumsum(edges).tolist()) if not covers]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.table({
            "doc": table.column("doc"), "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    told = repeated_cells(batched, runs, n_buckets)
    sent = batched.groupBy("batch").cogroup(told.groupBy("batch")).applyInArrow(send, "bucket long, batch long, entries binary")
    answered = sent.groupBy("bucket").applyInArrow(answer, "batch long, entries binary")
    schema = (
        StructType([batched.schema["doc"]]).add("n_words", LongType()).add("n_removed", LongType())
        .add("kept_text", StringType())
    )
    answers = answered.unionByName(told, allowMissingColumns=True)
    return batched.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(remove, schema)
