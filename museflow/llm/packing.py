"""Packing tokenized documents into sequences of a fixed capacity.

The plan is made over the histogram of piece lengths, not over documents:
best-fit decreasing places whole runs of equally long pieces at a time, so
planning takes the same effort for a thousand or a trillion documents. The
documents then take the planned slots by their rank within their length.
"""

import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from museflow.llm.bpe_codec import byte_letters
from museflow.llm.chunks import ChunkCache
from museflow.session import materialize

CAPACITY = 4096
END_OF_DOCUMENT = 1
# Pieces of one length are ranked in this many parallel buckets per shuffle partition.
BUCKETS_PER_PARTITION = 1

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PLAN = "length long, first_rank long, slots long, first_sequence long, offset long"

_SPACES = re.compile(r"[\x20\x09-\x0D]+")
_SEPARATORS = re.compile(r"[\x1C-\x1F]")
# A stop or comma between a letter and white space is a pre-token of its own.
_LAST_MARK = re.compile(r"(?<=[a-z])([.,])(?![^\x20\x09-\x0D])")


class WordIds:
    """Token ids of whole texts for a vocabulary that drops white space between words.

    Pre-tokens never hold white space, so a text's ids are its words' ids in
    a row; each distinct word is encoded once.
    """

    def __init__(self, vocabulary_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {b: c for c, b in byte_letters().items()}
        self.words = ChunkCache(self._encode, limit=400_000)

    def _encode(self, word: str) -> bytes:
        """Ids of a new word. One that is of letters alone once normalised is a single pre-token and goes straight to the merges."""
        lower = word.lower() if word.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", word))
        if not lower.isalpha():  # some letters turn into a letter and a mark
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        letters = lower if lower.isascii() else "".join(map(self.letters.__getitem__, lower.encode()))
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids packed as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if text.isascii() and "<" not in text:
            text = text.lower()  # as the vocabulary does; fewer distinct words
        text = _LAST_MARK.sub(r" \1", text)
        # str.split also splits at four control characters that are no white space to the vocabulary.
        return b"".join(self.words.of(_SPACES.split(text) if _SEPARATORS.search(text) else text.split()))


@lru_cache(maxsize=2)
def _word_ids(vocabulary_file: str) -> WordIds:
    """One per Python worker, kept across its tasks."""
    return WordIds(vocabulary_file)


def token_pieces(text: Column, vocabulary_file: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> Column:
    """Cut each text's ids, followed by ``end_id``, into pieces of at most ``capacity`` tokens.

    Only longer documents are cut; the last piece may be shorter. Null and
    empty texts give one piece with the end id alone. Each piece carries the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    @F.pandas_udf(PIECES)
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _word_ids(vocabulary_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in texts:
            cut_texts = []
            for text in batch:
                ids = memoryview(encoder.encode(text) + end)
                parts = (ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))
                cut_texts.append([
                    {"piece": k, "start": k * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                    for k, p in enumerate(parts)
                ])
            yield pd.Series(cut_texts, dtype=object)

    return cut(text)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first_rank, slots, first_sequence, offset): the
    pieces of ``length`` with ranks from ``first_rank`` on take one slot each
    at ``offset`` of consecutive sequences from ``first_sequence`` on. The
    number of runs depends on the distinct lengths, not on the counts.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, sequences)
    rooms: list[int] = []  # the rooms in open_runs, ascending
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room not in open_runs:
            open_runs[room] = []
            insort(rooms, room)
        open_runs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:  # nothing fits: open as many sequences as the rest fills
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            # A sequence takes the same length again while it fits: its room stays the tightest one.
            for offset in range(capacity - room, capacity - length + 1, length):
                slots = min(count, left)
                if not slots:
                    break
                plan.append((length, rank, slots, first, offset))
                if slots < count:
                    leave(capacity - offset, first + slots, count - slots)
                rank, left, count = rank + slots, left - slots, slots
                room = capacity - offset - length
            leave(room, first, count) if room else None
    return plan


def rank_within(rows: DataFrame, key: str, order: list[str], buckets: int) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... within each value of ``key``, without sorting a value in one task.

    Rows are numbered within (key, hash bucket); each bucket starts after the
    rows of the buckets before it.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = bucketed.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (
        bucketed.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(starts, [key, "_bucket"])
        .withColumn("rank", F.col("_first") + F.col("_inside"))
        .drop("_bucket", "_first", "_inside")
    )


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into few sequences of at most ``capacity`` tokens.

    Takes doc_id and text. Returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset; the offsets of a sequence are
    gapless from 0. Repeated rows are packed each on their own. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(
        docs.select("doc_id", F.explode(token_pieces(F.col("text"), vocabulary_file, capacity)).alias("p"))
        .select("doc_id", "p.*")
    )
    # At most one row per length up to the capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN)
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = rank_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], buckets)
    # The plan's size depends on the lengths alone, so every task can hold it.
    slot = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("slots"))
    return (
        ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & slot)
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )
