"""Exact token counts without merging most of the text.

A SentencePiece BPE vocabulary has no piece in which a space mark follows
another character, so no merge ever crosses the start of a word and a text's
count is the sum of its words' counts. Many words are whole tokens: which
vocabulary strings encode alone as one token is proved once per worker by
encoding each of them. Such words count as one by lookup; only the rest is
merged, once per distinct word.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from museflow.llm.chunks import ChunkCache

SPACE_MARK = "▁"
# A space after another character starts a word; the spaces before it stay with the word.
_WORD_START = re.compile(r"(?<=[^ ]) ")


class PieceCounter:
    """Counts the tokens that a SentencePiece BPE model gives for whole texts."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError(f"{model_file} has pieces across words; their texts can't be counted by word")
        self.whole_tokens = self._prove_whole_tokens(pieces)
        self.merged = ChunkCache(self._merge)

    def _prove_whole_tokens(self, pieces: list[str]) -> dict[str, int]:
        """Words whose own encoding is exactly the one piece that spells them."""
        words = [p[1:] for p in pieces if p.startswith(SPACE_MARK) and SPACE_MARK not in p[1:] and len(p) > 1]
        encoded = self.model.encode(words, out_type=str, num_threads=1)
        return {w: 1 for w, ids in zip(words, encoded) if ids == [SPACE_MARK + w]}

    def _merge(self, word: str) -> int:
        return len(self.model.encode_as_ids(word))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if SPACE_MARK in text:  # a written space mark acts as a space: leave the text whole
            return len(self.model.encode(text, num_threads=1))
        words = _WORD_START.split(text) if "  " in text or text[0] == " " else text.split(" ")
        tokens = 0
        if words[-1] == "" and len(words) > 1:  # one space at the end is a token of its own
            words.pop()
            tokens = 1
        rest = [w for w in words if w not in self.whole_tokens]
        return tokens + len(words) - len(rest) + sum(self.merged.of(rest))


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    """One per Python worker, kept across its tasks."""
    return PieceCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of each whole text, as the model's library counts them.

    No begin, end or other special tokens are added. Null and empty texts have
    0 tokens. ``model_file`` must be readable at that path on every executor.
    """

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, token_limit: int = 4096) -> DataFrame:
    """Size of each document: n_bytes (UTF-8), n_tokens and over_limit (more than ``token_limit`` tokens).

    Takes doc_id and text, keeps one row per input row, repeated rows included.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)
