"""Token counts, BPE ids and packing against the tokenizers' own libraries."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from museflow.llm import bpe_codec, packing, token_counts

SENTENCES = ["It's 12 o'clock,  said they.", "naïve Σίσυφος ΟΔΟΣ\r\n", " <|endoftext|> <s> ▁ ▁a", "aaaa" * 60, "\x1c\x85 \xa0x 　y", "12345 ²³ \U0001d7d8"]


@pytest.fixture(scope="module")
def texts(spark, odd_docs):
    """Odd texts, sentences and random mixtures of awkward characters."""
    rng = random.Random(3)
    mixed = ["".join(rng.choice("ab 's.\n\té▁<|>1") for _ in range(40)) for _ in range(50)]
    values = [r["text"] for r in odd_docs.collect()] + SENTENCES + mixed
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def test_counts_equal_the_library(texts, tokenizer_dir):
    import sentencepiece

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(texts, path, token_limit=10).join(texts, "doc_id").collect()
    assert len(rows) == texts.count()
    for r in rows:
        expected = len(library.encode(r["text"] or ""))
        assert (r["n_tokens"], r["over_limit"]) == (expected, expected > 10), r["text"]
        assert r["n_bytes"] == len((r["text"] or "").encode())


def test_bpe_equals_the_library_and_round_trips(texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = texts.withColumn("ids", bpe_codec.encode_text(F.col("text"), path)).withColumn(
        "decoded", bpe_codec.decode_ids(F.col("ids"), path)).withColumn(
        "digests", bpe_codec.round_trip_digests(F.col("text"), path)).collect()
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids, r["text"]
        assert r["decoded"] == (r["text"] or "")
        hashed = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, r["ids"])), r["decoded"])]
        assert list(r["digests"]) == [len(r["ids"]), *hashed]


def test_packing_places_every_token_once(texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path, capacity = f"{tokenizer_dir}/word_bpe_49k.json", 50
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(texts, path, capacity).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        cuts = range(0, len(ids), capacity)
        assert [pieces[doc_id][k]["start"] for k in range(len(pieces[doc_id]))] == list(cuts)
        assert [pieces[doc_id][k]["ids_crc32"] for k in range(len(cuts))] == [
            zlib.crc32(np.array(ids[a:a + capacity], "<u4").tobytes()) for a in cuts]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_plan_fills_sequences(spark):
    rng = random.Random(5)
    for _ in range(50):
        lengths = Counter(rng.choice([rng.randint(1, 64), 64, 1]) for _ in range(300))
        plan = packing.plan_sequences(lengths, 64)
        used = Counter()
        for length, _, slots, first, _ in plan:
            used.update({s: length for s in range(first, first + slots)})
        assert sum(slots for _, _, slots, _, _ in plan) == sum(lengths.values())
        assert max(used.values()) <= 64
        assert len(used) <= 1.1 * sum(n * c for n, c in lengths.items()) / 64 + 1


def test_empty_tables(no_docs, tokenizer_dir):
    assert token_counts.count_tokens(no_docs, f"{tokenizer_dir}/piece_bpe_32k.model").count() == 0
    assert packing.pack_documents(no_docs, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0


def test_words_merged_together_equal_those_merged_alone(tokenizer_dir):
    codec = bpe_codec.ByteBpe(f"{tokenizer_dir}/byte_bpe_50k.json")
    words = ["a", "the", " the", "aaaa", " aaaaaaaa", "bananas", "ünïcödé", " 1234567", "!?!?!?", "日本語", " internationalisation"]
    data = [w.encode() for w in words + [a + b for a in words for b in words]]
    for size in bpe_codec.SHORT_SIZES:
        fitting = [d for d in data if len(d) <= size]
        assert codec.merge_together(fitting, size) == [codec.merge(d) for d in fitting]


def test_word_ids_of_every_letter_equal_the_library(tokenizer_dir):
    """Lower-casing or composing some letters gives a letter and a mark."""
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    encoder, library = packing.WordIds(path), Tokenizer.from_file(path)
    letters = [c for c in map(chr, range(128, 0x30000)) if c.isalpha() and not 0x3400 < ord(c) < 0xD7FF and ord(c) < 0x20000]
    words = [w for c in letters for w in (c, f"a{c}b")] + ["İstanbul", "क़लम", "á"]
    whole = library.encode_batch(words, add_special_tokens=False)
    wrong = [w for w, e in zip(words, whole) if encoder.encode(w) != np.array(e.ids, "<u4").tobytes()]
    assert len(letters) > 10_000 and wrong == []
