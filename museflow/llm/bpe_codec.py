"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

The leaves of the tree hold the rank of each adjacent pair of symbols, so the
root is the leftmost pair of the lowest rank. A merge changes at most three
leaves, each updated in logarithmic time: a pre-token of n bytes takes
O(n log n), also when it is a megabyte long. The trees of short pre-tokens are
rows of one array, so thousands of new ones are merged together.
"""

import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pre-token pattern of the byte-level vocabularies.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_PAIR = 1 << 62
# Tree sizes for pre-tokens that are merged together, in bytes; longer ones have a tree of their own.
SHORT_SIZES = (4, 8, 16, 32, 64)
# Bytes of text that are encoded together, and tokens that are decoded together.
PART_SIZE = 1 << 20
# Encodings that a Python worker keeps before it starts afresh, about 170 bytes each.
KNOWN_PRE_TOKENS = 500_000


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairTree:
    """Minimum over adjacent pairs, keyed by rank first and position second; ``nodes[1]`` is the root."""

    def __init__(self, keys: list[int]):
        self.size = size = 1 << max(0, len(keys) - 1).bit_length()
        self.nodes = nodes = [NO_PAIR] * size + keys + [NO_PAIR] * (size - len(keys))
        for i in range(size - 1, 0, -1):
            a, b = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = a if a < b else b

    def set(self, leaf: int, key: int) -> None:
        nodes = self.nodes
        i = leaf + self.size
        nodes[i] = key
        while i > 1:
            if (other := nodes[i ^ 1]) < key:
                key = other
            i >>= 1
            if nodes[i] == key:
                return
            nodes[i] = key


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary file (tokenizers JSON)."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank_of, self.merged = {}, []  # rank of a pair of ids; id of the merged token by rank
        for rank, (a, b) in enumerate(pairs):
            self.rank_of[vocab[a], vocab[b]] = rank
            self.merged.append(vocab[a + b])
        pairs = np.array([(a << 32) + b for a, b in self.rank_of], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], np.array(list(self.rank_of.values()), np.int64)[order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelling = {i: spell(t) for t, i in vocab.items() if t not in self.special}
        spelling |= {i: t.encode() for t, i in self.special.items()}
        self.spelling = pa.array([spelling.get(i) for i in range(max(spelling) + 1)], pa.large_binary())
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}  # ids of pre-tokens, as merge packs them

    def merge(self, data: bytes) -> bytes:
        """Ids of one pre-token, packed as 32-bit integers."""
        ids = [self.byte_ids[b] for b in data]
        n, rank_of, merged = len(ids), self.rank_of, self.merged
        if n > 1:
            ranks = [rank_of.get(pair) for pair in zip(ids, ids[1:])]
            tree = PairTree([NO_PAIR if r is None else r * n + i for i, r in enumerate(ranks)])
            nodes, update = tree.nodes, tree.set
            after, before = list(range(1, n + 1)), list(range(-1, n - 1))
            while (low := nodes[1]) != NO_PAIR:
                rank, i = divmod(low, n)
                ids[i] = new = merged[rank]
                j = after[i]
                ids[j] = -1
                after[i] = k = after[j]
                key = NO_PAIR
                if k < n:
                    before[k] = i
                    update(j, NO_PAIR)
                    if (r := rank_of.get((new, ids[k]))) is not None:
                        key = r * n + i
                update(i, key)
                if (h := before[i]) >= 0:
                    r = rank_of.get((ids[h], new))
                    update(h, NO_PAIR if r is None else r * n + h)
            ids = [i for i in ids if i >= 0]
        return array("i", ids).tobytes()

    def _keys(self, a: np.ndarray, b: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Tree keys of pairs of ids at ``places``; an id of -1 makes no pair."""
        pairs = (a << 32) + b
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at] * size + places, NO_PAIR)

    def merge_together(self, tokens: list[bytes], size: int) -> list[bytes]:
        """What ``merge`` gives for each pre-token of at most ``size`` bytes (a power of two).

        Row by row, the same tree as PairTree; each step merges the root's pair of every row that has one.
        """
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        places = np.arange(size + 1)  # the last column stands for "no neighbour"
        data = np.frombuffer(b"".join(t.ljust(size + 1, b"\0") for t in tokens), np.uint8).reshape(-1, size + 1)
        ids = np.where(places < lengths[:, None], np.array(self.byte_ids)[data], -1)
        after = np.tile(np.minimum(places + 1, size), (len(tokens), 1))
        before = np.tile(np.where(places > 0, places - 1, size), (len(tokens), 1))
        nodes = np.full((len(tokens), 2 * size), NO_PAIR)
        nodes[:, size:] = self._keys(ids[:, :-1], ids[:, 1:], places[:-1], size)
        levels = size.bit_length() - 1
        for s in (size >> level for level in range(levels)):
            nodes[:, s // 2:s] = np.minimum(nodes[:, s:2 * s:2], nodes[:, s + 1:2 * s:2])
        merged, rows = np.array(self.merged), np.arange(len(tokens))
        while len(rows := rows[nodes[rows, 1] != NO_PAIR]):
            rank, i = np.divmod(nodes[rows, 1], size)
            new, j, h = merged[rank], after[rows, i], before[rows, i]
            k = after[rows, j]
            ids[rows, i], ids[rows, j] = new, -1
            after[rows, i], before[rows, k] = k, i
            nodes[rows, size + j] = NO_PAIR
            nodes[rows, size + i] = self._keys(new, ids[rows, k], i, size)
            inner = h < size
            led, h = rows[inner], h[inner]
            nodes[led, size + h] = self._keys(ids[led, h], new[inner], h, size)
            changed, node = np.concatenate([rows, rows, led]), np.concatenate([i, j, h]) + size
            for _ in range(levels):
                node >>= 1
                nodes[changed, node] = np.minimum(nodes[changed, 2 * node], nodes[changed, 2 * node + 1])
        left = ids >= 0
        packed, ends = ids[left].astype(np.int32).tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def split(self, text: str) -> list[str]:
        """Pre-tokens of a text; the vocabulary's special strings stay whole."""
        if not (self._special and self._special.search(text)):
            return PRE_TOKEN.findall(text)
        parts = self._special.split(text)
        return [t for part in parts for t in ([part] if part in self.special else PRE_TOKEN.findall(part))]

    def learn(self, tokens: Iterable[str]) -> None:
        """Encode the pre-tokens that are not known yet, short ones together."""
        known = self._known
        if len(known) > KNOWN_PRE_TOKENS:
            known.clear()
        known.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        new = {t: t.encode() for t in set(tokens) if t not in known}
        least = 0
        for size in SHORT_SIZES:
            fitting = [t for t, data in new.items() if least < len(data) <= size]
            if fitting:
                known.update(zip(fitting, self.merge_together([new[t] for t in fitting], size)))
            least = size
        known.update((t, self.merge(data)) for t, data in new.items() if len(data) > least)

    def encode_all(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each whole text; special strings become their own ids, null and empty texts have none."""
        tokens = [self.split(t or "") for t in texts]
        self.learn(chain.from_iterable(tokens))
        ids = [b"".join(map(self._known.__getitem__, of_text)) for of_text in tokens]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))

    def decode_all(self, arrays: pa.ListArray) -> pa.StringArray:
        """Text of each array of ids, special tokens included; broken UTF-8 gives replacement characters."""
        spelled = self.spelling.take(arrays.flatten())
        bytes_before = np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy())])
        tokens_before = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(arrays), 0).to_numpy())])
        places = bytes_before[tokens_before].tolist()
        data = spelled.buffers()[2] or b""
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(places, places[1:])], pa.string())


@lru_cache(maxsize=2)
def _codec(vocabulary_file: str) -> ByteBpe:
    """One per Python worker, kept across its tasks."""
    return ByteBpe(vocabulary_file)


def _parts(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Runs of consecutive rows of about PART_SIZE together: what is made of a batch stays small."""
    parts = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64) // PART_SIZE
    starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
    for a, b in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(a, b - a)


def encode_text(text: Column, vocabulary_file: str) -> Column:
    """array<int> of token ids of each whole text; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary_file)
        for batch in texts:
            for part in _parts(batch, pc.binary_length(batch)):
                yield codec.encode_all(part.to_pylist())

    return encode(text)


def decode_ids(ids: Column, vocabulary_file: str) -> Column:
    """Text of each array of token ids; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary_file)
        for batch in arrays:
            for part in _parts(batch, pc.list_value_length(batch)):
                yield codec.decode_all(part)

    return decode(ids)


def round_trip_digests(text: Column, vocabulary_file: str) -> Column:
    """struct<n_tokens, ids_sha256, decoded_sha256>: digests of what ``encode_text`` and ``decode_ids`` return.

    Ids are hashed as decimals joined by commas, texts as UTF-8. Ids and texts
    stay in the Python worker, so a check of a whole corpus moves only digests.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary_file)
        for batch in texts:
            for part in _parts(batch, pc.binary_length(batch)):
                ids = codec.encode_all(part.to_pylist())
                decimals = pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
                listed = pc.binary_join(decimals, ",").to_pylist()
                yield pa.StructArray.from_arrays(
                    [pc.list_value_length(ids).cast(pa.int64()), _sha256(listed), _sha256(codec.decode_all(ids).to_pylist())],
                    ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def _sha256(texts: Iterable[str]) -> pa.StringArray:
    return pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())
