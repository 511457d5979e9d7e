"""Personal data in texts: exact patterns first, then a skip-chain random field.

Emails, IP addresses, card and phone numbers that match their pattern are
found as such. They are the evidence of a conditional random field that labels
the words around and beyond them: neighbouring words share a chain potential,
and each word shares a skip potential with the entity that all its repeats
stand for, however far apart and however many they are. Loopy message passing
spreads the evidence, so a number that is plainly a phone number in one place
is also one where its plus sign is missing. Only words with a digit or an at
sign are labelled; all others are fixed as ordinary text.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = 0  # label of ordinary text; the kinds are labels 1 to 4
LABELS = 1 + len(KINDS)

# Most documents that the random field is fitted on, chosen by a hash of their id.
MAX_FITTED = 20_000
LEAST_PROBABILITY = 0.95
# Messages stop when they settle; this only ends the rare case in which they swing for ever.
MOST_PASSES = 200
# Words with fewer letters and digits (a year, a house number) repeat by chance.
LEAST_KEY = 7
# Numbers that end in as many equal digits are the same one with or without its country code.
NUMBER_ENDING = 9
# Log potential of what a pattern found: more than any number of words without a match can outweigh.
CERTAIN = 1e9

_EMAIL_END = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARKED = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
_SPACE_CHARS = frozenset(" \t\n\v\f\r")
_EDGE_MARKS = ".,;:!?\"'<>[]{}|()"

SPANS = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
Span = tuple[int, int, int]  # label, start, end (code points, end exclusive)


def passes_luhn(digits: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double, less 9 above 9."""
    doubled = [2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        end = _EMAIL_END.match(text, at)
        start = at
        if end:
            while start > free and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < at:
                free = end.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind's pattern that pass its check, by kind and start."""
    spans = [(1, a, b) for a, b in _emails(text)]
    spans += [(2, m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((3, m.start(), m.end()))
    spans += [(4, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


@dataclass
class Words:
    """The words of a text that the random field labels."""

    starts: list[int]
    ends: list[int]
    masks: list[int]  # features as bits
    keys: list[str]  # words with the same key are the same or similar; empty if too short to tell


def word_features(word: str, digits: str) -> int:
    """Features of a word as bits of a whole number; the first bit is always set."""
    n, dots = len(digits), word.strip(_EDGE_MARKS).count(".")
    letters = any(map(str.isalpha, word))
    tests = (
        True, "@" in word, "@" in word and "." in word.rpartition("@")[2].strip("."), letters, word[:1] == "+",
        "(" in word, "-" in word[1:-1], dots == 3 and not letters, dots == 3 and not letters and n <= 12, n <= 2, n == 3,
        4 <= n <= 7, 8 <= n <= 15, 16 <= n <= 19, n > 19, 16 <= n <= 19 and passes_luhn(digits),
    )
    return sum(1 << i for i, holds in enumerate(tests) if holds)


FEATURES = 16


def repeat_key(word: str) -> str:
    """What a word shares with its repeats: its letters and digits, or the last digits of a long number."""
    key = "".join(filter(str.isalnum, word)).lower()
    if len(key) < LEAST_KEY:
        return ""
    return key[-NUMBER_ENDING:] if key.isdigit() else key


def marked_words(text: str) -> Words:
    words = Words([], [], [], [])
    for m in _MARKED.finditer(text):
        start = m.start()
        while start and text[start - 1] not in _SPACE_CHARS:
            start -= 1
        word = text[start:m.end()]
        words.starts.append(start)
        words.ends.append(m.end())
        words.masks.append(word_features(word, _NOT_DIGIT.sub("", word)))
        words.keys.append(repeat_key(word))
    return words


def neighbours(words: Words) -> np.ndarray:
    """Chain edges: words with a single character between them."""
    ends, starts = np.array(words.ends[:-1], np.int64), np.array(words.starts[1:], np.int64)
    left = np.flatnonzero(starts - ends == 1)
    return np.stack([left, left + 1], axis=1)


def repeats(words: Words) -> np.ndarray:
    """Skip edges (word, entity): words with the same key share one entity, so evidence takes two steps to any of them."""
    times = Counter(words.keys)
    entities: dict[str, int] = {}
    edges = [(i, entities.setdefault(key, len(entities))) for i, key in enumerate(words.keys) if key and times[key] > 1]
    return np.array(edges, np.int64).reshape(-1, 2)


def labels_from(spans: list[Span], words: Words) -> np.ndarray:
    """Label of each word by the pattern match that overlaps it, or OTHER."""
    labels = np.zeros(len(words.starts), np.int64)
    starts, ends = np.array(words.starts, np.int64), np.array(words.ends, np.int64)
    for label, a, b in reversed(spans):
        labels[np.searchsorted(ends, a, side="right"):np.searchsorted(starts, b)] = label
    return labels


@dataclass
class SkipChainField:
    """Log potentials: words by feature and label, chain and skip edges by label pair."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, words: Words, known: np.ndarray) -> np.ndarray:
        """Label probabilities of each word after loopy sum-product message passing.

        ``known`` holds the label that a pattern gave each word, or OTHER where none matched.
        """
        bits = (np.array(words.masks, np.int64)[:, None] >> np.arange(FEATURES)) & 1
        near, far = neighbours(words), repeats(words)
        own = np.concatenate([bits @ self.weights, np.zeros((far[:, 1].max(initial=-1) + 1, LABELS))])
        matched = np.flatnonzero(known)
        own[matched, known[matched]] += CERTAIN
        shared = far[known[far[:, 0]] != OTHER]  # one match settles what the entity is
        np.add.at(own, (len(known) + shared[:, 1], known[shared[:, 0]]), CERTAIN)
        far = far + [0, len(known)]
        edges = np.concatenate([near, far])
        pair = np.concatenate([np.repeat(self.chain[None], len(near), 0), np.repeat(self.skip[None], len(far), 0)])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T if len(edges) else np.empty((2, 0), np.int64)
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))  # the same edge the other way
        messages = np.zeros((len(source), LABELS))
        belief = own
        for _ in range(MOST_PASSES if len(edges) else 0):
            sent = (belief[source] - messages[back])[:, :, None] + pair
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
            new -= new.max(axis=1, keepdims=True)
            change, messages = np.abs(new - messages).max(), 0.5 * (new + messages)
            belief = own.copy()
            np.add.at(belief, target, messages)
            if change < 1e-3:
                break
        belief = belief[:len(known)]
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def fit_field(counts: Counter, steps: int = 500) -> SkipChainField:
    """Piecewise training from counts of ("word", mask, label), ("chain", a, b) and ("skip", a, b).

    The word weights are a logistic regression; an edge potential is how much
    more often two labels meet than they would by chance.
    """
    words = [(mask, label, n) for (what, mask, label), n in sorted(counts.items()) if what == "word"]
    weights = np.zeros((FEATURES, LABELS))
    if words:
        masks, labels, n = np.array(words, np.int64).T
        bits = ((masks[:, None] >> np.arange(FEATURES)) & 1).astype(float)
        share, truth = np.sqrt(n) / np.sqrt(n).sum(), np.eye(LABELS)[labels]
        for _ in range(steps):
            scores = np.exp((z := bits @ weights) - z.max(axis=1, keepdims=True))
            scores /= scores.sum(axis=1, keepdims=True)
            weights += 4.0 * (bits.T @ (share[:, None] * (truth - scores)) - 1e-4 * weights)
    pairs = {"chain": np.full((LABELS, LABELS), 0.5), "skip": np.full((LABELS, LABELS), 0.1) + 5 * np.eye(LABELS)}
    for (what, a, b), n in counts.items():
        if what != "word":
            pairs[what][a, b] += n
    potential = lambda met, most: np.clip(np.log(met * met.sum() / np.outer(met.sum(1), met.sum(0))), -most, most)
    return SkipChainField(weights, potential(pairs["chain"], 3), potential(pairs["skip"], 8))


def training_counts(text: str) -> Counter:
    """What ``fit_field`` needs from one text, labelled by its pattern matches.

    A word without a match whose repeat has one is left out: the pattern's miss doesn't make it ordinary text.
    """
    words = marked_words(text)
    labels = labels_from(pattern_spans(text), words)
    entity = {key: label for key, label in zip(words.keys, labels.tolist()) if key and label != OTHER}
    clear = np.array([label != OTHER or key not in entity for key, label in zip(words.keys, labels.tolist())], bool)
    counts = Counter(("word", mask, label) for mask, label, c in zip(words.masks, labels.tolist(), clear) if c)
    near = neighbours(words)
    counts.update(("chain", a, b) for a, b in labels[near[clear[near].all(axis=1)]].tolist())
    counts.update(("skip", int(labels[i]), entity.get(words.keys[i], OTHER)) for i in repeats(words)[:, 0].tolist() if clear[i])
    return counts


def learn_field(docs: DataFrame, max_fitted: int = MAX_FITTED) -> SkipChainField:
    """Fit the random field on the pattern matches of at most ``max_fitted`` documents (doc_id, text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = Counter()
            for text in batch["text"]:
                total.update(training_counts(text))
            yield pd.DataFrame([(*key, n) for key, n in total.items()], columns=["what", "a", "b", "n"])

    chosen = (
        docs.where("doc_id is not null and text rlike '[0-9@]'").select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fitted)
    )
    counted = (
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
        .select("text").mapInPandas(count, "what string, a long, b long, n long")
        .groupBy("what", "a", "b").agg(F.sum("n").alias("n"))
    )
    # At most one row per combination of features, labels and edge kind.
    return fit_field(Counter({(r["what"], r["a"], r["b"]): r["n"] for r in counted.collect()}))


def added_spans(text: str, found: list[Span], field: SkipChainField) -> list[Span]:
    """Spans that only the random field finds; they never overlap a pattern match."""
    words = marked_words(text)
    if not words.starts:
        return []
    known = labels_from(found, words)
    if known.all():
        return []
    chances = field.probabilities(words, known)
    labels = chances.argmax(axis=1)
    sure = (known == OTHER) & (labels != OTHER) & (chances.max(axis=1) >= LEAST_PROBABILITY)
    spans: list[Span] = []
    for i in np.flatnonzero(sure).tolist():
        label = int(labels[i])
        word = text[words.starts[i]:words.ends[i]]
        area_code = KINDS[label - 1] == "phone" and ")" in word[:7]  # as in (020) 123, not (020123456)
        inner = word.lstrip(_EDGE_MARKS.replace("(", "") if area_code else _EDGE_MARKS)
        start = words.ends[i] - len(inner)
        end = start + len(inner.rstrip(_EDGE_MARKS))
        if spans and spans[-1][0] == label and label in (3, 4) and start - spans[-1][2] <= 2 and sure[i - 1]:
            spans[-1] = (label, spans[-1][1], end)
        elif start < end:
            spans.append((label, start, end))
    return spans


def spans_of(text: str | None, field: SkipChainField) -> list[tuple[int, int, int, bool]]:
    """Label, start, end and whether a pattern matched, for all personal data of one text."""
    if not text:
        return []
    found = pattern_spans(text)
    return sorted([(*s, True) for s in found] + [(*s, False) for s in added_spans(text, found, field)])


def personal_spans(text: Column, field: SkipChainField) -> Column:
    """All personal data of each whole text, ordered by kind and start.

    Positions are code points, the end exclusive. Null and empty texts have none.
    """

    @F.pandas_udf(SPANS)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([
                [{"kind": KINDS[k - 1], "start": a, "end": b, "by_pattern": p} for k, a, b, p in spans_of(t, field)]
                for t in batch
            ], dtype=object)

    return find(text)


def mask(text: str | None, field: SkipChainField) -> str | None:
    """The text with each span replaced by its kind, such as <email>; overlapping spans by the first one's."""
    parts, free = [], 0
    for start, end, label in sorted((a, b, k) for k, a, b, _ in spans_of(text, field)):
        if start >= free:
            parts += [text[free:start], f"<{KINDS[label - 1]}>"]
        free = max(free, end)
    return "".join(parts) + text[free:] if parts else text


def masked_text(text: Column, field: SkipChainField) -> Column:
    """Each whole text without its personal data; null stays null."""

    @F.pandas_udf("string")
    def mask_all(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([mask(t, field) for t in batch], dtype=object)

    return mask_all(text)
