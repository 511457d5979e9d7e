"""Learned decision lists that reject poor documents.

Text statistics are turned into a short, readable list of threshold
conjunctions, learned by sequential covering from labelled documents: each
rule is grown condition by condition on one part of the labels, pruned on the
rest, and removes the documents it covers before the next rule is grown. The
list becomes one ordered Spark conditional expression.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from museflow.llm.chunks import WORD_PATTERN

# Most labelled documents that the rules are learned from, chosen by a hash of their id.
MAX_LABELLED = 20_000

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_upper", "n_digits", "n_sentence_marks")

_WORD = re.compile(WORD_PATTERN)
_SYMBOL = re.compile("[" + re.escape(SYMBOLS) + "]")
_DIGIT = re.compile("[0-9]")
_SENTENCE_MARK = re.compile("[.!?…。]")


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur at least twice in the text, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, free = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, free)
            free = i + 3
    return covered


def statistics_of(text: str | None) -> tuple[int, ...]:
    """The STATISTICS of one whole text; all are 0 for a null or blank one."""
    words = _WORD.findall(text or "")
    if not words:
        return (0,) * len(STATISTICS)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), sum(map(str.isupper, words)), len(_DIGIT.findall(text)),
        len(_SENTENCE_MARK.findall(text)),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = np.array([statistics_of(t) for t in batch], dtype="int64").reshape(-1, len(STATISTICS))
        yield pd.DataFrame(rows, columns=STATISTICS)


def rule_features() -> dict[str, Column]:
    """What rules may put a threshold on, as expressions over the STATISTICS columns."""
    share = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "upper_case_share": share("n_upper", "n_words"),
        "digits_per_word": share("n_digits", "n_words"),
        "sentence_marks_per_word": share("n_sentence_marks", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # True: feature > threshold; False: feature <= threshold
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def grow(rows: pd.DataFrame, bad: np.ndarray, features: list[str], most_conditions: int = 4) -> Rule:
    """Add the condition of the highest information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < most_conditions and bad.any() and not bad.all():
        base, best = log2(bad.mean()), (1e-9, None, None)
        for feature in features:
            values = rows[feature].to_numpy()
            cuts = np.unique(np.quantile(values, np.linspace(0, 1, 65)))
            cuts = (cuts[1:] + cuts[:-1]) / 2
            for above in (True, False):
                hit = values[:, None] > cuts if above else values[:, None] <= cuts
                p, n = (hit & bad[:, None]).sum(0), (hit & ~bad[:, None]).sum(0)
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(p + n, 1)) - base), 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], Condition(feature, above, float(cuts[k])), hit[:, k])
        if best[1] is None:
            break
        rule, rows, bad = (*rule, best[1]), rows[best[2]], bad[best[2]]
    return rule


def prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The shortest beginning of the rule that separates best on rows it was not grown on."""

    def worth(r: Rule) -> float:
        hit = covered(r, rows)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (round(worth(r), 6), -len(r)))


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, features: list[str],
                least_precision: float = 0.9, least_covered: int = 3, most_rules: int = 20) -> list[Rule]:
    """Sequential covering: ordered rules that pick bad rows and leave good ones alone.

    A rule is kept only if at least ``least_precision`` of the rows it covers
    are bad and it covers ``least_covered`` bad rows or more; learning stops at
    the first rule that isn't.
    """
    rules: list[Rule] = []
    third = np.arange(len(rows)) % 3 == 2
    while len(rules) < most_rules and bad.sum() >= least_covered:
        rule = grow(rows[~third], bad[~third], features)
        if not rule:
            break
        rule = prune(rule, rows[third], bad[third]) if bad[third].any() else rule
        hit = covered(rule, rows)
        if (hit & bad).sum() < max(least_covered, least_precision * hit.sum()):
            break
        rules.append(rule)
        rows, bad, third = rows[~hit], bad[~hit], third[~hit]
    return rules


def rule_number(rules: list[Rule], features: dict[str, Column]) -> Column:
    """Number of the first rule that covers a row, from 1, or 0 if none does."""
    matched = None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for c in rule:
            holds &= features[c.feature] > c.threshold if c.above else features[c.feature] <= c.threshold
        matched = F.when(holds, number) if matched is None else matched.when(holds, number)
    return F.lit(0) if matched is None else matched.otherwise(0)


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality: 1 good, 0 bad) of ``docs`` (doc_id, text).

    At most ``max_labelled`` labelled documents are used, picked by a hash of
    their id; labels without an id, a quality or a document are ignored.
    Without usable labels there are no rules.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    )
    features = rule_features()
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("s")).select("doc_id", "quality", "s.*")
        .select("doc_id", "quality", *(c.alias(name) for name, c in features.items()))
        .limit(2 * max_labelled).toPandas()
    )
    sample = sample.sort_values(list(sample.columns)).reset_index(drop=True)
    return learn_rules(sample, sample["quality"].to_numpy() == 0, list(features))


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    Returns two structs: ``doc`` with all columns of the row, and ``quality``
    with the STATISTICS, base_failed (fewer than 50 words, or over half of
    them repeated), rule (the first learned rule that covers the document, 0
    if none does) and kept. Null and empty texts have no words and fail.
    """
    judged = (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), text_statistics("text").alias("s"))
        .select("doc", "s.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("rule", rule_number(rules, rule_features()))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )
    return judged.select("doc", F.struct(*STATISTICS, "base_failed", "rule", "kept").alias("quality"))
