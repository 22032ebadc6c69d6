"""Keeps or rejects documents by statistics of their text and gradient-boosted trees.

The statistics are computed for whole Arrow batches. Two fixed rules reject
very short and very repetitive texts; for the rest, boosted trees fitted on
labelled documents decide. The trees are flattened into arrays of nodes, so a
batch is scored by a few array steps per level instead of a walk per document.
Statistics that can only speak against a text (`FALLING`) are constrained: the
score never rises with them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cinemetric.llm.samples import labelled_rows, logistic
from cinemetric.llm.text import SPACED, Fingerprints, byte_column, cuts, find_words, mixed

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = ["chars_per_word", "symbol_rate", "dup_line_rate", "repeat_rate", "upper_rate", "digit_rate", "mark_rate", "distinct_rate", "words_per_line"]
FALLING = ["symbol_rate", "dup_line_rate", "repeat_rate"]
SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 20_000
#: Bytes of text whose statistics are computed at once.
STEP_BYTES = 1 << 18
TREES, DEPTH, BINS, RATE, LEAST = 60, 3, 32, 0.2, 20
#: Share of the sampled good documents that the threshold keeps.
KEEP_GOOD = 0.998


class Trees(NamedTuple):
    """Complete trees as arrays, (tree, node): node i continues at 2i+1 (value <= cut) or 2i+2."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float
    threshold: float


def _again(doc: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry: how often its fingerprint occurs in its document, and whether it did before."""
    _, first, inverse, number = np.unique(mixed(prints + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True, return_counts=True)
    return number[inverse], np.arange(len(prints)) != first[inverse]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """COUNTS and RATES of each text, as columns."""
    data, offsets = byte_column(texts)
    n, doc = len(offsets) - 1, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    words = find_words(data, offsets, SPACED)
    prints = Fingerprints(data)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]).astype(float)
    kind = lambda chars: np.isin(np.arange(256), list(chars))[data]
    letters = (data & 0xC0) != 0x80

    lines = find_words(data, offsets, np.arange(256) != 10)
    of_line = np.repeat(np.arange(n), lines.counts)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    repeated = _again(of_line[filled], prints(lines.start, lines.end)[filled])[1]

    of_word = np.repeat(np.arange(n), words.counts)
    names = prints(words.start, words.end)
    fives = Fingerprints(names).windows(5)
    at = np.flatnonzero(of_word[: len(fives)] == of_word[4:][: len(fives)])
    at = at[_again(of_word[at], fives[at])[0] > 1]
    marks = np.zeros(len(of_word) + 1, np.int32)
    marks[at] += 1
    marks[at + 5] -= 1

    n_words = words.counts.astype(float)
    word_chars = total(letters & SPACED[data])
    counts = [n_words, word_chars, total(kind(SYMBOLS)), np.bincount(of_line[filled][repeated], minlength=n), np.bincount(of_word[np.cumsum(marks[:-1]) > 0], minlength=n)]
    some, n_lines = np.maximum(n_words, 1), np.maximum(np.bincount(of_line[filled], minlength=n), 1)
    distinct = n_words - np.bincount(of_word[_again(of_word, names)[1]], minlength=n)
    chars = np.maximum(word_chars, 1)
    rates = [word_chars / some, counts[2] / some, counts[3] / n_lines, counts[4] / some, total(kind(range(65, 91))) / chars, total(kind(range(48, 58))) / chars, total(kind(b".,;:!?'\"()-")) / some, distinct / some, n_words / n_lines]
    return np.column_stack([*counts, *rates]) if len(doc) or n else np.zeros((0, len(COUNTS) + len(RATES)))


def batch_statistics(texts: pa.Array) -> np.ndarray:
    """`text_statistics` of a whole batch, taken in steps that bound its arrays."""
    return np.concatenate([*(text_statistics(texts[rows]) for rows in cuts(texts, STEP_BYTES)), np.zeros((0, len(COUNTS) + len(RATES)))])


def _struct(found: np.ndarray, names: list[str]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(found[:, i].astype(np.int64 if c in COUNTS else float)) for i, c in enumerate(names)], names)


def _fields(names: list[str]) -> StructType:
    return StructType([StructField(c, LongType() if c in COUNTS else DoubleType()) for c in names])


@F.arrow_udf(_fields(COUNTS + RATES))
def statistics(text: pa.Array) -> pa.Array:
    """All statistics of each whole text; null counts as empty."""
    return _struct(batch_statistics(text), COUNTS + RATES)


def _grow(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, falling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree: feature, bin cut and value of each node. Falling features pass bounds to their branches."""
    size = 2 ** (DEPTH + 1) - 1
    feature, cut, value = np.zeros(size, int), np.full(size, BINS), np.zeros(size)
    low, high = np.full(size, -np.inf), np.full(size, np.inf)
    node, columns = np.zeros(len(slope), int), np.arange(binned.shape[1])
    best = lambda g, h: g / (h + 1.0)
    for i in range(size):
        here = node == i
        g, h = slope[here].sum(), bend[here].sum()
        value[i] = np.clip(best(g, h), low[i], high[i])
        if 2 * i + 2 >= size:
            continue
        left, right = 2 * i + 1, 2 * i + 2
        low[[left, right]], high[[left, right]] = low[i], high[i]
        value[[left, right]] = value[i]
        if here.sum() < 2 * LEAST:
            node[here] = left
            continue
        slot = (binned[here] + columns * BINS).ravel()
        gs, hs, ns = (np.cumsum(np.bincount(slot, np.repeat(x, len(columns)), minlength=len(columns) * BINS).reshape(-1, BINS), axis=1) for x in (slope[here], bend[here], np.ones(here.sum())))
        a, b = np.clip(best(gs, hs), low[i], high[i]), np.clip(best(g - gs, h - hs), low[i], high[i])
        gain = gs * a - (hs + 1) * a**2 / 2 + (g - gs) * b - (h - hs + 1) * b**2 / 2
        gain[(ns < LEAST) | (here.sum() - ns < LEAST) | (falling[:, None] & (b > a))] = -np.inf
        f, c = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[f, c] <= g * value[i] - (h + 1) * value[i] ** 2 / 2 + 1e-9:
            node[here] = left
            continue
        feature[i], cut[i] = f, c
        if falling[f]:
            middle = (a[f, c] + b[f, c]) / 2
            low[left], high[right] = middle, middle
        node[here] = np.where(binned[here, f] <= c, left, right)
    return feature, cut, value


def fit_trees(x: np.ndarray, y: np.ndarray, falling: np.ndarray) -> Trees:
    """Boosts trees on the logistic loss; without labels every text scores one half and passes."""
    if len(y) == 0:
        none = np.zeros((0, 2 ** (DEPTH + 1) - 1))
        return Trees(none.astype(int), none, none, 0.0, 0.0)
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(x.shape[1])])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin, grown = np.full(len(y), base), []
    for _ in range(TREES):
        p = logistic(margin)
        feature, cut, value = _grow(binned, y - p, p * (1 - p), falling)
        cuts = np.where(cut < BINS - 1, edges[np.minimum(cut, BINS - 2), feature], np.inf)
        grown.append((feature, cuts, RATE * value))
        margin += _leaves(*(a[None] for a in grown[-1]), x)
    trees = Trees(*(np.array([t[i] for t in grown]) for i in range(3)), base, 0.0)
    good = predict(trees, x[y == 1])
    return trees._replace(threshold=min(0.5, float(np.quantile(good, 1 - KEEP_GOOD))) if len(good) else 0.0)


def _leaves(feature: np.ndarray, cut: np.ndarray, value: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sum of all trees' leaves for each row."""
    tree, node = np.arange(len(feature)), np.zeros((len(x), len(feature)), int)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (np.take_along_axis(x, feature[tree, node], 1) > cut[tree, node])
    return value[tree, node].sum(axis=1)


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    return logistic(trees.base + _leaves(trees.feature, trees.cut, trees.value, x))


def judge(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds `verdict` to docs: a struct of COUNTS, base_failed, score and kept.

    base_failed: under 10 words, or over a fifth of them in five-word runs that
    the text repeats. Others are kept if the trees give them no less than the
    threshold, which all but a few of the sampled good documents reach.
    """
    sample = labelled_rows(docs.select(key, text), labels.select(key, label), [label], SAMPLE_ROWS, key)
    seen = sample.select(key, label, statistics(text).alias("stats")).select(key, label, "stats.*").toPandas().sort_values([key, *COUNTS])
    trees = fit_trees(seen[RATES].to_numpy(float), seen[label].to_numpy(float), np.isin(RATES, FALLING))

    # One function does both steps, so that a task keeps one Python process and sends it each text once.
    @F.arrow_udf(_fields([*COUNTS, "score"]))
    def scored(text: pa.Array) -> pa.Array:
        found = batch_statistics(text)
        return _struct(np.column_stack([found[:, : len(COUNTS)], predict(trees, found[:, len(COUNTS) :])]), [*COUNTS, "score"])

    found = lambda name: F.col("_scored")[name]
    failed = (found("n_words") < 10) | (100 * found("n_repeat_words") > 20 * found("n_words"))
    kept = ~failed & (found("score") >= trees.threshold)
    verdict = F.struct(*(found(c).alias(c) for c in COUNTS), failed.alias("base_failed"), kept.alias("kept"), found("score").alias("score"))
    return docs.withColumn("_scored", scored(text)).withColumn("verdict", verdict).drop("_scored")


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of each document."""
    return judge(docs.select("doc_id", "text"), labels).select("doc_id", "verdict.*")
