"""Finds stretches of text that repeat the same words over and over, and collapses them.

A run has a period: words that far apart are the same. Any long enough run
covers a point of a regular grid for its period, so for each period only the
grid points are tried. From a point, the run is extended both ways by asking how
far the words from two positions on agree.

That question is answered from a difference cover, a few of every thirteen
positions. Only suffixes that start there are sorted. From any two positions, at
most twelve steps lead to two sorted suffixes, and the smallest common prefix
between these in sorted order, from a sparse table, gives the rest.

All documents of a batch are worked on at once, and a document is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.text import SPACED, Fingerprints, Words, byte_column, find_words, pieces

#: Any difference of two positions, modulo COVER, is one between two members of the cover.
COVER = 13
MEMBERS = np.isin(np.arange(COVER), [0, 1, 3, 9])
#: Steps from positions a and b, modulo COVER, after which both are in the cover.
STEPS = np.array([[next(h for h in range(COVER) if MEMBERS[(a + h) % COVER] and MEMBERS[(b + h) % COVER]) for b in range(COVER)] for a in range(COVER)])
#: Grid points that are tried at once.
POINTS = 1 << 20


class Extensions:
    """Tells how many words agree from two positions of one document on.

    words: word numbers from 1, documents one after another, with at least
    COVER zeros after each.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        position = np.arange(len(words))
        self.sample = np.flatnonzero(MEMBERS[position % COVER] & (words > 0))
        self.place = np.full(len(words) + 1, -1)
        self.place[self.sample] = np.arange(len(self.sample))
        document = np.cumsum(np.diff(words > 0, prepend=False) & (words > 0))[self.sample]
        order, levels = self._sorted(document)
        self.rank = levels[-1]
        self._fill_table(order, levels, document)

    def _sorted(self, document: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Order of the sampled suffixes by document and words, and their ranks by the first 13, 26, 52 ... words."""
        bits = max(1, int(self.words.max(initial=0)).bit_length())
        keys = [document]
        for low in range(0, COVER, 63 // bits):
            key = np.zeros(len(self.sample), np.int64)
            for step in range(low, min(COVER, low + 63 // bits)):
                key = key << bits | self.words[self.sample + step]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        differs = np.ones(len(order), bool)
        differs[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        levels, width = [], COVER
        while True:
            rank = np.empty(len(order), np.int64)
            rank[order] = np.maximum.accumulate(np.where(differs, np.arange(len(order)), 0))
            levels.append(rank)
            slots = np.flatnonzero(~differs | ~np.append(differs[1:], True))
            if len(slots) == 0:
                return order, levels
            # Equal beginnings hold no end of the document, so what follows them still belongs to it.
            tied = order[slots]
            after = self.place[self.sample[tied] + width]
            follows = np.where(after < 0, -1, rank[after])
            again = np.lexsort([follows, rank[tied]])
            order[slots] = tied = tied[again]
            follows = follows[again]
            differs[slots[1:]] = (follows[1:] != follows[:-1]) | (rank[tied[1:]] != rank[tied[:-1]])
            width *= 2

    def _fill_table(self, order: np.ndarray, levels: list[np.ndarray], document: np.ndarray) -> None:
        """Row k holds the smallest common prefix of neighbours over 2^k places in sorted order."""
        a, b = self.sample[order[:-1]], self.sample[order[1:]]
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            i, j = self.place[a + common], self.place[b + common]
            common += np.where((i >= 0) & (j >= 0) & (levels[level][i] == levels[level][j]), COVER << level, 0)
        same = np.ones(len(a), bool)
        for _ in range(COVER):
            same &= (self.words[a + common] == self.words[b + common]) & (self.words[a + common] > 0)
            common += same
        row = np.append(np.zeros(min(1, len(order)), np.int32), common.astype(np.int32))
        self.table = [row]
        for k in range(int(np.bincount(document).max(initial=1)).bit_length() - 1):
            row = np.append(np.minimum(row[: len(row) - (1 << k)], row[1 << k :]), row[max(0, len(row) - (1 << k)) :])
            self.table.append(row)
        self.table = np.array(self.table)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from a and b on, two different positions of one document."""
        steps = STEPS[a % COVER, b % COVER]
        reach, same = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for step in range(COVER - 1):
            same &= (step >= steps) | (self.words[a + step] == self.words[b + step])
            reach += same & (step < steps)
        i, j = self.place[a + steps], self.place[b + steps]
        known = np.flatnonzero(same & (i >= 0) & (j >= 0))
        i, j = self.rank[i[known]], self.rank[j[known]]
        low, high = np.minimum(i, j) + 1, np.maximum(i, j) + 1
        row = np.frexp(high - low)[1] - 1
        reach[known] += np.minimum(self.table[row, low], self.table[row, high - (1 << row)])
        return reach


def find_runs(numbers: np.ndarray, first: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """Document, start, length and smallest period of every run, in this order.

    numbers: word numbers from 1; those of document i are first[i] to first[i + 1].
    """
    size = np.diff(first)
    base = first[:-1] + COVER * np.arange(1, len(first))
    words = np.zeros(len(numbers) + COVER * len(first), np.int64)
    words[np.arange(len(numbers)) + np.repeat(base - first[:-1], size)] = numbers
    ahead, back = Extensions(words), Extensions(words[::-1])
    most = np.where(size >= min_length, size // min_repeats, 0)
    document = np.repeat(np.arange(len(size)), most)
    period = 1 + np.arange(len(document)) - np.repeat(np.cumsum(most) - most, most)
    # Words of a run that have an equal one a period later; as many in a row hold a grid point.
    step = np.maximum(min_length - period, (min_repeats - 1) * period)
    upto = np.cumsum(-(-(size[document] - period) // step))
    found, low = [np.zeros((3, 0), np.int64)], 0
    while low < len(document):
        done = upto[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(upto, done + POINTS, "right")))
        points = np.diff(upto[low:high], prepend=done)
        line = np.repeat(np.arange(low, high), points)
        a = base[document[line]] + step[line] * (np.arange(len(line)) - np.repeat(np.cumsum(points) - points, points))
        p = period[line]
        equal = words[a] == words[a + p]
        a, p = a[equal], p[equal]
        left = back(len(words) - a, len(words) - a - p)
        length = ahead(a, a + p) + left + p
        long = length >= np.maximum(min_length, min_repeats * p)
        found.append(np.unique(np.array([(a - left)[long], length[long], p[long]]), axis=1))
        low = high
    # A run also has the multiples of its period; rows are sorted, so the smallest comes first.
    start, length, p = np.unique(np.concatenate(found, axis=1), axis=1)
    smallest = np.diff(start, prepend=-1).astype(bool) | np.diff(length, prepend=-1).astype(bool)
    start, length, p = start[smallest], length[smallest], p[smallest]
    document = np.searchsorted(base, start, "right") - 1
    order = np.lexsort([p, start])
    return document[order], (start - base[document])[order], length[order], p[order]


def joined(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one space."""
    start, size = words.start[keep], (words.end - words.start)[keep] + 1
    upto = np.cumsum(size)
    text = np.append(data, np.uint8(0))[np.arange(upto[-1] if len(upto) else 0) + np.repeat(start - upto + size, size)]
    text[upto - 1] = 0x20
    edge = np.append(0, upto)[np.append(0, np.cumsum(keep))[words.first]]
    return pa.array([text[a : max(a, b - 1)].tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """One row per row of docs: key, runs (start, length, period, by start and period) and the collapsed text.

    Words are maximal runs without white space, numbered from 0. A run is a
    stretch of at least `min_length` words and `min_repeats` periods that can't
    be extended; its period is the smallest it has. Runs may overlap. The
    collapsed text leaves out the words of each run after its first period and
    joins the others by one space. Null, empty and short texts have no runs;
    equal rows and rows of one key are each judged by themselves. Words are
    compared by 64-bit fingerprints.
    """
    if min_repeats < 2 or min_length < 1:
        raise ValueError("a run has at least two periods and one word")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = byte_column(batch["text"])
            words = find_words(data, offsets, SPACED)
            numbers = np.unique(Fingerprints(data)(words.start, words.end), return_inverse=True)[1] + 1
            document, start, length, period = find_runs(numbers, words.first, min_length, min_repeats)
            dropped = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(dropped, words.first[document] + start + period, 1)
            np.add.at(dropped, words.first[document] + start + length, -1)
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            upto = np.searchsorted(document, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "runs": pa.ListArray.from_arrays(pa.array(upto, pa.int32()), runs), "collapsed": joined(data, words, np.cumsum(dropped[:-1]) == 0)})

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string").withColumnRenamed("key", key)


def runs_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most repeats, and checksums of all runs and of the collapsed text.

    Among runs with equally many repeats, the first counts, then that with the
    smallest period. Without a run, its four columns are null.
    """
    rated = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("top", F.array_max(rated))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
