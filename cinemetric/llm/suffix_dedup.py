"""Removes long byte strings that occur more than once, by prefix-free parsing.

A rolling hash over `TRIGGER` bytes cuts every text into phrases. Triggers
depend on those bytes alone, so equal strings are cut alike wherever they
stand. The distinct phrases are the dictionary; the sequence of phrases is the
parse, and a parse suffix is taken as far as it takes to reach the sought
length. Sorting dictionary, parse suffixes and the remaining text suffixes by
fingerprint gives sorted suffix arrays in which equal prefixes are neighbours;
duplicates need no lexicographic order, so texts never move to be compared.

1. A phrase that occurs once rules out every string that holds it. A parse
   suffix that occurs again settles every string inside it.
2. Only strings left open (at the edges of repeated passages) are looked up
   one by one, and of each repeated passage one copy, its first, is entered.
   A passage in a third of all documents therefore costs one entry.

Texts are dealt once into blocks of bounded size by a hash of their key; all
that blocks exchange are sorted fingerprints, cut into ranges. Fingerprints
have 64 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.text import Fingerprints, byte_column, lists

TRIGGER = 8
#: One position in 32 starts a phrase.
SPACING = 5
BLOCK_BYTES = 3 << 20
_SENT = "range int, block int, prints binary"
_REPLY = "block int, range int, again binary, first binary"


def block_count(docs: DataFrame, text: str = "text") -> int:
    total = docs.agg(F.sum(F.octet_length(text))).first()[0]
    return max(1, math.ceil((total or 0) / BLOCK_BYTES))


def _ordered(table: pa.Table) -> pa.Table:
    """Rows of a block in an order that doesn't depend on how they arrived."""
    return table.sort_by([("key", "ascending"), ("text", "ascending")])


class _Parse:
    """Phrases and parse suffixes of the texts of a block."""

    def __init__(self, table: pa.Table, length: int) -> None:
        self.data, self.offsets = byte_column(table["text"])
        self.length, n = length, len(self.data)
        prints = Fingerprints(self.data)
        ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        hits = np.flatnonzero(prints.windows(TRIGGER) >> np.uint64(64 - SPACING) == 0)
        hits = hits[hits + TRIGGER <= ends[hits]]
        self.at, self.doc_end = hits, ends[hits]
        following = np.append(hits[1:], n)
        self.whole = following + TRIGGER <= self.doc_end
        self.phrase_end = np.minimum(following + TRIGGER, self.doc_end)
        reach = np.searchsorted(hits, hits + length - TRIGGER)
        self.suffix_end = np.append(hits, n)[reach] + TRIGGER
        self.long = self.suffix_end <= self.doc_end
        self.phrases = prints(hits, self.phrase_end)[self.whole]
        self.suffixes = ~prints(hits[self.long], self.suffix_end[self.long])
        self.strings = prints.windows(length)
        self.fits = np.arange(len(self.strings)) + length <= ends[: len(self.strings)]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct fingerprints of phrases and suffixes, where each occurs first, its number and how often."""
        return np.unique(np.concatenate([self.phrases, self.suffixes]), return_index=True, return_inverse=True, return_counts=True)

    def covered(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of strings that lie inside the chosen parse suffixes."""
        marks = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(marks, self.at[self.long][chosen], 1)
        np.add.at(marks, self.suffix_end[self.long][chosen] - self.length + 1, -1)
        return np.cumsum(marks)[: len(self.strings)] > 0

    def settle(self, again: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts known to repeat, and those to look up or enter; the flags are per entry."""
        _, index, inverse, counts = self.entries()
        again, n = again | (counts > 1), len(self.phrases)
        owner = np.zeros(len(inverse), bool)
        owner[index] = first
        known = self.covered(again[inverse[n:]])
        owned = self.covered(again[inverse[n:]] & owner[n:])
        once = np.zeros(len(self.at) + 1, np.int64)
        once[1:][self.whole] = ~again[inverse[:n]]
        once = np.cumsum(once)
        begun, over = (np.zeros(len(self.data) + self.length + 1, np.int32) for _ in range(2))
        begun[self.at + 1] = 1
        np.add.at(over, self.phrase_end, 1)
        m = len(self.strings)
        begun, over = np.cumsum(begun)[:m], np.cumsum(over)[self.length : self.length + m]
        single = once[np.maximum(begun, over)] > once[begun]
        return known, self.fits & ~single & (owned | ~known)


def _pack(prints: np.ndarray) -> bytes:
    """Sorted fingerprints as byte planes of their steps, whose upper planes are zero and compress away."""
    return np.diff(prints, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _send(table: pa.Table, block: int, prints: np.ndarray, ranges: int) -> pa.Table:
    """Cuts sorted fingerprints into the given number of value ranges."""
    cuts = np.searchsorted(prints, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    parts = [(i, _pack(x)) for i, x in enumerate(np.split(prints, cuts)) if len(x)]
    return pa.table({"range": pa.array([i for i, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()), "prints": pa.array([x for _, x in parts], pa.binary())})


def _compare(table: pa.Table) -> pa.Table:
    """Sorts the fingerprints of a range: which stand in several blocks, and in which block first."""
    table = table.sort_by("block")
    sent = [_unpack(x) for x in table["prints"]]
    every = np.concatenate(sent)
    order = np.argsort(every, kind="stable")
    new = np.append(True, np.diff(every[order]) > 0)
    again, first = np.empty(len(every), bool), np.empty(len(every), bool)
    first[order] = new
    again[order] = ~(new & np.append(new[1:], True))
    cuts = np.cumsum([len(x) for x in sent])[:-1]
    packed = [pa.array([np.packbits(x).tobytes() for x in np.split(flags, cuts)], pa.binary()) for flags in (again, first)]
    return pa.table({"block": table["block"], "range": table["range"], "again": packed[0], "first": packed[1]})


def _flags(replies: pa.Table, prints: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers to `_send` in the order of the fingerprints."""
    cuts = np.searchsorted(prints, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    sizes = np.diff(np.concatenate([[0], cuts, [len(prints)]]))
    replies = replies.sort_by("range")
    out = []
    for name in ("again", "first"):
        bits = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=sizes[r.as_py()]) for x, r in zip(replies[name], replies["range"], strict=True)]
        out.append(np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool))
    return out[0], out[1]


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per row of docs: key, n_bytes, the removed runs (starts, ends) and the kept bytes.

    Each byte covered by a string of `length` bytes that also starts anywhere
    else, in the same text included, is removed; strings never cross texts, and
    all are judged on the input. Null and empty texts have no bytes. Repeated
    keys stay separate rows. An empty table gives an empty table.
    """
    ranges = block_count(docs, text)
    docs = docs.select(F.pmod(F.xxhash64(key, F.length(text)), F.lit(ranges)).cast("int").alias("block"), F.col(key).alias("key"), F.col(text).alias("text"))
    blocks = docs.groupBy("block")

    def parse(group: tuple, table: pa.Table) -> pa.Table:
        return _send(table, group[0].as_py(), _Parse(_ordered(table), length).entries()[0], ranges)

    def look_up(group: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        texts = _Parse(_ordered(table), length)
        known, opened = texts.settle(*_flags(replies, texts.entries()[0], ranges))
        return _send(table, group[0].as_py(), np.unique(texts.strings[opened]), ranges)

    def remove(group: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        table = _ordered(table)
        texts = _Parse(table, length)
        pick = lambda turn: replies.filter(pa.compute.equal(replies["turn"], turn))
        repeats, opened = texts.settle(*_flags(pick(1), texts.entries()[0], ranges))
        prints, inverse, counts = np.unique(texts.strings[opened], return_inverse=True, return_counts=True)
        repeats[opened] |= (_flags(pick(2), prints, ranges)[0] | (counts > 1))[inverse]
        marks = np.zeros(len(texts.data) + 1, np.int32)
        marks[: len(repeats)] += repeats
        marks[length : length + len(repeats)] -= repeats[: len(marks) - length]
        gone = np.cumsum(marks[:-1]) > 0
        offsets = texts.offsets
        edge = np.concatenate([[False], gone, [False]])
        opens, closes = edge[1:-1] & ~edge[:-2], edge[1:-1] & ~edge[2:]
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(gone))]
        opens[inner], closes[inner - 1] = gone[inner], gone[inner - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first = np.searchsorted(start, offsets)
        base = np.repeat(offsets[:-1], np.diff(first))
        kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.table({"key": table["key"], "n_bytes": np.diff(offsets), "starts": lists(start - base, first, pa.int64()), "ends": lists(end - base, first, pa.int64()), "kept": pa.array(kept, pa.binary())})

    compare = lambda sent: sent.groupBy("range").applyInArrow(_compare, _REPLY)
    phrases = compare(blocks.applyInArrow(parse, _SENT))
    strings = compare(blocks.cogroup(phrases.groupBy("block")).applyInArrow(look_up, _SENT))
    replies = phrases.withColumn("turn", F.lit(1)).union(strings.withColumn("turn", F.lit(2)))
    kind = docs.schema["key"].dataType.simpleString()
    out = blocks.cogroup(replies.groupBy("block")).applyInArrow(remove, f"key {kind}, n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary")
    return out.withColumnRenamed("key", key)


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """Digest of `repeated_spans`: bytes, removed bytes and runs, and a checksum of what is kept."""
    spans = repeated_spans(docs.select("doc_id", "text"))
    return spans.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
