"""Packs documents into training windows next to others that share their rare words.

Documents are dealt to shards of bounded size by a hash of their key. Each shard
has an inverted index of its token ids with BM25 weights. A document opens a
window as its seed, and the index returns unused documents that resemble it, best
first, which fill the window. The last one is cut where the window ends, and the
rest of it is the next seed.

Every window is full. What remains of a shard goes to shorter sequences, each a
power of two long, so nothing is padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.encoding import encoder
from cinemetric.llm.text import lists, pieces
from cinemetric.llm.token_files import checksum

#: Bytes of text that one index covers, on average.
SHARD_BYTES = 12 << 20
#: A seed is looked up by its terms of most weight.
QUERY_TERMS = 32
#: BM25's saturation of repeated terms, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


class Index:
    """Inverted index of documents; those of document i are ids[first[i]:first[i + 1]]."""

    def __init__(self, ids: np.ndarray, first: np.ndarray) -> None:
        size, span = np.diff(first), int(ids.max(initial=0)) + 1
        self.n = len(size)
        pairs, times = np.unique(np.repeat(np.arange(self.n), size) * span + ids, return_counts=True)
        document, term = pairs // span, pairs % span
        holders = np.bincount(term, minlength=span)
        rarity = np.log1p((self.n - holders + 0.5) / (holders + 0.5))[term]
        held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * size / max(1.0, size.mean() if self.n else 0))[document]
        weight = rarity * times * (SATURATION + 1) / (times + held_back)
        by_term = np.argsort(term, kind="stable")
        self.document, self.weight = document[by_term], weight[by_term]
        self.posting = np.append(0, np.cumsum(holders))
        shared = holders[term] > 1
        document, term, weight = document[shared], term[shared], weight[shared]
        self.terms = term[np.lexsort([term, -weight, document])]
        self.of = np.searchsorted(document, np.arange(self.n + 1))

    def neighbours(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share terms with the seed, the most alike first."""
        terms = self.terms[self.of[seed] : min(self.of[seed + 1], self.of[seed] + QUERY_TERMS)]
        if len(terms) == 0:
            return terms
        found = np.concatenate([np.arange(self.posting[t], self.posting[t + 1]) for t in terms])
        score = np.bincount(self.document[found], self.weight[found], self.n) * free
        return np.argsort(-score, kind="stable")[: np.count_nonzero(score)]


def capacities(total: int, window: int) -> list[int]:
    """Lengths of sequences that hold `total` tokens without padding: full windows, then powers of two."""
    rest = total % window
    return [window] * (total // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def fill(size: np.ndarray, neighbours: Callable[[int, np.ndarray], np.ndarray], window: int) -> np.ndarray:
    """Rows of document, start, length, sequence and offset that use each token of each document once."""
    free, done = size > 0, np.zeros(len(size), np.int64)
    unused = (i for i in range(len(size)) if free[i])
    out, seed = [], None
    for sequence, room in enumerate(capacities(int(size.sum()), window)):
        offset = 0
        seed = next(unused) if seed is None else seed
        free[seed] = False
        for document in chain([seed], (i for i in neighbours(seed, free) if offset < room), unused):
            free[document] = False
            length = min(room - offset, int(size[document] - done[document]))
            out.append((document, done[document], length, sequence, offset))
            done[document] += length
            offset += length
            if offset == room:
                break
        seed = document if done[document] < size[document] else None
    return np.array(out, np.int64).reshape(-1, 5)


def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins a task's batches to shards of bounded size, so that an index covers many documents."""
    waiting, size = [], 0
    for batch in pieces(batches, "text", SHARD_BYTES):
        if waiting and size + batch.nbytes > 2 * SHARD_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield pa.concat_batches(waiting)


def pack_documents(docs: DataFrame, file: str, end_id: int, window: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, start, doc_tokens, sequence_id, offset in the sequence, ids and ids_crc32.

    file: a tokenizers file that every machine can read. end_id closes each
    document, so null and empty texts have that id alone. A document longer
    than a window goes on in the next one. Rows that share a key are documents
    of their own. Extra columns are ignored, and reruns pack alike.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shards = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 32
        for batch in shards_of(batches):
            ids, first = encoder(file)(batch["text"])
            size = np.diff(first) + 1
            document, start, length, sequence, offset = fill(size, Index(ids, first).neighbours, window).T
            closed = np.insert(ids, first[1:], end_id)
            upto = np.append(0, np.cumsum(length))
            at = np.arange(upto[-1]) + np.repeat((first[:-1] + np.arange(len(size)))[document] + start - upto[:-1], length)
            packed = closed[at]
            sums = pa.array([checksum(packed[a:b]) for a, b in zip(upto[:-1], upto[1:], strict=True)], pa.int64())
            yield pa.RecordBatch.from_pydict({"key": batch["key"].take(pa.array(document)), "start": start, "doc_tokens": size[document], "sequence_id": sequences + sequence, "offset": offset, "ids": lists(packed.astype(np.int32), upto, pa.int32()), "ids_crc32": sums})
            sequences += int(sequence.max(initial=-1)) + 1

    kind = docs.schema["key"].dataType.simpleString()
    dealt = docs.repartition(shards, F.xxhash64("key")).sortWithinPartitions(F.xxhash64("key"), "key", F.xxhash64("text"))
    return dealt.mapInArrow(run, f"key {kind}, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids array<int>, ids_crc32 bigint").withColumnRenamed("key", key)


def packing_report(docs: DataFrame, file: str, end_id: int = 2) -> DataFrame:
    """Where each piece of each document went, with its length and a checksum of its ids."""
    packed = pack_documents(docs.select("doc_id", "text"), file, end_id)
    return packed.select("doc_id", "start", F.size("ids").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset")
