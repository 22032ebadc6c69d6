"""Removes long word passages that an earlier document has, over a compacted de Bruijn graph.

Token k-mers are the graph's edges, here all runs of `length` words. Edges that
hold the same seed follow each other in a document: the seed of an edge is the
short run inside it with the smallest fingerprint. They form a path, one for
about twenty words, and only paths whose seed several documents have matter.

Where documents agree on a whole path it has no branches, and a join gives all of
it to the first document that has it, its source. Where they share a seed but
not the path, the graph branches. There, and only in the first document of each
path, the edges are taken apart and matched one by one. Spans that go on at the
same distance from their place in the source are one span.

A key that very many rows hold is matched in the task where each row is, so that
no task gets all of its rows. Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.text import SPACED, Fingerprints, Words, byte_column, find_words, pieces
from cinemetric.session import run_dir

SEED_WORDS = 12
#: A key is matched where its rows are if more than one row in so many holds it; there are fewer such keys than that.
OFTEN = 1_000


def _least_at(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each run of `width` values is, the first of equal ones, by start of the run."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        a, b = at[: len(at) - step], at[step:]
        at, done = np.where(values[b] < values[a], b, a), done + step
    return at


class _Graph:
    """Edges and paths of a batch of documents, by the position of their first word."""

    def __init__(self, batch: pa.RecordBatch, length: int) -> None:
        data, offsets = byte_column(batch["text"])
        self.batch, self.length, self.words = batch, length, find_words(data, offsets, SPACED)
        self.prints = Fingerprints(Fingerprints(data)(self.words.start, self.words.end))

    def paths(self) -> pa.RecordBatch:
        """Each path with its seed, first edge and number of further edges."""
        runs, n = self.prints.windows(SEED_WORDS), max(0, len(self.words.start) - self.length + 1)
        ends = np.repeat(self.words.first[1:], self.words.counts)[:n]
        edges = np.flatnonzero(np.arange(n) + self.length <= ends)
        seed = _least_at(runs, self.length - SEED_WORDS + 1)[edges] if n else edges
        new = np.flatnonzero(np.diff(seed, prepend=-1))
        first, last = edges[new], edges[np.append(new[1:], len(edges))[: len(new)] - 1]
        return self._rows(first, seed=runs[seed[new]].view(np.int64), path=self.prints(first, last + self.length).view(np.int64), more=(last - first).astype(np.int32))

    def edges(self) -> pa.RecordBatch:
        """The edges of the paths that the batch names."""
        first, more = _positions(self.words, self.batch["starts"]), self.batch["more"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        before = np.cumsum(more + 1) - more - 1
        at = np.repeat(first - before, more + 1) + np.arange((more + 1).sum())
        return self._rows(at, edge=self.prints(at, at + self.length).view(np.int64))

    def _rows(self, at: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        doc = np.searchsorted(self.words.first, at, "right") - 1
        whose = {c: self.batch[c].take(pa.array(doc)) for c in ("key", "version")}
        return pa.RecordBatch.from_pydict({**columns, **whose, "start": (at - self.words.first[doc]).astype(np.int32)})


def _positions(words: Words, column: pa.Array) -> np.ndarray:
    """Positions in the batch from lists of positions in each document."""
    flat = column.fill_null([]) if column.null_count else column
    counts = flat.value_lengths().to_numpy(zero_copy_only=False)
    return flat.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses each text, which halves what is shuffled; null becomes empty."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in pieces(batches, "text"):
        data, offsets = byte_column(batch["text"])
        packed = [packer.compress(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_pydict({"key": batch["key"], "version": batch["version"], "packed": pa.array(packed, pa.binary())})


def _unpack(batches: Iterator[pa.RecordBatch], limit: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The rows with their texts again, in batches of about `limit` compressed bytes."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        upto = np.cumsum(np.append(0, pc.binary_length(batch["packed"]).to_numpy(zero_copy_only=False)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(upto, upto[row] + limit, "right")) - 1)
            some = batch.slice(row, end - row)
            texts = pa.array([unpacker.decompress(x.as_buffer()) for x in some["packed"]], pa.large_binary())
            yield some.drop_columns(["packed"]).append_column("text", texts.cast(pa.large_string()))
            row = end


def _matched(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Adds `found` to rows: what table has for their value of column, or null.

    table has one row per value, with n, the number of rows that hold it.
    """
    table = _kept_table(table)
    often = F.col("n") * OFTEN > (table.agg(F.sum("n")).first()[0] or 0)
    found = F.struct(*table.columns)
    near = F.broadcast(table.where(often).select(column, found.alias("near")))
    far = table.where(~often).select(F.col(column).alias("place"), found.alias("far"))
    # Rows that have met their match go to any task.
    place = F.when(F.col("near").isNull(), F.col(column)).otherwise(F.xxhash64(*rows.columns))
    met = rows.join(near, column, "left").withColumn("place", place).drop(column).join(far, "place", "left")
    return met.withColumn("found", F.coalesce("near", "far")).withColumn(column, F.coalesce(f"near.{column}", "place")).drop("near", "far", "place")


def _kept_table(table: DataFrame) -> DataFrame:
    """The table written to the shared folder, which takes less room there than a checkpoint."""
    path = run_dir(table.sparkSession, "word_graph")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _first(*more: Column) -> tuple[Column, ...]:
    """Aggregates of rows that share a fingerprint: their first document and place, last document and number."""
    return F.min(F.struct("key", "start")).alias("first"), F.max("key").alias("last"), F.count(F.lit(1)).alias("n"), *more


def earlier_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """One row per row of docs: key, n_words, the spans of edges, and the kept words.

    Words are maximal runs without white space. A word goes if a window of
    `length` words covers it whose words also stand in a row with a smaller
    key; windows are judged on the input. A span (start, upto, source, source_start)
    holds the first words of its first and last window, and where it stands in the source. Null and empty texts, and those
    under `length` words, lose nothing; rows with equal keys don't affect each
    other. The key must not be null. Kept words are joined by one space.
    """
    docs = docs.select(F.col(key).alias("key"), F.hash(text).alias("version"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    whose = f"key {kind}, version int, start int"

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_Graph(batch, length).paths() for batch in pieces(batches, "text"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_Graph(batch, length).edges() for batch in pieces(_unpack(b.filter(b["starts"].is_valid()) for b in batches), "text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(_unpack(batches), "text"):
            data, offsets = byte_column(batch["text"])
            words = find_words(data, offsets, SPACED)
            n, first = len(words.start), words.first
            marks = np.zeros(n + 1, np.int32)
            np.add.at(marks, _positions(words, batch["starts"]), 1)
            np.add.at(marks, _positions(words, batch["uptos"]) + length, -1)
            gone = np.cumsum(marks[:-1]) > 0
            size = (words.end - words.start)[~gone]
            sums = np.concatenate([[0], np.cumsum(size + 1)])
            out, inside = np.full(sums[-1], 0x20, np.uint8), np.ones(sums[-1], bool)
            inside[sums[1:] - 1] = False
            copied = np.zeros(len(data) + 1, np.int32)
            np.add.at(copied, words.start[~gone], 1)
            np.add.at(copied, words.end[~gone], -1)
            out[inside] = data[np.cumsum(copied[:-1]) > 0]
            left = np.concatenate([[0], np.cumsum(~gone)])[first]
            kept = [out[a : max(a, b - 1)].tobytes() for a, b in zip(sums[left[:-1]], sums[left[1:]], strict=True)]
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "n_words": words.counts, "n_removed": words.counts - np.diff(left), "spans": batch["spans"], "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    on = ["key", "version"]
    names = ["seed", "path", "more", "key", "version", "start"]
    every = docs.mapInArrow(paths, f"seed bigint, path bigint, more int, {whose}")
    seeds = every.groupBy("seed").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    shared = _kept_table(_matched(every, seeds.select("seed", "n"), "seed").where("found IS NOT NULL").select(*names))

    # Documents that agree on a path form one; a seed with paths that began in different documents is a branch.
    whole = _kept_table(shared.groupBy("path").agg(*_first(F.first("seed").alias("seed"))))
    forks = whole.groupBy("seed").agg(F.min("first.key").alias("low"), F.max("first.key").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    known = _matched(whole, forks.select("seed", "n"), "seed").select("path", "first", "n", F.col("found").isNotNull().alias("forks"))
    placed = _kept_table(_matched(shared.drop("seed"), known, "path").where("found.first.key < key OR found.forks"))
    span = lambda rows, more: rows.where("found.first.key < key").select(*on, "start", (F.col("start") + more).alias("upto"), F.col("found.first.key").alias("source"), F.col("found.first.start").alias("source_start"))

    # Two left joins have the same left side, so Spark shuffles the texts once for both.
    packed = docs.mapInArrow(_pack, f"key {kind}, version int, packed binary")
    parted = placed.where("found.first.key = key").groupBy(*on).agg(F.collect_set(F.struct("start", "more")).alias("parts"))
    single = packed.join(parted, on, "left").select("key", "version", "packed", F.col("parts.start").alias("starts"), F.col("parts.more").alias("more")).mapInArrow(edges, f"edge bigint, {whose}")
    sources = single.groupBy("edge").agg(*_first()).where("first.key < last").select("edge", "first", "n")
    spans = span(placed, F.col("more")).union(span(_matched(single, sources, "edge"), F.lit(0)))

    line = Window.partitionBy(*on, "source", F.col("source_start") - F.col("start")).orderBy("start", "upto")
    reached = F.max("upto").over(line.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("start") <= F.col("reached") + 1, 0).otherwise(1)).over(line)
    joined = spans.withColumn("reached", reached).withColumn("number", number).groupBy(*on, "source", (F.col("source_start") - F.col("start")).alias("shift"), "number").agg(F.min("start").alias("start"), F.max("upto").alias("upto"))
    spans = joined.groupBy(*on).agg(F.collect_list(F.struct("start", "upto", "source", (F.col("start") + F.col("shift")).alias("source_start"))).alias("spans"))
    marked = packed.join(spans, on, "left").select("key", "packed", "spans", F.col("spans.start").alias("starts"), F.col("spans.upto").alias("uptos"))
    out = marked.mapInArrow(remove, f"key {kind}, n_words bigint, n_removed bigint, spans array<struct<start:int,upto:int,source:{kind},source_start:int>>, kept string")
    return out.withColumnRenamed("key", key)


def earlier_passages_report(docs: DataFrame) -> DataFrame:
    """Digest of `earlier_passages`: words, removed words and a checksum of the kept text."""
    return earlier_passages(docs.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
