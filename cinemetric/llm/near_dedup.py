"""Groups near-identical documents with tensored minhash tables.

Each text gets two small collections of minhash keys, `left` and `right`. Every
pair of a left and a right key is the key of a table, so 12 + 12 keys give 144
tables, for which plain banding would need 144 keys and as many minhashes.
The lower the share that links need, the more keys there are, so that a pair at
the limit is as rarely missed for every share. Keys that only one text has drop
out before the pairs are formed.

Texts with equal shingle sets are one node. Nodes that tables connect, directly
or through others, form a cluster. All pairs of a cluster are compared on their
full shingle sets, so every link that any table proposes is found. A large
cluster is cut into blocks, and a task compares two blocks as one matrix product
and returns one row per linked node, never one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.saving import saved
from cinemetric.llm.text import LOWER, SPACED, Fingerprints, byte_column, find_words, lists, pieces

#: Chance at most that no table holds a pair just at the limit.
MISSED = 1 / 3000
#: Minhashes in a key at most; there are fewer if a side would need more than MOST_KEYS keys.
HASHES = 4
MOST_KEYS = 20
#: Nodes and bytes of shingle sets in a block of a large cluster; a task holds two blocks.
BLOCK_NODES = 500
BLOCK_BYTES = 8 << 20


def key_shape(percent: int) -> tuple[int, int]:
    """Keys on each side and minhashes in a key, for links that need `percent` of the union in common."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    for hashes in range(HASHES, 0, -1):
        other = 1 - (percent / 100) ** hashes
        # A pair is found if it shares a key on both sides.
        keys = math.ceil(math.log(1 - math.sqrt(1 - MISSED)) / math.log(other)) if other else 1
        if keys <= MOST_KEYS:
            break
    return keys, hashes


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of each text, one after another, and where each text's begin."""
    data, offsets = byte_column(texts)
    data = LOWER[data]
    words = find_words(data, offsets, SPACED)
    prints = Fingerprints(Fingerprints(data)(words.start, words.end))
    full = prints.windows(size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        sets.append(np.unique(full[a : b - size + 1]) if b - a >= size else prints(np.array([a]), np.array([b])) if b > a else full[:0])
    return np.concatenate([*sets, full[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: number of shingles, fingerprint of their set (the node), and the left and right keys."""
    n_keys, hashes = key_shape(percent)
    factors = np.random.default_rng(7).integers(0, 1 << 63, 2 * n_keys * hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values, first = _shingles(batch["text"], size)
            some = np.flatnonzero(np.diff(first))
            least = np.array([np.minimum.reduceat(values * f, first[some]) for f in factors]) if len(some) else np.zeros((len(factors), 0), np.uint64)
            flat = np.ascontiguousarray(least.T).ravel()
            at = np.arange(0, len(flat), hashes)
            keys = Fingerprints(flat)(at, at + hashes).view(np.int64).reshape(-1, 2, n_keys)
            of = np.concatenate([[0], np.cumsum(np.diff(first) > 0)]) * n_keys
            node = Fingerprints(values)(first[:-1], first[1:]).view(np.int64)
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "version": batch["version"], "n_shingles": np.diff(first), "node": node, "left": lists(keys[:, 0].ravel(), of, pa.int64()), "right": lists(keys[:, 1].ravel(), of, pa.int64())})

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, version bigint, n_shingles bigint, node bigint, left array<bigint>, right array<bigint>")


def _tables(nodes: DataFrame) -> DataFrame:
    """Table keys that several nodes share: columns entry and node."""
    def side(name: str) -> DataFrame:
        keys = nodes.select("node", F.posexplode(name).alias(f"{name}_at", name))
        shared = keys.groupBy(f"{name}_at", name).agg(F.count("*").alias("n")).where("n > 1").drop("n")
        return keys.join(shared.hint("merge"), [f"{name}_at", name])

    pairs = side("left").join(side("right").hint("merge"), "node")
    entries = pairs.select("node", F.xxhash64("left_at", "left", "right_at", "right").alias("entry"))
    shared = entries.groupBy("entry").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("entry")
    return entries.join(shared.hint("merge"), "entry")


def _stars(tables: DataFrame) -> DataFrame:
    """Links a, b that connect all nodes of each table entry, in few different pairs.

    Every entry has a centre, its smallest node. A node is linked with the
    smallest centre it has, and that one with the node's other centres. Texts
    that are near copies of each other share centres, so their links stay about
    as many as the texts, where linking each node with all its centres would
    give up to one link per table. A node has no more centres than there are tables.
    """
    centres = tables.groupBy("entry").agg(F.min("node").alias("centre"))
    held = tables.join(centres.hint("merge"), "entry").groupBy("node").agg(F.collect_set("centre").alias("centres"))
    ends = F.array_union("centres", F.array("node"))
    return held.select(F.array_min("centres").alias("a"), F.explode(ends).alias("b")).where("a < b").distinct()


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that links lead to; links need `percent` of the union in common."""
    n, size = len(sets), np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = np.repeat(np.arange(n), size)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((n, n)), max(1, (1 << 22) // n)
    for low in range(0, int((count > 1).sum()), width):
        here = slice(*np.searchsorted(column, [low, low + width]))
        holds = np.zeros((n, column[here][-1] - low + 1), np.float32)
        holds[row[here], column[here] - low] = 1
        common += holds @ holds.T
    linked = (100 * common >= percent * (size[:, None] + size - common)) | np.eye(n, dtype=bool)
    first = np.arange(n)
    while True:
        near = np.where(linked, first, n).min(axis=1)
        if (near == first).all():
            return first
        first = near


def _links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links a, b that connect each group of linked nodes, from all pairs inside the clusters.

    sets has node, n_shingles and set; clusters has node and cluster.
    """
    placed = clusters.join(sets.select("node", "n_shingles").hint("merge"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") * 8 / BLOCK_BYTES)).cast("int")
    # Only clusters of several blocks are broadcast: each of them fills a block, so they are few.
    large = F.broadcast(placed.groupBy("cluster").agg(blocks.alias("blocks")).where("blocks > 1"))
    cut = clusters.join(large, "cluster", "left").fillna(1, "blocks").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("own")))
    met = sets.select("node", "set").join(cut.hint("merge"), "node").withColumn("other", F.explode(others))

    def compare(table: pa.Table) -> pa.Table:
        found = _linked([np.frombuffer(x.as_buffer(), np.uint64) for x in table["set"]], percent)
        own = np.flatnonzero(found != np.arange(len(found)))
        return pa.table({"a": table["node"].take(pa.array(found[own])), "b": table["node"].take(pa.array(own))})

    return met.groupBy("cluster", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Connected groups of the links (a, b): columns node and group, the smallest node in reach.

    Each step takes the smallest group among a node's neighbours and then that
    group's own group, so long chains shorten fast. The joins are merge joins:
    the tables grow with the links, and a broadcast would hold them whole in the
    driver, anew in every step.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("group")))
    while True:
        near = both.join(groups.toDF("b", "near").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        step = groups.join(near.hint("merge"), "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        jump = step.join(groups.toDF("group", "next").hint("merge"), "group", "left")
        moved = saved(jump.select("node", "old", F.least("group", F.coalesce("next", "group")).alias("group")))
        groups = moved.select("node", "group")
        if moved.where(F.col("old") != F.col("group")).isEmpty():
            return groups


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: key, n_shingles and component_id, the smallest key that links lead to.

    Texts are linked if their sets of `shingle`-word runs (ASCII letters in
    lower case) share `percent` of their union. A shorter text is one run;
    null texts and those without words have none and stay alone. Rows that
    share a key are judged by their own texts. A pair just at the limit is
    missed by all tables in at most one of 3,000 cases.
    """
    docs = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    sketches = saved(_sketches(docs, shingle, percent))
    nodes = saved(sketches.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("key", "version")).alias("row"), *(F.first(c).alias(c) for c in ("n_shingles", "left", "right"))))
    tables = saved(_tables(nodes))
    clusters = components(_stars(tables)).withColumnRenamed("group", "cluster")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values, first = _shingles(batch["text"], shingle)
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "n_shingles": np.diff(first), "set": pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())})

    chosen = nodes.join(clusters.hint("merge"), "node").select("node", F.col("row.key").alias("k"), F.col("row.version").alias("v"))
    texts = docs.join(chosen.hint("merge"), F.col("key").eqNullSafe(F.col("k")) & (F.col("version") == F.col("v"))).select("node", "text")
    sets = saved(texts.mapInArrow(pack, "node bigint, n_shingles bigint, set binary").dropDuplicates(["node"]))
    groups = components(saved(_links(sets, clusters, percent)))
    keys = nodes.select("node", F.col("row.key").alias("own"))
    least = groups.join(keys.hint("merge"), "node").groupBy("group").agg(F.min("own").alias("least"))
    named = keys.join(groups.join(least.hint("merge"), "group").hint("merge"), "node", "left").select("node", F.coalesce("least", "own").alias("component_id"))
    out = sketches.select("key", "n_shingles", "node").join(named.hint("merge"), "node", "left")
    return out.select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs; the first of each group is kept."""
    return near_duplicates(docs, 3, 85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
