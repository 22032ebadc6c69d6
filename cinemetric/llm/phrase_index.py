"""Finds benchmark passages in training texts through a positional inverted index.

The index is cut by document: each row holds the postings of a few megabytes of
text, that is, for every term the sorted positions at which it stands. It can
be saved and searched again. A search sends the benchmark's word windows to all
rows. In each row a window starts from the postings of its rarest term there,
shifts them by the term's offset in the window, and intersects them with those
of the next rarest, until all terms stand at their places (an exact match) or
within a few words of them (a proximity match).

The benchmark is sent in parts of bounded size, each a pass over the index, so
its length is not limited; nothing is shuffled. One function makes all passes, so
that a task keeps one Python process for the search, however many parts there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.text import ALNUM, LOWER, Fingerprints, Words, byte_column, find_words, lists, pieces

#: Windows of the benchmark in one pass.
PART_WINDOWS = 200_000
_POSTINGS = "keys array<{key}>, first array<int>, terms binary, upto binary, positions binary"


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    data, offsets = byte_column(texts)
    data = LOWER[data]
    words = find_words(data, offsets, ALNUM)
    return words, Fingerprints(data)(words.start, words.end)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of all words (digits, letters a-z in either case, non-ASCII characters) of all texts."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, terms = _terms(batch["text"])
            order = np.argsort(terms, kind="stable")
            new = np.flatnonzero(np.append(True, np.diff(terms[order]) > 0)[: len(terms)])
            whole = np.array([0, batch.num_rows])
            yield pa.RecordBatch.from_pydict({"keys": lists(batch["key"], whole, batch["key"].type), "first": lists(words.first, np.array([0, len(words.first)]), pa.int32()), "terms": pa.array([terms[order][new].tobytes()]), "upto": pa.array([np.append(new, len(terms))[1:].astype(np.int32).tobytes()]), "positions": pa.array([order.astype(np.int32).tobytes()])})

    return docs.mapInArrow(index, _POSTINGS.format(key=docs.schema["key"].dataType.simpleString()))


def _windows(items: list[tuple[str | None, str | None]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the benchmark: term fingerprints of each window (0 after its end), its size and its item's row."""
    words, terms = _terms(pa.array([x for _, x in items], pa.string()))
    size = np.minimum(words.counts, length)
    number = np.where(size > 0, words.counts - size + 1, 0)
    item = np.repeat(np.arange(len(items)), number)
    start = np.arange(len(item)) - np.repeat(np.cumsum(number) - number, number) + words.first[:-1][item]
    size = size[item]
    for at in range(0, len(item), PART_WINDOWS):
        part = slice(at, at + PART_WINDOWS)
        place = np.arange(length)[None, :]
        inside = place < size[part, None]
        yield np.where(inside, terms[np.where(inside, start[part, None] + place, 0)], 0), size[part], item[part]


def _match(terms: np.ndarray, upto: np.ndarray, positions: np.ndarray, first: np.ndarray, windows: np.ndarray, size: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where windows stand: window, start, and whether all terms stand exactly at their offsets."""
    used = np.arange(windows.shape[1]) < size[:, None]
    at = np.minimum(np.searchsorted(terms, windows), max(0, len(terms) - 1))
    there = np.flatnonzero(((terms[at] == windows) | ~used).all(axis=1)) if len(terms) else np.zeros(0, int)
    at, used = at[there], used[there]
    begin = np.append(0, upto[:-1])
    postings = np.where(used, (upto - begin)[at], np.iinfo(np.int32).max) if len(there) else at
    rarest = np.argsort(postings, axis=1, kind="stable")
    lead = np.take_along_axis(at, rarest[:, :1], 1)[:, 0]
    number = (upto - begin)[lead] if len(there) else lead
    row = np.repeat(np.arange(len(there)), number)
    place = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(begin[lead] if len(there) else lead, number)
    start = positions[place].astype(np.int64) - rarest[row, 0]
    doc = np.searchsorted(first, positions[place], "right") - 1
    exact = (start >= first[doc]) & (start + size[there][row] <= first[doc + 1])
    span = np.int64(len(positions) + 2 * slack + windows.shape[1] + 2)
    keyed = np.repeat(np.arange(len(terms)), upto - begin) * span + positions
    for turn in range(1, windows.shape[1]):
        offset = rarest[row, turn]
        more = used[row, offset]
        want = start + offset
        base = at[row, offset] * span
        low = np.maximum(want - slack, first[doc])
        next_ = keyed[np.minimum(np.searchsorted(keyed, base + low), len(keyed) - 1)]
        near = (next_ >= base + low) & (next_ <= base + np.minimum(want + slack, first[doc + 1] - 1))
        same = keyed[np.minimum(np.searchsorted(keyed, base + want), len(keyed) - 1)] == base + want
        exact &= same | ~more
        keep = near | ~more
        row, start, doc, exact = row[keep], start[keep], doc[keep], exact[keep]
    return there[row], start, exact


def search(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", length: int = 10, slack: int = 2) -> DataFrame:
    """One row per indexed text: key, n_words, n_hit, the items found exactly, and those found only nearly.

    A window is `length` consecutive words of an item, or all words of a
    shorter one; items without words match nothing. A word is hit if an exact
    match covers it. Item keys are returned as sorted distinct texts; an item
    whose key is null marks words but has no name to return.
    """
    named = [(r[0], r[1]) for r in items.select(F.col(key).cast("string"), text).toLocalIterator()]
    kind = index.schema["keys"].dataType.elementType.simpleString()
    plain = ["keys", "first", "terms", "upto", "positions"]
    found = index.selectExpr(*plain, "cast('' as binary) hit", "cast(array() as array<int>) doc", "cast(array() as array<string>) item", "cast(array() as array<boolean>) exact")

    def one_pass(windows: np.ndarray, size: np.ndarray, item: np.ndarray, names: list[str | None]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    r = batch.slice(i, 1)
                    read = lambda name, kind, r=r: np.frombuffer(r[name][0].as_buffer(), kind)
                    first = r["first"][0].values.to_numpy()
                    window, start, exact = _match(read("terms", np.uint64), read("upto", np.int32), read("positions", np.int32), first, windows, size, slack)
                    marks = np.zeros(first[-1] + 1, np.int32)
                    np.add.at(marks, start[exact], 1)
                    np.add.at(marks, (start + size[window])[exact], -1)
                    hit = np.cumsum(marks[:-1]) > 0
                    if before := r["hit"][0].as_py():
                        hit |= np.frombuffer(before, bool)
                    doc = np.searchsorted(first, np.maximum(start, 0) + (size[window] - 1) // 2, "right") - 1
                    seen = sorted({*zip(doc.tolist(), item[window].tolist(), exact.tolist(), strict=True)})
                    new = {"hit": [hit.tobytes()], "doc": [r["doc"][0].as_py() + [x[0] for x in seen]], "item": [r["item"][0].as_py() + [names[x[1]] for x in seen]], "exact": [r["exact"][0].as_py() + [x[2] for x in seen]]}
                    kinds = {"hit": pa.binary(), "doc": pa.list_(pa.int32()), "item": pa.list_(pa.string()), "exact": pa.list_(pa.bool_())}
                    yield pa.RecordBatch.from_pydict({c: r[c] for c in plain} | {c: pa.array(v, kinds[c]) for c, v in new.items()})

        return run

    passes = [one_pass(windows, size, item - item[0], [x for x, _ in named[item[0] : item[-1] + 1]]) for windows, size, item in _windows(named, length)]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1)
                first = r["first"][0].values.to_numpy()
                hit = np.frombuffer(r["hit"][0].as_py() or bytes(int(first[-1])), bool)
                n = len(first) - 1
                exact, near = [set() for _ in range(n)], [set() for _ in range(n)]
                for doc, item, same in zip(*(r[c][0].as_py() for c in ("doc", "item", "exact")), strict=True):
                    (exact if same else near)[doc].add(item)
                names = lambda sets: pa.array([sorted(x - {None}) for x in sets], pa.list_(pa.string()))
                yield pa.RecordBatch.from_pydict({"key": r["keys"][0].values, "n_words": np.diff(first).astype(np.int64), "n_hit": np.diff(np.concatenate([[0], np.cumsum(hit)])[first]).astype(np.int64), "items": names(exact), "near_items": names([a - b for a, b in zip(near, exact, strict=True)])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in [*passes, report]:
            batches = step(batches)
        return batches

    return found.mapInArrow(run, f"key {kind}, n_words bigint, n_hit bigint, items array<string>, near_items array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words and items of the benchmark in each document, and whether it is contaminated."""
    found = search(build_index(docs), benchmark)
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
