"""Scores text quality by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad. A text is compressed with both, in short pieces so that the
dictionaries and not the text's own past decide, and the difference of the two
sizes over the larger one is its evidence. A logistic curve fitted on labelled
texts that trained neither dictionary turns evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.samples import fit_logistic, labelled_texts, logistic
from cinemetric.llm.text import byte_column

DICTIONARY_BYTES = 112 << 10
PIECE_BYTES = 512


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, float]


def _cut(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; too little text to train on serves as it is."""
    pieces = [x for t in texts for x in _cut(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"no text"


def evidence(texts: Iterator[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """(size with the bad dictionary - size with the good one) / the larger; 0 for empty texts."""
    packers = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False) for d in (good, bad)]
    sizes = np.array([[sum(len(p.compress(x)) for x in _cut(t)) for p in packers] for t in texts], float).reshape(-1, 2)
    return (sizes[:, 1] - sizes[:, 0]) / np.maximum(sizes.max(axis=1), 1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> CompressionModel:
    """Fits on a bounded sample of labelled texts: half trains the dictionaries, half the curve."""
    sample = labelled_texts(docs, labels, [label])
    texts, y = [t.encode() for t in sample["text"]], sample[label].to_numpy()
    trains = np.arange(len(y)) % 2 == 0
    good, bad = (_dictionary([t for t, use in zip(texts, trains & (y == k), strict=True) if use]) for k in (1, 0))
    x = evidence((t for t, use in zip(texts, trains, strict=True) if not use), good, bad)
    return CompressionModel(good, bad, tuple(fit_logistic(x[:, None], y[~trains])))


def score(docs: DataFrame, model: CompressionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: key, evidence and score, from whole texts; null counts as empty."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch["text"])
            x = evidence((data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)), model.good, model.bad)
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "evidence": x, "score": logistic(x * model.weights[0] + model.weights[1])})

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, evidence double, score double").withColumnRenamed("key", key)


def quality_scores(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7) -> DataFrame:
    """Quality of every document; a quarter of the keys, by checksum, is held out of the fit to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= keep_from).cast("int").alias("predicted"), "evidence")
