"""Writes token ids of documents to compressed binary segments, and reads them back.

A segment holds a run of documents in key order:

    8 bytes   `TOKENSEG`
    8 bytes   first half of the SHA-256 of the dictionary that packed it
    4 bytes   number of documents n, little-endian as all numbers here
    4(n+1)    offsets of the documents' frames, from the end of this index
    frames    one zstandard frame per document, of its ids as unsigned 16-bit
              integers, or 32-bit if the first byte of the frame's text is 4

Any document is read by its offset alone. All frames share one zstandard
dictionary, trained on id arrays of sampled documents, which makes up for their
shortness. Spark writes segments as binary values of a Parquet table, so any
store that Spark reaches will do, and a rerun task replaces its own output.
"""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.encoding import encoder
from cinemetric.llm.text import lists, pieces

MAGIC = b"TOKENSEG"
PART_BYTES = 16 << 20
SEGMENT_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_ROWS = 2_000


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def _packed(ids: np.ndarray) -> bytes:
    return b"\2" + ids.astype("<u2").tobytes() if len(ids) == 0 or ids.max() < 1 << 16 else b"\4" + ids.astype("<u4").tobytes()


def _dictionary(docs: DataFrame, file: str) -> bytes:
    sample = docs.where("octet_length(text) <= 100000").orderBy(F.xxhash64("key", "text")).limit(SAMPLE_ROWS)
    arrays = [_packed(encoder(file)(pa.array([r.text]))[0]) for r in sample.select("text").toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples
        return b"".join(arrays)[-DICTIONARY_BYTES:] or MAGIC


def write_tokens(docs: DataFrame, path: str, file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes all texts in key order to new folders `path`/segments and `path`/dictionary.

    file: a tokenizers file that every machine can read. end_id closes each
    document; a null or empty text has that id alone. Equal keys stand together.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    dictionary = _dictionary(docs, file)
    mark = hashlib.sha256(dictionary).digest()[:8]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False)
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(pieces(batches, "text", SEGMENT_BYTES)):
            found, first = encoder(file)(batch["text"])
            ids = [np.append(found[a:b], np.uint32(end_id)) for a, b in zip(first[:-1], first[1:], strict=True)]
            frames = [packer.compress(_packed(x)) for x in ids]
            index = np.concatenate([[0], np.cumsum([len(x) for x in frames])]).astype("<u4")
            data = b"".join([MAGIC, mark, struct.pack("<I", len(ids)), index.tobytes(), *frames])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "n_tokens": pa.array([sum(map(len, ids))], pa.int64()), "keys": lists(batch["key"], np.array([0, len(ids)]), batch["key"].type), "data": pa.array([data], pa.binary())})

    kind = docs.schema["key"].dataType.simpleString()
    ordered = docs.repartitionByRange(parts, "key").sortWithinPartitions("key", F.xxhash64("text"))
    ordered.mapInArrow(encode, f"part int, number int, n_tokens bigint, keys array<{kind}>, data binary").write.parquet(f"{path}/segments")
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{path}/dictionary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document that `write_tokens` wrote: key, start (ids of all documents before it), ids and ids_crc32."""
    segments = spark.read.parquet(f"{path}/segments")
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()[0])
    mark = hashlib.sha256(dictionary).digest()[:8]
    until = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = segments.groupBy("part").agg(F.sum("n_tokens").alias("sum"))
    passed = sums.select("part", F.coalesce(F.sum("sum").over(until.orderBy("part")), F.lit(0)).alias("passed"))
    inside = F.coalesce(F.sum("n_tokens").over(until.partitionBy("part").orderBy("number")), F.lit(0))
    starts = segments.select("part", "number", inside.alias("inside")).join(passed, "part").select("part", "number", (F.col("inside") + F.col("passed")).alias("start"))
    kind = segments.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for i in range(batch.num_rows):
                data, start = batch["data"][i].as_buffer().to_pybytes(), batch["start"][i].as_py()
                if data[:16] != MAGIC + mark:
                    raise ValueError("a segment is damaged or was packed with another dictionary")
                n = struct.unpack_from("<I", data, 16)[0]
                index = np.frombuffer(data, "<u4", n + 1, 20).astype(np.int64) + 24 + 4 * n
                texts = [unpacker.decompress(data[a:b]) for a, b in zip(index[:-1], index[1:], strict=True)]
                ids = [np.frombuffer(x, f"<u{x[0]}", offset=1).astype(np.uint32) for x in texts]
                first = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                yield pa.RecordBatch.from_pydict({"key": batch["keys"].slice(i, 1).flatten(), "start": start + first[:-1], "ids": lists(np.concatenate(ids).astype(np.int32), first, pa.int32()), "ids_crc32": pa.array([*map(checksum, ids)], pa.int64())})

    return segments.join(starts, ["part", "number"]).select("start", "keys", "data").mapInArrow(decode, f"key {kind}, start bigint, ids array<int>, ids_crc32 bigint")


def token_digest(docs: DataFrame, path: str, file: str, end_id: int = 2) -> DataFrame:
    """Writes the documents' tokens under `path` and describes what is read back."""
    write_tokens(docs, path, file, end_id)
    read = read_tokens(docs.sparkSession, path)
    return read.select(F.col("key").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32")
