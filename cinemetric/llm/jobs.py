"""The operations as jobs over a folder of Parquet tables.

Every job takes (spark, base_path). base_path holds documents.parquet (doc_id,
text, source), benchmark.parquet (item_id, text) and labels.parquet (doc_id,
quality and toxic, 0 or 1). Embeddings are in embeddings.parquet (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinemetric.llm import (
    compression_quality,
    lexical_packing,
    license_scan,
    mixing,
    near_dedup,
    phrase_index,
    quality_rules,
    suffix_dedup,
    token_files,
    toxicity,
    vector_clusters,
    word_graph_dedup,
)
from cinemetric.session import run_dir


def _read(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def repeated_bytes(spark: SparkSession, base_path: str) -> DataFrame:
    return suffix_dedup.repeated_bytes_report(_read(spark, base_path, "documents"))


def toxic_documents(spark: SparkSession, base_path: str) -> DataFrame:
    return toxicity.toxic_documents(_read(spark, base_path, "documents"), _read(spark, base_path, "labels"))


def benchmark_overlap(spark: SparkSession, base_path: str) -> DataFrame:
    return phrase_index.benchmark_overlap(_read(spark, base_path, "documents"), _read(spark, base_path, "benchmark"))


def compression_scores(spark: SparkSession, base_path: str) -> DataFrame:
    return compression_quality.quality_scores(_read(spark, base_path, "documents"), _read(spark, base_path, "labels"))


def license_labels(spark: SparkSession, base_path: str) -> DataFrame:
    return license_scan.license_labels(_read(spark, base_path, "documents"))


def source_mix(spark: SparkSession, base_path: str) -> DataFrame:
    return mixing.mixed_sizes(_read(spark, base_path, "documents"))


def near_copies(spark: SparkSession, base_path: str) -> DataFrame:
    return near_dedup.near_copies(_read(spark, base_path, "documents"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, the byte-level one by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digest(spark: SparkSession, base_path: str) -> DataFrame:
    return token_files.token_digest(_read(spark, base_path, "documents"), run_dir(spark, "tokens"), tokenizer_file())


def repeated_passages(spark: SparkSession, base_path: str) -> DataFrame:
    return word_graph_dedup.earlier_passages_report(_read(spark, base_path, "documents"))


def rule_verdicts(spark: SparkSession, base_path: str) -> DataFrame:
    return quality_rules.rule_verdicts(_read(spark, base_path, "documents"), _read(spark, base_path, "labels"))


def embedding_clusters(spark: SparkSession, base_path: str) -> DataFrame:
    return vector_clusters.cluster_report(_read(spark, base_path, "embeddings"))


def packed_windows(spark: SparkSession, base_path: str) -> DataFrame:
    return lexical_packing.packing_report(_read(spark, base_path, "documents"), tokenizer_file("word_bpe_49k.json"))
