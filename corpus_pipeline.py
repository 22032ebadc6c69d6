"""Turns a table of documents into deduplicated, clean, mixed and tokenized training data.

Each stage takes (spark, docs, base_path) and returns the documents it keeps,
with their columns, whatever these are called; the last writes token files and
returns what it wrote. A document is a doc_id: rows that share one stay or go
together, except that the rules judge each row by its own text and the mix counts
rows that differ apart. Rows without a doc_id are never taken for copies or for
benchmark text. Texts that are null or empty fail the rules; later stages keep
them. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm import mixing, near_dedup, phrase_index, quality_rules, token_files
from cinemetric.llm.jobs import tokenizer_file
from cinemetric.llm.saving import bound_batches
from cinemetric.session import run_dir


def keep_sound(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Drops documents that the quality rules reject, and bounds the batches of all stages."""
    bound_batches(spark)
    rows = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    judged = quality_rules.judge(rows, spark.read.parquet(f"{base_path}/labels.parquet"))
    return judged.where("verdict.kept").select("whole.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    first = F.max(F.col("doc_id") == F.col("component_id"))
    later = near_dedup.near_duplicates(docs).groupBy("doc_id").agg(first.alias("first")).where("not first")
    return docs.join(later.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or all of a shorter one."""
    found = phrase_index.benchmark_overlap(docs, spark.read.parquet(f"{base_path}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share of words."""
    mixed = mixing.mix(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("whole")))
    return mixed.where("copies > 0").select("whole", F.explode(F.sequence(F.lit(1), "copies"))).select("whole.*")


def write_token_files(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Writes token files below the shared folder and describes each document in them."""
    return token_files.token_digest(docs, run_dir(spark, "corpus"), tokenizer_file())


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", keep_first_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, base_path: str) -> DataFrame:
    """Applies all stages to the documents table, saving each stage's result."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    folder = run_dir(spark, "stages")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_path).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
