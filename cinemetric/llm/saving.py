"""Saves intermediate tables where a lost executor can't take them along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.session import shared_dir

#: Bytes of rows that Spark hands to a Python process at once.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keeps batches of long texts small, in the JVM as in Python, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def saved(table: DataFrame) -> DataFrame:
    """The table, computed once and kept in the shared checkpoint folder."""
    shared_dir(table.sparkSession)
    return table.checkpoint()
