"""The six raw sources: declared schemas, readers and raw-layer registration.

Every raw column is a nullable string bound by position; typing happens later
with the tolerant parse rules, so no row is ever rejected for bad text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each raw source, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "movies": ["movieId", "title", "genres"],
    "belief_data": [
        "userId", "movieId", "isSeen", "watchDate", "userElicitRating", "userPredictRating",
        "userCertainty", "tstamp", "movied_idx", "source", "systemPredictRating",
    ],
    "user_rating_history": ["userId", "movieId", "rating", "tstamp"],
    "ratings_for_additional_users": ["userId", "movieId", "rating", "tstamp"],
    "movie_elicitation_set": ["movieId", "month_idx", "source", "tstamp"],
    "user_recommendation_history": ["userId", "tstamp", "movieId", "predictedRating"],
}

RAW_TABLES = list(RAW_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def source_path(base_path: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(base_path, f"{table}.{fmt}")


def read_raw(spark: SparkSession, base_path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source under ``base_path`` as all-string columns.

    ``fmt='parquet'`` reads ``<table>.parquet``; ``fmt='csv'`` reads
    ``<table>.csv`` with :func:`read_csv`.
    """
    if fmt == "csv":
        return read_csv(spark, source_path(base_path, table, "csv"), table)
    df = spark.read.parquet(source_path(base_path, table, fmt))
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


def read_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """CSV reader with the raw contract.

    One header row is skipped, columns bind by position to the declared
    string schema, values are not trimmed, an empty field is NULL, quoted
    fields may hold commas and doubled quotes, and a row with the wrong
    number of fields fails the read.
    """
    return (spark.read.schema(raw_schema(table))
            .option("header", True)
            .option("enforceSchema", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("columnPruning", False)
            .csv(path))


@dataclass
class RawTables:
    """Lazy access to the raw sources under one base path."""

    spark: SparkSession
    base_path: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.base_path, table, self.fmt)
        return self._cache[table]

    @property
    def movies(self) -> DataFrame:
        return self["movies"]

    @property
    def belief_data(self) -> DataFrame:
        return self["belief_data"]

    @property
    def user_rating_history(self) -> DataFrame:
        return self["user_rating_history"]

    @property
    def ratings_for_additional_users(self) -> DataFrame:
        return self["ratings_for_additional_users"]

    @property
    def movie_elicitation_set(self) -> DataFrame:
        return self["movie_elicitation_set"]

    @property
    def user_recommendation_history(self) -> DataFrame:
        return self["user_recommendation_history"]


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a catalog namespace if it does not exist yet."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")


def register_source_table(spark: SparkSession, namespace: str, table: str, path: str,
                          fmt: str = "csv") -> None:
    """Define or replace an external all-string table over one source file.

    For CSV the column-pruning switch of the parser is turned off, so a
    ragged row fails the read even when a query selects only some columns.
    Parquet sources bind the same declared string columns by name.
    """
    cols = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS[table])
    if fmt == "csv":
        using = ("USING csv OPTIONS (header 'true', quote '\"', escape '\"', mode 'FAILFAST', columnPruning 'false', "
                 "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')")
    else:
        using = f"USING {fmt}"
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
    spark.sql(f"CREATE TABLE `{namespace}`.`{table}` ({cols}) {using} LOCATION '{path}'")


def register_raw_layer(spark: SparkSession, base_path: str, namespace: str = "raw_external",
                       fmt: str = "csv") -> DataFrame:
    """Register the six sources under ``namespace`` and report them.

    Sources are ``<table>.csv`` (or ``<table>.<fmt>``) under ``base_path``.
    Returns one row per table: its name, declared column names in file order
    and its data row count. Counting reads every file once, which also
    surfaces malformed rows.
    """
    create_namespace(spark, namespace)
    rows = []
    for table in RAW_TABLES:
        register_source_table(spark, namespace, table, source_path(base_path, table, fmt), fmt)
        rows.append(
            spark.table(f"`{namespace}`.`{table}`").groupBy().count()
            .select(F.lit(table).alias("table_name"),
                    F.array(*[F.lit(c) for c in RAW_COLUMNS[table]]).alias("column_names"),
                    F.col("count").alias("row_count"))
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
