"""Brings the saved ratings fact up to date with new prompts and new history ratings.

New rows change little of the fact: new prompts add their own rows, and a new
history rating adds a row to each earlier prompt for the same user and movie, or
replaces the row that such a prompt had without history. Only these differences
are computed, and only the months in which they fall are written again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.expressions import month_start
from cinemetric.functions.parsing import parse_ts
from cinemetric.operators.models import FACT_COLUMNS, fact_ratings, fact_sql, ts_sql
from cinemetric.session import run_dir
from cinemetric.sources import storage

PAIR = ["userId", "movieId"]
REPORT = "reference_month date, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"


def split_at(rows: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows loaded before the cutoff (UTC), undated ones among them, and rows that are new since."""
    new = F.coalesce(parse_ts("tstamp") >= F.lit(f"{cutoff}Z").cast("timestamp"), F.lit(False))
    return rows.where(~new), rows.where(new)


def fact_changes(prompts: DataFrame, history: DataFrame, new_prompts: DataFrame, new_history: DataFrame) -> DataFrame:
    """Fact rows that the new rows add (``copies`` > 0) or remove (< 0), with their month.

    A row that is removed and added again unchanged doesn't appear.
    """
    touched = prompts.join(new_history.select(*PAIR).distinct(), PAIR, "left_semi").select(*prompts.columns)
    bare = touched.join(history.select(*PAIR).distinct(), PAIR, "left_anti").select(*prompts.columns)
    added = fact_ratings(new_prompts, history.unionByName(new_history)).unionByName(fact_ratings(touched, new_history))
    removed = fact_ratings(bare, new_history.limit(0))
    signed = added.withColumn("copies", F.lit(1)).unionByName(removed.withColumn("copies", F.lit(-1)))
    net = signed.groupBy(*FACT_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies != 0")
    return net.withColumn(storage.MONTH_COL, month_start("final_interaction_date"))


def _digest(rows: DataFrame) -> str:
    """Text that tells sets of rows apart, whatever their order."""
    one = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\0")) for c in sorted(rows.columns)]).cast("decimal(20,0)")
    n, total = rows.agg(F.count(F.lit(1)), F.sum(one)).first()
    return f"{n}:{total or 0}"


def apply_update(spark: SparkSession, prompts: DataFrame, history: DataFrame, new_prompts: DataFrame,
                 new_history: DataFrame, namespace: str, warehouse: str) -> DataFrame:
    """Update the saved fact, built from ``prompts`` and ``history``, with the new rows of both.

    Returns a row per month that changed. All months switch together, and the
    update is noted in the same catalog change, so a rerun after a stop applies
    it once, and applying it again changes nothing and returns no rows.
    """
    update = f"{_digest(new_prompts)}/{_digest(new_history)}"
    applied = json.loads(storage.notes(spark, namespace, "fact_ratings").get("updates", "[]"))
    if update in applied:
        return spark.createDataFrame([], REPORT)
    folder = run_dir(spark, "fact_changes")
    fact_changes(prompts, history, new_prompts, new_history).write.parquet(folder)
    changes = spark.read.parquet(folder)
    by_month = changes.groupBy(storage.MONTH_COL).agg(F.sum(F.greatest("copies", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed"))
    months = {r[0]: (r["added"], r["removed"]) for r in by_month.collect()}
    note = {"updates": json.dumps([*applied, update])}
    if not months:
        storage.add_notes(spark, namespace, "fact_ratings", note)
        return spark.createDataFrame([], REPORT)
    month = F.col(storage.MONTH_COL)
    changed = month.isin([m for m in months if m is not None])
    saved = storage.read_table(spark, namespace, "fact_ratings").where(changed | month.isNull() if None in months else changed)
    before = {r[0]: r["count"] for r in saved.groupBy(storage.MONTH_COL).count().collect()}
    rows = saved.withColumn("copies", F.lit(1).cast("long")).unionByName(changes)
    left = rows.groupBy(*FACT_COLUMNS, storage.MONTH_COL).agg(F.sum("copies").alias("copies"))
    wrong = F.raise_error(F.lit("the saved fact lacks rows that the update removes: it wasn't built from the rows given"))
    copies = F.when(F.col("copies") < 0, wrong.cast("long")).otherwise(F.col("copies"))
    after = left.withColumn("copies", copies).where("copies > 0").withColumn("_", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_", "copies")
    storage.rewrite_partitions(spark, after, [storage.partition_name(storage.MONTH_COL, m) for m in months], namespace, "fact_ratings",
                               warehouse, partition_by=storage.MONTH_COL, cluster_by=storage.FACT_CLUSTER, lookup_by="user_id", note=note)
    report = [(m, before.get(m, 0), before.get(m, 0) + added - removed, added, removed) for m, (added, removed) in months.items()]
    return spark.createDataFrame(report, REPORT)


# DuckDB SQL over the raw tables for the months that change when the rows since December 2024 arrive.
_LOADED = "coalesce({ts} < TIMESTAMP '2024-12-01', true)".format(ts=ts_sql("tstamp"))
DECEMBER_UPDATE_SQL = f"""
WITH a AS ({fact_sql()}), b AS ({fact_sql().replace('FROM belief_data b', f'FROM (SELECT * FROM belief_data WHERE {_LOADED}) b')
                                 .replace('JOIN user_rating_history h', f'JOIN (SELECT * FROM user_rating_history WHERE {_LOADED}) h')}),
net AS (SELECT {', '.join(FACT_COLUMNS)}, sum(n_a) AS n_a, sum(n_b) AS n_b
        FROM (SELECT *, 1 AS n_a, 0 AS n_b FROM a UNION ALL SELECT *, 0, 1 FROM b) GROUP BY ALL)
SELECT CAST(date_trunc('month', final_interaction_date) AS DATE) AS reference_month,
       CAST(sum(n_b) AS BIGINT) AS rows_before, CAST(sum(n_a) AS BIGINT) AS rows_after,
       CAST(sum(greatest(n_a - n_b, 0)) AS BIGINT) AS rows_added, CAST(sum(greatest(n_b - n_a, 0)) AS BIGINT) AS rows_removed
FROM net GROUP BY 1 HAVING sum(abs(n_a - n_b)) > 0"""
