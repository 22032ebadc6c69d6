"""User activity over time: monthly actives, cohort retention, history and expectation gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.expressions import month_start, round2
from cinemetric.functions.parsing import parse_ts, usable_rating
from cinemetric.operators.models import FACT_RATINGS_SQL, rating_sql, ts_sql


def prompt_months(belief_data: DataFrame) -> DataFrame:
    return (belief_data.select("userId", month_start(parse_ts("tstamp")).alias("month"))
            .where(F.col("month").isNotNull()))


def monthly_active_users(belief_data: DataFrame) -> DataFrame:
    """Distinct prompted userId texts and prompts per UTC month."""
    return (prompt_months(belief_data)
            .groupBy(F.col("month").alias("reference_month"))
            .agg(F.count_distinct("userId").alias("active_users"), F.count(F.lit(1)).alias("prompts"))
            .orderBy("reference_month"))


def cohort_retention(belief_data: DataFrame) -> DataFrame:
    """Active users per (first-prompt month, months since) cohort cell.

    Prompts are reduced to distinct (user, month) pairs first; the cohort of
    a user is the minimum over at most one row per month, so the window per
    user stays tiny however many prompts the user made.
    """
    active = prompt_months(belief_data).distinct()
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("userId")))
    cells = (with_cohort
             .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", size.cast("long").alias("cohort_size"), "active_users")


def history_user_stats(user_rating_history: DataFrame) -> DataFrame:
    """Per history userId text: rows, usable ratings, mean, distinct movies and active span."""
    rating = usable_rating("rating")
    at = parse_ts("tstamp")
    return user_rating_history.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rows"), F.count(rating).alias("ratings"), round2(F.avg(rating)).alias("avg_rating"),
        F.count_distinct("movieId").alias("movies"), F.min(at).alias("first_rated_at"),
        F.max(at).alias("last_rated_at"))


def expectation_gap(fact: DataFrame) -> DataFrame:
    """Per user: pairs of expected and final rating, mean gap and mean absolute gap."""
    gap = F.col("final_rating") - F.col("user_predicted_rating")
    return (fact.where(F.col("user_id").isNotNull() & F.col("user_predicted_rating").isNotNull()
                       & F.col("final_rating").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(gap).alias("mean_gap"),
                 F.avg(F.abs(gap)).alias("mean_abs_gap")))


# DuckDB SQL over the raw tables computing the same user views.
_MONTHS = f"""(SELECT userId, CAST(date_trunc('month', {ts_sql('tstamp')}) AS DATE) AS month
  FROM belief_data WHERE {ts_sql('tstamp')} IS NOT NULL)"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT month AS reference_month, count(DISTINCT userId) AS active_users, count(*) AS prompts
FROM {_MONTHS} GROUP BY 1 ORDER BY 1"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT userId, month FROM {_MONTHS}),
c AS (SELECT userId, min(month) AS cohort_month FROM a GROUP BY userId),
cells AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
                 count(*) AS active_users FROM a JOIN c USING (userId) GROUP BY 1, 2)
SELECT cohort_month, months_since,
       sum(active_users) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_users FROM cells"""

HISTORY_USER_STATS_SQL = f"""
SELECT userId, count(*) AS "rows", count({rating_sql('rating')}) AS ratings,
       CAST(round(CAST(avg({rating_sql('rating')}) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating, count(DISTINCT movieId) AS movies,
       min({ts_sql('tstamp')}) AS first_rated_at, max({ts_sql('tstamp')}) AS last_rated_at
FROM user_rating_history GROUP BY userId"""

EXPECTATION_GAP_SQL = f"""
SELECT user_id, count(*) AS pairs, avg(final_rating - user_predicted_rating) AS mean_gap,
       avg(abs(final_rating - user_predicted_rating)) AS mean_abs_gap
FROM ({FACT_RATINGS_SQL})
WHERE user_id IS NOT NULL AND user_predicted_rating IS NOT NULL AND final_rating IS NOT NULL GROUP BY user_id"""
