"""How well predictions and expectations match the ratings finally recorded.

Covers the system's predicted rating (per source and as a calibration
curve), users' own expectations per stated confidence, the lag between a
watch and its prompt, and the agreement of study users with users outside
the study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.expressions import round2, source_label
from cinemetric.functions.parsing import parse_date, parse_int, parse_ts, usable_rating
from cinemetric.operators.models import FACT_RATINGS_SQL, int_sql, rating_sql, ts_sql


def _with_system_prediction(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("final_rating").isNotNull() & F.col("system_predicted_rating").isNotNull()
                      & (F.col("system_predicted_rating") != -1))


def system_error_by_source(fact: DataFrame) -> DataFrame:
    """MAE, RMSE and bias of the system's predicted rating per elicitation source."""
    diff = F.col("system_predicted_rating") - F.col("final_rating")
    return (_with_system_prediction(fact).groupBy("elicitation_source_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(diff)).alias("mae"),
                 F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(diff).alias("bias")))


def system_calibration(fact: DataFrame) -> DataFrame:
    """Mean final rating per half-point bin of the system's predicted rating."""
    return (_with_system_prediction(fact)
            .groupBy((F.floor(F.col("system_predicted_rating") * 2) / 2).alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("system_predicted_rating").alias("mean_predicted"),
                 F.avg("final_rating").alias("mean_final")))


def expectation_error_by_confidence(fact: DataFrame) -> DataFrame:
    """Mean absolute and RMS gap between expected and final ratings per confidence level."""
    gap = F.col("final_rating") - F.col("user_predicted_rating")
    return (fact.where(F.col("user_predicted_rating").isNotNull() & F.col("final_rating").isNotNull())
            .groupBy("user_confidence_level")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(gap)).alias("mean_abs_gap"),
                 F.sqrt(F.avg(gap * gap)).alias("rmse")))


def watch_to_prompt_lag(belief_data: DataFrame) -> DataFrame:
    """Days from the watch date to the prompt, per elicitation source, for seen movies."""
    lag = F.datediff(F.to_date(parse_ts("tstamp")), parse_date("watchDate"))
    return (belief_data.where((parse_int("isSeen") == 1) & lag.isNotNull())
            .groupBy(source_label("source").alias("elicitation_source_name"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(lag).alias("mean_lag_days"),
                 F.max(lag).cast("long").alias("max_lag_days")))


def additional_users_movie_stats(additional: DataFrame) -> DataFrame:
    """Per movieId text: usable ratings by users outside the study, their mean, raters and span."""
    rating = usable_rating("rating")
    usable = additional.select("userId", "movieId", rating.alias("rating"), parse_ts("tstamp").alias("at")).where(
        F.col("rating").isNotNull())
    return usable.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), round2(F.avg("rating")).alias("avg_rating"),
        F.count_distinct("userId").alias("raters"), F.min("at").alias("first_rated_at"),
        F.max("at").alias("last_rated_at"))


def study_vs_additional(user_rating_history: DataFrame, additional: DataFrame) -> DataFrame:
    """Per movie rated in both: study users' and additional users' mean rating and their difference."""
    def per_movie(df: DataFrame, prefix: str) -> DataFrame:
        rating = usable_rating("rating")
        return (df.where(rating.isNotNull()).groupBy("movieId")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_ratings"), F.avg(rating).alias(f"{prefix}_avg")))

    return (per_movie(user_rating_history, "study").join(per_movie(additional, "additional"), "movieId")
            .withColumn("diff", F.col("study_avg") - F.col("additional_avg")))


# DuckDB SQL over the raw tables computing the same accuracy views.
_PRED = f"""(SELECT * FROM ({FACT_RATINGS_SQL}) WHERE final_rating IS NOT NULL
  AND system_predicted_rating IS NOT NULL AND system_predicted_rating <> -1)"""

SYSTEM_ERROR_BY_SOURCE_SQL = f"""
SELECT elicitation_source_name, count(*) AS "rows", avg(abs(system_predicted_rating - final_rating)) AS mae,
       sqrt(avg((system_predicted_rating - final_rating) ^ 2)) AS rmse,
       avg(system_predicted_rating - final_rating) AS bias
FROM {_PRED} GROUP BY 1"""

SYSTEM_CALIBRATION_SQL = f"""
SELECT floor(2 * system_predicted_rating) / 2 AS bin_start, count(*) AS "rows",
       avg(system_predicted_rating) AS mean_predicted, avg(final_rating) AS mean_final
FROM {_PRED} GROUP BY 1"""

EXPECTATION_BY_CONFIDENCE_SQL = f"""
SELECT user_confidence_level, count(*) AS pairs, avg(abs(final_rating - user_predicted_rating)) AS mean_abs_gap,
       sqrt(avg((final_rating - user_predicted_rating) ^ 2)) AS rmse
FROM ({FACT_RATINGS_SQL}) WHERE user_predicted_rating IS NOT NULL AND final_rating IS NOT NULL GROUP BY 1"""

WATCH_TO_PROMPT_LAG_SQL = f"""
WITH k AS (SELECT CASE {int_sql('source')} WHEN 1 THEN 'Broad Sampling' WHEN 2 THEN 'Elicitation w/ Recommendation'
                  WHEN 3 THEN 'Sample New Movies' ELSE 'Other' END AS elicitation_source_name,
                  date_diff('day', TRY_CAST(watchDate AS DATE), CAST({ts_sql('tstamp')} AS DATE)) AS lag_days
           FROM belief_data
           WHERE {int_sql('isSeen')} = 1 AND regexp_full_match(watchDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT elicitation_source_name, count(*) AS "rows", avg(lag_days) AS mean_lag_days, max(lag_days) AS max_lag_days
FROM k WHERE lag_days IS NOT NULL GROUP BY 1"""

ADDITIONAL_USERS_MOVIE_STATS_SQL = f"""
SELECT movieId, count(*) AS ratings, CAST(round(CAST(avg(r) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating, count(DISTINCT userId) AS raters,
       min(t) AS first_rated_at, max(t) AS last_rated_at
FROM (SELECT movieId, userId, {rating_sql('rating')} AS r, {ts_sql('tstamp')} AS t FROM ratings_for_additional_users)
WHERE r IS NOT NULL GROUP BY movieId"""

STUDY_VS_ADDITIONAL_SQL = f"""
WITH s AS (SELECT movieId, count(*) AS study_ratings, avg(r) AS study_avg
           FROM (SELECT movieId, {rating_sql('rating')} AS r FROM user_rating_history) WHERE r IS NOT NULL GROUP BY 1),
a AS (SELECT movieId, count(*) AS additional_ratings, avg(r) AS additional_avg
      FROM (SELECT movieId, {rating_sql('rating')} AS r FROM ratings_for_additional_users) WHERE r IS NOT NULL
      GROUP BY 1)
SELECT s.movieId, study_ratings, study_avg, additional_ratings, additional_avg, study_avg - additional_avg AS diff
FROM s JOIN a USING (movieId)"""
