"""Each prompt with what the user rated before and after it, for analyses that mustn't see the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.expressions import rating_key
from cinemetric.functions.parsing import parse_int, parse_num, parse_ts, usable_rating
from cinemetric.operators.models import int_sql, num_sql, rating_sql, ts_sql


def prompt_timeline(belief_data: DataFrame, user_rating_history: DataFrame) -> DataFrame:
    """One row per prompt with the last rating of the same movie before it and the first one from then on.

    The fact joins a prompt to all history of its movie, later ratings
    included. Here each history rating has its place in time: both tables are
    put in one order per user and movie, so a prompt finds its neighbours in a
    window and no pairs are formed. Ratings without a time or value don't
    count; among several at one time the largest does. Prompts without a time
    stay, with no neighbours.
    """
    rating = F.struct(F.col("rated_at"), F.col("rating"))
    history = (user_rating_history.select("userId", "movieId", parse_ts("tstamp").alias("rated_at"), usable_rating("rating").alias("rating"))
               .where("rated_at IS NOT NULL AND rating IS NOT NULL")
               .groupBy("userId", "movieId", "rated_at").agg(F.max("rating").alias("rating"))
               .select("userId", "movieId", F.col("rated_at").alias("at"), rating.alias("rated")))
    prompts = belief_data.select("userId", "movieId", parse_ts("tstamp").alias("at"), F.struct(
        rating_key("userId", "movieId", "tstamp").alias("sk_rating"),
        usable_rating("userElicitRating").alias("elicited_rating"),
        usable_rating("userPredictRating").alias("user_predicted_rating"),
        parse_num("systemPredictRating").alias("system_predicted_rating")).alias("prompt"))
    # At equal times prompts come first, so a rating of that moment counts as later.
    order = Window.partitionBy("userId", "movieId").orderBy("at", F.col("prompt").isNull())
    placed = prompts.unionByName(history, allowMissingColumns=True).select(
        "*",
        F.last("rated", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("prior"),
        F.first("rated", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("later"))
    timed = lambda c: F.when(F.col("at").isNotNull(), F.col(c))
    return placed.where("prompt IS NOT NULL").select(
        "prompt.sk_rating", parse_int("userId").alias("user_id"), parse_int("movieId").alias("movie_id"), F.col("at").alias("prompted_at"),
        "prompt.elicited_rating", "prompt.user_predicted_rating", "prompt.system_predicted_rating",
        timed("prior.rating").alias("prior_rating"), timed("prior.rated_at").alias("prior_rated_at"),
        timed("later.rating").alias("later_rating"), timed("later.rated_at").alias("later_rated_at"))


# DuckDB SQL over the raw tables for the same rows.
PROMPT_TIMELINE_SQL = f"""
WITH h AS (SELECT userId, movieId, {ts_sql('tstamp')} AS t, max({rating_sql('rating')}) AS r FROM user_rating_history
           WHERE {rating_sql('rating')} IS NOT NULL AND {ts_sql('tstamp')} IS NOT NULL GROUP BY ALL),
b AS (SELECT *, {ts_sql('tstamp')} AS at FROM belief_data)
SELECT md5(b.userId || '|' || b.movieId || '|' || b.tstamp) AS sk_rating, {int_sql('b.userId')} AS user_id, {int_sql('b.movieId')} AS movie_id,
       b.at AS prompted_at, {rating_sql('b.userElicitRating')} AS elicited_rating, {rating_sql('b.userPredictRating')} AS user_predicted_rating,
       {num_sql('b.systemPredictRating')} AS system_predicted_rating, p.r AS prior_rating, p.t AS prior_rated_at, l.r AS later_rating, l.t AS later_rated_at
FROM b ASOF LEFT JOIN h p ON b.userId = p.userId AND b.movieId = p.movieId AND b.at > p.t
       ASOF LEFT JOIN h l ON b.userId = l.userId AND b.movieId = l.movieId AND b.at <= l.t"""
