"""Audiences of movies: who rated each one, and how many users sets of movies reach.

The audience table has one row per movie and user who rated it. It is built once
from all ratings; after that, the reach of any set of movies is read from it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.parsing import is_usable_rating, parse_int
from cinemetric.operators.dealing import deal
from cinemetric.operators.joins import join_dimension
from cinemetric.operators.models import int_sql, rating_sql


def movie_audiences(*ratings: DataFrame) -> DataFrame:
    """Distinct movieId and userId with a usable rating in any of the tables, dated or not."""
    pairs = [r.where(is_usable_rating("rating")).select("movieId", "userId") for r in ratings]
    first, *others = pairs
    for other in others:
        first = first.union(other)
    return first.distinct()


def reach(audiences: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact number of users that each set of movies reaches; sets has set_id and movieId."""
    members = sets.select("set_id", "movieId").distinct()
    reached = join_dimension(audiences, members, "movieId").select("set_id", "userId").distinct()
    counts = reached.groupBy("set_id").agg(F.count(F.lit(1)).alias("reach"))
    return members.select("set_id").distinct().join(counts, "set_id", "left").select("set_id", F.coalesce("reach", F.lit(0)).alias("reach"))


def audience_overlap(audiences: DataFrame, movie_elicitation_set: DataFrame) -> DataFrame:
    """Reach of each pair of months' elicitation sets, and the users they share.

    Each user comes down to the list of months that reach them. Users with equal
    lists are counted together before pairs of months are formed, so pairs grow
    with the number of different lists and not with the users. All that reaches
    a user is dealt to one task, so its memory doesn't grow with the audiences.
    """
    months = (movie_elicitation_set.select(parse_int("month_idx").alias("month"), "movieId")
              .where("month IS NOT NULL").distinct())
    by_movie = months.groupBy("movieId").agg(F.collect_set("month").alias("months"))
    met = deal(join_dimension(audiences, by_movie, "movieId").select("userId", "months"), ["userId"], audiences.count())
    reached = (met.select("userId", F.explode("months").alias("month")).distinct()
               .groupBy("userId").agg(F.sort_array(F.collect_list("month")).alias("months")))
    lists = reached.groupBy("months").agg(F.count(F.lit(1)).alias("users"))
    shared = (lists.select("months", "users", F.explode("months").alias("month_a"))
              .select("users", "month_a", F.explode(F.filter("months", lambda m: m >= F.col("month_a"))).alias("month_b"))
              .groupBy("month_a", "month_b").agg(F.sum("users").alias("shared")))
    # One row holds all months of the study, from which the pairs come.
    all_months = months.agg(F.sort_array(F.collect_set("month")).alias("months"))
    pairs = (all_months.select("months", F.explode("months").alias("month_a"))
             .select("month_a", F.explode(F.filter("months", lambda m: m >= F.col("month_a"))).alias("month_b")))
    known = pairs.join(shared, ["month_a", "month_b"], "left").select("month_a", "month_b", F.coalesce("shared", F.lit(0)).alias("shared_users"))
    alone = known.where("month_a = month_b")
    a = alone.select("month_a", F.col("shared_users").alias("reach_a"))
    b = alone.select("month_b", F.col("shared_users").alias("reach_b"))
    return (known.join(a, "month_a").join(b, "month_b")
            .select("month_a", "month_b", "reach_a", "reach_b", "shared_users",
                    (F.col("reach_a") + F.col("reach_b") - F.col("shared_users")).alias("combined_reach")))


# DuckDB SQL over the raw tables for the same rows.
AUDIENCE_OVERLAP_SQL = f"""
WITH m AS (SELECT DISTINCT {int_sql('month_idx')} AS month, movieId FROM movie_elicitation_set WHERE {int_sql('month_idx')} IS NOT NULL),
r AS (SELECT movieId, userId FROM user_rating_history WHERE {rating_sql('rating')} IS NOT NULL
      UNION SELECT movieId, userId FROM ratings_for_additional_users WHERE {rating_sql('rating')} IS NOT NULL),
u AS (SELECT DISTINCT month, userId FROM m JOIN r USING (movieId)),
s AS (SELECT DISTINCT month FROM m)
SELECT a.month AS month_a, b.month AS month_b,
       (SELECT count(*) FROM u WHERE u.month = a.month) AS reach_a,
       (SELECT count(*) FROM u WHERE u.month = b.month) AS reach_b,
       (SELECT count(*) FROM u x JOIN u y USING (userId) WHERE x.month = a.month AND y.month = b.month) AS shared_users,
       (SELECT count(DISTINCT userId) FROM u WHERE u.month IN (a.month, b.month)) AS combined_reach
FROM s a JOIN s b ON a.month <= b.month"""
