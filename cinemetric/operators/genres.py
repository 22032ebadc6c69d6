"""Genre views: catalog coverage, monthly trends, user profiles, pairs and decades.

Fact rows are reduced per movie (and month or user) before they meet the
dimension, and genre lists are expanded only after that reduction, so the
fan-out of multi-genre movies applies to aggregates, never to raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.expressions import month_start, round2, round_half_away
from cinemetric.operators.models import (
    DIM_MOVIES_SQL,
    FACT_RATINGS_SQL,
    genre_lookup,
    guard_unique,
    join_unique_movie,
)
from cinemetric.operators.rankings import movie_stats


def catalog_coverage(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per genre text: catalog rows listing it and how many of them drew a rated row."""
    rated_keys = fact.where(F.col("final_rating").isNotNull()).select("sk_movie").distinct()
    flagged = dim.join(rated_keys.withColumn("_rated", F.lit(True)), "sk_movie", "left")
    return (flagged.select(F.explode(F.array_distinct("genres_array")).alias("genre"), "_rated")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("catalog_movies"), F.count("_rated").alias("rated_movies")))


def monthly_trend(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Votes and mean rating per month and genre of rated, dated, catalogued rows."""
    per_month_movie = (fact.where(F.col("final_rating").isNotNull() & F.col("final_interaction_date").isNotNull())
                       .groupBy(month_start("final_interaction_date").alias("reference_month"), "sk_movie")
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("final_rating").alias("total")))
    joined = join_unique_movie(per_month_movie, dim, ["genres_array"])
    return (joined.select("reference_month", "n", "total",
                          F.explode(F.array_distinct("genres_array")).alias("genre"))
            .groupBy("reference_month", "genre")
            .agg(F.sum("n").alias("votes"), round2(F.sum("total") / F.sum("n")).alias("avg_rating")))


def user_profile(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per user and genre: rated rows, mean rating and share of the user's rated rows.

    A user's rows are first reduced per movie; the user total is a window
    over those per-movie rows, which number at most the catalog size even
    for the heaviest user.
    """
    per_pair = (fact.where(F.col("user_id").isNotNull() & F.col("final_rating").isNotNull())
                .groupBy("user_id", "sk_movie")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("final_rating").alias("total")))
    with_total = per_pair.withColumn("user_total", F.sum("n").over(Window.partitionBy("user_id")))
    joined = join_unique_movie(with_total, dim, ["genres_array"])
    return (joined.select("user_id", "n", "total", "user_total",
                          F.explode(F.array_distinct("genres_array")).alias("genre"))
            .groupBy("user_id", "genre")
            .agg(F.sum("n").alias("ratings"), round2(F.sum("total") / F.sum("n")).alias("avg_rating"),
                 round_half_away(F.sum("n") / F.first("user_total"), 4).alias("share")))


def pair_cooccurrence(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Unordered pairs of distinct genre texts listed on one movie, with movies and rated votes.

    Pairs come from each movie's own sorted, distinct genre list with array
    functions, so no join multiplies rows.
    """
    votes = movie_stats(fact).select("sk_movie", F.col("keyed").alias("rated_votes"))
    keyed = guard_unique(genre_lookup(dim).join(votes, "sk_movie", "left"), ["sk_movie", "genres_array"])
    g = F.array_sort(F.array_distinct("genres_array"))
    pairs = F.flatten(F.transform(
        g, lambda a, i: F.transform(F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
                                    lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (keyed.select(F.explode(pairs).alias("p"), F.coalesce("rated_votes", F.lit(0)).alias("rated_votes"))
            .groupBy("p.genre_a", "p.genre_b")
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("rated_votes").alias("rated_votes")))


def release_decade_quality(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rated movies, votes and mean rating per release decade (NULL year forms a group)."""
    joined = join_unique_movie(movie_stats(fact), dim, ["release_year"])
    return (joined.groupBy((F.floor(F.col("release_year") / 10) * 10).cast("long").alias("decade"))
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("keyed").alias("votes"),
                 round2(F.sum("total") / F.sum("n")).alias("avg_rating")))


# DuckDB SQL over the raw tables computing the same genre views.
_WITH = f"WITH fact AS ({FACT_RATINGS_SQL}), dim AS ({DIM_MOVIES_SQL})"

CATALOG_COVERAGE_SQL = f"""{_WITH},
g AS (SELECT sk_movie, unnest(list_distinct(genres_array)) AS genre FROM dim)
SELECT genre, count(*) AS catalog_movies,
       count(*) FILTER (WHERE sk_movie IN (SELECT sk_movie FROM fact WHERE final_rating IS NOT NULL)) AS rated_movies
FROM g GROUP BY genre"""

MONTHLY_TREND_SQL = f"""{_WITH},
g AS (SELECT CAST(date_trunc('month', f.final_interaction_date) AS DATE) AS reference_month, f.final_rating,
             unnest(list_distinct(d.genres_array)) AS genre
      FROM fact f JOIN dim d ON f.sk_movie = d.sk_movie
      WHERE f.final_rating IS NOT NULL AND f.final_interaction_date IS NOT NULL)
SELECT reference_month, genre, count(*) AS votes, CAST(round(CAST(avg(final_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating
FROM g GROUP BY 1, 2"""

USER_PROFILE_SQL = f"""{_WITH},
r AS (SELECT * FROM fact WHERE user_id IS NOT NULL AND final_rating IS NOT NULL),
t AS (SELECT user_id, count(*) AS total FROM r GROUP BY user_id),
g AS (SELECT r.user_id, r.final_rating, unnest(list_distinct(d.genres_array)) AS genre
      FROM r JOIN dim d ON r.sk_movie = d.sk_movie)
SELECT g.user_id, genre, count(*) AS ratings, CAST(round(CAST(avg(final_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating,
       round(count(*) / any_value(t.total), 4) AS share
FROM g JOIN t ON g.user_id = t.user_id GROUP BY g.user_id, genre"""

PAIR_COOCCURRENCE_SQL = f"""{_WITH},
v AS (SELECT sk_movie, count(sk_rating) AS votes FROM fact WHERE final_rating IS NOT NULL GROUP BY sk_movie),
g AS (SELECT sk_movie, unnest(list_distinct(genres_array)) AS genre FROM dim)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies, sum(coalesce(v.votes, 0)) AS rated_votes
FROM g a JOIN g b ON a.sk_movie = b.sk_movie AND a.genre < b.genre
LEFT JOIN v ON v.sk_movie = a.sk_movie GROUP BY 1, 2"""

RELEASE_DECADE_SQL = f"""{_WITH}
SELECT CAST(floor(d.release_year / 10) * 10 AS BIGINT) AS decade, count(DISTINCT f.sk_movie) AS movies,
       count(f.sk_rating) AS votes, CAST(round(CAST(avg(f.final_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating
FROM fact f JOIN dim d ON f.sk_movie = d.sk_movie WHERE f.final_rating IS NOT NULL GROUP BY 1"""
