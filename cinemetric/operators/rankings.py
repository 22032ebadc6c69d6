"""Movie rankings: damped means, percentiles, per-genre and per-month leaders.

Every ranking first reduces the fact to one row per movie (or per movie and
month) with a partial aggregation, so the hot title costs no more than any
other; the windows that rank then run over catalog-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.expressions import month_start, round2
from cinemetric.operators.joins import join_dimension
from cinemetric.operators.models import DIM_MOVIES_SQL, FACT_RATINGS_SQL, genre_lookup, join_unique_movie

PRIOR_VOTES = 50
TOP_K = 20
GENRE_MIN_VOTES = 20
GENRE_TOP_K = 5
MONTH_TOP_K = 5


def movie_stats(fact: DataFrame) -> DataFrame:
    """Per movie key: rated rows, keyed votes and the rating sum."""
    return (fact.where(F.col("final_rating").isNotNull())
            .groupBy("sk_movie")
            .agg(F.count(F.lit(1)).alias("n"), F.count("sk_rating").alias("keyed"),
                 F.sum("final_rating").alias("total")))


def bayesian_top(fact: DataFrame, dim: DataFrame, m: int = PRIOR_VOTES, k: int = TOP_K) -> DataFrame:
    """Top ``k`` movies by (votes x mean + m x C) / (votes + m), C the mean over all rated pairs."""
    per_movie = join_unique_movie(movie_stats(fact), dim, ["movie_title"])
    everything = Window.partitionBy()
    global_mean = F.sum("total").over(everything) / F.sum("n").over(everything)
    scored = per_movie.select(
        "sk_movie", "movie_title", F.col("n").alias("votes"), (F.col("total") / F.col("n")).alias("average_rating"),
        ((F.col("total") + F.lit(float(m)) * global_mean) / (F.col("n") + F.lit(m))).alias("score"))
    order = Window.orderBy(F.col("score").desc(), F.col("votes").desc(), F.col("sk_movie").asc())
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("rank", "sk_movie", "movie_title", "votes", "average_rating", "score"))


def popularity_quality_percentiles(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Percentile rank of every rated movie by votes and by mean rating."""
    per_movie = join_unique_movie(movie_stats(fact), dim, ["movie_title"])
    avg = F.col("total") / F.col("n")
    return per_movie.select(
        "sk_movie", F.col("n").alias("votes"), avg.alias("average_rating"),
        F.percent_rank().over(Window.orderBy("n")).alias("votes_pct"),
        F.percent_rank().over(Window.orderBy(avg)).alias("rating_pct"),
    )


def top_by_genre(fact: DataFrame, dim: DataFrame, min_votes: int = GENRE_MIN_VOTES,
                 k: int = GENRE_TOP_K) -> DataFrame:
    """Best-rated movies per genre among those with at least ``min_votes`` votes."""
    per_movie = join_unique_movie(movie_stats(fact), dim, ["movie_title", "genres_array"])
    exploded = (per_movie.where(F.col("keyed") >= min_votes)
                .select("sk_movie", "movie_title", F.col("keyed").alias("votes"),
                        (F.col("total") / F.col("n")).alias("avg"),
                        F.explode(F.array_distinct("genres_array")).alias("genre")))
    order = Window.partitionBy("genre").orderBy(F.col("avg").desc(), F.col("votes").desc(), "sk_movie")
    return (exploded.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("genre", "rank", "sk_movie", "movie_title", round2("avg").alias("average_rating"), "votes"))


def monthly_top(fact: DataFrame, dim: DataFrame, k: int = MONTH_TOP_K) -> DataFrame:
    """Most-rated movie keys per month; titles attached after ranking, NULL when uncatalogued."""
    counts = (fact.where(F.col("final_rating").isNotNull() & F.col("final_interaction_date").isNotNull())
              .groupBy(month_start("final_interaction_date").alias("reference_month"), "sk_movie")
              .agg(F.count(F.lit(1)).alias("votes")))
    order = Window.partitionBy("reference_month").orderBy(F.col("votes").desc(), "sk_movie")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = genre_lookup(dim, ("movie_title",)).drop("dim_rows")
    return (join_dimension(top, titles, "sk_movie", "left")
            .select("reference_month", "rank", "sk_movie", "movie_title", "votes"))


# DuckDB SQL over the raw tables computing the same rankings.
_WITH = f"WITH fact AS ({FACT_RATINGS_SQL}), dim AS ({DIM_MOVIES_SQL})"
_PER_MOVIE = """(SELECT f.sk_movie, any_value(d.movie_title) AS movie_title, any_value(d.genres_array) AS genres_array,
         count(*) AS n, count(f.sk_rating) AS keyed, avg(f.final_rating) AS avg
  FROM fact f JOIN dim d ON f.sk_movie = d.sk_movie WHERE f.final_rating IS NOT NULL GROUP BY f.sk_movie)"""

BAYESIAN_TOP_SQL = f"""{_WITH}, p AS {_PER_MOVIE},
c AS (SELECT sum(n * avg) / sum(n) AS c FROM p),
s AS (SELECT sk_movie, movie_title, n AS votes, avg AS average_rating,
             (n * avg + {PRIOR_VOTES} * c.c) / (n + {PRIOR_VOTES}) AS score FROM p, c)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY score DESC, votes DESC, sk_movie) AS INTEGER) AS rank,
                      sk_movie, movie_title, votes, average_rating, score FROM s) WHERE rank <= {TOP_K}"""

PERCENTILES_SQL = f"""{_WITH}, p AS {_PER_MOVIE}
SELECT sk_movie, n AS votes, avg AS average_rating,
       percent_rank() OVER (ORDER BY n) AS votes_pct, percent_rank() OVER (ORDER BY avg) AS rating_pct FROM p"""

TOP_BY_GENRE_SQL = f"""{_WITH}, p AS {_PER_MOVIE},
g AS (SELECT sk_movie, movie_title, keyed AS votes, avg, unnest(list_distinct(genres_array)) AS genre
      FROM p WHERE keyed >= {GENRE_MIN_VOTES}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg DESC, votes DESC, sk_movie) AS INTEGER) AS rank
      FROM g)
SELECT genre, rank, sk_movie, movie_title, CAST(round(CAST(avg AS DECIMAL(38, 12)), 2) AS DOUBLE) AS average_rating, votes
FROM r WHERE rank <= {GENRE_TOP_K}"""

MONTHLY_TOP_SQL = f"""{_WITH},
c AS (SELECT CAST(date_trunc('month', final_interaction_date) AS DATE) AS reference_month, sk_movie, count(*) AS votes
      FROM fact WHERE final_rating IS NOT NULL AND final_interaction_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY reference_month ORDER BY votes DESC, sk_movie) AS INTEGER)
        AS rank FROM c)
SELECT r.reference_month, r.rank, r.sk_movie,
       (SELECT any_value(movie_title) FROM dim WHERE dim.sk_movie = r.sk_movie) AS movie_title, r.votes
FROM r WHERE rank <= {MONTH_TOP_K}"""
