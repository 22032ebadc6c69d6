"""The five named report views over the saved dimension and fact tables.

Views are stored as SQL text, so every read re-resolves the table names and
sees the latest build. Each definition computes the same result as the
DataFrame report of the same name in :mod:`cinemetric.operators.reports`;
the two genre-expanding views stop with an error when a fact row meets a
movie key that several catalog rows hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.sources.storage import create_namespace

VIEW_NAMES = [
    "vw_top_movies_avg",
    "vw_ratings_time_series",
    "vw_scatter_popularity_vs_quality",
    "vw_user_activity",
    "vw_genre_performance",
]

# Round to two places, halves away from zero, of the value as it prints.
_R2 = "round({x}, 2)"

# One row per movie key with its genre list; fails on a key held twice.
_GENRE_LOOKUP = """
  SELECT sk_movie, count(*) AS dim_rows, first(genres_array) AS genres_array
  FROM {dim} GROUP BY sk_movie
"""
_GUARDED = ("CASE WHEN l.dim_rows > 1 THEN raise_error(concat("
            "'movie key held by several catalog rows: ', l.sk_movie)) ELSE l.genres_array END")


def view_sql(name: str, dim: str, fact: str, min_votes: int = 100, k: int = 10) -> str:
    """SELECT text of one report view over the given table names."""
    lookup = _GENRE_LOOKUP.format(dim=dim)
    if name == "vw_top_movies_avg":
        return f"""
SELECT d.movie_title,
       {_R2.format(x='avg(f.final_rating)')} AS average_rating,
       count(f.sk_rating) AS total_votes
FROM {fact} f JOIN {dim} d ON f.sk_movie = d.sk_movie
WHERE f.final_rating IS NOT NULL
GROUP BY d.movie_title
HAVING count(f.sk_rating) >= {int(min_votes)}
ORDER BY average_rating DESC, total_votes DESC, movie_title ASC NULLS FIRST
LIMIT {int(k)}"""
    if name == "vw_ratings_time_series":
        return f"""
SELECT trunc(to_date(final_interaction_date), 'MM') AS reference_month,
       count(*) AS total_ratings,
       {_R2.format(x='avg(final_rating)')} AS avg_rating_period,
       count_if(rating_origin_type = 'ELICITED') AS elicited_count,
       count_if(rating_origin_type = 'HISTORY_FALLBACK') AS historical_count
FROM {fact}
WHERE final_interaction_date IS NOT NULL
GROUP BY 1
ORDER BY reference_month"""
    if name == "vw_scatter_popularity_vs_quality":
        return f"""
SELECT d.movie_title,
       count(f.sk_rating) AS total_votes,
       {_R2.format(x='avg(f.final_rating)')} AS average_rating,
       d.release_year,
       get(d.genres_array, 0) AS primary_genre
FROM {fact} f JOIN {dim} d ON f.sk_movie = d.sk_movie
WHERE f.final_rating IS NOT NULL
GROUP BY d.movie_title, d.release_year, get(d.genres_array, 0)"""
    if name == "vw_user_activity":
        return f"""
WITH pairs AS (
  SELECT user_id, sk_movie, count(*) AS n,
         count_if(rating_origin_type = 'ELICITED') AS elicited,
         count_if(rating_origin_type = 'HISTORY_FALLBACK') AS historical,
         count_if(is_seen_label = 'Ignored/No Response') AS ignored,
         sum(try_cast(user_confidence_level AS DOUBLE)) AS certainty_sum,
         count(try_cast(user_confidence_level AS DOUBLE)) AS certainty_n
  FROM {fact} GROUP BY user_id, sk_movie)
SELECT p.user_id,
       sum(p.elicited) AS total_elicited_ratings,
       sum(p.historical) AS total_historical_ratings,
       sum(p.ignored) AS total_ignored_requests,
       {_R2.format(x="try_divide(100 * (sum(p.n) - sum(p.ignored)), sum(p.n))")} AS response_rate_percentage,
       {_R2.format(x="try_divide(sum(p.certainty_sum), sum(p.certainty_n))")} AS avg_user_certainty_score,
       count(DISTINCT g.genre) AS distinct_genres_explored
FROM pairs p
LEFT JOIN ({lookup}) l ON p.sk_movie = l.sk_movie
LATERAL VIEW OUTER explode({_GUARDED}) g AS genre
GROUP BY p.user_id"""
    if name == "vw_genre_performance":
        return f"""
WITH pairs AS (
  SELECT sk_movie, user_id, count(final_rating) AS n, sum(final_rating) AS rating_sum,
         count(CASE WHEN final_rating IS NOT NULL THEN sk_rating END) AS votes,
         sum(CASE WHEN final_rating IS NOT NULL THEN system_predicted_rating END) AS system_sum,
         count(CASE WHEN final_rating IS NOT NULL THEN system_predicted_rating END) AS system_n
  FROM {fact} GROUP BY sk_movie, user_id)
SELECT g.genre,
       {_R2.format(x='try_divide(sum(p.rating_sum), sum(p.n))')} AS avg_rating,
       sum(p.votes) AS total_votes,
       count(DISTINCT CASE WHEN p.n > 0 THEN p.user_id END) AS unique_users_count,
       {_R2.format(x='try_divide(sum(p.system_sum), sum(p.system_n))')} AS avg_system_predicted_rating
FROM pairs p
JOIN ({lookup}) l ON p.sk_movie = l.sk_movie
LATERAL VIEW explode({_GUARDED}) g AS genre
GROUP BY g.genre
HAVING sum(p.n) > 0
ORDER BY avg_rating DESC NULLS LAST"""
    raise KeyError(name)


def publish_report_views(spark: SparkSession, namespace: str, location: str | None = None) -> DataFrame:
    """Define or replace the five views in ``namespace`` and report their sizes.

    Returns one row per view with the number of rows it returns when read;
    the counts are computed lazily, when the result is read.
    """
    create_namespace(spark, namespace, location)
    dim = f"`{namespace}`.`dim_movies`"
    fact = f"`{namespace}`.`fact_ratings`"
    counts = []
    for name in VIEW_NAMES:
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {view_sql(name, dim, fact)}")
        counts.append(
            spark.table(f"`{namespace}`.`{name}`").groupBy()
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("view_name"), "row_count")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
