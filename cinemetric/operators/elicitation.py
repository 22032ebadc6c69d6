"""The movie elicitation set: its size per study month and the response it drew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.parsing import parse_int, usable_rating
from cinemetric.operators.models import int_sql, rating_sql


def set_monthly(elicitation_set: DataFrame) -> DataFrame:
    """Rows and distinct movies per (study month, source)."""
    return (elicitation_set
            .groupBy(parse_int("month_idx").alias("month_idx"), parse_int("source").alias("source"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("movieId").alias("movies")))


def set_response(elicitation_set: DataFrame, belief_data: DataFrame) -> DataFrame:
    """Prompts and ratings each chosen movie drew in the month it was chosen for.

    Prompts are counted per (movie, month) before the join, so the one very
    popular title arrives as a few partial counts rather than its rows.
    """
    chosen = (elicitation_set
              .groupBy("movieId", parse_int("month_idx").alias("month_idx"))
              .agg(F.count_distinct(parse_int("source")).alias("sources")))
    prompts = (belief_data
               .groupBy("movieId", parse_int("movied_idx").alias("month_idx"))
               .agg(F.count(F.lit(1)).alias("prompts"),
                    F.count_if(usable_rating("userElicitRating").isNotNull()).alias("rated")))
    return (chosen.join(prompts, ["movieId", "month_idx"], "left")
            .select("movieId", "month_idx", "sources",
                    F.coalesce("prompts", F.lit(0)).alias("prompts"),
                    F.coalesce("rated", F.lit(0)).alias("rated")))


# DuckDB SQL over the raw tables computing the same summaries.
SET_MONTHLY_SQL = f"""
SELECT {int_sql('month_idx')} AS month_idx, {int_sql('source')} AS source, count(*) AS rows,
       count(DISTINCT movieId) AS movies
FROM movie_elicitation_set GROUP BY 1, 2"""

SET_RESPONSE_SQL = f"""
WITH c AS (SELECT movieId, {int_sql('month_idx')} AS month_idx, count(DISTINCT {int_sql('source')}) AS sources
           FROM movie_elicitation_set GROUP BY 1, 2),
p AS (SELECT movieId, {int_sql('movied_idx')} AS month_idx, count(*) AS prompts,
             count(*) FILTER (WHERE {rating_sql('userElicitRating')} IS NOT NULL) AS rated
      FROM belief_data GROUP BY 1, 2)
SELECT c.movieId, c.month_idx, c.sources, coalesce(p.prompts, 0) AS prompts, coalesce(p.rated, 0) AS rated
FROM c LEFT JOIN p ON c.movieId = p.movieId AND c.month_idx = p.month_idx"""
