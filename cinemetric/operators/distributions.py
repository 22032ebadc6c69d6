"""Value distributions and prompt funnels over the fact and the raw prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.expressions import round_half_away, source_label
from cinemetric.functions.parsing import parse_int, usable_rating
from cinemetric.operators.models import FACT_RATINGS_SQL, int_sql, rating_sql


def movie_rating_histogram(fact: DataFrame) -> DataFrame:
    """Rows per movie key and exact final rating value."""
    return (fact.where(F.col("final_rating").isNotNull())
            .groupBy("sk_movie", "movie_id", "final_rating")
            .agg(F.count(F.lit(1)).alias("rows")))


def rating_value_distribution(fact: DataFrame) -> DataFrame:
    """Rows per (origin, final rating) including missing ratings, with their share of all rows.

    The share divides by a total taken over the grouped result, which holds
    only a few dozen rows, so the unpartitioned window is cheap.
    """
    grouped = fact.groupBy("rating_origin_type", "final_rating").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return grouped.withColumn("share", round_half_away(F.col("rows") / total, 6))


def seen_rate_by_movie(belief_data: DataFrame) -> DataFrame:
    """Per prompted movieId text: prompts, seen, not seen, ignored and the seen rate."""
    seen = parse_int("isSeen")
    return (belief_data.groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("prompts"), F.count_if(seen == 1).alias("seen"),
                 F.count_if(seen == 0).alias("not_seen"), F.count_if(seen == -1).alias("ignored"))
            .withColumn("seen_rate", round_half_away(
                F.try_divide(F.col("seen"), F.nullif(F.col("seen") + F.col("not_seen"), F.lit(0))), 4)))


def elicitation_funnel(belief_data: DataFrame) -> DataFrame:
    """Per elicitation source: prompts, answered, seen, rated and expectation given."""
    seen = parse_int("isSeen")
    return (belief_data.groupBy(source_label("source").alias("elicitation_source_name"))
            .agg(F.count(F.lit(1)).alias("prompts"), F.count_if(seen.isin(0, 1)).alias("responded"),
                 F.count_if(seen == 1).alias("seen"),
                 F.count_if(usable_rating("userElicitRating").isNotNull()).alias("rated"),
                 F.count_if(usable_rating("userPredictRating").isNotNull()).alias("expected")))


# DuckDB SQL over the raw tables computing the same distributions.
MOVIE_RATING_HISTOGRAM_SQL = f"""
SELECT sk_movie, movie_id, final_rating, count(*) AS "rows" FROM ({FACT_RATINGS_SQL})
WHERE final_rating IS NOT NULL GROUP BY 1, 2, 3"""

RATING_VALUE_DISTRIBUTION_SQL = f"""
SELECT rating_origin_type, final_rating, count(*) AS "rows",
       round(count(*) / sum(count(*)) OVER (), 6) AS share
FROM ({FACT_RATINGS_SQL}) GROUP BY 1, 2"""

SEEN_RATE_SQL = f"""
SELECT movieId, count(*) AS prompts, count(*) FILTER (WHERE s = 1) AS seen, count(*) FILTER (WHERE s = 0) AS not_seen,
       count(*) FILTER (WHERE s = -1) AS ignored,
       round(count(*) FILTER (WHERE s = 1) / NULLIF(count(*) FILTER (WHERE s IN (0, 1)), 0), 4) AS seen_rate
FROM (SELECT movieId, {int_sql('isSeen')} AS s FROM belief_data) GROUP BY movieId"""

ELICITATION_FUNNEL_SQL = f"""
SELECT CASE {int_sql('source')} WHEN 1 THEN 'Broad Sampling' WHEN 2 THEN 'Elicitation w/ Recommendation'
            WHEN 3 THEN 'Sample New Movies' ELSE 'Other' END AS elicitation_source_name,
       count(*) AS prompts,
       count(*) FILTER (WHERE {int_sql('isSeen')} IN (0, 1)) AS responded,
       count(*) FILTER (WHERE {int_sql('isSeen')} = 1) AS seen,
       count(*) FILTER (WHERE {rating_sql('userElicitRating')} IS NOT NULL) AS rated,
       count(*) FILTER (WHERE {rating_sql('userPredictRating')} IS NOT NULL) AS expected
FROM belief_data GROUP BY 1"""
