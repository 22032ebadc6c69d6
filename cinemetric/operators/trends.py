"""Time-windowed views of the ratings fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.models import FACT_RATINGS_SQL

ROLLING_DAYS = 30


def rolling_movie_ratings(fact: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing ``days``-day vote count and mean rating per movie key, for each day it was rated.

    Rows are first reduced to one (count, sum) per movie and day; the
    trailing window then runs over at most one row per calendar day, so even
    the most-rated title is a short, bounded window partition.
    """
    daily = (fact.where(F.col("final_rating").isNotNull() & F.col("final_interaction_date").isNotNull())
             .groupBy("sk_movie", F.to_date("final_interaction_date").alias("rating_date"))
             .agg(F.count(F.lit(1)).alias("votes_day"), F.sum("final_rating").alias("sum_day")))
    day_number = F.datediff("rating_date", F.lit("1970-01-01"))
    trailing = (Window.partitionBy("sk_movie").orderBy(day_number)
                .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        "sk_movie", "rating_date", "votes_day",
        F.sum("votes_day").over(trailing).alias("votes_30d"),
        (F.sum("sum_day").over(trailing) / F.sum("votes_day").over(trailing)).alias("avg_30d"),
    )


# DuckDB SQL over the raw tables computing the same rolling series.
ROLLING_MOVIE_RATINGS_SQL = f"""
WITH d AS (SELECT sk_movie, CAST(final_interaction_date AS DATE) AS rating_date, count(*) AS votes_day,
                  sum(final_rating) AS s
           FROM ({FACT_RATINGS_SQL}) WHERE final_rating IS NOT NULL AND final_interaction_date IS NOT NULL
           GROUP BY 1, 2)
SELECT a.sk_movie, a.rating_date, a.votes_day, sum(b.votes_day) AS votes_30d, sum(b.s) / sum(b.votes_day) AS avg_30d
FROM d a JOIN d b ON a.sk_movie = b.sk_movie AND b.rating_date BETWEEN a.rating_date - 29 AND a.rating_date
GROUP BY a.sk_movie, a.rating_date, a.votes_day"""
