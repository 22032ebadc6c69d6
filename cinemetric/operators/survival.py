"""How soon users rate a recommended movie, with recommendations not yet rated counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.parsing import parse_ts
from cinemetric.operators.models import rating_sql, ts_sql
from cinemetric.operators.recommendations import PAIR, timed_recommendations, usable_history

DAY_MICROS = 86_400_000_000


def time_to_rating(recs: DataFrame, user_rating_history: DataFrame, end: str = "2025-01-01 00:00:00") -> DataFrame:
    """Share of recommended movies still unrated after each number of days (product-limit estimate).

    A case is a user and a recommended movie, from the first recommendation
    before `end` to the first later rating before `end`. Cases without one stay
    open: they count as long as they were watched and then leave. Recommendations
    and ratings meet in one aggregation per pair, so no pairs of rows are formed.
    Cases are counted per whole day first; only these counts, one row per day of
    the study, are put in one order.
    """
    limit = parse_ts(F.lit(end))
    shown = timed_recommendations(recs).where(F.col("recommended_at") < limit).groupBy(*PAIR).agg(F.min("recommended_at").alias("start"))
    rated = usable_history(user_rating_history).where(F.col("rated_at") < limit).select(*PAIR, "rated_at")
    later = rated.join(shown, PAIR).where("rated_at > start").groupBy(*PAIR).agg(F.min("rated_at").alias("rated_at"))
    cases = shown.join(later, PAIR, "left")
    length = F.floor((F.unix_micros(F.coalesce("rated_at", limit)) - F.unix_micros("start")) / F.lit(DAY_MICROS)).cast("int")
    days = cases.groupBy(length.alias("days_since")).agg(F.count(F.lit(1)).alias("cases"), F.count("rated_at").alias("rated"))
    at_risk = F.sum("cases").over(Window.orderBy(F.col("days_since").desc()))
    kept = days.withColumn("at_risk", at_risk).where("rated > 0")
    share = F.product(1 - F.col("rated") / F.col("at_risk")).over(Window.orderBy("days_since"))
    return kept.select("days_since", "at_risk", "rated", share.alias("unrated_share"))


# DuckDB SQL over the raw tables for the same rows.
TIME_TO_RATING_SQL = f"""
WITH c AS (SELECT userId, movieId, min({ts_sql('tstamp')}) AS start FROM user_recommendation_history
           WHERE {ts_sql('tstamp')} < TIMESTAMP '2025-01-01' GROUP BY ALL),
h AS (SELECT userId, movieId, {ts_sql('tstamp')} AS at FROM user_rating_history
      WHERE {rating_sql('rating')} IS NOT NULL AND {ts_sql('tstamp')} < TIMESTAMP '2025-01-01'),
l AS (SELECT c.userId, c.movieId, c.start, min(h.at) AS rated_at FROM c
      LEFT JOIN h ON c.userId = h.userId AND c.movieId = h.movieId AND h.at > c.start GROUP BY ALL),
d AS (SELECT CAST((epoch_us(coalesce(rated_at, TIMESTAMP '2025-01-01')) - epoch_us(start)) // 86400000000 AS INTEGER) AS days_since, rated_at FROM l),
k AS (SELECT x.days_since, (SELECT count(*) FROM d WHERE d.days_since >= x.days_since) AS at_risk, count(*) AS rated
      FROM d x WHERE rated_at IS NOT NULL GROUP BY x.days_since)
SELECT k.*, (SELECT product(1 - y.rated / y.at_risk) FROM k y WHERE y.days_since <= k.days_since) AS unrated_share FROM k"""
