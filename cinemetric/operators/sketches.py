"""Approximate summaries and sampling: cheaper forms of exact reports.

Distinct counts use mergeable HyperLogLog sketches, so a per-movie sketch
built in one partial aggregation can be unioned per genre after the genre
expansion without revisiting rows. Quantiles use Spark's mergeable
Greenwald-Khanna summary per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.expressions import month_start
from cinemetric.functions.parsing import parse_ts
from cinemetric.operators.models import join_unique_movie

# log2 of HLL buckets per sketch: relative standard error about 1.04 / 2**(LG_K / 2), 0.8% here.
LG_K = 14
# Relative standard deviation of the monthly distinct-user estimate.
MONTHLY_RSD = 0.005
# Greenwald-Khanna accuracy: rank error at most votes / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_SHARE = 0.0075
SAMPLE_FRACTION = 0.01


def approx_genre_unique_users(fact: DataFrame, dim: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per genre: exact rated votes and a sketch estimate of distinct raters."""
    per_movie = (fact.where(F.col("final_rating").isNotNull())
                 .groupBy("sk_movie")
                 .agg(F.count("sk_rating").alias("votes"), F.hll_sketch_agg("user_id", lg_k).alias("users")))
    joined = join_unique_movie(per_movie, dim, ["genres_array"])
    return (joined.select("votes", "users", F.explode("genres_array").alias("genre"))
            .groupBy("genre")
            .agg(F.sum("votes").alias("total_votes"), F.hll_union_agg("users").alias("users"))
            .select("genre", "total_votes", F.hll_sketch_estimate("users").cast("double").alias("approx_unique_users")))


def approx_monthly_active_users(belief_data: DataFrame, rsd: float = MONTHLY_RSD) -> DataFrame:
    """Per UTC month: exact prompts and estimated distinct prompted userId texts."""
    return (belief_data.select("userId", month_start(parse_ts("tstamp")).alias("reference_month"))
            .where(F.col("reference_month").isNotNull())
            .groupBy("reference_month")
            .agg(F.count(F.lit(1)).alias("prompts"),
                 F.approx_count_distinct("userId", rsd).cast("double").alias("approx_active_users")))


def approx_rating_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per movie key: exact votes and approximate median and 90th percentile of final ratings."""
    q = F.percentile_approx("final_rating", [0.5, 0.9], accuracy)
    return (fact.where(F.col("final_rating").isNotNull())
            .groupBy("sk_movie")
            .agg(F.count(F.lit(1)).alias("votes"), q.alias("q"))
            .select("sk_movie", "votes", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


def heavy_hitter_movies(belief_data: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Movie ids holding at least ``share`` of all prompts, with their prompt counts.

    Counts per id are combined inside each task before the shuffle, so the
    hot title travels as one partial count per task. The threshold sits
    between the 1% that must be reported and the 0.5% that must not, which
    also bounds the answer to 1 / share rows.
    """
    counts = belief_data.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("_total", total).where(F.col("n") >= F.lit(share) * F.col("_total"))
            .select("movieId", F.col("n").cast("double").alias("approx_prompts")))


def sample_by_month(fact: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int | None = None) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``.

    With one rate for every month, a stratified sample is a Bernoulli sample
    of each month; Spark draws it per partition without a shuffle.
    """
    return fact.sample(withReplacement=False, fraction=fraction, seed=seed)
