"""Tests personal recommendations against what users went on to rate.

A model is fitted as of a cutoff and ranks movies that a user hasn't rated by
how likely the user is to rate them next. What it can know are the movie's share
of all ratings, and whether the user has been asked about it or shown it. How
much each of these tells is learned one period earlier: from what was known at
an earlier time and what users rated between that time and the cutoff.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.parsing import is_usable_rating, parse_ts
from cinemetric.operators.joins import join_dimension
from cinemetric.operators.ratings_model import _checkpoint

PAIR = ["userId", "movieId"]
SIGNALS = ["popularity", "asked", "shown"]
#: Length of the period whose ratings the model learns from.
LEARN_DAYS = 180


def _time(text: str) -> Column:
    return F.lit(f"{text}Z").cast("timestamp")


def usable_ratings(history: DataFrame) -> DataFrame:
    """Ratings with a value and a time: userId, movieId and at."""
    return history.where(is_usable_rating("rating")).select(*PAIR, parse_ts("tstamp").alias("at")).where("at IS NOT NULL")


def candidates(ratings: DataFrame, prompts: DataFrame, shown: DataFrame, movies: DataFrame, until: Column, k: int,
               users: DataFrame | None = None) -> DataFrame:
    """Unrated catalog movies that may be among a user's best ``k``, with the signals known before ``until``.

    For movies that a user was neither asked about nor shown, only popularity
    counts, so the first ``k`` unrated ones in its order are enough. They lie
    within the first ``k`` + rated places, which keeps the rows in proportion
    to the ratings. ``users`` limits the result to some users.
    """
    past = ratings.where(F.col("at") < until)
    rated = past.select(*PAIR).distinct()
    votes = past.groupBy("movieId").agg(F.count(F.lit(1)).alias("votes"))
    catalog = movies.select("movieId").distinct().join(votes, "movieId", "left").select("movieId", F.coalesce("votes", F.lit(0)).alias("votes"))
    # The catalog is small and doesn't grow with the ratings, so one task can order it.
    places = catalog.select("movieId", F.log1p("votes").alias("popularity"), F.row_number().over(Window.orderBy(F.desc("votes"), "movieId")).alias("place"))
    rows = rated.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(users, "userId", "left_semi") if users is not None else rows
    popular = join_dimension(rows.select("userId", F.explode(F.sequence(F.lit(1), F.col("n") + k)).alias("place")), places.select("place", "movieId"), "place")
    flagged = lambda table, asked: (table.where(parse_ts("tstamp") < until).select(*PAIR, F.lit(asked).alias("asked"), F.lit(1 - asked).alias("shown"))
                                    .join(rows, "userId", "left_semi"))
    known = popular.select(*PAIR, F.lit(0).alias("asked"), F.lit(0).alias("shown")).unionByName(flagged(prompts, 1)).unionByName(flagged(shown, 0))
    pairs = known.groupBy(*PAIR).agg(F.max("asked").alias("asked"), F.max("shown").alias("shown")).join(rated, PAIR, "left_anti")
    return join_dimension(pairs, places.select("movieId", "popularity"), "movieId")


def _rated_within(ratings: DataFrame, since: Column, until: Column | None) -> DataFrame:
    later = ratings.where(F.col("at") >= since)
    return (later if until is None else later.where(F.col("at") < until)).select(*PAIR).distinct()


def fit(ratings: DataFrame, prompts: DataFrame, shown: DataFrame, movies: DataFrame, cutoff: str, k: int) -> LogisticRegressionModel | None:
    """What the signals tell, learned from the period before the cutoff; None if nothing was rated in it.

    Candidates with the same signals and outcome are one row with their number
    as its weight, so the rows to learn from grow with the catalog alone.
    """
    until = _time(cutoff)
    since = until - F.expr(f"INTERVAL {LEARN_DAYS} DAYS")
    outcome = _rated_within(ratings, since, until).withColumn("rated", F.lit(1.0))
    rows = candidates(ratings, prompts, shown, movies, since, k).join(outcome, PAIR, "left").withColumn("rated", F.coalesce("rated", F.lit(0.0)))
    rows = _checkpoint(rows.groupBy(*SIGNALS, "rated").agg(F.count(F.lit(1)).cast("double").alias("alike")))
    if rows.where("rated = 1").isEmpty():
        return None
    return LogisticRegression(featuresCol="signals", labelCol="rated", weightCol="alike", maxIter=50, regParam=1e-6).fit(VectorAssembler(inputCols=SIGNALS, outputCol="signals").transform(rows))


def backtest(history: DataFrame, prompts: DataFrame, recommendations: DataFrame, movies: DataFrame,
             cutoff: str = "2024-01-01 00:00:00", k: int = 10) -> DataFrame:
    """``k`` movies per user, best first, and whether the user rated each of them from the cutoff (UTC) on.

    Users are those with a rating before the cutoff who then rated a catalog
    movie that was new to them. Rows after the cutoff decide only who these are
    and what was a hit.
    """
    ratings, until = _checkpoint(usable_ratings(history)), _time(cutoff)
    model = fit(ratings, prompts, recommendations, movies, cutoff, k)
    past = ratings.where(F.col("at") < until)
    targets = _checkpoint(_rated_within(ratings, until, None).join(past, PAIR, "left_anti")
                          .join(past, "userId", "left_semi").join(movies, "movieId", "left_semi"))
    rows = candidates(ratings, prompts, recommendations, movies, until, k, targets.select("userId").distinct())
    if model is None:
        scored = rows.withColumn("score", F.col("popularity"))
    else:
        signals = VectorAssembler(inputCols=SIGNALS, outputCol="signals").transform(rows)
        scored = model.transform(signals).withColumn("score", vector_to_array("rawPrediction")[1])
    order = Window.partitionBy("userId").orderBy(F.desc("score"), "movieId")
    best = scored.select(*PAIR, F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)
    return (best.join(targets.withColumn("hit", F.lit(True)), PAIR, "left")
            .select("userId", "rank", "movieId", F.coalesce("hit", F.lit(False)).alias("hit")))
