"""Learned models over prompts and ratings: seen likelihood and taste clusters (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.expressions import rating_key
from cinemetric.functions.parsing import SENTINEL, parse_int, parse_num
from cinemetric.operators.dealing import deal
from cinemetric.operators.joins import join_dimension
from cinemetric.operators.models import genre_lookup
from cinemetric.session import saved

# Pseudo-count pulling a user's or movie's seen rate towards the overall rate.
PRIOR = 20.0
CLUSTERS = 8
MIN_RATED = 5


def _rate(seen: str, n: str, overall: float) -> F.Column:
    return (F.coalesce(F.col(seen), F.lit(0.0)) + F.lit(PRIOR * overall)) / (
        F.coalesce(F.col(n), F.lit(0.0)) + F.lit(PRIOR))


def seen_likelihood(belief_data: DataFrame, user_rating_history: DataFrame) -> DataFrame:
    """Probability that a prompted user has seen the movie, for each held-out prompt.

    Prompts answered yes or no are labelled; those whose rating key ends in
    '0' or '1' are held out. Features use only what is known before the
    answer: whether the user has a history row for the movie, the user's and
    the movie's smoothed seen rates over training prompts, the movie's
    history popularity, the elicitation source and the system's prediction.
    A logistic regression is fitted on the training prompts.
    """
    seen, system = parse_int("isSeen"), parse_num("systemPredictRating")
    key = rating_key("userId", "movieId", "tstamp")
    holdout = F.substring(key, -1, 1).isin("0", "1")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    # Only held-out prompts are told apart in the result, so the others go without their long key.
    prompts = (belief_data.where(seen.isin(0, 1) & key.isNotNull())
               .select("userId", "movieId", F.when(holdout, key).alias("sk_rating"), (seen == 1).alias("label"),
                       F.coalesce(parse_int("source"), F.lit(0)).cast("double").alias("source_code"),
                       F.when(system != SENTINEL, system).alias("system"), F.lit(True).alias("prompt")))
    train = F.col("prompt") & F.col("sk_rating").isNull()
    trained, trained_seen = F.when(train, one).otherwise(none), F.when(train & F.col("label"), one).otherwise(none)
    # A user's prompts and history meet in one task, which finds the user's rate and the rated pairs.
    events = prompts.unionByName(user_rating_history.select("userId", "movieId", F.lit(False).alias("prompt")), allowMissingColumns=True)
    user, pair = Window.partitionBy("userId"), Window.partitionBy("userId", "movieId")
    met = (deal(events, ["userId"], belief_data.count() + user_rating_history.count())
           .withColumn("u_seen", F.sum(trained_seen).over(user)).withColumn("u_n", F.sum(trained).over(user))
           .withColumn("has_history", F.max((~F.col("prompt")).cast("double")).over(pair)).where("prompt").drop("prompt", "userId"))
    movies = saved(events.groupBy("movieId").agg(F.sum(trained_seen).alias("m_seen"), F.sum(trained).alias("m_n"), F.count_if(~F.col("prompt")).alias("m_history")), "seen_movies")
    totals = movies.agg(F.sum("m_seen"), F.sum("m_n")).first()
    overall = (totals[0] or 0) / totals[1] if totals[1] else 0.0
    overall = overall or 0.5
    # Every step of the fit reads the features again, so they are worked out once.
    features = saved(join_dimension(met, movies, "movieId", "left", salt_buckets=8)
                     .select("sk_rating", "label", "has_history",
                             _rate("u_seen", "u_n", overall).alias("user_rate"),
                             _rate("m_seen", "m_n", overall).alias("movie_rate"),
                             F.log1p("m_history").alias("movie_popularity"), "source_code",
                             F.coalesce("system", F.lit(0.0)).alias("system_score"),
                             F.col("system").isNull().cast("double").alias("system_missing"),
                             F.col("label").cast("double").alias("y")), "seen_features")
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["source_code"], outputCols=["source_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["has_history", "user_rate", "movie_rate", "movie_popularity",
                                   "source_vec", "system_score", "system_missing"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=1e-4),
    ])
    model = pipeline.fit(features.where("sk_rating IS NULL"))
    scored = model.transform(features.where("sk_rating IS NOT NULL"))
    return scored.select("sk_rating", "label", vector_to_array("probability")[1].alias("probability"))


def genre_mix(fact: DataFrame, dim: DataFrame, min_rated: int = MIN_RATED) -> tuple[DataFrame, list[str]]:
    """Per user with at least ``min_rated`` catalogued rated rows: the share of rows listing each genre.

    Returns the users with one column per genre and the genre list; the
    genre vocabulary is the catalog's distinct genre texts, a short list.
    """
    lookup = genre_lookup(dim).drop("dim_rows")
    per_pair = (fact.where(F.col("user_id").isNotNull() & F.col("final_rating").isNotNull())
                .groupBy("user_id", "sk_movie").agg(F.count(F.lit(1)).alias("n")))
    matched = join_dimension(per_pair, lookup, "sk_movie", "inner")
    totals = matched.groupBy("user_id").agg(F.sum("n").alias("total")).where(F.col("total") >= min_rated)
    vocabulary = sorted(r[0] for r in dim.select(F.explode("genres_array")).distinct().collect())
    # Genres are pivoted by position: texts that differ only in case would
    # collide as column names.
    index = fact.sparkSession.createDataFrame(list(enumerate(vocabulary)), "idx int, genre string")
    shares = (join_dimension(matched.select("user_id", "n", F.explode(F.array_distinct("genres_array")).alias("genre")),
                             index, "genre", "inner")
              .groupBy("user_id").pivot("idx", list(range(len(vocabulary)))).agg(F.sum("n")))
    wide = totals.join(shares, "user_id", "left")
    cols = [(F.coalesce(F.col(str(i)), F.lit(0)) / F.col("total")).alias(f"g{i}") for i in range(len(vocabulary))]
    return wide.select("user_id", *cols), vocabulary


def taste_clusters(fact: DataFrame, dim: DataFrame, k: int = CLUSTERS, seed: int = 3, max_iter: int = 1000) -> DataFrame:
    """k-means partition of users by genre mix, iterated until the centers stop moving; fails if they don't."""
    mix, vocabulary = genre_mix(fact, dim)
    vectors = VectorAssembler(inputCols=[f"g{i}" for i in range(len(vocabulary))],
                              outputCol="features").transform(mix).select("user_id", "features")
    vectors = vectors.checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(vectors)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the cluster centers still move after {max_iter} rounds")
    return model.transform(vectors).select("user_id", F.col("prediction").cast("int").alias("cluster"))
