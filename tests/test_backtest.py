"""The recommender backtest: its rules, and what it must not learn from."""

from __future__ import annotations

import os

import pytest
from frames import duck
from pyspark.sql import functions as F

from cinemetric.operators import backtest
from cinemetric.operators.models import rating_sql, ts_sql
from cinemetric.plans import jobs

# Users with a target, their targets, and the hits of the ten most rated candidates of each.
POPULAR_HITS_SQL = f"""
WITH r AS (SELECT userId, movieId, {ts_sql('tstamp')} AS rated_at FROM user_rating_history
           WHERE {rating_sql('rating')} IS NOT NULL AND {ts_sql('tstamp')} IS NOT NULL),
past AS (SELECT userId, movieId, count(*) AS n FROM r WHERE rated_at < '2024-01-01' GROUP BY ALL),
target AS (SELECT DISTINCT userId, movieId FROM r WHERE rated_at >= '2024-01-01' AND userId IN (SELECT userId FROM past)
           AND movieId IN (SELECT movieId FROM movies) AND (userId, movieId) NOT IN (SELECT userId, movieId FROM past)),
votes AS (SELECT movieId, coalesce(sum(n), 0) AS n FROM movies LEFT JOIN past USING (movieId) GROUP BY movieId ORDER BY n DESC, movieId LIMIT 600),
ranked AS (SELECT userId, movieId, row_number() OVER (PARTITION BY userId ORDER BY n DESC, movieId) AS rank
           FROM (SELECT DISTINCT userId FROM target), votes WHERE (userId, movieId) NOT IN (SELECT userId, movieId FROM past))
SELECT count(DISTINCT userId) AS users, count(*) AS targets,
       (SELECT count(*) FROM ranked WHERE rank <= 10 AND (userId, movieId) IN (SELECT * FROM target)) AS hits FROM target"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_beats_the_popularity_list(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = jobs.recommender_backtest(spark, base).toPandas()
    plain = duck(base, POPULAR_HITS_SQL).iloc[0]
    assert found.userId.nunique() == plain.users and (found.groupby("userId")["rank"].apply(sorted) == found.groupby("userId")["rank"].size().map(lambda n: [*range(1, n + 1)])).all()
    assert len(found) == 10 * plain.users and not found.duplicated(["userId", "movieId"]).any()
    assert found.hit.sum() > plain.hits


def test_later_rows_change_only_hits(spark, sf_dir):
    t = jobs.sources(spark, sf_dir)
    before = lambda table: table.where(F.coalesce(F.col("tstamp") < "2024-01-01", F.lit(True)))
    later = t.user_rating_history.where(F.col("tstamp") >= "2024-01-01")
    doubled = later.withColumn("movieId", F.lit("1")).union(later)
    key = ["userId", "rank", "movieId"]
    one = backtest.backtest(t.user_rating_history, t.belief_data, t.user_recommendation_history, t.movies)
    other = backtest.backtest(before(t.user_rating_history).union(doubled), before(t.belief_data), before(t.user_recommendation_history), t.movies)
    both = one.select(*key).join(other.select("userId").distinct(), "userId", "left_semi")
    assert both.count() > 0 and both.exceptAll(other.select(*key)).isEmpty()


def test_without_later_ratings_there_is_nobody_to_test(spark, sf_dir):
    t = jobs.sources(spark, sf_dir)
    none = backtest.backtest(t.user_rating_history.limit(0), t.belief_data, t.user_recommendation_history, t.movies)
    assert none.count() == 0


def test_the_model_learns_from_a_table_no_larger_than_the_catalog(spark, sf_dir, monkeypatch):
    learned, fit = [], backtest.LogisticRegression.fit
    monkeypatch.setattr(backtest.LogisticRegression, "fit", lambda self, rows: learned.append(rows.count()) or fit(self, rows))
    t = jobs.sources(spark, sf_dir)
    ratings = backtest.usable_ratings(t.user_rating_history)
    backtest.fit(ratings, t.belief_data, t.user_recommendation_history, t.movies, "2024-01-01 00:00:00", 10)
    assert 0 < learned[0] <= 8 * t.movies.count()
