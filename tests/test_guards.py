"""Repeated catalog keys, month-partition pruning and the saved views."""

from __future__ import annotations

import pytest

from cinemetric.operators import models, reports
from cinemetric.plans import jobs, views
from cinemetric.sources import raw

BELIEF_ROW = ("1", "5", "1", None, "4", "-1", "3", "2023-06-10 12:00:00", "5", "1", "3.5")


def _frames(spark, movie_rows, belief_row=BELIEF_ROW):
    movies = spark.createDataFrame(movie_rows, raw.raw_schema("movies"))
    belief = spark.createDataFrame([belief_row], raw.raw_schema("belief_data"))
    history = spark.createDataFrame([], raw.raw_schema("user_rating_history"))
    return models.fact_ratings(belief, history), models.dim_movies(movies)


def test_repeated_key_fails_the_genre_reports(spark):
    fact, dim = _frames(spark, [("5", "A (2001)", "Drama"), ("5", "B (2002)", "Comedy")])
    with pytest.raises(Exception, match="several catalog rows"):
        reports.genre_performance(fact, dim).collect()
    with pytest.raises(Exception, match="several catalog rows"):
        reports.user_activity(fact, dim).collect()


def test_repeated_key_fails_for_unrated_rows_too(spark):
    unrated = (*BELIEF_ROW[:4], "-1", *BELIEF_ROW[5:])
    fact, dim = _frames(spark, [("5", "A (2001)", "Drama"), ("5", "B (2002)", "Comedy")], unrated)
    for report in (reports.genre_performance, reports.filter_cube):
        with pytest.raises(Exception, match="several catalog rows"):
            report(fact, dim).collect()


def test_repeated_key_double_counts_in_title_reports(spark):
    fact, dim = _frames(spark, [("5", "A (2001)", "Drama"), ("5", "A (2002)", "Comedy")])
    rows = reports.popularity_vs_quality(fact, dim).collect()
    assert sorted((r["release_year"], r["total_votes"]) for r in rows) == [(2001, 1), (2002, 1)]


def test_unreferenced_repeated_key_does_not_fail(spark):
    fact, dim = _frames(spark, [("5", "A (2001)", "Drama"), ("6", "B", "X"), ("6", "C", "Y")])
    assert [r["genre"] for r in reports.genre_performance(fact, dim).collect()] == ["Drama"]


def test_views_follow_the_saved_tables(spark, sf_dir, odd_dir):
    jobs.publish_views(spark, sf_dir, "analytics_views_test")
    first = spark.table("analytics_views_test.vw_ratings_time_series").count()
    jobs.build_fact_ratings(spark, odd_dir, "analytics_views_test")
    second = spark.table("analytics_views_test.vw_ratings_time_series").count()
    assert second == jobs.ratings_time_series(spark, odd_dir).count()
    assert first == jobs.ratings_time_series(spark, sf_dir).count()


def test_views_equal_their_reports(spark, odd_dir):
    jobs.publish_views(spark, odd_dir, "views_equal")
    pairs = {"vw_top_movies_avg": jobs.top_movies_avg, "vw_ratings_time_series": jobs.ratings_time_series,
             "vw_scatter_popularity_vs_quality": jobs.popularity_vs_quality, "vw_user_activity": jobs.user_activity,
             "vw_genre_performance": jobs.genre_performance}
    for view, report in pairs.items():
        saved, direct = spark.table(f"views_equal.{view}"), report(spark, odd_dir)
        assert saved.columns == direct.columns and sorted(map(str, saved.collect())) == sorted(map(str, direct.collect())), view


def test_response_rate_rounds_halves_away_from_zero(spark):
    """23 of 160 prompts answered is 14.375 %."""
    rows = [("1", "5", "1" if i < 23 else "-1", None, "4", "-1", "3", f"2023-06-10 12:00:{i % 60:02}", "5", "1", "3.5") for i in range(160)]
    belief, history = spark.createDataFrame(rows, raw.raw_schema("belief_data")), spark.createDataFrame([], raw.raw_schema("user_rating_history"))
    movies = spark.createDataFrame([("5", "A (2001)", "Drama")], raw.raw_schema("movies"))
    fact, dim = models.fact_ratings(belief, history), models.dim_movies(movies)
    fact.createOrReplaceTempView("half_fact")
    dim.createOrReplaceTempView("half_dim")
    for found in (reports.user_activity(fact, dim), spark.sql(views.view_sql("vw_user_activity", "half_dim", "half_fact"))):
        assert found.first()["response_rate_percentage"] == 14.38
