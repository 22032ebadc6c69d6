"""Saved audiences give the reach of any set of movies."""

from __future__ import annotations

from cinemetric.operators import audience


def test_reach_of_any_set(spark):
    """Ratings made up for the test: user 1 is in both tables, user 3 has no usable rating."""
    study = spark.createDataFrame([("1", "a", "4.0"), ("1", "a", "4.0"), ("2", "b", "3"), ("3", "b", "-1"), ("3", "a", None)], "userId string, movieId string, rating string")
    others = spark.createDataFrame([("1", "b", "2"), ("4", "c", "5")], "userId string, movieId string, rating string")
    audiences = audience.movie_audiences(study, others)
    assert audiences.count() == 4
    sets = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "c"), (3, "unknown")], "set_id int, movieId string")
    assert {tuple(r) for r in audience.reach(audiences, sets).collect()} == {(1, 2), (2, 1), (3, 0)}
