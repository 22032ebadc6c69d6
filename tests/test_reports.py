"""The dimension, fact and six reports against DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest
from frames import assert_same, duck

from cinemetric.operators import models, reports
from cinemetric.plans import jobs

CASES = {
    "dim": (lambda s, d: jobs.dim_frame(s, d), models.DIM_MOVIES_SQL),
    "fact": (lambda s, d: jobs.fact_frame(s, d), models.FACT_RATINGS_SQL),
    "top_movies_avg": (jobs.top_movies_avg, reports.TOP_MOVIES_AVG_SQL),
    "ratings_time_series": (jobs.ratings_time_series, reports.RATINGS_TIME_SERIES_SQL),
    "popularity_vs_quality": (jobs.popularity_vs_quality, reports.POPULARITY_VS_QUALITY_SQL),
    "user_activity": (jobs.user_activity, reports.USER_ACTIVITY_SQL),
    "genre_performance": (jobs.genre_performance, reports.GENRE_PERFORMANCE_SQL),
    "ratings_heatmap": (jobs.ratings_heatmap, reports.RATINGS_HEATMAP_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, sf_dir, name):
    build, sql = CASES[name]
    assert_same(build(spark, sf_dir), duck(sf_dir, sql))


@pytest.mark.parametrize("name", ["dim", "fact", "ratings_time_series", "ratings_heatmap", "popularity_vs_quality"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    build, sql = CASES[name]
    assert_same(build(spark, odd_dir), duck(odd_dir, sql))
