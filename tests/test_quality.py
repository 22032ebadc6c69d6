"""Data-quality checks against DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest
from frames import assert_same, duck

from cinemetric.operators import quality
from cinemetric.plans import jobs

CASES = {
    "duplicate_movie_keys": (jobs.duplicate_movie_keys, quality.DUPLICATE_MOVIE_KEYS_SQL),
    "fact_key_multiplicity": (jobs.fact_key_multiplicity, quality.FACT_KEY_MULTIPLICITY_SQL),
    "unmatched_belief_movies": (jobs.unmatched_belief_movies, quality.UNMATCHED_BELIEF_MOVIES_SQL),
    "rating_origin_disagreement": (jobs.rating_origin_disagreement, quality.RATING_ORIGIN_DISAGREEMENT_SQL),
    "raw_parse_failures": (jobs.raw_parse_failures, quality.RAW_PARSE_FAILURES_SQL),
    "quarantine_bad_beliefs": (jobs.quarantine_bad_beliefs, quality.QUARANTINE_BAD_BELIEFS_SQL),
    "duplicate_raw_rows": (jobs.duplicate_raw_rows, quality.DUPLICATE_RAW_ROWS_SQL),
    "all_ratings_union": (jobs.all_ratings_union, quality.ALL_RATINGS_UNION_SQL),
    "latest_history_rating": (jobs.latest_history_rating, quality.LATEST_HISTORY_RATING_SQL),
    "fact_row_reconciliation": (jobs.fact_row_reconciliation, quality.FACT_ROW_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    import os

    base = os.path.join(data_root, folder)
    build, sql = CASES[name]
    assert_same(build(spark, base), duck(base, sql))


def test_quarantine_splits_every_row(spark, sf_dir):
    jobs.quarantine_bad_beliefs(spark, sf_dir)
    clean = spark.table("analytics.belief_clean").count()
    bad = spark.table("analytics.belief_quarantine").count()
    assert clean + bad == jobs.sources(spark, sf_dir).belief_data.count()


def test_merge_twice_changes_nothing(spark, sf_dir):
    jobs.latest_history_rating(spark, sf_dir)
    first = sorted(spark.table("analytics.current_history_rating").collect())
    jobs.latest_history_rating(spark, sf_dir)
    assert sorted(spark.table("analytics.current_history_rating").collect()) == first
