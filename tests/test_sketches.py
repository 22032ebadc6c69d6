"""Approximate summaries and sampling checked against exact computations."""

from __future__ import annotations

import math

from cinemetric.plans import jobs


def test_genre_unique_users_within_five_percent(spark, sf_dir):
    exact = {r["genre"]: r for r in jobs.genre_performance(spark, sf_dir).collect()}
    approx = jobs.approx_genre_unique_users(spark, sf_dir).collect()
    assert {r["genre"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["genre"]]
        assert r["total_votes"] == e["total_votes"]
        assert abs(r["approx_unique_users"] - e["unique_users_count"]) <= 0.05 * e["unique_users_count"]


def test_monthly_active_users_within_two_percent(spark, sf_dir):
    exact = {r["reference_month"]: r for r in jobs.monthly_active_users(spark, sf_dir).collect()}
    approx = jobs.approx_monthly_active_users(spark, sf_dir).collect()
    assert {r["reference_month"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["reference_month"]]
        assert r["prompts"] == e["prompts"]
        assert abs(r["approx_active_users"] - e["active_users"]) <= 0.02 * e["active_users"]


def test_rating_quantiles_rank_bound(spark, sf_dir):
    fact = jobs.fact_frame(spark, sf_dir).where("final_rating IS NOT NULL")
    values: dict[str, list[float]] = {}
    for r in fact.select("sk_movie", "final_rating").collect():
        values.setdefault(r["sk_movie"], []).append(r["final_rating"])
    got = jobs.approx_movie_rating_quantiles(spark, sf_dir).collect()
    assert {r["sk_movie"] for r in got} == set(values)
    for r in got:
        v = sorted(values[r["sk_movie"]])
        n = len(v)
        assert r["votes"] == n
        for q, answer in ((0.5, r["median"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == answer]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf_dir):
    belief = jobs.sources(spark, sf_dir).belief_data
    total = belief.count()
    exact = {r["movieId"]: r["count"] for r in belief.groupBy("movieId").count().collect()}
    got = {r["movieId"]: r["approx_prompts"] for r in jobs.approx_heavy_hitter_movies(spark, sf_dir).collect()}
    assert len(got) <= 200
    assert {m for m, n in exact.items() if n >= 0.01 * total} <= set(got)
    for m, n in got.items():
        assert exact[m] >= 0.005 * total
        assert abs(n - exact[m]) <= 0.001 * total


def test_sample_is_a_bounded_sub_multiset(spark, sf_dir):
    fact = jobs.fact_frame(spark, sf_dir)
    p = 0.01
    sample = jobs.sample_fact_by_month(spark, sf_dir, p, seed=11)
    month = "coalesce(date_format(final_interaction_date, 'yyyy-MM'), 'none')"
    n = {r[0]: r[1] for r in fact.selectExpr(f"{month} AS m").groupBy("m").count().collect()}
    k = {r[0]: r[1] for r in sample.selectExpr(f"{month} AS m").groupBy("m").count().collect()}
    for m, size in n.items():
        assert abs(k.get(m, 0) - p * size) <= 4 * math.sqrt(size * p * (1 - p)) + 1
    assert sample.exceptAll(fact).count() == 0
    other = jobs.sample_fact_by_month(spark, sf_dir, p, seed=12)
    assert sorted(map(str, sample.collect())) != sorted(map(str, other.collect()))
