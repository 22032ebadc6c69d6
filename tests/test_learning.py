"""Seen-likelihood model and taste clusters, checked against their acceptance rules."""

from __future__ import annotations

import numpy as np

from frames import counted

from cinemetric.operators import learning
from cinemetric.plans import jobs


def _auc(labels, scores) -> float:
    pos = [s for y, s in zip(labels, scores) if y]
    neg = [s for y, s in zip(labels, scores) if not y]
    neg_sorted = np.sort(np.array(neg))
    wins = 0.0
    for s in pos:
        lo = np.searchsorted(neg_sorted, s, side="left")
        hi = np.searchsorted(neg_sorted, s, side="right")
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_seen_model_ranks_held_out_prompts(spark, sf_dir):
    rows = jobs.seen_likelihood_model(spark, sf_dir).collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["sk_rating"][-1] in "01" for r in rows)
    assert _auc([r["label"] for r in rows], [r["probability"] for r in rows]) >= 0.60


def test_clusters_are_a_converged_partition(spark, sf_dir):
    fact = jobs.fact_frame(spark, sf_dir)
    dim = jobs.dim_frame(spark, sf_dir)
    mix, vocabulary = learning.genre_mix(fact, dim)
    vectors = {r["user_id"]: np.array([r[f"g{i}"] for i in range(len(vocabulary))]) for r in mix.collect()}
    clusters = {r["user_id"]: r["cluster"] for r in jobs.user_taste_clusters(spark, sf_dir).collect()}
    assert set(clusters) == set(vectors)
    assert set(clusters.values()) == set(range(8))
    centroids = {c: np.mean([vectors[u] for u, k in clusters.items() if k == c], axis=0) for c in range(8)}
    for u, c in clusters.items():
        d = {k: float(np.linalg.norm(vectors[u] - v)) for k, v in centroids.items()}
        assert d[c] <= min(d.values()) + 1e-9


def test_prompts_are_read_few_times(spark):
    """Made-up prompts: the steps of the fit share one copy of the features."""
    rows = [(str(u), str(m), str(int((u + m) % 3 > 0)), f"2023-01-{1 + m:02d}", "1", "3.5") for u in range(20) for m in range(10)]
    prompts, seen = counted(spark.createDataFrame(rows, "userId string, movieId string, isSeen string, tstamp string, source string, systemPredictRating string"))
    history = spark.createDataFrame([("1", "2"), ("1", "2"), ("3", "4")], "userId string, movieId string")
    found = learning.seen_likelihood(prompts, history).collect()
    assert found and all(0 <= r.probability <= 1 for r in found)
    assert seen.value <= 3 * len(rows)


def _ratings(spark):
    """Made-up ratings of 30 users for 12 movies."""
    rows = [(u, f"m{m}", 1.0 + (u * m) % 5 * 0.5) for u in range(30) for m in range(12) if (u + m) % 4]
    return counted(spark.createDataFrame(rows, "user_id long, sk_movie string, final_rating double")), len(rows)
