"""Neighbours by taste against a full comparison of all users."""

from __future__ import annotations

import os

import numpy as np
import pytest
from frames import duck
from cinemetric.operators.models import rating_sql
from cinemetric.plans import jobs


def _tastes(base: str, table: str) -> dict[str, dict[str, int]]:
    rows = duck(base, f"""
        WITH g AS (SELECT DISTINCT movieId, unnest(string_split(coalesce(genres, '(no genres listed)'), '|')) AS genre FROM movies),
        r AS (SELECT userId, movieId FROM {table} WHERE {rating_sql('rating')} IS NOT NULL AND movieId IN (SELECT movieId FROM movies))
        SELECT userId, genre, count(*) AS n FROM r JOIN g USING (movieId)
        WHERE userId IN (SELECT userId FROM r GROUP BY userId HAVING count(*) >= 5) GROUP BY ALL""")
    out: dict = {}
    for r in rows.itertuples():
        out.setdefault(r.userId, {})[r.genre] = r.n
    return out


def _check(found, ours: dict, theirs: dict, k: int = 10) -> float:
    """Checks ranks and similarities; returns the share of rows as good as the true k-th best."""
    names = sorted({g for taste in [*ours.values(), *theirs.values()] for g in taste})
    matrix = lambda tastes: np.array([[taste.get(g, 0) for g in names] for taste in tastes.values()], float)
    a, b = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (matrix(ours), matrix(theirs)))
    alike, row, column = a @ b.T, {u: i for i, u in enumerate(ours)}, {u: i for i, u in enumerate(theirs)}
    least = -np.sort(-alike, axis=1)[:, min(k, len(theirs)) - 1]
    by_user: dict = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_user.setdefault(r.userId, []).append(r)
        assert r.similarity == pytest.approx(alike[row[r.userId], column[r.neighbor_userId]], abs=1e-9)
    assert set(by_user) == set(ours)
    for rows in by_user.values():
        assert [r["rank"] for r in rows] == list(range(1, min(k, len(theirs)) + 1)) and len({r.neighbor_userId for r in rows}) == len(rows)
        assert [r.similarity for r in rows] == sorted((r.similarity for r in rows), reverse=True)
    return np.mean([r.similarity >= least[row[r.userId]] - 1e-9 for r in found])


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_finds_nearly_all_true_neighbours(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    share = _check(jobs.approx_user_neighbors(spark, base).collect(), _tastes(base, "user_rating_history"), _tastes(base, "ratings_for_additional_users"))
    assert share >= 0.9
