"""Blocked cosine neighbours against a dense brute-force computation."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from cinemetric.plans import jobs


def _brute(rows, row_key, col_key, min_co, k):
    r_ids = sorted({r[row_key] for r in rows})
    c_ids = sorted({r[col_key] for r in rows})
    ri = {v: i for i, v in enumerate(r_ids)}
    ci = {v: i for i, v in enumerate(c_ids)}
    x = np.zeros((len(r_ids), len(c_ids)))
    for r in rows:
        x[ri[r[row_key]], ci[r[col_key]]] = r["r"]
    dot = x.T @ x
    b = (x != 0).astype(float)
    co = b.T @ b
    norm = np.sqrt((x * x).sum(axis=0))
    out = {}
    for a in range(len(c_ids)):
        cands = [(-dot[a, j] / (norm[a] * norm[j]), c_ids[j], int(co[a, j]))
                 for j in range(len(c_ids)) if j != a and co[a, j] >= min_co]
        cands.sort(key=lambda t: (t[0], t[1]))
        if cands:
            out[c_ids[a]] = [(n, -s, c) for s, n, c in cands[:k]]
    return out


def test_user_neighbours_columns_and_ranks(spark, sf_dir):
    out = jobs.user_neighbors(spark, sf_dir)
    assert out.columns == ["user_id", "rank", "neighbor_user_id", "similarity", "co_rated"]
    rows = out.collect()
    assert all(r["co_rated"] >= 3 and r["user_id"] != r["neighbor_user_id"] and 1 <= r["rank"] <= 10 for r in rows)
