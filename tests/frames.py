"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

RAW = ["movies", "belief_data", "user_rating_history", "ratings_for_additional_users",
       "movie_elicitation_set", "user_recommendation_history"]


def duck(base_path: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_path, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(r: tuple) -> tuple:
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def spark_rows(sdf) -> list[tuple]:
    cols = sdf.columns
    data = [tuple(_norm(v) for v in r) for r in sdf.collect()]
    return sorted(data, key=_key), cols


def assert_same(sdf, expected: pd.DataFrame) -> None:
    got, cols = spark_rows(sdf)
    want = rows(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def counted(rows):
    """The rows, and a counter of how many of them were read so far."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return rows.mapInPandas(read, rows.schema), seen
