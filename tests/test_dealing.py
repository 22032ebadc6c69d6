"""Rows are dealt to more tasks as they grow, so that no task's memory does."""

from __future__ import annotations

import pytest

from cinemetric.operators import audience, dealing, quality, reports


def test_equal_keys_share_a_part(spark, monkeypatch):
    monkeypatch.setattr(dealing, "PART_ROWS", 100)
    rows = dealing.deal(spark.range(1000).selectExpr("id % 50 AS key"), ["key"], 1000)
    parts = rows.rdd.glom().map(set).collect()
    assert len(parts) == 10 and sum(map(len, parts)) == 50


def repeated_rows(spark):
    return quality.duplicate_raw_rows({"made_up": spark.range(40).selectExpr("id % 30 AS id")})


def overlap(spark):
    rated = spark.range(40).selectExpr("'m' AS movieId", "cast(id AS string) AS userId")
    return audience.audience_overlap(rated, spark.createDataFrame([("1", "m")], "month_idx string, movieId string"))


def cube(spark):
    fact = spark.range(40).selectExpr("'k' AS sk_movie", "'r' AS sk_rating", "id AS user_id", "4.0D AS final_rating", "3.0D AS system_predicted_rating",
                                      "timestamp '2024-01-05' AS final_interaction_date", "'Other' AS elicitation_source_name")
    return reports.filter_cube(fact, spark.createDataFrame([("k", ["Drama"])], "sk_movie string, genres_array array<string>"))


@pytest.mark.parametrize(("build", "rows"), [(repeated_rows, {("made_up", 40, 30, 10)}), (overlap, {(1, 1, 40, 40, 40, 40)}), (cube, None)])
def test_parts_grow_with_the_rows(spark, monkeypatch, build, rows):
    monkeypatch.setattr(dealing, "PART_ROWS", 4)
    found = build(spark)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert any(", 10), REPARTITION_BY_NUM" in line for line in plan.splitlines())
    got = {tuple(r) for r in found.collect()}
    assert got == rows if rows else len(got) == 8 and {r[6] for r in got} == {40}
