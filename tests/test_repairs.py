"""Rounding, merges, empty tables, ragged files, limits and resumed streams, on rows made up for the tests."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cinemetric.functions.expressions import round2
from cinemetric.operators import reports
from cinemetric.plans import jobs
from cinemetric.session import run_dir
from cinemetric.sources import raw


def test_halves_round_away_from_zero(spark):
    rows = spark.createDataFrame([(4.015, 4.02), (1.005, 1.01), (100 * 23 / 160, 14.38), (-1.005, -1.01)], "x double, want double")
    assert rows.where(round2("x") != F.col("want")).count() == 0


def test_a_ragged_row_fails_when_columns_are_pruned(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n1,A (2000),Drama\n2,B\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        raw.read_csv(spark, str(tmp_path / "movies.csv"), "movies").select("movieId").collect()


def test_weekly_activity_adds_up_to_the_report(spark, sf_dir):
    fact, dim = jobs.fact_frame(spark, sf_dir), jobs.dim_frame(spark, sf_dir)
    totals = ["total_elicited_ratings", "total_historical_ratings", "total_ignored_requests"]
    weekly = reports.user_activity_weekly(fact, dim)
    assert weekly.where(F.dayofweek("week_start") != 2).count() == 0
    summed = weekly.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in totals))
    dated = reports.user_activity(fact.where("final_interaction_date is not null"), dim).select("user_id", *totals)
    assert summed.exceptAll(dated).count() == 0 and dated.exceptAll(summed).count() == 0


@pytest.mark.parametrize("name", ["stream_hourly_prompts", "stream_ratings_time_series", "stream_genre_performance"])
def test_a_stream_resumes_with_new_files_in_its_folder(spark, sf_dir, tmp_path, name):
    for table in raw.RAW_TABLES:
        if table != "belief_data":
            shutil.copy(f"{sf_dir}/{table}.parquet", tmp_path)
    halves = spark.read.parquet(f"{sf_dir}/belief_data.parquet").withColumn("half", F.when(F.col("tstamp") >= "2024", 1).otherwise(0))
    arriving, folder = str(tmp_path / "belief_data.parquet"), "file://" + run_dir(spark, name).removeprefix("file:")
    for half in (0, 1):
        halves.where(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(arriving)
        result = getattr(jobs, name)(spark, str(tmp_path), folder)
    whole = getattr(jobs, name)(spark, sf_dir)
    assert result.count() == whole.count() > 0
    exact = [c for c, kind in result.dtypes if kind != "double"]
    assert result.select(exact).exceptAll(whole.select(exact)).count() == 0
