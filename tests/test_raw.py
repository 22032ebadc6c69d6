"""Raw CSV layer: the reader contract, registration and the refresh entry point."""

from __future__ import annotations

import os
import tempfile

import pytest

from cinemetric.plans import jobs
from cinemetric.sources import raw

# Made-up rows for the test: quoted commas, doubled quotes, empty fields and spaces.
MOVIES = 'movieId,title,genres\n1,"Heat, The (1995)",Action|Crime\n2," Up ""North"" (2001) ",\n02,Plain,Drama|\n'
BELIEF = ("userId,movieId,isSeen,watchDate,userElicitRating,userPredictRating,userCertainty,tstamp,"
          "movied_idx,source,systemPredictRating\n"
          "7,1,1,2023-01-01,4.5,4,5,2023-01-02 10:00:00,0,1,3.9\n"
          "7,1,1,2023-01-01,4.5,4,5,2023-01-02 10:00:00,0,1,3.9\n"
          "8,02,0,,-1,NA,4.0,1672531200,1,2,-1\n")
HISTORY = "userId,movieId,rating,tstamp\n7,1,3.5,2020-05-05 00:00:00\n7,1,4,2021-05-05T00:00:00\n"
OTHERS = "userId,movieId,rating,tstamp\n900,1,5,2022-01-01 00:00:00\n"
SET = "movieId,month_idx,source,tstamp\n1,0,1,2022-12-01 00:00:00\n"
RECS = "userId,tstamp,movieId,predictedRating\n7,2022-12-30 00:00:00,1,4.1\n"


def _write(folder: str, extra: dict[str, str] | None = None) -> str:
    files = {"movies": MOVIES, "belief_data": BELIEF, "user_rating_history": HISTORY,
             "ratings_for_additional_users": OTHERS, "movie_elicitation_set": SET,
             "user_recommendation_history": RECS, **(extra or {})}
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_csv_reader_keeps_text_exactly(spark):
    folder = _write(tempfile.mkdtemp(prefix="raw-csv-"))
    rows = raw.read_csv(spark, os.path.join(folder, "movies.csv"), "movies").collect()
    assert [tuple(r) for r in rows] == [("1", "Heat, The (1995)", "Action|Crime"),
                                        ("2", ' Up "North" (2001) ', None), ("02", "Plain", "Drama|")]


def test_register_raw_layer_counts_rows(spark):
    folder = _write(tempfile.mkdtemp(prefix="raw-csv-"))
    out = {r["table_name"]: r for r in jobs.register_raw_layer(spark, folder, "raw_test", fmt="csv").collect()}
    assert out["belief_data"]["row_count"] == 3
    assert out["movies"]["column_names"] == ["movieId", "title", "genres"]
    assert spark.table("raw_test.user_recommendation_history").columns == raw.RAW_COLUMNS[
        "user_recommendation_history"]


def test_ragged_row_fails_the_read(spark):
    folder = _write(tempfile.mkdtemp(prefix="raw-csv-"), {"movies": "movieId,title,genres\n1,A\n"})
    with pytest.raises(Exception):
        jobs.register_raw_layer(spark, folder, "raw_ragged", fmt="csv").collect()


def test_refresh_from_csv_builds_every_object(spark):
    folder = _write(tempfile.mkdtemp(prefix="raw-csv-"))
    out = [tuple(r) for r in jobs.refresh_analytics_layer(spark, folder, "raw_refresh", "analytics_refresh",
                                                          fmt="csv").collect()]
    names = [r[0] for r in out]
    assert names[:6] == raw.RAW_TABLES and names[6:8] == ["dim_movies", "fact_ratings"]
    assert [r[1] for r in out[8:13]] == ["view"] * 5 and out[13][:2] == ("ratings_heatmap", "result")
    counts = {r[0]: r[2] for r in out}
    assert counts["fact_ratings"] == 5
    again = [tuple(r) for r in jobs.refresh_analytics_layer(spark, folder, "raw_refresh", "analytics_refresh",
                                                            fmt="csv").collect()]
    assert again == out
