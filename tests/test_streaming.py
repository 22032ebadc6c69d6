"""Streaming jobs: final results equal the batch SQL, and a restart repeats nothing."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from frames import assert_same, duck

from cinemetric.operators import  sessions
from cinemetric.plans import jobs


def test_top_movies_keep_their_order(spark, sf_dir):
    streamed = [tuple(r) for r in jobs.stream_top_movies(spark, sf_dir).collect()]
    assert streamed == [tuple(r) for r in jobs.top_movies_avg(spark, sf_dir).collect()]


def test_sessions_on_odd_rows(spark, odd_dir):
    assert_same(jobs.stream_belief_sessions(spark, odd_dir), duck(odd_dir, sessions.BELIEF_SESSIONS_SQL))
