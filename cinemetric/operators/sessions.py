"""Sessionization of each user's prompts by inactivity gaps.

A session ends when the next prompt comes more than the gap later. A plain
window over all of a user's prompts would put a very heavy user into one
task, so the work is split by (user, day): each day's prompts are ordered
inside their own window, the first prompt of a day looks back to the last
prompt of the user's previous active day (a small per-day summary), and
session numbers are offset by the session starts of earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.parsing import parse_ts
from cinemetric.operators.models import ts_sql

GAP_MINUTES = 30


def sessionize(events: DataFrame, user: str, at: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add ``session_index`` (1, 2, ... per user in time order) to timed events.

    Events with a NULL time must be removed beforehand. A gap of exactly
    ``gap_minutes`` continues the session.
    """
    gap = gap_minutes * 60
    day = F.to_date(F.col(at)).alias("_day")
    e = events.withColumn("_day", day)
    per_day = e.groupBy(user, "_day").agg(F.max(at).alias("_day_last"))
    by_day = Window.partitionBy(user).orderBy("_day")
    per_day = per_day.withColumn("_prev_day_last", F.lag("_day_last").over(by_day))
    in_day = Window.partitionBy(user, "_day").orderBy(at)
    prev = F.coalesce(F.lag(at).over(in_day), F.col("_prev_day_last"))
    flagged = (e.join(per_day.select(user, "_day", "_prev_day_last"), [user, "_day"])
               .withColumn("_start", (prev.isNull() | (F.col(at).cast("double") - prev.cast("double") > gap))
                           .cast("int")))
    starts = (flagged.groupBy(user, "_day").agg(F.sum("_start").alias("_starts"))
              .withColumn("_offset", F.coalesce(F.sum("_starts").over(
                  by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    # Among prompts at the same instant the session start sorts first.
    in_day_starts_first = Window.partitionBy(user, "_day").orderBy(at, F.col("_start").desc())
    running = F.sum("_start").over(in_day_starts_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (flagged.join(starts.select(user, "_day", "_offset"), [user, "_day"])
            .withColumn("session_index", (F.col("_offset") + running).cast("int"))
            .drop("_day", "_prev_day_last", "_start", "_offset"))


def sessions_of(timed: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session of the timed prompts (userId, at)."""
    return (sessionize(timed, "userId", "at", gap_minutes)
            .groupBy("userId", "session_index")
            .agg(F.min("at").alias("session_start"), F.max("at").alias("session_end"),
                 F.count(F.lit(1)).alias("prompts")))


def merge_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join sessions of a user that overlap or lie at most the gap apart."""
    order = Window.partitionBy("userId").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reach.isNull() | (F.col("session_start").cast("double") - reach.cast("double") > gap_minutes * 60)
    numbered = (sessions.withColumn("_start", apart.cast("int"))
                .withColumn("_number", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("userId", "_number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("prompts").alias("prompts")).drop("_number"))


def belief_sessions(belief_data: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per prompt session: user, index, first and last prompt time, prompts."""
    timed = (belief_data.select("userId", parse_ts("tstamp").alias("at"))
             .where(F.col("at").isNotNull()))
    return sessions_of(timed, gap_minutes)


# DuckDB SQL over the raw prompts computing the same sessions.
BELIEF_SESSIONS_SQL = f"""
WITH t AS (SELECT userId, {ts_sql('tstamp')} AS prompt_at FROM belief_data WHERE {ts_sql('tstamp')} IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(prompt_at) OVER w IS NULL OR epoch(prompt_at) - epoch(lag(prompt_at) OVER w) > {GAP_MINUTES * 60}
                     THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY userId ORDER BY prompt_at)),
n AS (SELECT *, CAST(sum(st) OVER (PARTITION BY userId ORDER BY prompt_at, st DESC ROWS UNBOUNDED PRECEDING) AS INTEGER)
        AS session_index FROM s)
SELECT userId, session_index, min(prompt_at) AS session_start, max(prompt_at) AS session_end, count(*) AS prompts
FROM n GROUP BY 1, 2"""
