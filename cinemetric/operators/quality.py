"""Data-quality checks over the raw sources and the fact built from them.

Every check is an aggregation that Spark plans with a partial (map-side)
step before its shuffle, so hot keys such as the single very popular title
are pre-counted inside each task instead of being shipped row by row. Only the
count of repeated rows deals them out first, as nearly every row is its own group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.expressions import rating_key
from cinemetric.functions.parsing import SENTINEL, parse_int, parse_num, parse_ts, usable_rating
from cinemetric.operators.dealing import deal
from cinemetric.operators.joins import join_dimension
from cinemetric.operators.models import (
    FACT_RATINGS_SQL,
    int_sql,
    num_sql,
    rating_sql,
    ts_sql,
    fact_ratings,
    fact_sql,
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_movie_keys(movies: DataFrame) -> DataFrame:
    """Catalog movieId texts held by more than one catalog row."""
    return (movies.groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("title").alias("distinct_titles"))
            .where(F.col("row_count") >= 2))


def fact_key_multiplicity(belief_data: DataFrame, user_rating_history: DataFrame) -> DataFrame:
    """Rating keys that label several fact rows, with the counts that explain them.

    The fan-out of a key is its repeated prompts times its history rows, so
    it is computed from two pre-aggregated counts instead of the fact itself:
    prompts per (user, movie, time) text and history rows per (user, movie).
    """
    prompts = (belief_data.where(F.col("tstamp").isNotNull())
               .groupBy("userId", "movieId", "tstamp").agg(F.count(F.lit(1)).alias("belief_rows")))
    history = user_rating_history.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("history_rows"))
    keyed = (prompts.join(history, ["userId", "movieId"], "left")
             .select(rating_key("userId", "movieId", "tstamp").alias("sk_rating"), "belief_rows",
                     F.coalesce("history_rows", F.lit(0)).alias("history_rows")))
    return (keyed.groupBy("sk_rating")
            .agg(F.sum(F.col("belief_rows") * F.greatest(F.lit(1), F.col("history_rows"))).alias("fact_rows"),
                 F.sum("belief_rows").alias("belief_rows"), F.max("history_rows").alias("history_rows"))
            .where(F.col("fact_rows") >= 2)
            .select("sk_rating", "fact_rows", "belief_rows", "history_rows"))


def unmatched_belief_movies(belief_data: DataFrame, movies: DataFrame) -> DataFrame:
    """Prompted movie ids with no catalog row by exact text, and whether parsing would match."""
    per_id = belief_data.groupBy("movieId").agg(F.count(F.lit(1)).alias("belief_rows"))
    catalog_text = movies.select("movieId").distinct()
    unmatched = per_id.join(catalog_text, "movieId", "left_anti")
    catalog_ids = (movies.select(parse_int("movieId").alias("parsed_movie_id"))
                   .where(F.col("parsed_movie_id").isNotNull()).distinct()
                   .withColumn("id_in_catalog", F.lit(True)))
    return (join_dimension(unmatched.withColumn("parsed_movie_id", parse_int("movieId")),
                           catalog_ids, "parsed_movie_id", "left")
            .select("movieId", "belief_rows", "parsed_movie_id",
                    F.coalesce("id_in_catalog", F.lit(False)).alias("id_in_catalog")))


def rating_origin_disagreement(belief_data: DataFrame, user_rating_history: DataFrame) -> DataFrame:
    """Fact rows by origin tag against the input that really supplied the rating."""
    fact = fact_ratings(belief_data, user_rating_history, keep=("userElicitRating",))
    value_origin = (F.when(usable_rating("userElicitRating").isNotNull(), "elicited")
                    .when(F.col("final_rating").isNotNull(), "history").otherwise("none"))
    return (fact.groupBy("rating_origin_type", value_origin.alias("value_origin"))
            .agg(F.count(F.lit(1)).alias("fact_rows")))


# Columns checked per table, with their parse rule.
PARSE_CHECKS = {
    "belief_data": [("userId", "int"), ("movieId", "int"), ("isSeen", "int"), ("userCertainty", "int"),
                    ("source", "int"), ("userElicitRating", "num"), ("userPredictRating", "num"),
                    ("systemPredictRating", "num"), ("tstamp", "ts")],
    "user_rating_history": [("userId", "int"), ("movieId", "int"), ("rating", "num"), ("tstamp", "ts")],
}
_RULES = {"int": parse_int, "num": parse_num, "ts": parse_ts}


def parse_failures(df: DataFrame, table: str, checks: list[tuple[str, str]]) -> DataFrame:
    """One scan of ``df``: present, unparsable and sentinel counts per checked column."""
    aggs = []
    for column, rule in checks:
        parsed = _RULES[rule](column)
        sentinel = F.lit(False) if rule == "ts" else parsed == SENTINEL
        aggs += [F.count(column).alias(f"{column}__n"),
                 F.count_if(F.col(column).isNotNull() & parsed.isNull()).alias(f"{column}__bad"),
                 F.count_if(sentinel).alias(f"{column}__sentinel")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                     F.col(f"{c}__n").alias("non_null_rows"), F.col(f"{c}__bad").alias("unparsable_rows"),
                     F.col(f"{c}__sentinel").alias("sentinel_rows")) for c, r in checks]
    return (wide.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.lit(table).alias("table_name"), "r.*"))


def raw_parse_failures(belief_data: DataFrame, user_rating_history: DataFrame) -> DataFrame:
    return union_all([parse_failures(belief_data, "belief_data", PARSE_CHECKS["belief_data"]),
                      parse_failures(user_rating_history, "user_rating_history",
                                     PARSE_CHECKS["user_rating_history"])])


def quarantine_reason(belief_data: DataFrame, movies: DataFrame) -> DataFrame:
    """Every belief row with the first reason it cannot be used, or NULL when clean."""
    known = movies.select("movieId").distinct().withColumn("_known", F.lit(True))
    joined = join_dimension(belief_data, known, "movieId", "left")
    reason = (F.when(parse_int("userId").isNull(), "bad_user")
              .when(parse_int("movieId").isNull(), "bad_movie")
              .when(parse_ts("tstamp").isNull(), "bad_tstamp")
              .when(F.col("_known").isNull(), "unknown_movie"))
    return joined.select(*belief_data.columns, reason.alias("reason"))


def duplicate_raw_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per raw table (NULLs compare equal)."""
    frames = []
    for name, df in tables.items():
        per_row = deal(df, df.columns, df.count()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_row.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(name).alias("table_name"),
                              F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                              "distinct_rows"))
    return union_all(frames).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def typed_ratings(df: DataFrame, source_table: str) -> DataFrame:
    return df.select(F.lit(source_table).alias("source_table"),
                     parse_int("userId").alias("user_id"), parse_int("movieId").alias("movie_id"),
                     usable_rating("rating").alias("rating"), parse_ts("tstamp").alias("rated_at"))


def all_ratings_union(user_rating_history: DataFrame, additional: DataFrame) -> DataFrame:
    return typed_ratings(user_rating_history, "user_rating_history").unionByName(
        typed_ratings(additional, "ratings_for_additional_users"))


def latest_history_rating(user_rating_history: DataFrame) -> DataFrame:
    """Latest usable rating per (user, movie) text pair; ties at one time keep the largest.

    A max over a (time, rating) struct picks the winner in the same partial
    aggregation that counts the versions, so no window sort is needed.
    """
    usable = user_rating_history.select(
        "userId", "movieId", usable_rating("rating").alias("rating"), parse_ts("tstamp").alias("rated_at")
    ).where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    return (usable.groupBy("userId", "movieId")
            .agg(F.max(F.struct("rated_at", "rating")).alias("w"), F.count(F.lit(1)).alias("versions"))
            .select("userId", "movieId", F.col("w.rating").alias("rating"),
                    F.col("w.rated_at").alias("rated_at"), "versions"))


def fact_row_reconciliation(belief_data: DataFrame, user_rating_history: DataFrame) -> DataFrame:
    """Fact size against its inputs; the result carries a guard that fails on a mismatch.

    The expected fan-out joins prompts to history counts per (user, movie),
    the real one counts the fact rows; both feed one tagged aggregation.
    """
    history = user_rating_history.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("h"))
    prompts = (belief_data.select("userId", "movieId").join(history, ["userId", "movieId"], "left")
               .select(F.lit("b").alias("kind"), F.col("h").isNotNull().cast("long").alias("matched"),
                       F.greatest(F.lit(1), F.coalesce("h", F.lit(0))).cast("long").alias("fanout")))
    blank = [F.lit(0).cast("long").alias("matched"), F.lit(0).cast("long").alias("fanout")]
    rows = union_all([
        prompts,
        user_rating_history.select(F.lit("h").alias("kind"), *blank),
        fact_ratings(belief_data, user_rating_history).select(F.lit("f").alias("kind"), *blank),
    ])
    totals = rows.agg(
        F.count_if(F.col("kind") == "b").alias("belief_rows"),
        F.count_if(F.col("kind") == "h").alias("history_rows"),
        F.coalesce(F.sum("matched"), F.lit(0)).alias("matched_belief_rows"),
        F.count_if(F.col("kind") == "f").alias("fact_rows"),
        F.coalesce(F.sum("fanout"), F.lit(0)).alias("expected_fact_rows"),
    )
    checked = F.when(F.col("fact_rows") != F.col("expected_fact_rows"),
                     F.raise_error(F.lit("fact row count differs from its expected fan-out"))
                     ).otherwise(F.col("fact_rows"))
    return totals.select("belief_rows", "history_rows", "matched_belief_rows", checked.alias("fact_rows"),
                         "expected_fact_rows")


# DuckDB SQL over the raw tables computing the same checks; the test suite
# compares each check with it.
DUPLICATE_MOVIE_KEYS_SQL = """
SELECT movieId, count(*) AS row_count, count(DISTINCT title) AS distinct_titles
FROM movies GROUP BY movieId HAVING count(*) >= 2"""

FACT_KEY_MULTIPLICITY_SQL = f"""
WITH f AS ({FACT_RATINGS_SQL}),
fr AS (SELECT sk_rating, count(*) AS fact_rows FROM f WHERE sk_rating IS NOT NULL
       GROUP BY sk_rating HAVING count(*) >= 2),
br AS (SELECT md5(userId || '|' || movieId || '|' || tstamp) AS k, userId, movieId, count(*) AS belief_rows
       FROM belief_data GROUP BY userId, movieId, tstamp),
hr AS (SELECT userId, movieId, count(*) AS history_rows FROM user_rating_history GROUP BY userId, movieId)
SELECT fr.sk_rating, fr.fact_rows, br.belief_rows, coalesce(hr.history_rows, 0) AS history_rows
FROM fr JOIN br ON fr.sk_rating = br.k
LEFT JOIN hr ON hr.userId = br.userId AND hr.movieId = br.movieId"""

UNMATCHED_BELIEF_MOVIES_SQL = f"""
SELECT b.movieId, count(*) AS belief_rows, {int_sql('b.movieId')} AS parsed_movie_id,
       coalesce(bool_or(c.id IS NOT NULL), false) AS id_in_catalog
FROM belief_data b
LEFT JOIN (SELECT DISTINCT {int_sql('movieId')} AS id FROM movies) c ON c.id = {int_sql('b.movieId')}
WHERE b.movieId NOT IN (SELECT movieId FROM movies)
GROUP BY b.movieId"""

RATING_ORIGIN_DISAGREEMENT_SQL = f"""
SELECT rating_origin_type,
       CASE WHEN {rating_sql('raw_elicit')} IS NOT NULL THEN 'elicited'
            WHEN final_rating IS NOT NULL THEN 'history' ELSE 'none' END AS value_origin,
       count(*) AS fact_rows
FROM ({fact_sql(', b.userElicitRating AS raw_elicit')}) GROUP BY 1, 2"""

_PARSE_SQL = {"int": int_sql, "num": num_sql, "ts": ts_sql}
RAW_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, count({c}) AS non_null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_PARSE_SQL[r](c)}) IS NULL) AS unparsable_rows, "
    f"count(*) FILTER (WHERE {'false' if r == 'ts' else f'({_PARSE_SQL[r](c)}) = -1'}) AS sentinel_rows "
    f"FROM {t}"
    for t, checks in PARSE_CHECKS.items() for c, r in checks)

QUARANTINE_BAD_BELIEFS_SQL = f"""
SELECT * FROM (
  SELECT b.*, CASE WHEN {int_sql('b.userId')} IS NULL THEN 'bad_user'
                   WHEN {int_sql('b.movieId')} IS NULL THEN 'bad_movie'
                   WHEN {ts_sql('b.tstamp')} IS NULL THEN 'bad_tstamp'
                   WHEN b.movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown_movie' END AS reason
  FROM belief_data b) WHERE reason IS NOT NULL"""

DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["movies", "belief_data", "user_rating_history", "ratings_for_additional_users",
              "movie_elicitation_set", "user_recommendation_history"])

ALL_RATINGS_UNION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, {int_sql('userId')} AS user_id, {int_sql('movieId')} AS movie_id, "
    f"{rating_sql('rating')} AS rating, {ts_sql('tstamp')} AS rated_at FROM {t}"
    for t in ["user_rating_history", "ratings_for_additional_users"])

LATEST_HISTORY_RATING_SQL = f"""
WITH u AS (SELECT userId, movieId, {rating_sql('rating')} AS rating, {ts_sql('tstamp')} AS rated_at
           FROM user_rating_history),
v AS (SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY rated_at DESC, rating DESC) AS rn,
             count(*) OVER (PARTITION BY userId, movieId) AS versions
      FROM u WHERE rating IS NOT NULL AND rated_at IS NOT NULL)
SELECT userId, movieId, rating, rated_at, versions FROM v WHERE rn = 1"""

FACT_ROW_RECONCILIATION_SQL = f"""
WITH h AS (SELECT userId, movieId, count(*) AS n FROM user_rating_history GROUP BY userId, movieId),
b AS (SELECT h.n FROM belief_data b LEFT JOIN h ON b.userId = h.userId AND b.movieId = h.movieId)
SELECT (SELECT count(*) FROM belief_data) AS belief_rows,
       (SELECT count(*) FROM user_rating_history) AS history_rows,
       (SELECT count(n) FROM b) AS matched_belief_rows,
       (SELECT count(*) FROM ({FACT_RATINGS_SQL})) AS fact_rows,
       (SELECT sum(greatest(1, coalesce(n, 0))) FROM b) AS expected_fact_rows"""
