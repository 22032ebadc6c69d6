"""The six reports over the ratings fact and the movie dimension.

Each report is a pure ``(fact, dim) -> DataFrame`` function made of built-in
column expressions, so Catalyst pushes the row filters into the fact scan,
prunes unused columns and plans partial (map-side) aggregation before every
shuffle. Averages and rates are rounded to two places, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.expressions import (
    IGNORED_LABEL,
    ORIGIN_ELICITED,
    ORIGIN_HISTORY,
    WEEKDAYS,
    hour_range,
    month_start,
    round2,
    weekday_name,
)
from cinemetric.functions.parsing import parse_num
from cinemetric.operators.dealing import deal
from cinemetric.operators.joins import join_dimension
from cinemetric.operators.models import DIM_MOVIES_SQL, FACT_RATINGS_SQL, genre_lookup, guard_unique

MIN_VOTES = 100
TOP_K = 10
BUCKET_HOURS = 3


def rated(fact: DataFrame) -> DataFrame:
    """Fact rows that carry a final rating."""
    return fact.where(F.col("final_rating").isNotNull())


def dated(fact: DataFrame) -> DataFrame:
    """Fact rows that carry an interaction time."""
    return fact.where(F.col("final_interaction_date").isNotNull())


def rated_with_movie(fact: DataFrame, dim: DataFrame, dim_columns: list[str]) -> DataFrame:
    """Rated fact rows paired with every dimension row of the same key.

    A key held twice by the dimension pairs twice; fact rows without a
    catalog row vanish.
    """
    facts = rated(fact).select("sk_movie", "sk_rating", "user_id", "final_rating", "system_predicted_rating")
    return join_dimension(facts, dim.select("sk_movie", *dim_columns), "sk_movie", "inner")


def top_movies_avg(fact: DataFrame, dim: DataFrame, min_votes: int = MIN_VOTES, k: int = TOP_K) -> DataFrame:
    """Best-rated cleaned titles with at least ``min_votes`` votes, top ``k``.

    Remakes sharing a cleaned title merge into one group. Ties on average
    and votes are broken by title, NULL first.
    """
    grouped = (
        rated_with_movie(fact, dim, ["movie_title"])
        .groupBy("movie_title")
        .agg(round2(F.avg("final_rating")).alias("average_rating"),
             F.count("sk_rating").alias("total_votes"))
        .where(F.col("total_votes") >= min_votes)
    )
    return grouped.orderBy(
        F.col("average_rating").desc_nulls_last(),
        F.col("total_votes").desc(),
        F.col("movie_title").asc_nulls_first(),
    ).limit(k)


def ratings_time_series(fact: DataFrame) -> DataFrame:
    """Monthly volume, average rating and origin split of dated fact rows."""
    return (
        dated(fact)
        .groupBy(month_start("final_interaction_date").alias("reference_month"))
        .agg(
            F.count(F.lit(1)).alias("total_ratings"),
            round2(F.avg("final_rating")).alias("avg_rating_period"),
            F.count_if(F.col("rating_origin_type") == ORIGIN_ELICITED).alias("elicited_count"),
            F.count_if(F.col("rating_origin_type") == ORIGIN_HISTORY).alias("historical_count"),
        )
        .orderBy("reference_month")
    )


def popularity_vs_quality(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Votes and average rating per title, release year and first genre."""
    return (
        rated_with_movie(fact, dim, ["movie_title", "release_year", "genres_array"])
        .groupBy("movie_title", "release_year", F.get("genres_array", 0).alias("primary_genre"))
        .agg(F.count("sk_rating").alias("total_votes"),
             round2(F.avg("final_rating")).alias("average_rating"))
        .select("movie_title", "total_votes", "average_rating", "release_year", "primary_genre")
    )


def with_genres(fact: DataFrame, dim: DataFrame, how: str) -> DataFrame:
    """Fact rows with their movie's genre list, failing on a repeated movie key.

    The dimension is first reduced to one row per key with its row count; the
    job stops if a fact row meets a key that several catalog rows hold.
    ``how='left'`` keeps fact rows without a catalog row (NULL genres).
    """
    lookup = genre_lookup(dim)
    joined = join_dimension(fact, lookup, "sk_movie", how)
    return guard_unique(joined)


def user_activity(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per user: origin counts, ignored prompts, response rate, genre diversity.

    Rows are counted after expanding each fact row by its movie's genres
    (one row with a NULL genre when it has none), so a three-genre movie
    counts three times. The certainty score averages the numeric value of
    the confidence label, which is never numeric, so it is always NULL.

    Fact rows are first counted per (user, movie); expanding those counts
    by genre and summing gives the same totals as expanding every row.
    """
    return _activity(fact, dim, ["user_id"])[1]


def user_activity_weekly(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The user activity report per ISO week (by its Monday), with the response rate of the whole week.

    Undated rows are left out.
    """
    dated = (fact.where(F.col("final_interaction_date").isNotNull())
             .withColumn("week_start", F.to_date(F.date_trunc("week", "final_interaction_date"))))
    expanded, per_user = _activity(dated, dim, ["week_start", "user_id"])
    weeks = expanded.groupBy("week_start").agg(_response_rate().alias("week_response_rate_percentage"))
    return per_user.join(weeks, "week_start")


def _response_rate() -> Column:
    """Percentage of genre-expanded rows that weren't ignored, multiplied before dividing so that halves stay exact."""
    return round2(F.try_divide(100 * (F.sum("n") - F.sum("ignored")), F.sum("n")))


def _activity(fact: DataFrame, dim: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Counts per key and movie, expanded by genre, and the activity report per key."""
    ignored = F.col("is_seen_label") == IGNORED_LABEL
    certainty = parse_num("user_confidence_level")
    per_pair = fact.groupBy(*keys, "sk_movie").agg(
        F.count_if(F.col("rating_origin_type") == ORIGIN_ELICITED).alias("elicited"),
        F.count_if(F.col("rating_origin_type") == ORIGIN_HISTORY).alias("historical"),
        F.count_if(ignored).alias("ignored"),
        F.count(F.lit(1)).alias("n"),
        F.sum(certainty).alias("certainty_sum"),
        F.count(certainty).alias("certainty_n"),
    )
    expanded = with_genres(per_pair, dim, "left").select(
        "*", F.explode_outer("genres_array").alias("genre")
    )
    return expanded, expanded.groupBy(*keys).agg(
        F.sum("elicited").alias("total_elicited_ratings"),
        F.sum("historical").alias("total_historical_ratings"),
        F.sum("ignored").alias("total_ignored_requests"),
        _response_rate().alias("response_rate_percentage"),
        round2(F.try_divide(F.sum("certainty_sum"), F.sum("certainty_n"))).alias("avg_user_certainty_score"),
        F.count_distinct("genre").alias("distinct_genres_explored"),
    )


def genre_performance(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per genre: average rating, votes, distinct users, average system prediction.

    Only rated fact rows with a catalog row count; each is expanded by its
    movie's genres, verbatim. Rows are summed per (user, movie) before the
    genre expansion, which keeps the distinct-user count exact. Unrated rows
    take part up to the expansion, as a repeated movie key fails for them too.
    """
    expanded = with_genres(rated_sums(fact, ["sk_movie", "user_id"]), dim, "inner").select("*", F.explode("genres_array").alias("genre"))
    return (
        expanded.groupBy("genre")
        .agg(round2(F.try_divide(F.sum("rating_sum"), F.sum("n"))).alias("avg_rating"),
             F.sum("votes").alias("total_votes"),
             F.count_distinct(F.when(F.col("n") > 0, F.col("user_id"))).alias("unique_users_count"),
             round2(F.try_divide(F.sum("system_sum"), F.sum("system_n"))).alias("avg_system_predicted_rating"),
             F.sum("n").alias("n"))
        .where("n > 0").drop("n")
        .orderBy(F.col("avg_rating").desc_nulls_last())
    )


def rated_sums(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: counts and sums over rated rows, all 0 or null where every row is unrated."""
    is_rated = F.col("final_rating").isNotNull()
    return fact.groupBy(*keys).agg(
        F.count("final_rating").alias("n"),
        F.sum("final_rating").alias("rating_sum"),
        F.count(F.when(is_rated, F.col("sk_rating"))).alias("votes"),
        F.sum(F.when(is_rated, F.col("system_predicted_rating"))).alias("system_sum"),
        F.count(F.when(is_rated, F.col("system_predicted_rating"))).alias("system_n"),
    )


def filter_cube(fact: DataFrame, dim: DataFrame, n_rows: int | None = None) -> DataFrame:
    """The genre report's figures for every combination of month, genre and elicitation source.

    ``grouped_by`` names the dimensions of a row; the others are null. Rows
    grouped by genre count a fact row once per genre of its movie, all others
    once. A dashboard can answer any choice of filters from this table alone,
    distinct users included, which can't be added up.

    The fact is read once and dealt out by user; ``n_rows`` is about its number
    of rows, which is counted if not given. Within a task, rows are expanded to
    all combinations they belong to and summed per combination and user. Users
    are then distinct, so only these sums' totals are shuffled.
    """
    keys = ["reference_month", "elicitation_source_name", "sk_movie", "user_id"]
    # Of the rating key only its presence counts, so the text isn't shuffled.
    lean = fact.select(month_start("final_interaction_date").alias("reference_month"), *keys[1:], "final_rating", "system_predicted_rating",
                       F.when(F.col("sk_rating").isNotNull(), True).alias("sk_rating"))
    sums = rated_sums(deal(lean, ["user_id"], fact.count() if n_rows is None else n_rows), keys)
    entry = lambda by_genre, genre: F.struct(F.lit(by_genre).alias("by_genre"), genre.alias("genre"))
    entries = F.concat(F.array(entry(False, F.lit(None).cast("string"))), F.transform("genres_array", lambda g: entry(True, g)))
    choice = lambda by_month, by_source: F.struct(
        F.lit(by_month).alias("by_month"), F.when(F.lit(by_month), F.col("reference_month")).alias("month"),
        F.lit(by_source).alias("by_source"), F.when(F.lit(by_source), F.col("elicitation_source_name")).alias("source"))
    choices = F.array(*(choice(m, s) for m in (True, False) for s in (True, False)))
    expanded = with_genres(sums, dim, "inner").withColumn("e", F.explode(entries)).withColumn("c", F.explode(choices)).select("*", "e.*", "c.*")
    group = ["by_genre", "genre", "by_month", "month", "by_source", "source"]
    totals = [F.sum(c).alias(c) for c in ("n", "votes", "rating_sum", "system_sum", "system_n")]
    per_user = expanded.groupBy("user_id", *group).agg(*totals)
    grouped = per_user.groupBy(*group).agg(*totals, F.count_if((F.col("n") > 0) & F.col("user_id").isNotNull()).alias("unique_users_count")).where("n > 0")
    names = F.concat_ws(",", F.when(F.col("by_month"), "month"), F.when(F.col("by_genre"), "genre"), F.when(F.col("by_source"), "source"))
    return grouped.select(F.when(names == "", "all").otherwise(names).alias("grouped_by"), F.col("month").alias("reference_month"), "genre",
                          F.col("source").alias("elicitation_source_name"), F.col("votes").alias("total_votes"),
                          F.try_divide("rating_sum", "n").alias("avg_rating"), "unique_users_count",
                          F.try_divide("system_sum", "system_n").alias("avg_system_predicted_rating"))


def ratings_heatmap(fact: DataFrame, bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """Keyed interaction counts by hour bucket (rows) and UTC weekday (columns).

    A pivot over the seven fixed weekday names, written as one conditional
    count per day so the result needs one aggregation and empty cells are 0.
    Undated rows form the NULL bucket, whose cells are all 0.
    """
    day = weekday_name("final_interaction_date")
    return (
        fact.select(hour_range("final_interaction_date", bucket_hours).alias("hour_range"),
                    day.alias("_day"), "sk_rating")
        .groupBy("hour_range")
        .agg(*[F.count(F.when(F.col("_day") == d, F.col("sk_rating"))).alias(d) for d in WEEKDAYS])
        .orderBy(F.col("hour_range").asc_nulls_first())
    )


# DuckDB SQL over the raw tables computing the same reports; the test suite
# compares each DataFrame report with it.
_WITH = f"WITH fact AS ({FACT_RATINGS_SQL}), dim AS ({DIM_MOVIES_SQL})"
_LOOKUP = "(SELECT sk_movie, count(*) AS dim_rows, first(genres_array) AS genres_array FROM dim GROUP BY sk_movie)"

TOP_MOVIES_AVG_SQL = f"""{_WITH}
SELECT d.movie_title, CAST(round(CAST(avg(f.final_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS average_rating,
       count(f.sk_rating) AS total_votes
FROM fact f JOIN dim d ON f.sk_movie = d.sk_movie
WHERE f.final_rating IS NOT NULL
GROUP BY d.movie_title HAVING count(f.sk_rating) >= 100
ORDER BY average_rating DESC, total_votes DESC, movie_title ASC NULLS FIRST LIMIT 10"""

RATINGS_TIME_SERIES_SQL = f"""{_WITH}
SELECT CAST(date_trunc('month', final_interaction_date) AS DATE) AS reference_month,
       count(*) AS total_ratings, CAST(round(CAST(avg(final_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating_period,
       count(*) FILTER (WHERE rating_origin_type = 'ELICITED') AS elicited_count,
       count(*) FILTER (WHERE rating_origin_type = 'HISTORY_FALLBACK') AS historical_count
FROM fact WHERE final_interaction_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

POPULARITY_VS_QUALITY_SQL = f"""{_WITH}
SELECT d.movie_title, count(f.sk_rating) AS total_votes,
       CAST(round(CAST(avg(f.final_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS average_rating,
       d.release_year, d.genres_array[1] AS primary_genre
FROM fact f JOIN dim d ON f.sk_movie = d.sk_movie
WHERE f.final_rating IS NOT NULL
GROUP BY d.movie_title, d.release_year, d.genres_array[1]"""

USER_ACTIVITY_SQL = f"""{_WITH}, x AS (
  SELECT f.*, unnest(CASE WHEN l.genres_array IS NULL THEN [NULL] ELSE l.genres_array END) AS genre
  FROM fact f LEFT JOIN {_LOOKUP} l ON f.sk_movie = l.sk_movie)
SELECT user_id,
       count(*) FILTER (WHERE rating_origin_type = 'ELICITED') AS total_elicited_ratings,
       count(*) FILTER (WHERE rating_origin_type = 'HISTORY_FALLBACK') AS total_historical_ratings,
       count(*) FILTER (WHERE is_seen_label = 'Ignored/No Response') AS total_ignored_requests,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE is_seen_label <> 'Ignored/No Response') / count(*) AS DECIMAL(38, 12)), 2) AS DOUBLE)
         AS response_rate_percentage,
       CAST(NULL AS DOUBLE) AS avg_user_certainty_score,
       count(DISTINCT genre) AS distinct_genres_explored
FROM x GROUP BY user_id"""

GENRE_PERFORMANCE_SQL = f"""{_WITH}, x AS (
  SELECT f.*, unnest(l.genres_array) AS genre
  FROM fact f JOIN {_LOOKUP} l ON f.sk_movie = l.sk_movie WHERE f.final_rating IS NOT NULL)
SELECT genre, CAST(round(CAST(avg(final_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating, count(sk_rating) AS total_votes,
       count(DISTINCT user_id) AS unique_users_count,
       CAST(round(CAST(avg(system_predicted_rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_system_predicted_rating
FROM x GROUP BY genre ORDER BY avg_rating DESC NULLS LAST"""

FILTER_CUBE_SQL = f"""{_WITH}, r AS (
  SELECT f.*, l.genres_array, CAST(date_trunc('month', final_interaction_date) AS DATE) AS m, elicitation_source_name AS s
  FROM fact f JOIN {_LOOKUP} l ON f.sk_movie = l.sk_movie WHERE f.final_rating IS NOT NULL),
x AS (SELECT *, false AS g, CAST(NULL AS VARCHAR) AS genre FROM r UNION ALL SELECT *, true, unnest(genres_array) FROM r)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(m) = 0 THEN 'month' END, CASE WHEN g THEN 'genre' END,
                                 CASE WHEN grouping(s) = 0 THEN 'source' END), ''), 'all') AS grouped_by,
       m AS reference_month, genre, s AS elicitation_source_name, count(sk_rating) AS total_votes, avg(final_rating) AS avg_rating,
       count(DISTINCT user_id) AS unique_users_count, avg(system_predicted_rating) AS avg_system_predicted_rating
FROM x GROUP BY GROUPING SETS ((g, genre, m, s), (g, genre, m), (g, genre, s), (g, genre))"""

RATINGS_HEATMAP_SQL = f"""{_WITH}, x AS (
  SELECT CASE WHEN final_interaction_date IS NULL THEN NULL ELSE
           lpad(CAST(3 * (hour(final_interaction_date) // 3) AS VARCHAR), 2, '0') || ':00 - ' ||
           lpad(CAST(3 * (hour(final_interaction_date) // 3) + 3 AS VARCHAR), 2, '0') || ':00' END AS hour_range,
         dayname(final_interaction_date) AS d, sk_rating FROM fact)
SELECT hour_range,
       count(sk_rating) FILTER (WHERE d = 'Sunday') AS Sunday,
       count(sk_rating) FILTER (WHERE d = 'Monday') AS Monday,
       count(sk_rating) FILTER (WHERE d = 'Tuesday') AS Tuesday,
       count(sk_rating) FILTER (WHERE d = 'Wednesday') AS Wednesday,
       count(sk_rating) FILTER (WHERE d = 'Thursday') AS Thursday,
       count(sk_rating) FILTER (WHERE d = 'Friday') AS Friday,
       count(sk_rating) FILTER (WHERE d = 'Saturday') AS Saturday
FROM x GROUP BY hour_range ORDER BY hour_range ASC NULLS FIRST"""
