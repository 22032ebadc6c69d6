"""The two modelled tables: the movie dimension and the ratings fact.

Both are single projections over their sources (plus one left join for the
fact), built from built-in column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.expressions import (
    NO_GENRES,
    ORIGIN_ELICITED,
    ORIGIN_EXPECTATION,
    ORIGIN_HISTORY,
    confidence_label,
    movie_key,
    rating_key,
    seen_label,
    source_label,
)
from cinemetric.functions.parsing import parse_int, parse_num, parse_ts, usable_rating
from cinemetric.operators.joins import join_dimension

DIM_COLUMNS = ["sk_movie", "movie_id", "movie_title", "release_year", "genres_array", "original_title_raw"]

FACT_COLUMNS = [
    "sk_rating", "sk_movie", "user_id", "movie_id", "is_seen_label", "final_rating",
    "final_interaction_date", "user_predicted_rating", "system_predicted_rating",
    "user_confidence_level", "elicitation_source_name", "rating_origin_type",
]

# One trailing "(dddd)" with the white space around it, and surrounding white space.
TRAILING_YEAR = r"\s*\(\d{4}\)\s*$"
OUTER_SPACE = r"^\s+|\s+$"
FIRST_YEAR = r"\((\d{4})\)"


def clean_title(title: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(title, TRAILING_YEAR, ""), OUTER_SPACE, "")


def release_year(title: Column) -> Column:
    return F.nullif(F.regexp_extract(title, FIRST_YEAR, 1), F.lit("")).try_cast("long")


def genres_array(genres: Column) -> Column:
    """Split on every pipe, keeping empty and repeated tokens verbatim."""
    return F.split(F.coalesce(genres, F.lit(NO_GENRES)), r"\|", -1)


def dim_movies(movies: DataFrame) -> DataFrame:
    """One dimension row per catalog row: key, typed id, clean title, year, genres.

    Nothing is deduplicated; a repeated movieId yields repeated keys, which
    the genre lookups detect (see :func:`genre_lookup`).
    """
    return movies.select(
        movie_key(F.col("movieId")).alias("sk_movie"),
        parse_int("movieId").alias("movie_id"),
        clean_title(F.col("title")).alias("movie_title"),
        release_year(F.col("title")).alias("release_year"),
        genres_array(F.col("genres")).alias("genres_array"),
        F.col("title").alias("original_title_raw"),
    )


def fact_ratings(belief_data: DataFrame, user_rating_history: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Each prompt left-joined to the user's history rows for the same movie.

    The join is on the raw id texts (``'01'`` and ``'1'`` do not match). A
    prompt with n history rows becomes n fact rows; a prompt without history
    stays as one row. The elicited rating wins over the history rating and
    the prompt time over the history time. ``keep`` names extra raw columns
    (belief columns, or ``h_rating``/``h_tstamp``) carried to the output.
    """
    b = belief_data.alias("b")
    # History grows with the data and has no size bound, so it is never
    # broadcast: both sides are shuffled on (user, movie), which also spreads
    # the parsing of the joined rows over every shuffle partition.
    h = user_rating_history.hint("merge").select(
        F.col("userId").alias("h_userId"),
        F.col("movieId").alias("h_movieId"),
        F.col("rating").alias("h_rating"),
        F.col("tstamp").alias("h_tstamp"),
    )
    joined = b.join(
        h,
        (F.col("userId") == F.col("h_userId")) & (F.col("movieId") == F.col("h_movieId")),
        "left",
    )
    return joined.select(
        rating_key("userId", "movieId", "tstamp").alias("sk_rating"),
        movie_key(F.col("movieId")).alias("sk_movie"),
        parse_int("userId").alias("user_id"),
        parse_int("movieId").alias("movie_id"),
        seen_label("isSeen").alias("is_seen_label"),
        F.coalesce(usable_rating("userElicitRating"), usable_rating("h_rating")).alias("final_rating"),
        F.coalesce(parse_ts("tstamp"), parse_ts("h_tstamp")).alias("final_interaction_date"),
        usable_rating("userPredictRating").alias("user_predicted_rating"),
        parse_num("systemPredictRating").alias("system_predicted_rating"),
        confidence_label("userCertainty").alias("user_confidence_level"),
        source_label("source").alias("elicitation_source_name"),
        F.when(F.col("userElicitRating").isNotNull(), ORIGIN_ELICITED)
        .when(F.col("h_rating").isNotNull(), ORIGIN_HISTORY)
        .otherwise(ORIGIN_EXPECTATION)
        .alias("rating_origin_type"),
        *keep,
    )


def genre_lookup(dim: DataFrame, columns: tuple[str, ...] = ("genres_array",)) -> DataFrame:
    """The dimension keyed by ``sk_movie``, one row per key, with a guard.

    Returns ``sk_movie``, the requested columns and ``dim_rows``. Joining a
    fact to it and then calling :func:`guard_unique` fails exactly when a fact
    row refers to a key held by more than one dimension row, as a scalar
    lookup would.
    """
    return dim.groupBy("sk_movie").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        *[F.first(c).alias(c) for c in columns],
    )


def guard_unique(df: DataFrame, column: str | list[str] = "genres_array",
                 count_col: str = "dim_rows") -> DataFrame:
    """Fail the job on a joined row whose lookup matched several dimension rows.

    The check is a projection of the looked-up columns over the joined rows,
    so the optimizer cannot push it below the join: only keys that fact rows
    actually refer to can fail.
    """
    message = F.concat(F.lit("movie key held by several catalog rows: "), F.col("sk_movie").cast("string"))
    for c in [column] if isinstance(column, str) else column:
        df = df.withColumn(c, F.when(F.col(count_col) > 1, F.raise_error(message)).otherwise(F.col(c)))
    return df.drop(count_col)


def join_unique_movie(facts: DataFrame, dim: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Attach dimension ``columns`` to rows keyed by ``sk_movie``, failing on a repeated key.

    Callers reduce their rows per movie first, so both sides of this join
    are at most catalog-sized.
    """
    joined = join_dimension(facts, genre_lookup(dim, tuple(columns)), "sk_movie", how)
    return guard_unique(joined, ["sk_movie", *columns])


# DuckDB SQL over the raw tables that computes the same dimension and fact;
# the test suite compares the DataFrame builds with it.
def int_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def num_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def ts_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?)?') "
            f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END")


def rating_sql(x: str) -> str:
    return f"NULLIF({num_sql(x)}, -1.0)"


DIM_MOVIES_SQL = f"""
SELECT md5(movieId) AS sk_movie,
       {int_sql('movieId')} AS movie_id,
       regexp_replace(regexp_replace(title, '\\s*\\(\\d{{4}}\\)\\s*$', ''), '^\\s+|\\s+$', '', 'g') AS movie_title,
       TRY_CAST(NULLIF(regexp_extract(title, '\\((\\d{{4}})\\)', 1), '') AS BIGINT) AS release_year,
       string_split(coalesce(genres, '(no genres listed)'), '|') AS genres_array,
       title AS original_title_raw
FROM movies
"""

def fact_sql(extra: str = "") -> str:
    """The fact SELECT, with ``extra`` select-list text appended."""
    return f"""
SELECT md5(b.userId || '|' || b.movieId || '|' || b.tstamp) AS sk_rating,
       md5(b.movieId) AS sk_movie,
       {int_sql('b.userId')} AS user_id,
       {int_sql('b.movieId')} AS movie_id,
       CASE {int_sql('b.isSeen')} WHEN 1 THEN 'Yes' WHEN 0 THEN 'No'
            WHEN -1 THEN 'Ignored/No Response' ELSE 'Unknown' END AS is_seen_label,
       coalesce({rating_sql('b.userElicitRating')}, {rating_sql('h.rating')}) AS final_rating,
       coalesce({ts_sql('b.tstamp')}, {ts_sql('h.tstamp')}) AS final_interaction_date,
       {rating_sql('b.userPredictRating')} AS user_predicted_rating,
       {num_sql('b.systemPredictRating')} AS system_predicted_rating,
       CASE WHEN {int_sql('b.userCertainty')} >= 4 THEN 'High Confidence'
            WHEN {int_sql('b.userCertainty')} BETWEEN 2 AND 3 THEN 'Medium Confidence'
            WHEN {int_sql('b.userCertainty')} = 1 THEN 'Low Confidence'
            ELSE 'Not Specified' END AS user_confidence_level,
       CASE {int_sql('b.source')} WHEN 1 THEN 'Broad Sampling'
            WHEN 2 THEN 'Elicitation w/ Recommendation' WHEN 3 THEN 'Sample New Movies'
            ELSE 'Other' END AS elicitation_source_name,
       CASE WHEN b.userElicitRating IS NOT NULL THEN 'ELICITED'
            WHEN h.rating IS NOT NULL THEN 'HISTORY_FALLBACK'
            ELSE 'EXPECTATION_ONLY' END AS rating_origin_type{extra}
FROM belief_data b
LEFT JOIN user_rating_history h ON b.userId = h.userId AND b.movieId = h.movieId
"""


FACT_RATINGS_SQL = fact_sql()
