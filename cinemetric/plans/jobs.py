"""End-to-end jobs: from raw sources under a base path to saved tables and reports.

Every job takes a session and the folder holding the six raw sources and
returns a DataFrame. Jobs that build the analytics layer write their tables
under the shared folder named by ``spark.checkpoint.dir`` and return the
saved table; report jobs build the dimension and fact as lazy plans and let
Catalyst fuse them with the report, so nothing is materialized that the
report does not read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import (
    accuracy,
    audience,
    backtest,
    communities,
    distributions,
    elicitation,
    features,
    genres,
    learning,
    models,
    quality,
    rankings,
    ratings_model,
    recommendations,
    reports,
    sessions,
    similarity,
    sketches,
    survival,
    taste_index,
    timeline,
    trends,
    users,
)
from cinemetric.plans import erasure, fact_update
from cinemetric.plans.views import publish_report_views
from cinemetric.session import prepare, run_dir, shared_dir
from cinemetric.sources import raw, storage
from cinemetric.streaming import outcomes, prompts

ANALYTICS = "analytics"
RAW = "raw_external"


def warehouse(spark: SparkSession) -> str:
    """Folder of the saved analytics tables, under the shared folder."""
    return os.path.join(shared_dir(spark), "warehouse")


def sources(spark: SparkSession, base_path: str, fmt: str = "parquet") -> raw.RawTables:
    prepare(spark)
    return raw.RawTables(spark, base_path, fmt)


def dim_frame(spark: SparkSession, base_path: str, fmt: str = "parquet") -> DataFrame:
    return models.dim_movies(sources(spark, base_path, fmt).movies)


def fact_frame(spark: SparkSession, base_path: str, fmt: str = "parquet") -> DataFrame:
    t = sources(spark, base_path, fmt)
    return models.fact_ratings(t.belief_data, t.user_rating_history)


def build_dim_movies(spark: SparkSession, base_path: str, namespace: str = ANALYTICS,
                     fmt: str = "parquet") -> DataFrame:
    """Write ``dim_movies`` (clustered by ``sk_movie``) and return the saved table."""
    storage.create_namespace(spark, namespace)
    storage.write_dim_movies(spark, dim_frame(spark, base_path, fmt), namespace, warehouse(spark))
    return storage.read_table(spark, namespace, "dim_movies").select(*models.DIM_COLUMNS)


def build_fact_ratings(spark: SparkSession, base_path: str, namespace: str = ANALYTICS,
                       fmt: str = "parquet") -> DataFrame:
    """Write the month-partitioned ``fact_ratings`` and return the saved table."""
    storage.create_namespace(spark, namespace)
    storage.write_fact_ratings(spark, fact_frame(spark, base_path, fmt), namespace, warehouse(spark))
    return storage.read_fact(spark, namespace)


def fact_month_range_read(spark: SparkSession, base_path: str, from_month: str = "2023-06",
                          to_month: str = "2023-08", namespace: str = ANALYTICS) -> DataFrame:
    """Build the fact, then read back only the partitions of the requested months."""
    build_fact_ratings(spark, base_path, namespace)
    return storage.read_fact_months(spark, namespace, from_month, to_month)


def incremental_fact_update(spark: SparkSession, base_path: str, cutoff: str = "2024-12-01 00:00:00",
                            namespace: str = ANALYTICS) -> DataFrame:
    """Build the fact from the rows before the cutoff, then bring it up to date with all later ones."""
    t = sources(spark, base_path)
    prompts, new_prompts = fact_update.split_at(t.belief_data, cutoff)
    history, new_history = fact_update.split_at(t.user_rating_history, cutoff)
    storage.create_namespace(spark, namespace)
    storage.write_fact_ratings(spark, models.fact_ratings(prompts, history), namespace, warehouse(spark))
    return fact_update.apply_update(spark, prompts, history, new_prompts, new_history, namespace, warehouse(spark))


def erase_users(spark: SparkSession, base_path: str, ids: tuple[int, ...] = (7, 42, 5_000_000_018),
                namespace: str = ANALYTICS) -> DataFrame:
    """Save the tables that hold rows about users, then erase the given users from all of them."""
    t = sources(spark, base_path)
    build_fact_ratings(spark, base_path, namespace)
    for name in erasure.USER_TABLES:
        if name != "fact_ratings":
            erasure.save_user_table(spark, t[name], namespace, name, warehouse(spark))
    return erasure.erase_users(spark, list(ids), namespace, warehouse(spark))


def user_fact_lookup(spark: SparkSession, base_path: str, ids: tuple[int, ...] = (7, 42),
                     namespace: str = ANALYTICS) -> DataFrame:
    """Save the fact, then read all rows of the given users from it."""
    build_fact_ratings(spark, base_path, namespace)
    return storage.read_user_facts(spark, namespace, list(ids))


def top_movies_avg(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.top_movies_avg(fact_frame(spark, base_path), dim_frame(spark, base_path))


def ratings_time_series(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.ratings_time_series(fact_frame(spark, base_path))


def popularity_vs_quality(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.popularity_vs_quality(fact_frame(spark, base_path), dim_frame(spark, base_path))


def user_activity(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.user_activity(fact_frame(spark, base_path), dim_frame(spark, base_path))


def genre_performance(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.genre_performance(fact_frame(spark, base_path), dim_frame(spark, base_path))


def report_filter_cube(spark: SparkSession, base_path: str) -> DataFrame:
    prompts = sources(spark, base_path).belief_data.count()
    return reports.filter_cube(fact_frame(spark, base_path), dim_frame(spark, base_path), prompts)


def prompt_rating_timeline(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return timeline.prompt_timeline(t.belief_data, t.user_rating_history)


def ratings_heatmap(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.ratings_heatmap(fact_frame(spark, base_path))


def register_raw_layer(spark: SparkSession, base_path: str, namespace: str = RAW,
                       fmt: str = "parquet") -> DataFrame:
    prepare(spark)
    return raw.register_raw_layer(spark, base_path, namespace, fmt)


def publish_views(spark: SparkSession, base_path: str, namespace: str = ANALYTICS) -> DataFrame:
    """Build and save both tables, then define the five views over them."""
    build_dim_movies(spark, base_path, namespace)
    build_fact_ratings(spark, base_path, namespace)
    return publish_report_views(spark, namespace)


def refresh_analytics_layer(spark: SparkSession, base_path: str, raw_namespace: str = RAW,
                            namespace: str = ANALYTICS, fmt: str = "parquet") -> DataFrame:
    """Raw tables, dimension, fact, five views and the heatmap in one run.

    Returns one row per object produced with its kind and row count. The
    dimension and fact are built from the registered raw tables, so the
    raw layer is the single entry point for the source files.
    """
    prepare(spark)
    raw_counts = raw.register_raw_layer(spark, base_path, raw_namespace, fmt)
    raw_rows = [(r["table_name"], "raw_table", r["row_count"]) for r in raw_counts.collect()]
    storage.create_namespace(spark, namespace)
    t = {name: spark.table(f"`{raw_namespace}`.`{name}`") for name in raw.RAW_TABLES}
    wh = warehouse(spark)
    storage.write_dim_movies(spark, models.dim_movies(t["movies"]), namespace, wh)
    storage.write_fact_ratings(spark, models.fact_ratings(t["belief_data"], t["user_rating_history"]),
                               namespace, wh)
    view_counts = publish_report_views(spark, namespace).collect()
    fact = storage.read_fact(spark, namespace)
    heatmap = reports.ratings_heatmap(fact)
    table_rows = [(name, "table", storage.read_table(spark, namespace, name).count())
                  for name in ("dim_movies", "fact_ratings")]
    rows = (raw_rows + table_rows
            + [(r["view_name"], "view", r["row_count"]) for r in view_counts]
            + [("ratings_heatmap", "result", heatmap.count())])
    ordered = [(i, *r) for i, r in enumerate(rows)]
    return (spark.createDataFrame(ordered, "pos int, object_name string, kind string, row_count bigint")
            .orderBy("pos").drop("pos"))


def duplicate_movie_keys(spark: SparkSession, base_path: str) -> DataFrame:
    return quality.duplicate_movie_keys(sources(spark, base_path).movies)


def fact_key_multiplicity(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return quality.fact_key_multiplicity(t.belief_data, t.user_rating_history)


def unmatched_belief_movies(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return quality.unmatched_belief_movies(t.belief_data, t.movies)


def rating_origin_disagreement(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return quality.rating_origin_disagreement(t.belief_data, t.user_rating_history)


def raw_parse_failures(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return quality.raw_parse_failures(t.belief_data, t.user_rating_history)


def quarantine_bad_beliefs(spark: SparkSession, base_path: str, namespace: str = ANALYTICS) -> DataFrame:
    """Split prompts into ``belief_clean`` and ``belief_quarantine`` and return the quarantine.

    The reasons are computed once into a run folder; both tables are cut
    from that copy, so together they hold exactly the input rows.
    """
    t = sources(spark, base_path)
    tagged_path = run_dir(spark, "belief_screening")
    quality.quarantine_reason(t.belief_data, t.movies).write.mode("errorifexists").parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)
    storage.create_namespace(spark, namespace)
    wh = warehouse(spark)
    storage.replace_table(spark, tagged.where(F.col("reason").isNull()).drop("reason"), namespace,
                          "belief_clean", wh)
    storage.replace_table(spark, tagged.where(F.col("reason").isNotNull()), namespace,
                          "belief_quarantine", wh)
    return storage.read_table(spark, namespace, "belief_quarantine")


def duplicate_raw_rows(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return quality.duplicate_raw_rows({name: t[name] for name in raw.RAW_TABLES})


def all_ratings_union(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return quality.all_ratings_union(t.user_rating_history, t.ratings_for_additional_users)


def latest_history_rating(spark: SparkSession, base_path: str, namespace: str = ANALYTICS) -> DataFrame:
    """Merge the latest rating per pair into ``current_history_rating``; return this input's pairs."""
    latest = quality.latest_history_rating(sources(spark, base_path).user_rating_history)
    storage.create_namespace(spark, namespace)
    storage.merge_by_key(spark, latest, namespace, "current_history_rating", ["userId", "movieId"],
                         warehouse(spark), newest_by=["rated_at", "rating"])
    return latest


def fact_row_reconciliation(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return quality.fact_row_reconciliation(t.belief_data, t.user_rating_history)


def recommendation_follow_through(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return recommendations.follow_through(t.user_recommendation_history, t.user_rating_history)


def recommendation_prediction_error(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return recommendations.prediction_error(t.user_recommendation_history, t.user_rating_history)


def recommendation_catalog_coverage(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return recommendations.catalog_coverage(t.user_recommendation_history, t.movies)


def elicitation_set_monthly(spark: SparkSession, base_path: str) -> DataFrame:
    return elicitation.set_monthly(sources(spark, base_path).movie_elicitation_set)


def elicitation_set_response(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return elicitation.set_response(t.movie_elicitation_set, t.belief_data)


def movie_rating_rolling_30d(spark: SparkSession, base_path: str) -> DataFrame:
    return trends.rolling_movie_ratings(fact_frame(spark, base_path))


def bayesian_top_movies(spark: SparkSession, base_path: str) -> DataFrame:
    return rankings.bayesian_top(fact_frame(spark, base_path), dim_frame(spark, base_path))


def popularity_quality_percentiles(spark: SparkSession, base_path: str) -> DataFrame:
    return rankings.popularity_quality_percentiles(fact_frame(spark, base_path), dim_frame(spark, base_path))


def top_movies_by_genre(spark: SparkSession, base_path: str) -> DataFrame:
    return rankings.top_by_genre(fact_frame(spark, base_path), dim_frame(spark, base_path))


def monthly_top_movies(spark: SparkSession, base_path: str) -> DataFrame:
    return rankings.monthly_top(fact_frame(spark, base_path), dim_frame(spark, base_path))


def catalog_genre_coverage(spark: SparkSession, base_path: str) -> DataFrame:
    return genres.catalog_coverage(fact_frame(spark, base_path), dim_frame(spark, base_path))


def monthly_genre_trend(spark: SparkSession, base_path: str) -> DataFrame:
    return genres.monthly_trend(fact_frame(spark, base_path), dim_frame(spark, base_path))


def user_genre_profile(spark: SparkSession, base_path: str) -> DataFrame:
    return genres.user_profile(fact_frame(spark, base_path), dim_frame(spark, base_path))


def genre_pair_cooccurrence(spark: SparkSession, base_path: str) -> DataFrame:
    return genres.pair_cooccurrence(fact_frame(spark, base_path), dim_frame(spark, base_path))


def release_decade_quality(spark: SparkSession, base_path: str) -> DataFrame:
    return genres.release_decade_quality(fact_frame(spark, base_path), dim_frame(spark, base_path))


def movie_rating_histogram(spark: SparkSession, base_path: str) -> DataFrame:
    return distributions.movie_rating_histogram(fact_frame(spark, base_path))


def rating_value_distribution(spark: SparkSession, base_path: str) -> DataFrame:
    return distributions.rating_value_distribution(fact_frame(spark, base_path))


def seen_rate_by_movie(spark: SparkSession, base_path: str) -> DataFrame:
    return distributions.seen_rate_by_movie(sources(spark, base_path).belief_data)


def elicitation_funnel_by_source(spark: SparkSession, base_path: str) -> DataFrame:
    return distributions.elicitation_funnel(sources(spark, base_path).belief_data)


def belief_sessions(spark: SparkSession, base_path: str) -> DataFrame:
    return sessions.belief_sessions(sources(spark, base_path).belief_data)


def monthly_active_users(spark: SparkSession, base_path: str) -> DataFrame:
    return users.monthly_active_users(sources(spark, base_path).belief_data)


def user_cohort_retention(spark: SparkSession, base_path: str) -> DataFrame:
    return users.cohort_retention(sources(spark, base_path).belief_data)


def history_user_stats(spark: SparkSession, base_path: str) -> DataFrame:
    return users.history_user_stats(sources(spark, base_path).user_rating_history)


def user_expectation_gap(spark: SparkSession, base_path: str) -> DataFrame:
    return users.expectation_gap(fact_frame(spark, base_path))


def system_prediction_error_by_source(spark: SparkSession, base_path: str) -> DataFrame:
    return accuracy.system_error_by_source(fact_frame(spark, base_path))


def system_prediction_calibration(spark: SparkSession, base_path: str) -> DataFrame:
    return accuracy.system_calibration(fact_frame(spark, base_path))


def expectation_error_by_confidence(spark: SparkSession, base_path: str) -> DataFrame:
    return accuracy.expectation_error_by_confidence(fact_frame(spark, base_path))


def watch_to_prompt_lag(spark: SparkSession, base_path: str) -> DataFrame:
    return accuracy.watch_to_prompt_lag(sources(spark, base_path).belief_data)


def additional_users_movie_stats(spark: SparkSession, base_path: str) -> DataFrame:
    return accuracy.additional_users_movie_stats(sources(spark, base_path).ratings_for_additional_users)


def study_vs_additional_quality(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return accuracy.study_vs_additional(t.user_rating_history, t.ratings_for_additional_users)


def approx_genre_unique_users(spark: SparkSession, base_path: str) -> DataFrame:
    return sketches.approx_genre_unique_users(fact_frame(spark, base_path), dim_frame(spark, base_path))


def approx_monthly_active_users(spark: SparkSession, base_path: str) -> DataFrame:
    return sketches.approx_monthly_active_users(sources(spark, base_path).belief_data)


def approx_movie_rating_quantiles(spark: SparkSession, base_path: str) -> DataFrame:
    return sketches.approx_rating_quantiles(fact_frame(spark, base_path))


def approx_heavy_hitter_movies(spark: SparkSession, base_path: str) -> DataFrame:
    return sketches.heavy_hitter_movies(sources(spark, base_path).belief_data)


def user_activity_weekly(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.user_activity_weekly(fact_frame(spark, base_path), dim_frame(spark, base_path))


def sample_fact_by_month(spark: SparkSession, base_path: str, fraction: float = sketches.SAMPLE_FRACTION,
                         seed: int | None = None) -> DataFrame:
    return sketches.sample_by_month(fact_frame(spark, base_path), fraction, seed)


def stream_fact_ratings(spark: SparkSession, base_path: str, folder: str | None = None) -> DataFrame:
    return prompts.stream_fact_ratings(spark, base_path, folder)


def stream_ratings_time_series(spark: SparkSession, base_path: str, folder: str | None = None) -> DataFrame:
    return prompts.stream_ratings_time_series(spark, base_path, folder)


def stream_ratings_heatmap(spark: SparkSession, base_path: str, folder: str | None = None) -> DataFrame:
    return prompts.stream_ratings_heatmap(spark, base_path, folder)


def stream_top_movies(spark: SparkSession, base_path: str, folder: str | None = None) -> DataFrame:
    return prompts.stream_top_movies(spark, base_path, folder)


def stream_genre_performance(spark: SparkSession, base_path: str, folder: str | None = None) -> DataFrame:
    return prompts.stream_genre_performance(spark, base_path, folder)


def stream_hourly_prompts(spark: SparkSession, base_path: str, folder: str | None = None) -> DataFrame:
    return prompts.stream_hourly_prompts(spark, base_path, folder)


def rating_baseline_biases(spark: SparkSession, base_path: str) -> DataFrame:
    return ratings_model.baseline_biases(fact_frame(spark, base_path))


def matrix_factorization_ratings(spark: SparkSession, base_path: str) -> DataFrame:
    return ratings_model.factor_predictions(fact_frame(spark, base_path))


def top_n_recommendations(spark: SparkSession, base_path: str) -> DataFrame:
    fact = fact_frame(spark, base_path)
    return ratings_model.top_n(fact, dim_frame(spark, base_path), fact)


def recommender_backtest(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return backtest.backtest(t.user_rating_history, t.belief_data, t.user_recommendation_history, t.movies)


def audience_overlap(spark: SparkSession, base_path: str, namespace: str = ANALYTICS) -> DataFrame:
    """Save every movie's audience as ``movie_audiences``, then compare the months' elicitation sets by it.

    The saved table holds user ids: build it anew after users are erased.
    """
    t = sources(spark, base_path)
    storage.create_namespace(spark, namespace)
    audiences = audience.movie_audiences(t.user_rating_history, t.ratings_for_additional_users)
    storage.replace_table(spark, audiences, namespace, "movie_audiences", warehouse(spark), cluster_by=["movieId", "userId"])
    return audience.audience_overlap(storage.read_table(spark, namespace, "movie_audiences"), t.movie_elicitation_set)


def time_to_rating_curve(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return survival.time_to_rating(t.user_recommendation_history, t.user_rating_history)


def prompt_features_as_of(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return features.prompt_features(t.belief_data, t.user_rating_history, t.ratings_for_additional_users)


def seen_likelihood_model(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return learning.seen_likelihood(t.belief_data, t.user_rating_history)


def user_taste_clusters(spark: SparkSession, base_path: str) -> DataFrame:
    shared_dir(spark)
    return learning.taste_clusters(fact_frame(spark, base_path), dim_frame(spark, base_path))


def stream_belief_sessions(spark: SparkSession, base_path: str, folder: str | None = None) -> DataFrame:
    return prompts.stream_belief_sessions(spark, base_path, folder)


def stream_recommendation_outcomes(spark: SparkSession, base_path: str) -> DataFrame:
    return outcomes.replay(spark, base_path)


def item_item_similarity(spark: SparkSession, base_path: str) -> DataFrame:
    return similarity.item_item_similarity(fact_frame(spark, base_path))


def user_neighbors(spark: SparkSession, base_path: str) -> DataFrame:
    return similarity.user_neighbors(fact_frame(spark, base_path))


def taste_communities(spark: SparkSession, base_path: str) -> DataFrame:
    return communities.taste_communities(item_item_similarity(spark, base_path))


def approx_user_neighbors(spark: SparkSession, base_path: str) -> DataFrame:
    t = sources(spark, base_path)
    return taste_index.approx_user_neighbors(t.user_rating_history, t.ratings_for_additional_users, t.movies)
