"""cinemetric: Spark-native analytics for movie-rating elicitation studies.

Raw sources (all-string CSV or Parquet) are typed into a movie dimension and a
month-partitioned ratings fact, from which reports, data-quality checks,
recommendation diagnostics, rating models and streaming aggregates are built
with the DataFrame API.
"""

__version__ = "0.1.0"
