"""Shared inputs of the jobs: tables of a data set folder and the joined ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.joins import enrich
from cinerank.schemas import FIRST_FILE
from cinerank.sources import tables

# The joined rows as SQL over views named after the tables (used by the
# reference queries kept beside each job).
JOINED_SQL = """
    SELECT r.movie_id, r.customer_id, r.rating, r.rated_on, t.release_year, t.title, r.source_file
    FROM movie_ratings r JOIN movie_titles t ON r.movie_id = t.movie_id
"""


def joined_ratings(spark: SparkSession, base_dir: str, source_file: str | None = None) -> DataFrame:
    """Ratings of ``base_dir`` joined to its catalog, optionally of one file.

    The file filter is written on the ratings side so that it reaches the
    Parquet scan as a pushed filter.
    """
    ratings = tables.movie_ratings(spark, base_dir)
    if source_file is not None:
        ratings = ratings.where(F.col("source_file") == F.lit(source_file))
    return enrich(ratings, tables.movie_titles(spark, base_dir))


def first_file_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return joined_ratings(spark, base_dir, FIRST_FILE)
