"""Readers for the Parquet tables of a rating data set.

Every table is read with its explicit schema, so a file with drifted types
fails loudly instead of silently changing the plan, and Spark can prune
columns and push filters into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from cinerank.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the data set in ``base_dir`` with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_ratings")


def movie_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_titles")


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines")


def title_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title_lines")


def rec_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rec_requests")


def register_views(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the data set's tables as temporary views for SQL.

    Values that vary per call belong in ``spark.sql(text, args={...})`` bound
    parameters, never spliced into the query text.
    """
    names = names or list(TABLE_SCHEMAS)
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return names


def combine(*frames: DataFrame) -> DataFrame:
    """Union rating tables by column name, keeping duplicates."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
