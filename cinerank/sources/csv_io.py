"""Headerless CSV and partitioned columnar exports of rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.sources.store import TableStore

CSV_OPTIONS = {"header": "false", "sep": ",", "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": ""}


def write_ratings_csv(store: TableStore, ratings: DataFrame, table: str = "ratings_csv") -> str:
    """Write the four rating fields as headerless CSV, a null as an empty field."""
    flat = ratings.select("movie_id", "customer_id", "rating", F.col("rated_on").cast("date"))
    return store.write(flat, table, fmt="csv", options=CSV_OPTIONS)


def read_ratings_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless rating CSV with an explicit schema; empty fields become null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(path)
