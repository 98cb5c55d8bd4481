"""Line numbers for text files read in parallel splits.

Rows of one file split arrive consecutively in one partition, so a row's
rank inside its split plus the number of lines in the file's earlier splits
is its line number. How Spark splits a file depends on settings and on the
cluster's size at that moment, so the lines are written once with their split
and position, and both the counting and the numbering read that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.joins import small_side
from cinerank.sources.store import materialize


def number_lines(reader_df: DataFrame, value: Column, out_col: str) -> DataFrame:
    """``(file_name, line_no, out_col)`` from a file-source DataFrame with ``_metadata``."""
    raw = reader_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        value.alias(out_col),
    )
    raw = materialize(raw, "positioned_lines")
    splits = raw.groupBy("file_name", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    splits = small_side(materialize(splits.select("file_name", "_split", "_first", "_offset"), "split_offsets"))
    out = raw.join(splits, ["file_name", "_split"])
    return out.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        out_col,
    )
