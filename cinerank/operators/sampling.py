"""Weighted samples without replacement of an exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.split import pair_hash
from cinerank.sources.store import materialize

#: Ranges that the draws of a file fall into; only the range at the sample's edge is put in order.
_RANGES = 1 << 16


def balanced_sample(ratings: DataFrame, part: int = 10) -> DataFrame:
    """One in ``part`` rows of each source file, rounded up, in which customers have about equal say.

    Every row draws an exponential number that grows with its customer's
    number of rows in the file, and the lowest draws are taken. Equal draws are
    ordered by the row's values, so the sample doesn't depend on how the rows
    are stored. Expects rows with a customer and a rating.
    """
    columns = ["source_file", "movie_id", "customer_id", "rating", "rated_on"]
    rows = ratings.select(*columns)
    own = rows.groupBy("source_file", "customer_id").agg(F.count(F.lit(1)).alias("own"))
    uniform = (pair_hash(F.col("customer_id"), F.col("movie_id")) + 0.5) / 2.0**32
    draw = -F.col("own") * F.log(uniform)
    drawn = rows.join(own, ["source_file", "customer_id"]).select(*columns, draw.alias("draw"))
    drawn = materialize(drawn.withColumn("range", F.floor(-_RANGES / (1 + F.col("draw")))), "draws")
    of_file = Window.partitionBy("source_file")
    ranges = drawn.groupBy("source_file", "range").agg(F.count(F.lit(1)).alias("n"))
    wanted = F.ceil(F.sum("n").over(of_file) / part)
    left = wanted - (F.sum("n").over(of_file.orderBy("range")) - F.col("n"))
    # One row for each file: the range in which its sample ends, and how many rows of that range belong to it.
    edges = ranges.select("source_file", F.col("range").alias("edge"), "n", left.alias("left")).where("left > 0 AND left <= n").drop("n")
    near = drawn.join(F.broadcast(edges), "source_file").where("range <= edge")
    order = ["draw", "customer_id", "movie_id", F.asc_nulls_first("rated_on"), "rating"]
    last = near.where("range = edge").withColumn("place", F.row_number().over(of_file.orderBy(*order))).where("place <= left")
    return near.where("range < edge").select(*columns).union(last.select(*columns))
