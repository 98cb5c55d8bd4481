"""Fixed stand-in scorers with exact values.

They replace a learned model where the operators around a model (clamping,
classes, metrics, ranking) must be checked exactly: both formulas use
integer arithmetic and a division by a power of two, so every score is an
exact binary double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.stars import in_range


def rating_offset_prediction(customer_id: Column, movie_id: Column, rating: Column) -> Column:
    """``rating + ((7 c + 13 m) mod 33 - 16) / 8``, from -1 to 7 for stars 1..5."""
    k = F.pmod(F.lit(7) * customer_id.cast("bigint") + F.lit(13) * movie_id.cast("bigint"), F.lit(33))
    return rating.cast("double") + (k - F.lit(16)).cast("double") / F.lit(8.0)


def pair_score(customer_id: Column, movie_id: Column) -> Column:
    """``((31 c + 17 m) mod 997) / 128`` as a double."""
    k = F.pmod(F.lit(31) * customer_id.cast("bigint") + F.lit(17) * movie_id.cast("bigint"), F.lit(997))
    return k.cast("double") / F.lit(128.0)


def standin_scored(joined: DataFrame) -> DataFrame:
    """Joined rows with a customer and a 1..5 star, scored by the offset stand-in."""
    rows = joined.where(F.col("customer_id").isNotNull() & in_range(F.col("rating")))
    return rows.withColumn(
        "prediction", rating_offset_prediction(F.col("customer_id"), F.col("movie_id"), F.col("rating"))
    )
