"""Per-movie, per-customer, per-file and overall rating profiles.

All of these are single aggregations with map-side partial aggregation, so
a movie or customer holding a large share of the rows is pre-combined in
every task before the shuffle. Distinct counts are planned by Spark as a
two-level aggregation keyed by (group, value), which also spreads hot groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.stars import in_range


def _valid_rating():
    return F.when(in_range(F.col("rating")), F.col("rating"))


def movie_rating_stats(joined: DataFrame) -> DataFrame:
    """One row per movie: volume, in-range mean and spread, raters, active period."""
    valid = _valid_rating()
    return joined.groupBy("movie_id").agg(
        F.any_value("title").alias("title"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(valid).alias("n"),
        F.avg(valid).alias("mean"),
        F.stddev_samp(valid).alias("stddev"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("rated_on").alias("first_on"),
        F.max("rated_on").alias("last_on"),
    )


def customer_activity_stats(joined: DataFrame) -> DataFrame:
    """One row per non-null customer: ratings, distinct movies, mean star, period, files.

    Two distinct counts in one aggregation would triple every row (Spark's
    Expand). Instead the distinct files come from a separate, map-side
    reduced (customer, file) aggregation; both results are hash-partitioned
    by customer, so joining them needs no further shuffle.
    """
    rows = joined.where(F.col("customer_id").isNotNull())
    main = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg(_valid_rating()).alias("mean_rating"),
        F.min("rated_on").alias("first_on"),
        F.max("rated_on").alias("last_on"),
    )
    files = rows.select("customer_id", "source_file").distinct().groupBy("customer_id").agg(
        F.count("source_file").alias("n_files")
    )
    return main.join(files, "customer_id").select(
        "customer_id", "n_rows", "n_movies", "mean_rating", "first_on", "last_on", "n_files"
    )


def rating_file_profile(joined: DataFrame) -> DataFrame:
    """One row per source file: rows, customers, movies, in-range mean/spread, dates.

    Each distinct count runs as its own single-distinct aggregation (keyed by
    file and value, so a hot file is spread); the per-file results are tiny.
    """
    valid = _valid_rating()
    main = joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.avg(valid).alias("mean_rating"),
        F.stddev_samp(valid).alias("stddev"),
        F.min("rated_on").alias("first_on"),
        F.max("rated_on").alias("last_on"),
    )
    movies = joined.groupBy(F.col("source_file").alias("_file")).agg(F.count_distinct("movie_id").alias("n_movies"))
    both = main.join(movies, main["source_file"].eqNullSafe(movies["_file"]))
    return both.select("source_file", "n", "n_customers", "n_movies", "mean_rating", "stddev", "first_on", "last_on")


def rating_summary(joined: DataFrame, col: str = "rating") -> DataFrame:
    """Count, mean, sample deviation, min and max of one column, nulls ignored."""
    c = F.col(col)
    return joined.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def rating_summary_of_counts(counts: DataFrame, weight: str = "n", col: str = "rating") -> DataFrame:
    """``rating_summary`` of whole numbers that were counted already: each row stands for ``weight`` values."""
    c, w = F.col(col).cast("decimal(19,0)"), F.when(F.col(col).isNotNull(), F.col(weight))
    sums = counts.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"),
        F.sum(c * w).cast("double").alias("s"),
        F.sum(c * c * w).cast("double").alias("s2"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    n, s = F.col("n"), F.col("s")
    variance = F.try_divide(F.col("s2") - F.try_divide(s * s, n), n - 1)
    return sums.select("n", F.try_divide(s, n).alias("mean"), F.sqrt(variance).alias("stddev"), "min", "max")


def describe_columns(df: DataFrame, group_col: str, numeric: list[str], other: list[str]) -> DataFrame:
    """Typed ``describe`` per group: one row per (group, column).

    ``n`` counts non-null values; ``mean`` and ``stddev`` (divisor n - 1) are
    given for numeric columns and null otherwise; ``min`` and ``max`` are text
    (decimal numbers, ISO dates, strings in code point order). One
    aggregation computes every column's statistics, then ``stack`` unpivots.
    """
    aggs = []
    for c in numeric + other:
        aggs.append(F.count(c).alias(f"{c}__n"))
        if c in numeric:
            aggs.append(F.avg(c).alias(f"{c}__mean"))
            aggs.append(F.stddev_samp(c).alias(f"{c}__stddev"))
        aggs.append(F.min(c).cast("string").alias(f"{c}__min"))
        aggs.append(F.max(c).cast("string").alias(f"{c}__max"))
    wide = df.groupBy(group_col).agg(*aggs)
    parts = []
    for c in numeric + other:
        mean = f"`{c}__mean`" if c in numeric else "CAST(NULL AS DOUBLE)"
        sd = f"`{c}__stddev`" if c in numeric else "CAST(NULL AS DOUBLE)"
        parts.append(f"'{c}', `{c}__n`, {mean}, {sd}, `{c}__min`, `{c}__max`")
    stack = f"stack({len(parts)}, {', '.join(parts)}) AS (column_name, n, mean, stddev, min, max)"
    return wide.selectExpr(f"`{group_col}`", stack)


def customer_history_lengths(joined: DataFrame) -> DataFrame:
    """Customers per power-of-two bucket of their joined-row count.

    ``lo`` is the largest power of two not above the count, found exactly
    from the count's binary digits rather than a floating-point logarithm.
    """
    per_customer = joined.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    lo = F.expr("shiftleft(CAST(1 AS BIGINT), length(bin(c)) - 1)")
    return (
        per_customer.withColumn("lo", lo)
        .groupBy("lo")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("c").alias("n_rows"))
        .select("lo", (F.col("lo") * 2 - 1).alias("hi"), "n_customers", "n_rows")
    )


def cold_start_customers(joined: DataFrame, k: int = 5) -> DataFrame:
    """Customers with fewer than ``k`` joined rows, with their first and last day."""
    return (
        joined.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.min("rated_on").alias("first_on"),
            F.max("rated_on").alias("last_on"),
        )
        .where(F.col("n_ratings") < F.lit(k))
    )


def distinct_rated_movies(joined: DataFrame) -> DataFrame:
    """Movies with at least one joined row and their row counts."""
    return joined.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
