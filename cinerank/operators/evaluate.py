"""Evaluation of scored rating rows: error, confusion matrix, accuracy, spread.

Every metric is a Spark aggregation over the scored rows (nothing is pulled
into driver-side pandas). Inputs are DataFrames with an actual ``rating`` and
a ``prediction``; NaN predictions should be dropped before (Spark orders NaN
above every number, so it would clamp to the top class).
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.stars import clamp, to_class
from cinerank.operators.joins import small_side
from cinerank.sources.store import materialize
from cinerank.schemas import STARS

#: How finely values are told apart before they are put in order.
_RANGES_PER_STAR = 4096


def with_clamped(scored: DataFrame, pred: str = "prediction") -> DataFrame:
    """Add ``clamped`` (prediction limited to [1, 5]) and both star classes."""
    c = clamp(F.col(pred))
    return (
        scored.withColumn("clamped", c)
        .withColumn("class_trunc", to_class(F.col("clamped"), "trunc"))
        .withColumn("class_round", to_class(F.col("clamped"), "round"))
    )


def rmse(scored: DataFrame, pred: str = "prediction", label: str = "rating") -> DataFrame:
    """One row: scored rows and root mean squared error, raw and clamped."""
    err = F.col(label) - F.col(pred)
    err_c = F.col(label) - clamp(F.col(pred))
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(err_c * err_c)).alias("rmse_clamped"),
    )


def error_by_star(scored: DataFrame, pred: str = "prediction", label: str = "rating") -> DataFrame:
    """Per actual star: rows, mean signed error and RMSE (raw and clamped)."""
    err = F.col(pred) - F.col(label)
    err_c = clamp(F.col(pred)) - F.col(label)
    return scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(err_c * err_c)).alias("rmse_clamped"),
    )


def confusion_matrix(scored: DataFrame, pred: str = "prediction", label: str = "rating", mode: str = "trunc") -> DataFrame:
    """All 25 (actual, predicted class) cells with counts, 0 where empty."""
    cls = to_class(clamp(F.col(pred)), mode)
    counts = scored.groupBy(F.col(label).alias("actual"), cls.alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    spark = scored.sparkSession
    grid = spark.range(STARS[0], STARS[-1] + 1).select(F.col("id").cast("int").alias("actual")).select(
        "actual", F.explode(F.array(*[F.lit(s) for s in STARS])).alias("predicted")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def with_accuracy(cells: DataFrame) -> DataFrame:
    """Add the share of the diagonal to every confusion cell."""
    everything = Window.partitionBy()
    diag = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).over(everything)
    return cells.withColumn("accuracy", F.try_divide(diag.cast("double"), F.sum("n").over(everything)))


def star_accuracy(scored: DataFrame, pred: str = "prediction", label: str = "rating") -> DataFrame:
    """One row: rows, and exact-star accuracy with truncated and half-up classes."""
    c = clamp(F.col(pred))
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((to_class(c, "trunc") == F.col(label)).cast("double")).alias("acc_trunc"),
        F.avg((to_class(c, "round") == F.col(label)).cast("double")).alias("acc_round"),
    )


def prediction_quartiles(scored: DataFrame, value: str = "clamped", label: str = "rating") -> DataFrame:
    """Per actual star: rows, min, quartiles (linear interpolation) and max.

    Equal values are counted first, and then ranges of values. Their counts
    tell in which ranges the quartiles lie; only the values of those few
    ranges are put in order.
    """
    counts = materialize(scored.groupBy(F.col(label).alias("label"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("k")), "value_counts")
    held = counts.where("value IS NOT NULL").withColumn("range", F.floor(F.col("value") * _RANGES_PER_STAR))
    of_label = Window.partitionBy("label")
    ranges = held.groupBy("label", "range").agg(F.sum("k").alias("k"))
    ranges = ranges.withColumn("first", F.sum("k").over(of_label.orderBy("range")) - F.col("k")).withColumn("held", F.sum("k").over(of_label))
    place = lambda part: (F.col("held") - 1) * part
    holds = lambda at: (F.col("first") <= at) & (at < F.col("first") + F.col("k"))
    places = [f(place(part)) for part in (0.25, 0.5, 0.75) for f in (F.floor, F.ceil)]
    # At most six ranges for each star.
    wanted = F.broadcast(ranges.where(functools.reduce(Column.__or__, map(holds, places))).drop("k").alias("r"))
    near = held.alias("v").join(wanted, F.col("v.label").eqNullSafe(F.col("r.label")) & (F.col("v.range") == F.col("r.range")))
    up_to = F.sum("k").over(Window.partitionBy("v.label", "v.range").orderBy("value"))
    near = near.select("v.label", "value", "k", "held", (F.col("first") + up_to - F.col("k")).alias("first"))

    def quartile(part: float) -> Column:
        at = lambda rank: F.max(F.when(holds(rank), F.col("value").cast("double")))
        low, high = at(F.floor(place(part))), at(F.ceil(place(part)))
        return low + (high - low) * F.max(place(part) - F.floor(place(part)))

    quartiles = near.groupBy("label").agg(quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3"))
    stats = counts.groupBy("label").agg(F.sum("k").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    both = stats.alias("s").join(F.broadcast(quartiles.alias("q")), F.col("s.label").eqNullSafe(F.col("q.label")), "left")
    return both.select(F.col("s.label").alias(label), "n", "min", "q1", "median", "q3", "max")


def approx_prediction_quartiles(
    scored: DataFrame, value: str = "clamped", label: str = "rating", accuracy: int = 10000
) -> DataFrame:
    """Per actual star: exact n, min and max; quartiles from a bounded summary.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, so the
    rank error is at most 1/``accuracy`` whatever the group size.
    """
    v = F.col(value)
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), qs.alias("_q"), F.max(v).alias("max")
    ).select(
        label, "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"
    )


def prediction_density(
    scored: DataFrame, value: str = "clamped", label: str = "rating", points: int = 100
) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``label``, for a violin plot.

    Bandwidth ``h = s * n^(-1/5)`` (``s`` the sample deviation); ``points``
    evenly spaced x from ``min - 2h`` to ``max + 2h``. Groups with fewer than
    two values or no spread get no rows. Equal values are combined first, so
    the work is (distinct values x points) per group rather than rows x points,
    and the result is still exact.
    """
    v = F.col(value)
    stats = scored.groupBy(label).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_lo"), F.max(v).alias("_hi")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = materialize(
        stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))), "density_bandwidths"
    )
    grid = stats.select(
        label, "_n", "_h", (F.col("_lo") - 2 * F.col("_h")).alias("_x0"), (F.col("_hi") + 2 * F.col("_h")).alias("_x1"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).select(
        label, "_n", "_h", "point",
        (F.col("_x0") + F.col("point") * (F.col("_x1") - F.col("_x0")) / F.lit(points - 1)).alias("x"),
    )
    values = scored.where(v.isNotNull()).groupBy(label, v.alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    # The grid has ``points`` rows per group; broadcasting it (after a size
    # check) keeps the value table where it is instead of shuffling it by label.
    contrib = values.join(small_side(grid), label).select(
        label, "point", "x", "_n", "_h", (F.col("_k") * phi).alias("_c")
    )
    return contrib.groupBy(label, "point", "x", "_n", "_h").agg(F.sum("_c").alias("_sum")).select(
        label, F.col("point").cast("int").alias("point"), "x", (F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density")
    )
