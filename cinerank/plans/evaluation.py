"""Evaluation jobs driven by the fixed stand-in scorer.

The stand-in gives exact, reproducible predictions, so the clamping, class,
error, confusion, spread and density operators used for real model output
can be checked exactly on the joined ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import evaluate as ev
from cinerank.operators.standin import standin_scored
from cinerank.plans.common import JOINED_SQL, joined_ratings

SCORED_SQL = f"""
WITH j AS ({JOINED_SQL}),
s AS (SELECT movie_id, customer_id, rating,
             rating + CAST((((7 * CAST(customer_id AS BIGINT) + 13 * CAST(movie_id AS BIGINT)) % 33 + 33) % 33 - 16)
                           AS DOUBLE) / 8 AS prediction
      FROM j WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT *, CASE WHEN prediction > 5 THEN 5.0 WHEN prediction < 1 THEN 1.0 ELSE prediction END AS clamped FROM s"""


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return standin_scored(joined_ratings(spark, base_dir))


def standin_clamped_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in predictions clamped to the star range, with truncated and half-up classes."""
    out = ev.with_clamped(scored_rows(spark, base_dir))
    return out.select("movie_id", "customer_id", "rating", "prediction", "clamped", "class_trunc", "class_round")


STANDIN_CLAMPED_CLASSES_SQL = f"""WITH c AS ({SCORED_SQL})
SELECT movie_id, customer_id, rating, prediction, clamped, CAST(floor(clamped) AS INTEGER) AS class_trunc,
       CAST(floor(clamped + 0.5) AS INTEGER) AS class_round FROM c"""


def standin_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the stand-in predictions, raw and clamped."""
    return ev.rmse(scored_rows(spark, base_dir))


STANDIN_RMSE_SQL = f"""WITH c AS ({SCORED_SQL})
SELECT count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse, sqrt(avg((rating - clamped) ^ 2)) AS rmse_clamped
FROM c"""


def standin_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 25 (actual, truncated class) cells of the stand-in predictions."""
    return ev.confusion_matrix(scored_rows(spark, base_dir))


STANDIN_CONFUSION_MATRIX_SQL = f"""WITH c AS ({SCORED_SQL}),
g AS (SELECT CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted FROM range(1, 6) x(a), range(1, 6) y(p)),
k AS (SELECT rating AS actual, CAST(floor(clamped) AS INTEGER) AS predicted, count(*) AS n FROM c GROUP BY 1, 2)
SELECT g.actual, g.predicted, coalesce(k.n, 0) AS n FROM g LEFT JOIN k USING (actual, predicted)"""


def standin_star_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-star accuracy of the stand-in with truncated and half-up classes."""
    return ev.star_accuracy(scored_rows(spark, base_dir))


STANDIN_STAR_ACCURACY_SQL = f"""WITH c AS ({SCORED_SQL})
SELECT count(*) AS n, avg(CASE WHEN floor(clamped) = rating THEN 1.0 ELSE 0.0 END) AS acc_trunc,
       avg(CASE WHEN floor(clamped + 0.5) = rating THEN 1.0 ELSE 0.0 END) AS acc_round FROM c"""


def standin_prediction_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of clamped stand-in predictions per star."""
    return ev.prediction_quartiles(ev.with_clamped(scored_rows(spark, base_dir)))


STANDIN_PREDICTION_QUARTILES_SQL = f"""WITH c AS ({SCORED_SQL})
SELECT rating, count(*) AS n, min(clamped) AS min, quantile_cont(clamped, 0.25) AS q1,
       quantile_cont(clamped, 0.5) AS median, quantile_cont(clamped, 0.75) AS q3, max(clamped) AS max
FROM c GROUP BY rating"""


def approx_standin_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of clamped stand-in predictions per star from a bounded summary."""
    return ev.approx_prediction_quartiles(ev.with_clamped(scored_rows(spark, base_dir)))


def standin_prediction_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of clamped stand-in predictions per star (100 points)."""
    return ev.prediction_density(ev.with_clamped(scored_rows(spark, base_dir)))


STANDIN_PREDICTION_DENSITY_SQL = f"""WITH c AS ({SCORED_SQL}),
s AS (SELECT rating, count(*) AS n, stddev_samp(clamped) AS sd, min(clamped) AS lo, max(clamped) AS hi
      FROM c GROUP BY rating HAVING count(*) >= 2 AND stddev_samp(clamped) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT rating, n, h, CAST(i AS INTEGER) AS point, (lo - 2 * h) + i * ((hi + 2 * h) - (lo - 2 * h)) / 99 AS x
      FROM h, range(0, 100) t(i))
SELECT g.rating, g.point, g.x, sum(exp(-0.5 * ((g.x - c.clamped) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN c USING (rating) GROUP BY g.rating, g.point, g.x, g.n, g.h"""


def standin_error_by_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean error and RMSE (raw and clamped) of the stand-in per actual star."""
    return ev.error_by_star(scored_rows(spark, base_dir))


STANDIN_ERROR_BY_STAR_SQL = f"""WITH c AS ({SCORED_SQL})
SELECT rating, count(*) AS n, avg(prediction - rating) AS mean_error, sqrt(avg((prediction - rating) ^ 2)) AS rmse,
       sqrt(avg((clamped - rating) ^ 2)) AS rmse_clamped FROM c GROUP BY rating"""
