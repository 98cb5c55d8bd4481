"""Ranges for the error of a model, from resampling its scored rows.

Rows with the same rating and nearly the same prediction are counted together
first. Drawing n rows with replacement then means drawing how many fall into
each of these cells, so the work per resample depends on the number of cells
and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of a cell in stars. It hides about a hundred-thousandth of the variance.
CELL_WIDTH = 0.01
#: Predictions further from zero than this share a cell, which bounds the number of cells per rating.
FURTHEST = 50
RESAMPLES = 2000
_RANGE = (0.025, 0.975)


def error_ranges(scored: DataFrame, mean: Column, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Test error, its gain over predicting ``mean``, and the middle 95 % of both over resamples, in one row.

    ``scored`` has whole-star ratings and raw predictions. Both values of a
    resample come from the same draw. Sums are exact decimals and every resample
    has its own seed, so the same rows give the same result however they are
    spread. Without rows everything but ``n_scored`` is null.
    """
    spark = scored.sparkSession
    square = lambda predicted: F.sum(F.pow(F.col("rating") - predicted, 2).cast("decimal(28,12)")).cast("double")
    place = F.round(F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), F.col("prediction"))) / CELL_WIDTH).cast("int")
    cells = scored.groupBy("rating", place.alias("place")).agg(
        F.count(F.lit(1)).alias("n"), square(F.col("prediction")).alias("model"), square(mean).alias("baseline")
    )
    cells = cells.orderBy("rating", "place").toPandas()
    n = int(cells["n"].sum())
    counts = cells["n"].to_numpy(dtype="int64")
    # Mean squared errors of each cell, by the model and by the mean.
    errors = cells[["model", "baseline"]].to_numpy(dtype="float64") / counts[:, None]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            drawn = [np.random.default_rng([seed, i]).multinomial(n, counts / n) @ errors for i in batch["id"]]
            rmse, baseline = np.sqrt(np.array(drawn) / n).T
            yield pd.DataFrame({"rmse": rmse, "gain": baseline - rmse})

    drawn = spark.range(resamples if n else 0).mapInPandas(draw, "rmse double, gain double")
    rmse, baseline = np.sqrt(counts @ errors / n).tolist() if n else (None, None)
    bounds = [F.percentile(c, F.lit(p)).alias(f"{c}_{end}") for c in ("rmse", "gain") for p, end in zip(_RANGE, ("low", "high"))]
    whole = {"n_scored": n, "rmse": rmse, "baseline_rmse": baseline, "gain": baseline - rmse if n else None}
    return drawn.agg(*bounds).select(
        *[F.lit(v).cast("bigint" if c == "n_scored" else "double").alias(c) for c, v in whole.items()],
        "rmse_low", "rmse_high", "gain_low", "gain_high",
    )
