"""Collaborative filtering by alternating least squares.

The model is MLlib's ``ALSModel`` with the defaults of its ``ALS`` (rank 10,
10 iterations, regularisation 0.1, explicit ratings, unconstrained factors)
and always an explicit seed, so a run is reproducible.

A catalog is small beside its ratings. Such models are fitted by
``operators.factors``, which moves sums per movie where MLlib moves every
customer's factors in every iteration. MLlib fits the rest: catalogs whose sums
don't fit into a task, implicit ratings and nonnegative factors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.split import DEFAULT_SEED, side
from cinerank.operators.factors import GroupedRatings, sums_per_movie
from cinerank.operators.joins import small_side
from cinerank.sources.store import TableStore, checkpoint_root

USER = "customer_id"
ITEM = "movie_id"
LABEL = "rating"


#: Training rows of a user or item block in MLlib, unless ``AlsParams`` sets the number of blocks.
ROWS_PER_BLOCK = 200_000
#: Numbers in the sums of all movies that a task can hold, 8 bytes each: 2,000,000 movies at rank 10.
MOST_SUMS = 132_000_000


@dataclass(frozen=True)
class AlsParams:
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    implicit_prefs: bool = False
    nonnegative: bool = False
    seed: int = 42
    checkpoint_interval: int = 3
    num_user_blocks: int | None = None
    num_item_blocks: int | None = None

    def with_(self, **kw) -> AlsParams:
        return AlsParams(**{**asdict(self), **kw})


def split_sides(df: DataFrame, seed: int = DEFAULT_SEED, train_share: float = 0.8, method: str = "hash") -> DataFrame:
    """Add ``side`` ('train'/'test').

    ``hash`` (default) uses the MD5 bucket of (customer, movie): reproducible
    on any cluster, and every repeat of a pair on one side. ``random`` draws
    per row as ``randomSplit`` does; its membership depends on partitioning.
    """
    if method == "hash":
        return df.withColumn("side", side(F.col(USER), F.col(ITEM), train_share, seed))
    if method == "random":
        return df.withColumn("side", F.when(F.rand(seed) < F.lit(train_share), "train").otherwise("test"))
    raise ValueError(f"unknown split method {method!r}")


def training_rows(df: DataFrame) -> DataFrame:
    """Rows ALS accepts: customer, movie and rating all present."""
    return df.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & F.col(LABEL).isNotNull())


def estimator(params: AlsParams = AlsParams()) -> ALS:
    return ALS(
        userCol=USER,
        itemCol=ITEM,
        ratingCol=LABEL,
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        implicitPrefs=params.implicit_prefs,
        nonnegative=params.nonnegative,
        seed=params.seed,
        checkpointInterval=params.checkpoint_interval,
        numUserBlocks=params.num_user_blocks or 10,
        numItemBlocks=params.num_item_blocks or 10,
        coldStartStrategy="drop",
    )


def _complete(train_df: DataFrame) -> DataFrame:
    return training_rows(train_df).select(USER, ITEM, F.col(LABEL).cast("float").alias(LABEL))


def group_ratings(train_df: DataFrame) -> GroupedRatings:
    """The complete rows of ``train_df`` by customer, to fit several models to them."""
    return GroupedRatings(_complete(train_df))


def _model_of(users: DataFrame, items: DataFrame, rank: int) -> ALSModel:
    made = users.sparkSession._jvm.org.apache.spark.ml.recommendation.ALSModel(f"als_{uuid.uuid4().hex}", rank, users._jdf, items._jdf)
    return ALSModel(made).setUserCol(USER).setItemCol(ITEM).setColdStartStrategy("drop")


def _as_model(grouped: GroupedRatings, factors, params: AlsParams) -> ALSModel:
    """MLlib's model of these movie factors; the customers' are computed when they are read."""
    return _model_of(grouped.customer_factors(factors, params.reg_param), grouped.movie_factors(factors), params.rank)


def _steps(grouped: GroupedRatings, params: AlsParams, store: TableStore | None, table: str) -> Iterator[np.ndarray]:
    """The movies' factors after each iteration, from the last ones kept in ``store`` on."""
    factors, done = grouped.first_factors(params.rank, params.seed), 0
    if store and store.has(f"{table}_factors"):
        kept = store.read(f"{table}_factors").orderBy("id").toArrow()
        factors, done = kept["features"].combine_chunks().flatten().to_numpy().reshape(-1, params.rank).T, kept["iteration"][0].as_py()
        yield factors
    for iteration in range(done + 1, params.max_iter + 1):
        factors = grouped.next_factors(factors, params.reg_param)
        if store and params.checkpoint_interval > 0 and iteration % params.checkpoint_interval == 0:
            store.write(grouped.movie_factors(factors).withColumn("iteration", F.lit(iteration)), f"{table}_factors")
        yield factors


def train_steps(grouped: GroupedRatings, params: AlsParams = AlsParams()) -> Iterator[ALSModel]:
    """The model after each iteration of one fit."""
    return (_as_model(grouped, factors, params) for factors in _steps(grouped, params, None, ""))


def train(
    train_df: DataFrame | GroupedRatings, params: AlsParams = AlsParams(), store: TableStore | None = None, table: str = "fit"
) -> ALSModel:
    """Fit ALS on complete rows, or on rows that ``group_ratings`` has grouped.

    With a ``store``, the movies' factors are kept there every ``checkpoint_interval``
    iterations, and a fit that was stopped goes on after the last ones kept.
    """
    if isinstance(train_df, GroupedRatings):
        *_, factors = _steps(train_df, params, store, table)
        return _as_model(train_df, factors, params)
    rows = _complete(train_df)
    few_movies = rows.select(ITEM).distinct().count() * sums_per_movie(params.rank) <= MOST_SUMS
    if few_movies and not (params.implicit_prefs or params.nonnegative):
        return train(GroupedRatings(rows), params, store, table)
    # MLlib writes its factors to the session's checkpoint folder every few iterations.
    checkpoint_root(train_df.sparkSession)
    blocks = -(-rows.count() // ROWS_PER_BLOCK) or 1
    sized = params.with_(
        num_user_blocks=params.num_user_blocks or blocks, num_item_blocks=params.num_item_blocks or blocks
    )
    return estimator(sized).fit(rows)


def score(model: ALSModel, pairs: DataFrame, cold_start: str = "drop") -> DataFrame:
    """Model scores of (customer, movie) rows; pairs without factors drop, NaN too.

    With ``cold_start`` "nan", such pairs stay and have the score NaN. The movies'
    factors are sent to the rows, so a much-rated movie's rows stay spread over tasks.
    """
    scored = _model_of(model.userFactors, small_side(model.itemFactors), model.rank).setColdStartStrategy(cold_start).transform(pairs)
    return scored.where(~F.isnan("prediction")) if cold_start == "drop" else scored


def rmse_of(scored: DataFrame, pred: str = "prediction") -> DataFrame:
    err = F.col(LABEL) - F.col(pred)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def mean_baseline_rmse(train_df: DataFrame, scored: DataFrame) -> DataFrame:
    """RMSE of predicting the training mean for every scored row.

    The mean is a scalar subquery: Spark computes it once and inlines it.
    """
    mean = training_rows(train_df).agg(F.avg(LABEL)).scalar()
    err = F.col(LABEL) - mean
    return scored.agg(F.sqrt(F.avg(err * err)).alias("baseline_rmse"))
