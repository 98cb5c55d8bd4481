"""Model jobs: the deterministic split, ALS training and evaluation, model
persistence, convergence trace, per-file comparison, grid search and
model-based recommendations.

Splits are written once to the job's table store and read back, so the
training and evaluation sides are never recomputed (or re-drawn) between
fitting and scoring.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators import baseline
from cinerank.operators import evaluate as ev
from cinerank.operators import model as md
from cinerank.operators import recommend as rec
from cinerank.operators import resampling
from cinerank.operators.joins import small_side
from cinerank.operators.profile import describe_columns
from cinerank.plans.common import JOINED_SQL, first_file_joined, joined_ratings
from cinerank.plans.recommendations import with_titles
from cinerank.sources import tables
from cinerank.sources.store import TableStore, read_marker, work_root, write_marker

SPLIT_COLUMNS = ["movie_id", "customer_id", "rating", "rated_on", "release_year", "title", "side"]


def _store(spark, out_root, job):
    return TableStore(spark, out_root or work_root(spark, job))


# Independent model fits submitted at once: each fit alone leaves most of the
# cluster idle between its short stages, so a few concurrent fits finish
# sooner (the same idea as the ``parallelism`` of MLlib's tuning estimators).
FIT_PARALLELISM = 3


def _in_parallel(tasks, parallelism: int = FIT_PARALLELISM) -> list:
    """Run zero-argument callables as concurrent Spark jobs; results in task order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def write_split(store: TableStore, joined: DataFrame, table: str = "split") -> DataFrame:
    """Write the joined rows with their side and a row id once; return the written copy."""
    sided = md.split_sides(joined).withColumn("row_id", F.monotonically_increasing_id())
    store.write(sided, table)
    return store.read(table)


def split_ratings_train_test(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """First-file joined rows with their deterministic 80/20 side, kept as a table."""
    store = _store(spark, out_root, "split_ratings_train_test")
    return write_split(store, first_file_joined(spark, base_dir)).select(*SPLIT_COLUMNS)


SPLIT_RATINGS_TRAIN_TEST_SQL = f"""
SELECT movie_id, customer_id, rating, rated_on, release_year, title,
  CASE WHEN CAST('0x' || substr(md5('12345:' || coalesce(CAST(customer_id AS VARCHAR), '') || ':' ||
                                     CAST(movie_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 8000
       THEN 'train' ELSE 'test' END AS side
FROM ({JOINED_SQL}) WHERE source_file = 'ratings_1.txt'"""


def split_describe(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Count, mean, deviation, min and max of every column on each side."""
    split = split_ratings_train_test(spark, base_dir, out_root)
    return describe_columns(split, "side", ["movie_id", "customer_id", "rating", "release_year"], ["title", "rated_on"])


_DESCRIBED = [("movie_id", True), ("customer_id", True), ("rating", True), ("release_year", True),
              ("title", False), ("rated_on", False)]
SPLIT_DESCRIBE_SQL = f"WITH s AS ({SPLIT_RATINGS_TRAIN_TEST_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT side, '{c}' AS column_name, count({c}) AS n, "
    + (f"avg({c}) AS mean, stddev_samp({c}) AS stddev, " if numeric else "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, ")
    + f"CAST(min({c}) AS VARCHAR) AS min, CAST(max({c}) AS VARCHAR) AS max FROM s GROUP BY side"
    for c, numeric in _DESCRIBED
)


class TrainedModel:
    """A fitted model with the split it was trained on and its scored test rows."""

    def __init__(
        self, model: ALSModel, train: DataFrame, test: DataFrame, scored: DataFrame, store: TableStore, path: str
    ):
        self.model, self.train, self.test, self.scored, self.store, self.path = model, train, test, scored, store, path

    def metrics(self) -> DataFrame:
        """n_train, n_test, n_scored, rmse (test, raw) and train_rmse in one row."""
        train_scored = md.score(self.model, self.train)
        parts = [
            self.train.agg(F.count(F.lit(1)).alias("n_train")),
            self.test.agg(F.count(F.lit(1)).alias("n_test")),
            md.rmse_of(self.scored).withColumnRenamed("n", "n_scored"),
            md.rmse_of(train_scored).select(F.col("rmse").alias("train_rmse")),
        ]
        return parts[0].select(
            "n_train",
            parts[1].select("n_test").scalar().alias("n_test"),
            parts[2].select("n_scored").scalar().alias("n_scored"),
            parts[2].select("rmse").scalar().alias("rmse"),
            parts[3].select("train_rmse").scalar().alias("train_rmse"),
        )


def fit_on_split(
    spark: SparkSession, joined: DataFrame, store: TableStore, params: md.AlsParams = md.AlsParams(), table: str = "split"
) -> TrainedModel:
    """Split ``joined`` (kept rows: customer and rating present), fit on train, score test.

    The split, the model and the scored test rows are kept in the store. A run
    that was stopped resumes at the first of them that is missing, and a fit
    that was stopped midway at the last factors it kept.
    """
    if store.has(table):
        split = store.read(table)
    else:
        split = write_split(store, md.training_rows(joined).select(md.USER, md.ITEM, md.LABEL), table)
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    # The marker names the model's folder, so a half-saved model is never read and never in the way.
    marker = f"{store.root}/{table}_model.done"
    path = read_marker(spark, marker)
    if not path:
        path = f"{store.root}/{table}_model_{uuid.uuid4().hex}"
        md.train(train, params, store, table).write().save(path)
        write_marker(spark, marker, path)
    model = ALSModel.load(path)
    if not store.has(f"{table}_scored"):
        store.write(md.score(model, test), f"{table}_scored")
    return TrainedModel(model, train, test, store.read(f"{table}_scored"), store, path)


def first_file_model(spark: SparkSession, base_dir: str, out_root: str | None, job: str) -> TrainedModel:
    return fit_on_split(spark, first_file_joined(spark, base_dir), _store(spark, out_root, job))


def als_train_evaluate(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Default ALS on the first file's train side; test RMSE over scored rows."""
    return first_file_model(spark, base_dir, out_root, "als_train_evaluate").metrics()


def als_prediction_report(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Confusion matrix and exact-star accuracy of clamped, truncated test predictions."""
    tm = first_file_model(spark, base_dir, out_root, "als_prediction_report")
    in_range = tm.scored.where(F.col("rating").between(1, 5))
    return ev.with_accuracy(ev.confusion_matrix(in_range))


def als_prediction_spread(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Quartiles of clamped test predictions per actual star, for a violin plot."""
    tm = first_file_model(spark, base_dir, out_root, "als_prediction_spread")
    in_range = ev.with_clamped(tm.scored.where(F.col("rating").between(1, 5)))
    return ev.prediction_quartiles(in_range)


def als_model_save_reload(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Save the model, reload it in a new session and score the same test rows again."""
    tm = first_file_model(spark, base_dir, out_root, "als_model_save_reload")
    fresh = spark.newSession()
    reloaded = ALSModel.read().session(fresh).load(tm.path)
    test_again = fresh.read.parquet(tm.store.current_path("split")).where(F.col("side") == "test")
    after = md.score(reloaded, test_again).select("row_id", F.col("prediction").alias("prediction_after"))
    before = tm.scored.select("row_id", "movie_id", "customer_id", "rating", F.col("prediction").alias("prediction_before"))
    both = before.join(after, "row_id")
    return both.select("movie_id", "customer_id", "rating", "prediction_before", "prediction_after")


def als_iteration_trace(spark: SparkSession, base_dir: str, out_root: str | None = None, iterations: int = 10) -> DataFrame:
    """Train and test RMSE after each iteration 1..``iterations`` of one fit."""
    store = _store(spark, out_root, "als_iteration_trace")
    split = write_split(store, md.training_rows(first_file_joined(spark, base_dir)))
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")

    for it, model in enumerate(md.train_steps(md.group_ratings(train), md.AlsParams(max_iter=iterations)), start=1):
        tr = md.rmse_of(md.score(model, train))
        te = md.rmse_of(md.score(model, test))
        row = tr.select(
            F.lit(it).alias("iteration"),
            F.col("rmse").alias("train_rmse"),
            te.select("rmse").scalar().alias("test_rmse"),
            te.select("n").scalar().alias("n_scored"),
        )
        store.write(row, f"trace_{it:02d}")
    out = store.read("trace_01")
    for it in range(2, iterations + 1):
        out = out.unionByName(store.read(f"trace_{it:02d}"))
    return out


def per_file_model_comparison(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """One default model per rating file: counts, test RMSE and the train-mean baseline."""
    store = _store(spark, out_root, "per_file_model_comparison")
    joined = md.training_rows(joined_ratings(spark, base_dir))
    files = sorted(r[0] for r in tables.movie_ratings(spark, base_dir).select("source_file").distinct().collect())

    def compare(i: int, name: str):
        def run() -> None:
            tm = fit_on_split(spark, joined.where(F.col("source_file") == F.lit(name)), store, table=f"file_{i}")
            base = md.mean_baseline_rmse(tm.train, tm.scored)
            row = tm.metrics().select(
                F.lit(name).alias("source_file"), "n_train", "n_test", "n_scored", "rmse",
                base.select("baseline_rmse").scalar().alias("baseline_rmse"),
            )
            store.write(row, f"result_{i}")

        return run

    _in_parallel([compare(i, name) for i, name in enumerate(files)])
    out = None
    for i in range(len(files)):
        part = store.read(f"result_{i}")
        out = part if out is None else out.unionByName(part)
    return out


def als_hyperparameter_search(
    spark: SparkSession,
    base_dir: str,
    out_root: str | None = None,
    ranks: tuple[int, ...] = (5, 10, 20),
    regs: tuple[float, ...] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Test RMSE over a rank x regularisation grid on the first file; flags the best."""
    store = _store(spark, out_root, "als_hyperparameter_search")
    split = write_split(store, md.training_rows(first_file_joined(spark, base_dir)))
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    points = [(r, g) for r in ranks for g in regs]
    grouped = md.group_ratings(train)

    def fit(n: int, r: int, g: float):
        def run() -> None:
            model = md.train(grouped, md.AlsParams(rank=r, reg_param=g))
            res = md.rmse_of(md.score(model, test)).select(
                F.lit(r).cast("int").alias("rank"), F.lit(float(g)).alias("reg"),
                F.col("n").alias("n_scored"), "rmse",
            )
            store.write(res, f"grid_{n:02d}")

        return run

    _in_parallel([fit(n, r, g) for n, (r, g) in enumerate(points)])
    n = len(points)
    grid = store.read("grid_00")
    for i in range(1, n):
        grid = grid.unionByName(store.read(f"grid_{i:02d}"))
    best = F.row_number().over(Window.orderBy(F.col("rmse").asc(), F.col("rank").asc(), F.col("reg").asc()))
    return grid.withColumn("best", best == 1)


def full_data_model(
    spark: SparkSession, base_dir: str, store: TableStore, params: md.AlsParams = md.AlsParams()
) -> TrainedModel:
    return fit_on_split(spark, md.training_rows(joined_ratings(spark, base_dir)), store, params)


def als_full_data_train(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Default ALS on the train side of all files; test and train RMSE."""
    return full_data_model(spark, base_dir, _store(spark, out_root, "als_full_data_train")).metrics()


def als_checkpointed_training(
    spark: SparkSession, base_dir: str, out_root: str | None = None, checkpoint_interval: int = 2
) -> DataFrame:
    """Full-data ALS that checkpoints factors every few iterations and resumes a stopped run.

    The movies' factors are kept in the store every ``checkpoint_interval``
    iterations; everything else in a fit follows from them. A rerun with the same
    ``out_root`` resumes after the last finished of three steps: split, fit and
    scoring. A fit that stopped midway goes on from the last factors kept.
    """
    store = _store(spark, out_root, "als_checkpointed_training")
    resumed = store.has("split")
    tm = full_data_model(spark, base_dir, store, md.AlsParams(checkpoint_interval=checkpoint_interval))
    return tm.metrics().select(
        "*", F.lit(checkpoint_interval).alias("checkpoint_interval"), F.lit(resumed).alias("resumed")
    )


def recommend_for_customer(
    spark: SparkSession, base_dir: str, out_root: str | None = None, customers: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Ten best-scored unrated titles per customer with the first-file model.

    ``customers`` (a ``customer_id`` column) defaults to the customers named
    in the recommendation requests.
    """
    tm = first_file_model(spark, base_dir, out_root, "recommend_for_customer")
    joined = joined_ratings(spark, base_dir)
    if customers is None:
        customers = rec.requesting_customers(tables.rec_requests(spark, base_dir))
    wants = customers.select("customer_id").distinct().withColumn("_k", F.lit(n))
    ranked = rec.recommend_unseen(tm.model, joined, wants)
    out = with_titles(ranked, tables.movie_titles(spark, base_dir))
    return out.select("customer_id", "rank", "movie_id", "title", "prediction")


def answer_requests_with_model(model: ALSModel, requests: DataFrame, joined: DataFrame, titles: DataFrame) -> DataFrame:
    """Top ``top_n`` unseen titles per answerable request, ranked by the model's score."""
    ok = rec.answerable_requests(requests)
    wants = ok.groupBy("customer_id").agg(F.max("top_n").alias("_k"))
    ranked = rec.recommend_unseen(model, joined, wants)
    answered = ok.select("request_id", "customer_id", "top_n").join(ranked, "customer_id").where(
        F.col("rank") <= F.col("top_n")
    )
    out = with_titles(answered, titles)
    return out.select("request_id", "customer_id", "rank", "movie_id", "title", "prediction")


def als_recommend_requests(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Answer every request with the full-data model, excluding rated titles."""
    store = _store(spark, out_root, "als_recommend_requests")
    tm = full_data_model(spark, base_dir, store)
    return answer_requests_with_model(
        tm.model, tables.rec_requests(spark, base_dir), joined_ratings(spark, base_dir), tables.movie_titles(spark, base_dir)
    )


def recommendation_hit_rate(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Whether the first-file model's top ten finds more liked test titles than the most-rated titles do."""
    tm = first_file_model(spark, base_dir, out_root, "recommendation_hit_rate")
    return rec.hit_rate(tm.model, tm.train, tm.test)


def recommendation_exposure(spark: SparkSession, base_dir: str, out_root: str | None = None, n: int = 10) -> DataFrame:
    """How often each movie is recommended, beside how often it was rated, if everybody gets ``n`` titles.

    Every customer's list is kept as the table ``lists``.
    """
    store = _store(spark, out_root, "recommendation_exposure")
    tm = full_data_model(spark, base_dir, store)
    joined = joined_ratings(spark, base_dir)
    wants = tm.train.select("customer_id").distinct().withColumn("_k", F.lit(n))
    lists = rec.recommend_unseen(tm.model, joined, wants)
    store.write(lists.select("customer_id", "rank", "movie_id", "prediction"), "lists")
    n_lists = store.read("lists").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lists"))
    rated = joined.groupBy("movie_id").agg(F.first("title").alias("title"), F.count(F.lit(1)).alias("n_ratings"))
    trained = tm.train.select("movie_id").distinct()
    return rated.join(trained, "movie_id", "left_semi").join(small_side(n_lists), "movie_id", "left").select(
        "movie_id", "title", "n_ratings", F.coalesce("n_lists", F.lit(0)).alias("n_lists")
    )


def model_gain_confidence(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Whether the first-file model really beats the mean rating: both errors with 95 % ranges.

    The scored rows are kept as the table ``split_scored``.
    """
    tm = first_file_model(spark, base_dir, out_root, "model_gain_confidence")
    return resampling.error_ranges(tm.scored, tm.train.agg(F.avg("rating")).scalar())


def bias_baseline_evaluate(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Test RMSE of the global mean, mean + movie offset and full bias baseline on the first file.

    Same rows and MD5 split as ``als_train_evaluate``, so the two are directly
    comparable: a factorisation model earns its cost only if it beats this.
    """
    store = _store(spark, out_root, "bias_baseline_evaluate")
    split = write_split(store, md.training_rows(first_file_joined(spark, base_dir)))
    train = split.where(F.col("side") == "train").select("movie_id", "customer_id", "rating")
    test = split.where(F.col("side") == "test").select("movie_id", "customer_id", "rating")
    mu, movies, customers = baseline.fit_biases(train)
    return baseline.bias_rmse(baseline.predict_biases(test, mu, movies, customers))


BIAS_BASELINE_EVALUATE_SQL = f"""
WITH s AS (SELECT * FROM ({SPLIT_RATINGS_TRAIN_TEST_SQL}) WHERE customer_id IS NOT NULL AND rating IS NOT NULL),
tr AS (SELECT * FROM s WHERE side = 'train'), te AS (SELECT * FROM s WHERE side = 'test'),
g AS (SELECT avg(rating) AS mu FROM tr),
m AS (SELECT movie_id, sum(rating - mu) / (count(*) + 25.0) AS b_movie FROM tr, g GROUP BY movie_id),
c AS (SELECT customer_id, sum(rating - mu - b_movie) / (count(*) + 10.0) AS b_customer
      FROM tr JOIN m USING (movie_id), g GROUP BY customer_id),
p AS (SELECT te.rating, mu AS pred_mean, mu + coalesce(b_movie, 0) AS pred_movie,
             mu + coalesce(b_movie, 0) + coalesce(b_customer, 0) AS prediction
      FROM te LEFT JOIN m USING (movie_id) LEFT JOIN c USING (customer_id), g)
SELECT count(*) AS n_test, sqrt(avg((rating - pred_mean) ^ 2)) AS rmse_mean,
       sqrt(avg((rating - pred_movie) ^ 2)) AS rmse_movie, sqrt(avg((rating - prediction) ^ 2)) AS rmse_biases FROM p"""
