"""Running aggregates over arriving files, kept in streaming state.

The state (one row per title, day or hour-and-status) lives in the query's
checkpoint folder, so a stopped query resumes from the last committed batch
without losing or re-counting rows. Nothing is dropped for lateness: rows
for any key may arrive at any time, and the key space is bounded by the
catalog or the calendar, so the state stays small without a watermark.

Each micro-batch publishes the complete current result as a new version of
the output table; a replayed batch publishes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.functions.stars import in_range
from cinerank.operators.joins import small_side
from cinerank.schemas import MOVIE_RATINGS, REC_REQUESTS
from cinerank.sources.store import TableStore, materialize


def _run(agg: DataFrame, store: TableStore, table: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, table)

    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rating_stream(spark: SparkSession, source_dir: str, max_files: int | None = 1) -> DataFrame:
    """Rating rows arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(MOVIE_RATINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def request_stream(spark: SparkSession, source_dir: str, max_files: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(REC_REQUESTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def title_counts(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title: joined rows and in-range rows (works on a stream or a table)."""
    cat = small_side(titles.select(F.col("movie_id").alias("_cat_id"), "title"))
    joined = ratings.join(cat, ratings["movie_id"].cast("bigint") == cat["_cat_id"])
    return joined.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(in_range(F.col("rating"))).alias("n_valid")
    )


def daily_counts(ratings: DataFrame) -> DataFrame:
    """Per rating day: rows, in-range rows and their mean star."""
    return ratings.where(F.col("rated_on").isNotNull()).groupBy(F.col("rated_on").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(in_range(F.col("rating"))).alias("n_valid"),
        F.avg(F.when(in_range(F.col("rating")), F.col("rating"))).alias("mean_rating"),
    )


def request_status_counts(requests: DataFrame, seen_customers: DataFrame) -> DataFrame:
    """Requests per arrival hour and status; ``seen_customers`` lists customers with history."""
    seen = small_side(seen_customers.select("customer_id").distinct().withColumn("_seen", F.lit(True)))
    flagged = requests.join(seen, "customer_id", "left")
    status = (
        F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(F.col("top_n").isNull() | (F.col("top_n") < F.lit(1)), F.lit("bad_top_n"))
        .when(F.col("_seen").isNull(), F.lit("cold"))
        .otherwise(F.lit("ok"))
    )
    hour = F.window("requested_at", "1 hour").start
    return flagged.groupBy(hour.alias("hour"), status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def start_title_counts(spark, source_dir, titles, store, checkpoint, available_now=True, max_files=1):
    """Start the running title counts over rating files arriving in ``source_dir``."""
    agg = title_counts(rating_stream(spark, source_dir, max_files), titles)
    return _run(agg, store, "title_counts", checkpoint, "title_counts", available_now)


def start_daily_counts(spark, source_dir, store, checkpoint, available_now=True, max_files=1):
    """Start the running daily rating counts over rating files arriving in ``source_dir``."""
    agg = daily_counts(rating_stream(spark, source_dir, max_files))
    return _run(agg, store, "daily_counts", checkpoint, "daily_counts", available_now)


def start_request_status_counts(spark, source_dir, joined, store, checkpoint, available_now=True, max_files=1):
    """Start the per-hour request status counts; ``joined`` is the static joined history."""
    seen = materialize(joined.where(F.col("customer_id").isNotNull()).select("customer_id").distinct(), "seen_customers")
    agg = request_status_counts(request_stream(spark, source_dir, max_files), seen)
    return _run(agg, store, "request_status_counts", checkpoint, "request_status_counts", available_now)

