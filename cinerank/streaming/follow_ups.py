"""Requests for recommendations matched with the ratings that follow them.

Both arrive as files, each roughly in time order, and either may run ahead.
The join keeps what the other side can still match: a rating until requests
have passed its day, and a request until ratings have passed the last day that
counts. The slower side sets the pace of forgetting, so nothing is lost to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.plans.ingest import INGEST_RATING_BLOCKS_SQL
from cinerank.streaming.aggregates import request_stream

FLAT_RATINGS = "movie_id int, customer_id int, rating int, rated_on date, file_name string, line_no bigint"
#: Rows of the last day may still come after one of the next.
_LATENESS = "1 day"


def follow_ups(requests: DataFrame, ratings: DataFrame, days: int = 30) -> DataFrame:
    """One row per request and rating of its customer on the same day or up to ``days`` later (streams or tables)."""
    asked = requests.select("request_id", F.col("customer_id").alias("asking"), "requested_at")
    asked = asked.withColumn("asked_on", F.date_trunc("day", "requested_at").cast("timestamp")).withWatermark("asked_on", _LATENESS)
    rated = ratings.withColumn("rated_at", F.col("rated_on").cast("timestamp")).withWatermark("rated_at", _LATENESS)
    follows = F.expr(f"asking = customer_id AND rated_at >= asked_on AND rated_at <= asked_on + INTERVAL '{int(days)}' DAY")
    return asked.join(rated, follows).select(
        "request_id", "customer_id", "requested_at", "movie_id", "rating", "rated_on", "file_name", "line_no",
        F.date_diff("rated_on", F.col("requested_at").cast("date")).alias("days_after"),
    )


def start_follow_ups(
    spark: SparkSession, request_dir: str, rating_dir: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the follow-ups of the files arriving in two folders to the Parquet table ``out``, each once."""
    ratings = spark.readStream.schema(FLAT_RATINGS).parquet(rating_dir)
    found = follow_ups(request_stream(spark, request_dir, None), ratings)
    writer = found.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).queryName("follow_ups").start()


REQUEST_FOLLOW_UPS_SQL = f"""WITH r AS ({INGEST_RATING_BLOCKS_SQL})
SELECT request_id, q.customer_id, requested_at, movie_id, rating, rated_on, file_name, line_no,
  CAST(rated_on - CAST(requested_at AS DATE) AS INT) AS days_after
FROM rec_requests q JOIN r ON q.customer_id = r.customer_id AND rated_on - CAST(requested_at AS DATE) BETWEEN 0 AND 30"""
