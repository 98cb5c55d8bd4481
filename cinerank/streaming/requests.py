"""Answer recommendation requests as they arrive, once each across restarts.

Requests land as Parquet files; each micro-batch ranks its requests against
the static joined history with the same operator as the batch job and
commits the answers under its batch id. A late request (an arrival time
earlier than requests seen before) is answered like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.recommend import top_n_by_score
from cinerank.streaming.aggregates import request_stream
from cinerank.sources.store import materialize
from cinerank.streaming.commits import CommitLog

ANSWER_SCHEMA = "request_id bigint, customer_id int, rank int, movie_id int, title string, prediction double"


class RequestAnswers:
    """Stream of answers under ``root``, scored by ``score(customer_id, movie_id)``."""

    def __init__(self, spark: SparkSession, root: str, joined: DataFrame, titles: DataFrame, score, label):
        self.spark = spark
        self.answers = CommitLog(spark, f"{root.rstrip('/')}/answers")
        # Each micro-batch reads the customers' histories; a two-column copy of
        # the joined rows, written once, keeps that from re-joining the catalog.
        self.joined = materialize(joined.select("customer_id", "movie_id"), "answer_history")
        self.titles, self.score, self.label = titles, score, label

    def process(self, requests: DataFrame, batch_id: int) -> None:
        if self.answers.committed(batch_id):
            return
        ranked = top_n_by_score(requests, self.joined, self.score)
        self.answers.commit(self.label(ranked, self.titles), batch_id)

    def start(self, source_dir: str, checkpoint: str, available_now: bool = True, max_files: int | None = 1):
        writer = request_stream(self.spark, source_dir, max_files).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", checkpoint).queryName("request_answers")
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def read(self) -> DataFrame:
        return self.answers.read(ANSWER_SCHEMA)
