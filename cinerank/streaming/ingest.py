"""Continuous ingest of block-format rating files, and their merge into the history.

Files land in a folder as Parquet tables of ``(file_name, line_no, line)``. A
micro-batch takes everything that has landed, so the parts that one block file
was written in stay together as long as they appear at once (Spark's writer
does that: it moves finished parts into place when its job commits). The batch
parser of :mod:`cinerank.sources.blocks` then applies unchanged inside
``foreachBatch``. Limit the files of a batch only if each block file is one part.
Progress is kept by the streaming checkpoint, and every output is committed
per batch id through :class:`~cinerank.streaming.commits.CommitLog`, so a
replayed batch is never counted twice and an interrupted one leaves nothing
visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators.merge import MERGED_COLUMNS, latest_of_batch, merge_ratings, upsert_merged
from cinerank.schemas import RATING_LINES
from cinerank.sources import blocks
from cinerank.sources.store import TableStore
from cinerank.streaming.commits import CommitLog

DELTA_SCHEMA = "movie_id int, customer_id int, rated_on date, file_name string, line_no bigint, rating int"


def line_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATING_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(df: DataFrame, fn, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class BlockIngest:
    """Outputs of the continuous block ingest under ``root``: flat ratings and rejects."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ratings = CommitLog(spark, f"{self.root}/flat_ratings")
        self.rejects = CommitLog(spark, f"{self.root}/rejected_lines")
        self.scratch = TableStore(spark, f"{self.root}/_batches")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        if self.ratings.committed(batch_id) and self.rejects.committed(batch_id):
            return
        table = f"classified_{batch_id:012d}"
        self.scratch.write(blocks.classify_lines(lines), table)
        classified = self.scratch.read(table)
        self.rejects.commit(blocks.rejected_lines(classified), batch_id)
        self.ratings.commit(blocks.accepted_ratings(classified), batch_id)

    def start(self, source_dir: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
        return _start(line_stream(self.spark, source_dir, max_files), self.process, checkpoint, "block_ingest",
                      available_now)

    def flat_ratings(self) -> DataFrame:
        schema = "movie_id int, customer_id int, rating int, rated_on date, file_name string, line_no bigint"
        return self.ratings.read(schema)

    def rejected_lines(self) -> DataFrame:
        return self.rejects.read("file_name string, line_no bigint, line string, reason string")


class HistoryMerge:
    """Continuous upsert of arriving block files into a versioned rating history.

    A batch stores the latest row of each pair in its files as a small delta, and
    its commit marker makes the delta part of the history. So a batch counts as a
    whole or not at all, and its cost depends on the batch and not on the history.
    ``history`` merges the newest published version with the deltas after it;
    ``publish`` writes that result as the next version.
    """

    def __init__(self, spark: SparkSession, root: str, initial_history: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial_history
        self.versions = CommitLog(spark, f"{self.root}/history")
        self.deltas = CommitLog(spark, f"{self.root}/deltas")
        self.ingest = BlockIngest(spark, f"{self.root}/ingest")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        if self.deltas.committed(batch_id):
            return
        self.ingest.process(lines, batch_id)
        accepted = self.spark.read.parquet(self.ingest.ratings.folder(batch_id))
        self.deltas.commit(latest_of_batch(accepted), batch_id)

    def start(self, source_dir: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
        return _start(line_stream(self.spark, source_dir, max_files), self.process, checkpoint, "history_merge",
                      available_now)

    def _merged(self) -> DataFrame:
        published = self.versions.folders()
        last = published[-1][0] if published else -1
        folders = [path for batch_id, path in self.deltas.folders() if batch_id > last]
        if published and not folders:
            return self.spark.read.parquet(published[-1][1])
        if not folders:
            batch = self.spark.createDataFrame([], DELTA_SCHEMA)
        else:
            batch = self.spark.read.schema(DELTA_SCHEMA).parquet(*folders)
        if published:
            return upsert_merged(self.spark.read.parquet(published[-1][1]), batch)
        return merge_ratings(self.initial, batch)

    def publish(self) -> None:
        """Write the history up to the last committed batch as a version, unless there is one."""
        batches = self.deltas.folders()
        if batches:
            self.versions.commit(self._merged(), batches[-1][0])

    def history(self) -> DataFrame:
        """One row per movie and customer over the initial history and all committed batches."""
        return self._merged().select(*MERGED_COLUMNS)
