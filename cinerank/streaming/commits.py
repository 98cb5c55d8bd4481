"""Exactly-once table output for ``foreachBatch`` streaming sinks.

Structured Streaming replays a micro-batch after a failure, so a batch
function may run more than once for the same ``batch_id``. Each batch's
output goes to a fresh folder, and only after Spark has finished writing it
is a write-once commit marker ``_commits/<batch_id>`` created that names the
folder. A replayed batch whose marker exists is skipped; an interrupted
write leaves an uncommitted folder that readers never see. Readers take
exactly the folders named by markers, so every batch counts once.

A batch looks up its own marker only. From time to time one also writes a
summary of all markers so far, so that readers open one file for many batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.store import _fs, path_exists, read_marker, write_marker

#: Every so many batches the markers are summed up.
SUMMARY_BATCHES = 100
_SUMMARY = "summary_"


class CommitLog:
    """Append-only table made of committed micro-batch folders."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.table_dir}/_commits/{batch_id:012d}"

    def folder(self, batch_id: int) -> str | None:
        """The folder that batch ``batch_id`` committed, if it did."""
        marker = self._marker(batch_id)
        return read_marker(self.spark, marker) or read_marker(self.spark, f"{marker}_again")

    def committed(self, batch_id: int) -> bool:
        return bool(self.folder(batch_id))

    def _mark(self, batch_id: int, folder: str) -> None:
        # An empty marker names no folder and commits nothing; it is left alone and another one written beside it.
        marker = self._marker(batch_id)
        write_marker(self.spark, f"{marker}_again" if path_exists(self.spark, marker) else marker, folder)
        summary = f"{self.table_dir}/_commits/{_SUMMARY}{batch_id:012d}"
        if batch_id % SUMMARY_BATCHES == SUMMARY_BATCHES - 1 and not path_exists(self.spark, summary):
            write_marker(self.spark, summary, json.dumps(self.folders()))

    def commit(self, df: DataFrame, batch_id: int, fmt: str = "parquet") -> bool:
        """Write ``df`` as batch ``batch_id`` unless already committed; True when written."""
        if self.committed(batch_id):
            return False
        folder = f"{self.table_dir}/batch_{batch_id:012d}_{uuid.uuid4().hex}"
        df.write.mode("errorifexists").format(fmt).save(folder)
        self._mark(batch_id, folder)
        return True

    def commit_path(self, batch_id: int, folder: str) -> None:
        """Commit an already written folder (for outputs written by another writer)."""
        if not self.committed(batch_id):
            self._mark(batch_id, folder)

    def folders(self) -> list[tuple[int, str]]:
        fs, hpath, jvm = _fs(self.spark, f"{self.table_dir}/_commits")
        if not fs.exists(hpath):
            return []
        names = {status.getPath().getName(): status for status in fs.listStatus(hpath)}
        summaries = [name for name in names if name.startswith(_SUMMARY)]
        known = json.loads(read_marker(self.spark, names[max(summaries)].getPath().toString())) if summaries else []
        found = dict(map(tuple, known))
        for name, status in names.items():
            batch_id = name.removesuffix("_again")
            if batch_id.isdigit() and status.getLen() and int(batch_id) not in found:
                found[int(batch_id)] = read_marker(self.spark, status.getPath().toString())
        return sorted(found.items())

    def latest(self) -> str | None:
        found = self.folders()
        return found[-1][1] if found else None

    def read(self, schema, fmt: str = "parquet") -> DataFrame:
        """All committed batches as one DataFrame (empty with ``schema`` when none)."""
        paths = [p for _, p in self.folders()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(fmt).load(paths)
