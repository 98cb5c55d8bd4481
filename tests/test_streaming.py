"""Streaming jobs on small arriving files: restarts, replays and crashes inside a batch."""

import datetime as dt
import tempfile

import pytest
from cinerank.sources.store import TableStore
from cinerank.streaming import aggregates as agg
from cinerank.streaming import commits
from cinerank.streaming.commits import CommitLog
from cinerank.streaming.ingest import DELTA_SCHEMA, HistoryMerge

HISTORY = [
    (1, 100, 3, dt.date(2005, 1, 1), "ratings_1.txt"),
    (1, 101, 2, dt.date(2005, 6, 1), "ratings_1.txt"),
    (2, 100, 5, dt.date(2004, 1, 1), "ratings_2.txt"),
    (2, 100, 5, dt.date(2004, 1, 1), "ratings_2.txt"),
]
FILES = {
    "in/a.txt": ["1:", "100,1,2006-01-05", "102,4,2006-01-06", "2:", "100,2,2006-02-01"],
    "in/b.txt": ["x", "1:", "100,5,2006-01-05", "101,9,2006-01-01", "3:\r", "7,3,2006-03-01\r"],
    "in/c.txt": ["2:", "100,3,2006-02-01", "", "2:", "101,4,2006-02-03"],
}
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land(spark, landing, name, idx):
    rows = [(name, i + 1, line) for i, line in enumerate(FILES[name])]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/{idx:04d}")


def _all_lines(spark):
    rows = [(n, i + 1, line) for n, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _history(spark):
    return spark.createDataFrame(HISTORY, "movie_id int, customer_id int, rating int, rated_on date, source_file string")


def _no_ratings(spark):
    return spark.createDataFrame([], DELTA_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


class CrashOnce(HistoryMerge):
    """Fails after writing a batch's delta but before committing it."""

    crashed = False

    def process(self, lines, batch_id):
        if batch_id == 1 and not CrashOnce.crashed:
            original = self.deltas._mark

            def fail(batch, folder):
                CrashOnce.crashed = True
                raise RuntimeError("simulated crash before the commit")

            self.deltas._mark = fail
            try:
                super().process(lines, batch_id)
            finally:
                self.deltas._mark = original
        else:
            super().process(lines, batch_id)


def test_commit_log_skips_a_replayed_batch(spark):
    log = CommitLog(spark, _folder())
    df = spark.range(3)
    assert log.commit(df, 7) is True
    assert log.commit(df, 7) is False
    assert log.read("id bigint").count() == 3


def test_running_title_counts_equal_batch_counts(spark):
    root, landing = _folder(), _folder()
    ratings = _history(spark)
    titles = spark.createDataFrame([(1, 2000, "One"), (2, 2001, None)], "movie_id bigint, release_year int, title string")
    store = TableStore(spark, f"{root}/out")
    ratings.coalesce(1).write.parquet(f"{landing}/0000")
    agg.start_title_counts(spark, f"{landing}/*", titles, store, f"{root}/_checkpoint").awaitTermination()
    ratings.coalesce(1).write.parquet(f"{landing}/0001")
    agg.start_title_counts(spark, f"{landing}/*", titles, store, f"{root}/_checkpoint").awaitTermination()
    got = {r["title"]: (r["n"], r["n_valid"]) for r in store.read("title_counts").collect()}
    assert got == {"One": (4, 4), None: (4, 4)}


def test_an_empty_commit_marker_does_not_hide_its_batch(spark):
    log = CommitLog(spark, _folder())
    log.commit(spark.range(2), 0)
    open(f"{log.table_dir}/_commits/{1:012d}", "w").close()
    assert not log.committed(1)
    assert log.commit(spark.range(3), 1) is True
    assert log.commit(spark.range(3), 1) is False
    assert _rows(log.read("id bigint")) == [(0,), (0,), (1,), (1,), (2,)]


def test_a_batch_reads_no_earlier_markers(spark, monkeypatch):
    log = CommitLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    monkeypatch.setattr(commits, "SUMMARY_BATCHES", 10)
    opened = []
    read = commits.read_marker
    monkeypatch.setattr(commits, "read_marker", lambda spark, path: opened.append(path) or read(spark, path))
    counts = []
    for batch_id in range(25):
        opened.clear()
        log.commit_path(batch_id, f"folder {batch_id}")
        counts.append(len(opened))
        assert log.committed(batch_id)
    # Only batches that write a summary read those since the last one.
    assert max(n for i, n in enumerate(counts) if i % 10 != 9) <= 2 and max(counts) <= 13
    opened.clear()
    assert log.folders() == [(i, f"folder {i}") for i in range(25)] and len(opened) == 6
