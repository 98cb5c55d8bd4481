"""The continuous match of requests and ratings forgets what can't match any more. All rows are made up."""

import datetime as dt
import tempfile

from cinerank.streaming import follow_ups
from cinerank.schemas import REC_REQUESTS

DAY = dt.date(2006, 1, 1)


def test_state_stays_small_and_nothing_is_lost(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    on = lambda day: DAY + dt.timedelta(day)
    # Each customer asks once a day and rates 30 days later, just before midnight. The 31st day is too late.
    asked = [(day, 1 + day % 3, 10, dt.datetime.combine(on(day), dt.time(23, 59))) for day in range(300)]
    asked.append((999, None, 10, asked[-1][3]))
    rated = [(7, 1 + day % 3, 5, on(day + late), f"{late}.txt", day) for day in range(300) for late in (30, 31)]
    left = []
    for step in range(6):
        mine = lambda rows, day: [r for r in rows if day(r) // 50 == step or step == 5 and day(r) >= 300]
        spark.createDataFrame(mine(asked, lambda r: (r[3].date() - DAY).days), REC_REQUESTS).write.parquet(f"{root}/asked/{step}")
        spark.createDataFrame(mine(rated, lambda r: (r[3] - DAY).days), follow_ups.FLAT_RATINGS).write.parquet(f"{root}/rated/{step}")
        query = follow_ups.start_follow_ups(spark, f"{root}/asked/*", f"{root}/rated/*", f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
        left.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    got = sorted((r["request_id"], r["line_no"], r["file_name"], r["days_after"]) for r in spark.read.parquet(f"{root}/out").collect())
    whole = follow_ups.follow_ups(spark.createDataFrame(asked, REC_REQUESTS), spark.createDataFrame(rated, follow_ups.FLAT_RATINGS))
    assert got == sorted((r["request_id"], r["line_no"], r["file_name"], r["days_after"]) for r in whole.collect())
    assert {(i, i, "30.txt", 30) for i in range(300)} <= set(got) and max(days for *_, days in got) == 30
    assert max(left) < 120, left
