"""The streaming weekly table equals the batch build, across restarts and late files."""

import datetime as dt
import os
import tempfile

from cadence.operators.features import weekly_features
from cadence.sources.tables import ACTIVITY_LOGS
from cadence.streaming import weekly as sw

TS = dt.datetime.fromisoformat


def _rows(spec):
    return [(s, TS(t), sess, a, "Math", 0, "Steady_Worker") for s, t, sess, a in spec]


BATCHES = [
    [("S1", "2025-09-01 08:00:00", "a", "Login"), ("S1", "2025-09-01 09:00:00", "a", "Content_Study")],
    [("S1", "2025-09-09 08:00:00", "b", "Login"), ("S2", "2025-09-09 23:00:00", "c", "Video_Watch")],
    # A late file: more events of the first week, one repeated exactly, one reusing a session id.
    [("S1", "2025-09-01 09:00:00", "a", "Content_Study"), ("S1", "2025-09-03 10:00:00", "a", "Forum_Post")],
]


def test_restart_and_late_events(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "in")
    out = os.path.join(root, "out")
    os.makedirs(src)
    every = []
    for i, batch in enumerate(BATCHES):
        rows = _rows(batch)
        every += rows
        spark.createDataFrame(rows, ACTIVITY_LOGS).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    # First run sees only the first two files (moved in place one at a time), then stops.
    first = os.path.join(root, "stage")
    os.makedirs(first)
    glob = os.path.join(first, "*", "*.parquet")
    os.rename(os.path.join(src, "part0"), os.path.join(first, "part0"))
    os.rename(os.path.join(src, "part1"), os.path.join(first, "part1"))
    sw.stream_weekly_features(spark, glob, out)
    os.rename(os.path.join(src, "part2"), os.path.join(first, "part2"))
    got = sw.stream_weekly_features(spark, glob, out)
    # Running again with nothing new changes nothing.
    again = sw.stream_weekly_features(spark, glob, out)
    expected = weekly_features(spark.createDataFrame(every, ACTIVITY_LOGS))
    cols = got.columns
    assert cols == expected.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*cols).collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))

    # The late file wrote the first week again and nothing else.
    commits = {r.batch_id: r for r in spark.read.parquet(f"{out}/commits").collect()}
    last = max(b for b in commits if commits[b].buckets)
    assert {b.split("_")[0] for b in commits[last].buckets} == {"2025-09-01"}
    # A batch that comes again after a failure changes nothing.
    again = spark.createDataFrame(_rows(BATCHES[2]), ACTIVITY_LOGS)
    sw._apply_batch(spark, out, sw.DEFAULT_ROLES, 16)(again, last)
    assert sorted(map(tuple, sw.read_weekly_features(spark, out).collect())) == sorted(map(tuple, got.collect()))


def test_an_empty_source_gives_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], ACTIVITY_LOGS).coalesce(1).write.parquet(str(tmp_path / "in"))
    got = sw.stream_weekly_features(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert got.count() == 0 and got.columns == weekly_features(spark.createDataFrame([], ACTIVITY_LOGS)).columns
